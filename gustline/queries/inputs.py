"""Shared query inputs: readings at each processing stage and temporary storage locations."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import date_literal, to_date
from gustline.functions.measures import is_valid
from gustline.model import KEY, MEASURES, POWER
from gustline.operators.cleaning import clean, deduplicate
from gustline.plans import tables
from gustline.series import Series
from gustline.sources.dataset import SCHEMAS, Dataset
from gustline.sources.landing import LANDED_AT, land_files
from gustline.sources.scratch import create_scratch_folder
from gustline.sources.warehouse import Warehouse, distinct_dates


def read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("raw_readings")


def read_resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("resent_readings")


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("landing_files")


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("turbines")


def read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a valid key and no out-of-range measures, including duplicates."""
    return read_raw_readings(spark, data_dir).where(is_valid())


def readings(spark: SparkSession, data_dir: str) -> Series:
    """Return valid readings, deduplicated by turbine and time."""
    return deduplicate(_read_valid_series(spark, data_dir))


def cleaned_readings(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> Series:
    """Return valid readings after deduplication, imputation and outlier capping."""
    return clean(_read_valid_series(spark, data_dir), measures=measures)


def cleaned_power(spark: SparkSession, data_dir: str) -> Series:
    """Return cleaned readings without the wind columns."""
    return cleaned_readings(spark, data_dir, [POWER])


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty namespace in shared scratch space for the application's lifetime."""
    return Warehouse(
        spark, f"gustline_{uuid.uuid4().hex}", create_scratch_folder(spark, "tables")
    )


def create_bronze_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a namespace and register the raw readings as its bronze table without copying."""
    warehouse = create_temp_warehouse(spark)
    path = Dataset(spark, data_dir).path("raw_readings")
    warehouse.link(tables.BRONZE, path, SCHEMAS["raw_readings"])
    return warehouse


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write all source files to a new landing folder and return its path."""
    landing_dir = create_scratch_folder(spark, "landing")
    land_files(read_landing_files(spark, data_dir), landing_dir)
    return landing_dir


def split_by_arrival_date(df: DataFrame, arrival_col: str) -> list[DataFrame]:
    """Split rows into one DataFrame per arrival date, in date order."""
    arrival_dates = distinct_dates(df.select(to_date(arrival_col)))
    return [
        df.where(to_date(arrival_col) == date_literal(arrival_date))
        for arrival_date in arrival_dates
    ]


def split_backlog_and_latest(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split files into two batches: before the latest landing date, and on that date."""
    files_df = read_landing_files(spark, data_dir)
    landing_date = to_date(LANDED_AT)
    latest_date = F.lit(
        files_df.agg(F.max(landing_date).cast("string")).first()[0]
    ).cast("date")
    return [
        files_df.where(landing_date < latest_date),
        files_df.where(landing_date == latest_date),
    ]


def _read_valid_series(spark: SparkSession, data_dir: str) -> Series:
    # Build the Series before filtering so that its row count scans only the id column.
    return Series.of(read_raw_readings(spark, data_dir).select(*KEY, *MEASURES)).where(
        is_valid()
    )
