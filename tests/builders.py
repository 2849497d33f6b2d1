"""Builders for small, synthetic test datasets."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

START_TIME = datetime(2025, 3, 1)
CSV_HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"

READINGS_SCHEMA = pa.schema(
    {
        "reading_time": pa.timestamp("us"),
        "turbine_id": pa.int64(),
        "wind_speed": pa.float64(),
        "wind_direction": pa.float64(),
        "power_output": pa.float64(),
    }
)
INGESTED_SCHEMA = pa.schema(
    [
        *READINGS_SCHEMA,
        ("ingested_at", pa.timestamp("us")),
        ("source_file", pa.string()),
    ]
)
REGISTER_SCHEMA = pa.schema(
    {
        "turbine_id": pa.int64(),
        "group_id": pa.int64(),
        "site_id": pa.int64(),
        "model_name": pa.string(),
        "rated_mw": pa.float64(),
    }
)
FILES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "landed_at": pa.timestamp("us"), "csv_text": pa.string()}
)


def at(hour: float | None) -> datetime | None:
    return None if hour is None else START_TIME + timedelta(hours=hour)


def reading(hour, power=3.0, turbine=1, speed=10.0, direction=180.0) -> tuple:
    return (at(hour), turbine, speed, direction, power)


def make_hourly_readings(
    power_values: Iterable, turbine=1, first_hour=0
) -> list[tuple]:
    return [
        reading(hour, power, turbine)
        for hour, power in enumerate(power_values, first_hour)
    ]


def table(rows: Sequence[tuple], schema: pa.Schema = READINGS_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema = READINGS_SCHEMA
) -> DataFrame:
    spark_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(table(rows, schema), spark_schema)


def collect_column(
    rows: DataFrame, name: str, order=("turbine_id", "reading_time")
) -> list:
    return [row[name] for row in rows.orderBy(*order).collect()]


def csv_text(rows: Iterable[tuple], header: str = CSV_HEADER) -> str:
    lines = (
        ",".join("" if value is None else str(value) for value in row) for row in rows
    )
    return "\n".join([header, *lines, ""])


def write_csv(
    folder: Path, name: str, rows: Iterable[tuple], header: str = CSV_HEADER
) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(csv_text(rows, header))
