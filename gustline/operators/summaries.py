"""Summary statistics of readings per hour, per day and over the whole period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gustline.functions.clock import to_date
from gustline.functions.measures import round_half_up
from gustline.model import DAY_KEY, POWER, READINGS_PER_DAY, TURBINE
from gustline.series import Readings, aggregate_per_hour, per_turbine

RECORD_COUNT = "record_count"


def hourly_means(readings: Readings, *measures: str) -> Readings:
    """Average each measure per turbine and clock hour with readings, keeping the column names."""
    return aggregate_per_hour(readings, {name: F.avg(name) for name in measures})


@per_turbine
def daily_summary(readings: DataFrame, places: int | None = 4) -> DataFrame:
    """Compute the min, max, mean and non-null count of power per turbine and date.

    The mean is rounded to ``places`` decimal places, unless ``places`` is None.
    """
    return readings.groupBy(TURBINE, to_date()).agg(
        *_min_max_power_aggs(),
        _maybe_round(F.avg(POWER), places).alias("mean_power"),
        F.count(POWER).alias(RECORD_COUNT),
    )


@per_turbine
def overall_summary(readings: DataFrame, places: int | None = 4) -> DataFrame:
    """Summarise each turbine's power over the whole period, with its sample standard deviation."""
    return readings.groupBy(TURBINE).agg(
        *_min_max_power_aggs(),
        _maybe_round(F.avg(POWER), places).alias("mean_power"),
        _maybe_round(F.stddev_samp(POWER), places).alias("std_power"),
        F.count(POWER).alias("total_records"),
    )


def daily_moments(readings: DataFrame) -> DataFrame:
    """Compute the unrounded daily summary, with the sum of squared deviations as ``squares``."""
    return readings.groupBy(TURBINE, to_date()).agg(
        *_min_max_power_aggs(),
        F.avg(POWER).alias("mean_power"),
        F.count(POWER).alias(RECORD_COUNT),
        (F.var_pop(POWER) * F.count(POWER)).alias("squares"),
    )


def summarise_days(moments: DataFrame, places: int | None = 4) -> DataFrame:
    """Derive the :func:`daily_summary` from the output of :func:`daily_moments`."""
    return moments.drop("squares").withColumn(
        "mean_power", _maybe_round(F.col("mean_power"), places)
    )


def summarise_turbines(moments: DataFrame, places: int | None = 4) -> DataFrame:
    """Derive the :func:`overall_summary` from the output of :func:`daily_moments`."""
    count = F.col(RECORD_COUNT)
    mean = F.col("mean_power")
    window = Window.partitionBy(TURBINE)
    overall_mean = F.try_divide(
        F.sum(count * mean).over(window), F.sum(count).over(window)
    )
    sum_sq = F.sum(F.col("squares") + count * F.pow(mean - F.col("overall"), 2))
    by_turbine = moments.withColumn("overall", overall_mean).groupBy(TURBINE)
    return by_turbine.agg(
        F.min("min_power").alias("min_power"),
        F.max("max_power").alias("max_power"),
        _maybe_round(F.max("overall"), places).alias("mean_power"),
        _maybe_round(F.sqrt(F.try_divide(sum_sq, F.sum(count) - 1)), places).alias(
            "std_power"
        ),
        F.sum(count).alias("total_records"),
    )


def incomplete_days(daily: DataFrame, expected: int = READINGS_PER_DAY) -> DataFrame:
    """Return turbine-days with too few power values. Days with no readings are not reported."""
    missing = (expected - F.col(RECORD_COUNT)).alias("missing_count")
    return daily.where(F.col(RECORD_COUNT) < expected).select(
        *DAY_KEY, RECORD_COUNT, missing
    )


def column_profile(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute typed count, mean, standard deviation, min and max per numeric column in one pass."""
    if columns is None:
        columns = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, NumericType)
        ]

    def profile(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return rows.agg(F.array(*map(profile, columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def _min_max_power_aggs() -> list[Column]:
    return [F.min(POWER).alias("min_power"), F.max(POWER).alias("max_power")]


def _maybe_round(value: Column, places: int | None) -> Column:
    return value if places is None else round_half_up(value, places)
