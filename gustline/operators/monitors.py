"""Single-scan monitors for unsorted rows with duplicates. Only partial aggregates are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import to_date
from gustline.functions.measures import in_range, is_finite
from gustline.model import DATE, KEY, MEASURES, POWER, TURBINE

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14


def power_quantiles(
    valid_rows: DataFrame, percents: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate power percentiles per date and overall (period ``all``)."""
    powers = valid_rows.where(F.col(POWER).isNotNull()).select(to_date(), POWER)
    probabilities = [percent / 100 for percent in percents]
    period_stats = powers.rollup(DATE).agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(POWER, probabilities, QUANTILE_ACCURACY).alias("estimates"),
    )
    return period_stats.select(
        F.coalesce(F.col(DATE).cast("string"), F.lit("all")).alias("period_name"),
        "value_count",
        *(
            F.col("estimates")[i].alias(f"p{percent:02d}")
            for i, percent in enumerate(percents)
        ),
    )


def approx_distinct_counts(valid_rows: DataFrame) -> DataFrame:
    """Estimate distinct turbines and readings per date, and turbines over the trailing 7 days.

    Weekly counts merge the daily HyperLogLog sketches, so the readings are scanned only once.
    """
    readings_sketch = F.hll_sketch_agg(F.xxhash64(*KEY), HLL_LOG_REGISTERS)
    daily = valid_rows.groupBy(to_date()).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(TURBINE, HLL_LOG_REGISTERS).alias("turbines"),
        F.hll_sketch_estimate(readings_sketch).alias("readings_day"),
    )
    daily = daily.withColumn("turbines_day", F.hll_sketch_estimate("turbines"))
    exploded = daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    daily_metrics = (
        F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
        for name in ("row_count", "turbines_day", "readings_day")
    )
    rolling = exploded.groupBy(F.date_add(DATE, F.col("age")).alias(DATE)).agg(
        *daily_metrics,
        F.hll_sketch_estimate(F.hll_union_agg("turbines")).alias("turbines_week"),
    )
    return rolling.where(F.col("row_count").isNotNull())


def frequent_invalid_values(rows: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find frequent, finite out-of-range values per measure, which indicate logger error codes.

    Counts are exact. This is cheap because invalid values are rare and codes aggregate map-side.
    """
    invalid = (
        F.when(~in_range(name) & is_finite(F.col(name)), F.col(name)).alias(name)
        for name in MEASURES
    )
    values = (
        rows.select(*invalid)
        .unpivot([], list(MEASURES), "measure_name", "bad_value")
        .dropna()
    )
    counts = values.groupBy("measure_name", "bad_value").agg(
        F.count("*").alias("estimated_count")
    )
    totals = counts.groupBy("measure_name").agg(
        F.sum("estimated_count").alias("bad_total")
    )
    # The totals have one row per measure, so they are safe to broadcast.
    frequent = counts.join(F.broadcast(totals), "measure_name").where(
        F.col("estimated_count") >= min_share * F.col("bad_total")
    )
    return frequent.select("measure_name", "bad_value", "bad_total", "estimated_count")
