"""Exact medians of groups that are too large to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.series.density import task_rows
from gustline.sources.scratch import lookup_table, materialize

# Histogram buckets per unit of log(1 + value), and sub-buckets per oversized bucket.
NUM_BUCKETS = 1024


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    copies: Column | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """Return ``keys`` and the median of the non-null ``value`` as ``name``.

    Spark's ``median`` keeps all distinct values of a group in one task's memory. This counts each
    distinct value first, then uses a histogram to find the one or two buckets with the median
    ranks. Those are subdivided until they fit in a task, and only then sorted. For an even count
    the two middle values are averaged. ``copies`` is an optional frequency weight per row. Groups
    with a null key or no values are omitted. With ``count_name``, the value count is returned too.
    """
    keys = list(keys)
    values_df = rows.withColumn("_value", value).where(F.col("_value").isNotNull())
    count_expr = F.count("*") if copies is None else F.sum(copies)
    candidates_df = values_df.groupBy(*keys, "_value").agg(count_expr.alias("_count"))
    candidates_df = candidates_df.withColumns(
        {"_below": F.lit(0), "_total": F.lit(None).cast("long")}
    )
    # NaN sorts after all numbers, so it gets its own bucket after the one for infinity.
    log_magnitude = F.least(F.log1p(F.abs("_value")), F.lit(1000.0))
    scaled_value = F.nanvl(F.signum("_value") * log_magnitude, F.lit(1001.0))
    while True:
        bucketed_df = candidates_df.withColumn(
            "_band", F.zeroifnull(F.floor(scaled_value * NUM_BUCKETS))
        )
        bucketed_df = materialize(
            bucketed_df.select(*keys, "_value", "_count", "_below", "_total", "_band")
        )
        median_buckets_df = lookup_table(_find_median_buckets(bucketed_df, keys))
        candidates_df = bucketed_df.drop("_total").join(
            median_buckets_df, [*keys, "_below", "_band"]
        )
        candidates_df = candidates_df.withColumn("_below", F.col("_band_below"))
        if median_buckets_df.where(
            F.col("_distinct") > task_rows(rows.sparkSession)
        ).isEmpty():
            break
        scaled_value = F.try_divide(
            F.col("_value") - F.col("_low"), F.col("_high") - F.col("_low")
        )

    ranked_df = candidates_df.withColumn("_below", _count_values_below(keys, "_value"))
    count_cols = [F.max("_total").alias(count_name)] if count_name else []
    groups = ranked_df.where(_contains_median_rank("_below")).groupBy(keys)
    return groups.agg(F.avg("_value").alias(name), *count_cols)


def _find_median_buckets(bucketed_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the buckets that contain a median rank. ``_below`` identifies their parent bucket."""
    histogram_df = bucketed_df.groupBy(*keys, "_below", "_total", "_band").agg(
        F.sum("_count").alias("_count"),
        F.count("*").alias("_distinct"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    total = F.coalesce(
        "_total", F.sum("_count").over(Window.partitionBy(*keys, "_below"))
    )
    histogram_df = histogram_df.withColumns(
        {"_total": total, "_band_below": _count_values_below(keys, "_band")}
    )
    return histogram_df.where(_contains_median_rank("_band_below")).drop("_count")


def _count_values_below(keys: list[str], order_by: str) -> Column:
    running_count = F.sum("_count").over(
        Window.partitionBy(*keys, "_below").orderBy(order_by)
    )
    return F.col("_below") + running_count - F.col("_count")


def _contains_median_rank(offset_col: str) -> Column:
    """Check if the ``_count`` ranks after ``offset_col`` include a median rank of ``_total``."""
    return F.col("_total").between(
        2 * F.col(offset_col), 2 * (F.col(offset_col) + F.col("_count"))
    )
