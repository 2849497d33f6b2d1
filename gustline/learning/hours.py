"""Hourly aggregates used as input by most models: one row per turbine and clock hour."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.clock import to_date, truncate_to_hour
from gustline.model import DATE, HOUR, MODEL, POWER, RATED, SITE, SPEED, TURBINE
from gustline.operators.register import turbines_with_rated_power, normalize_model_names
from gustline.series import per_turbine
from gustline.series.density import task_rows
from gustline.series.sizing import spread, required_partitions
from gustline.sources.scratch import lookup_table, materialize_with_metrics

LOAD = "load"

# Extra partition key holding the turbine id when the site is null, to avoid null-key skew.
_STANDALONE_TURBINE = "_lone_turbine"


@per_turbine
def rated_hours(readings: DataFrame, register: DataFrame, *extras: Column) -> DataFrame:
    """Compute hourly mean speed, power and ``load``, plus ``extras``, for turbines with a rated power.

    A turbine with a high sampling rate gets no more weight or rows than any other.
    """
    means = (F.avg(name).alias(name) for name in (SPEED, POWER))
    hourly = readings.groupBy(TURBINE, truncate_to_hour()).agg(*means, *extras)
    turbines = normalize_model_names(turbines_with_rated_power(register)).select(
        TURBINE, SITE, MODEL, RATED
    )
    derived_cols = {LOAD: F.col(POWER) / F.col(RATED), DATE: to_date(HOUR)}
    return hourly.join(turbines, TURBINE).withColumns(derived_cols)


def apply_per_site(
    hourly: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that uses :func:`site_window` windows to materialized turbine-hours.

    A site that fits in one task is shuffled once for all of those windows. A larger site is never
    forced into a single partition: each window shuffles it by its own keys.
    """
    spark = hourly.sparkSession
    is_large = F.col(SITE).isNotNull() & (F.col("count") > task_rows(spark))
    site_counts, metrics = materialize_with_metrics(
        hourly.groupBy(SITE).count(),
        hours=F.zeroifnull(F.sum("count")),
        large=F.count_if(is_large),
    )
    num_partitions = required_partitions(spark, metrics["hours"])
    keyed_df = hourly.withColumn(
        _STANDALONE_TURBINE, F.when(F.col(SITE).isNull(), F.col(TURBINE))
    )
    if not metrics["large"]:
        return transform(
            spread(keyed_df, num_partitions, SITE, _STANDALONE_TURBINE)
        ).drop(_STANDALONE_TURBINE)
    large_sites = lookup_table(site_counts.where(is_large).select(SITE))
    small_df, large_df = (
        keyed_df.join(large_sites, SITE, how) for how in ("left_anti", "left_semi")
    )
    small_result = transform(
        spread(small_df, num_partitions, SITE, _STANDALONE_TURBINE)
    )
    return small_result.unionByName(
        transform(spread(large_df, num_partitions, SITE, _STANDALONE_TURBINE, HOUR))
    ).drop(_STANDALONE_TURBINE)


def site_window(key: str) -> WindowSpec:
    """Return a window partitioned by site and ``key``, for use within :func:`apply_per_site`."""
    return Window.partitionBy(SITE, _STANDALONE_TURBINE, key)


def over_site_hour(aggregate: Column) -> Column:
    """Evaluate an aggregate over a row's site and hour, returning null if either is null."""
    has_keys = F.col(SITE).isNotNull() & F.col(HOUR).isNotNull()
    # A deterministic order ensures that a mean on a speed bin boundary always lands in the same bin.
    ordered_window = site_window(HOUR).orderBy(TURBINE)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.when(has_keys, aggregate.over(unbounded_window))
