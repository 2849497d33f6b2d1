"""Sigma clipping: estimate each turbine's normal power range by iteratively removing outliers."""

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.model import CAP_SIGMAS, EPSILON, POWER, TURBINE
from gustline.operators.cleaning import measured_powers
from gustline.series import Series, series_operator
from gustline.sources.scratch import lookup_table, materialize

_RANGE_FIELDS = {
    "rounds": "int",
    "kept_count": "long",
    "discarded_count": "long",
    "min_power": "double",
    "max_power": "double",
    "mean_power": "double",
}


@series_operator
def sigma_clip(readings: Series, sigmas: float = CAP_SIGMAS) -> Series:
    """Clip each turbine's deduplicated power at ``sigmas`` standard deviations until convergence.

    ``rounds`` counts the iterations that removed a value. Each series is first reduced to counts
    per distinct power value. These are clipped within a single task or, if they are still too
    large for one, by repeated distributed aggregation.
    """
    if sigmas < 1:
        raise ValueError(
            "Clipping below one standard deviation could discard every value"
        )
    local_fn = partial(_clip_in_tasks, sigmas)
    distributed_fn = partial(_clip_across_tasks, sigmas)

    def route_by_size(counts: DataFrame) -> DataFrame:
        return (
            Series.of(materialize(counts, "counts"))
            .route(local_fn, distributed_fn)
            .frame()
        )

    counts = measured_powers(readings).aggregate([POWER], F.count("*").alias("count"))
    return counts.route(local_fn, route_by_size)


def _clip_in_tasks(sigmas: float, counts: DataFrame) -> DataFrame:
    @F.pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _RANGE_FIELDS.items()))
    def clip(power_lists: pd.Series, count_lists: pd.Series) -> pd.DataFrame:
        """Clip a batch of turbines in vectorized passes, setting outlier weights to zero."""
        groups = np.repeat(np.arange(len(power_lists)), power_lists.map(len))
        powers = np.concatenate(power_lists.tolist())
        weights = np.concatenate(count_lists.tolist())
        n_total = np.bincount(groups, weights)
        rounds = np.zeros(len(power_lists), np.int32)
        while True:
            n_kept = np.bincount(groups, weights)
            mean = np.bincount(groups, weights * powers) / n_kept
            deviations = abs(powers - mean[groups])
            std = np.sqrt(
                np.bincount(groups, weights * deviations**2) / np.maximum(n_kept - 1, 1)
            )
            is_outlier = (deviations > sigmas * std[groups] + EPSILON) & (weights > 0)
            if not is_outlier.any():
                break
            weights[is_outlier] = 0
            rounds[np.unique(groups[is_outlier])] += 1
        kept = pd.Series(powers[weights > 0]).groupby(groups[weights > 0])
        sizes = np.array([n_kept, n_total - n_kept], np.int64)
        return pd.DataFrame(
            dict(zip(_RANGE_FIELDS, (rounds, *sizes, kept.min(), kept.max(), mean)))
        )

    turbines = counts.groupBy(TURBINE).agg(
        F.collect_list(F.struct(POWER, "count")).alias("tally")
    )
    ranges = turbines.withColumn("range", clip(f"tally.{POWER}", "tally.count"))
    return ranges.select(TURBINE, "range.*")


def _clip_across_tasks(sigmas: float, counts: DataFrame) -> DataFrame:
    """Clip by narrowing two bounds per turbine, since retained values always form an interval."""
    active = counts.groupBy(TURBINE).agg(
        F.lit(0).alias("rounds"),
        F.sum("count").alias("total"),
        F.min(POWER).alias("low"),
        F.max(POWER).alias("high"),
        (F.sum(F.col(POWER) * F.col("count")) / F.sum("count")).alias("pivot"),
    )
    max_deviation = sigmas * F.col("spread") + EPSILON
    low = F.col("mean_power") - max_deviation
    high = F.col("mean_power") + max_deviation
    has_converged = (F.col("min_power") >= low) & (F.col("max_power") <= high)

    results = []
    while True:
        stats = materialize(_stats_within_bounds(counts, lookup_table(active)), "clip")
        results.append(stats.where(has_converged).select(TURBINE, *_RANGE_FIELDS))
        active = stats.where(~has_converged).select(
            TURBINE,
            (F.col("rounds") + 1).alias("rounds"),
            "total",
            F.greatest("min_power", low).alias("low"),
            F.least("max_power", high).alias("high"),
            F.col("mean_power").alias("pivot"),
        )
        if active.isEmpty():
            return reduce(DataFrame.union, results)


def _stats_within_bounds(counts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Aggregate in-bounds values, centred on the previous mean (``pivot``) to retain precision."""
    delta = F.col(POWER) - F.col("pivot")
    n_kept = F.sum("count")
    shift = F.sum(delta * F.col("count")) / n_kept
    sum_sq = F.greatest(
        F.sum(delta * delta * F.col("count")) - n_kept * shift * shift, F.lit(0.0)
    )
    inliers = counts.join(bounds, TURBINE).where(
        F.col(POWER).between(F.col("low"), F.col("high"))
    )
    return inliers.groupBy(TURBINE, "rounds", "total", "pivot").agg(
        n_kept.alias("kept_count"),
        (F.col("total") - n_kept).alias("discarded_count"),
        F.min(POWER).alias("min_power"),
        F.max(POWER).alias("max_power"),
        (F.col("pivot") + shift).alias("mean_power"),
        F.sqrt(sum_sq / F.greatest(n_kept - 1, F.lit(1))).alias("spread"),
    )
