"""Fit per-turbine Weibull wind speed distributions, the usual basis of yield estimates."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.model import SPEED, TURBINE
from gustline.series import Readings, Series

# When a turbine has too many speeds for one task, they are binned by log-distance from its maximum
# speed, with a relative bin width of 1/4096. Doubles allow under 200,000 such bins, and the fit
# changes by less than 1e-5.
BINS_PER_LOG_UNIT = 4096


def fit_weibull(
    readings: Readings, min_speeds: int = 24, min_distinct: int = 5
) -> DataFrame:
    """Estimate each turbine's Weibull shape and scale by maximum likelihood on positive speeds.

    Spark counts each turbine's distinct speeds, and the likelihood equation is solved on those
    counts. Turbines with too few speeds, or too few distinct ones, are omitted.
    """
    speed, max_speed = F.col(SPEED), F.col("top")
    counts = (
        Series.of(readings)
        .aggregate([SPEED], F.count("*").alias("weight"))
        .where(speed > 0)
    )
    distance = F.when(speed > max_speed / 2, F.log1p((max_speed - speed) / speed))
    distance = distance.otherwise(F.log(max_speed) - F.log(speed))
    counts = counts.with_stats({"top": F.max(SPEED)})
    counts = counts.with_columns({"distance": distance, "distinct": F.lit(1)})
    histograms = counts.route(lambda df: df, _bin_counts).aggregate(
        ["top"],
        F.sum("weight").alias("speed_count"),
        F.sum("distinct").alias("distinct"),
        F.sort_array(F.collect_list(F.struct("distance", "weight"))).alias("bins"),
    )

    has_enough_data = (F.col("speed_count") >= min_speeds) & (
        F.col("distinct") >= max(2, min_distinct)
    )
    fitted = histograms.where(has_enough_data).with_columns(
        {"fit": _solve_shapes("bins.distance", "bins.weight")}
    )
    return fitted.frame().select(
        TURBINE,
        "speed_count",
        F.col("fit.shape").alias("weibull_shape"),
        (F.col("fit.relative_scale") * max_speed).alias("weibull_scale"),
    )


def _bin_counts(counts: DataFrame) -> DataFrame:
    bins = counts.groupBy(
        TURBINE, "top", F.floor(F.log("distance") * BINS_PER_LOG_UNIT)
    )
    return bins.agg(
        (F.sum(F.col("distance") * F.col("weight")) / F.sum("weight")).alias(
            "distance"
        ),
        F.sum("weight").alias("weight"),
        F.count("*").alias("distinct"),
    )


def _solve_shapes(distances_col: str, weights_col: str) -> Column:
    """Solve for the shape parameters of a batch of turbines by vectorized bisection in log space.

    With d = ln(top / speed), the shape k satisfies 1/k = mean(d) - mean(d weighted by exp(-k d)).
    No exponent is positive, so even a nearly constant series, whose shape is huge, cannot overflow.
    """

    @F.pandas_udf("shape double, relative_scale double")
    def solve(distance_lists: pd.Series, weight_lists: pd.Series) -> pd.DataFrame:
        turbine_idx = np.repeat(np.arange(len(weight_lists)), weight_lists.map(len))
        distance = np.concatenate(distance_lists.tolist())
        weight = np.concatenate(weight_lists.tolist())
        count = np.bincount(turbine_idx, weight)
        mean = np.bincount(turbine_idx, weight * distance) / count

        low, high = 1 / mean, (count + 1) / mean
        for _ in range(40):
            shape = np.sqrt(low * high)
            exp_weight = weight * np.exp(-shape[turbine_idx] * distance)
            exp_sum = np.bincount(turbine_idx, exp_weight)
            too_small = (
                mean - np.bincount(turbine_idx, exp_weight * distance) / exp_sum
                < 1 / shape
            )
            low = np.where(too_small, shape, low)
            high = np.where(too_small, high, shape)
        return pd.DataFrame(
            {"shape": shape, "relative_scale": (exp_sum / count) ** (1 / shape)}
        )

    return solve(distances_col, weights_col)
