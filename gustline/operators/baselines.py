"""Detect anomalies against a trailing or robust baseline instead of the daily mean.

Both operators expect deduplicated readings and drop those with missing power.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.clock import to_date, hours
from gustline.functions.measures import round_half_up
from gustline.model import ANOMALY_THRESHOLD, DATE, EPSILON, KEY, POWER, TIME
from gustline.operators.anomalies import SCORE_PLACES, Z_SCORE, is_anomaly
from gustline.operators.cleaning import measured_powers
from gustline.series import Fold, RunningTotal, Series, series_operator

# The median absolute deviation of a normal distribution, in standard deviations.
MAD_IN_SIGMAS = 0.6745


@series_operator
def trailing_anomalies(
    readings: Series, threshold: float = ANOMALY_THRESHOLD, min_values: int = 12
) -> Series:
    """Flag power anomalies against the turbine's preceding 24 hours, with no lookahead.

    A sliding window would recompute each baseline, which is quadratic in the sampling rate.
    Instead, a baseline combines today's earlier readings with yesterday's from the same time of
    day onwards. Duplicating each reading with a 24-hour shift turns these into two running sums
    within one date, one forward and one backward.
    """
    is_shifted = F.col("is_echo")
    duplicated = measured_powers(readings).with_columns(
        {"is_echo": F.explode(F.lit([False, True]))}
    )
    duplicated = duplicated.with_columns(
        {TIME: F.col(TIME) + hours(is_shifted.cast("int") * 24)}
    )
    # Centre each sum on one of its own values, so constant power has exactly zero variance.
    reference_values = {
        "today": F.min_by(POWER, F.when(~is_shifted, F.col(TIME))),
        "yesterday": F.max_by(POWER, F.when(is_shifted, F.col(TIME))),
    }
    running_sums = (
        duplicated.with_columns({DATE: to_date()})
        .with_stats(reference_values, daily=True)
        .scan(
            _moment_sums("yesterday", is_shifted, inclusive=True),
            daily=True,
            backward=True,
        )
        .where(~is_shifted)
        .scan(_moment_sums("today", ~is_shifted, inclusive=False), daily=True)
    )

    baselines = running_sums.select(*KEY, POWER, *_merge_moments())
    baselines = baselines.where(F.col("baseline_count") >= max(2, min_values))
    stddev = F.sqrt(F.try_divide("squares", F.col("baseline_count") - 1))
    z_score = round_half_up(
        F.try_divide(F.col(POWER) - F.col("baseline_mean"), stddev), SCORE_PLACES
    )
    scored = baselines.select(
        *KEY, POWER, "baseline_count", "baseline_mean", z_score.alias(Z_SCORE)
    )
    return scored.where(is_anomaly(threshold))


@series_operator
def robust_anomalies(
    readings: Series, threshold: float = 3.5, min_values: int = 6
) -> Series:
    """Flag power anomalies using the daily median and median absolute deviation (MAD).

    Unlike the standard deviation, the MAD is not inflated by the outliers being detected.
    """
    power_readings = measured_powers(readings).with_columns({DATE: to_date()})
    deviation = F.col(POWER) - F.col("daily_median")
    with_daily_stats = (
        power_readings.with_stats({"value_count": F.count("*")}, daily=True)
        .with_median("daily_median", F.col(POWER), daily=True)
        .with_median("daily_mad", F.abs(deviation), daily=True)
        .where((F.col("value_count") >= min_values) & (F.col("daily_mad") >= EPSILON))
    )
    robust_z = F.try_divide(MAD_IN_SIGMAS * deviation, F.col("daily_mad")).alias(
        "robust_z"
    )
    scored = with_daily_stats.select(*KEY, POWER, "daily_median", "daily_mad", robust_z)
    return scored.where(F.abs("robust_z") > threshold)


def _moment_sums(
    reference_col: str, condition: Column, inclusive: bool
) -> dict[str, Fold]:
    deviation = F.when(condition, F.col(POWER) - F.col(reference_col))
    terms = {
        "count": condition.cast("int"),
        "sum": deviation,
        "squares": deviation * deviation,
    }
    return {
        f"{reference_col}_{name}": RunningTotal(term, inclusive)
        for name, term in terms.items()
    }


def _merge_moments() -> list[Column]:
    """Merge both days' moments into the baseline count, mean and sum of squared deviations."""
    (count, total, sum_squares), (prev_count, prev_total, prev_sum_squares) = (
        [F.col(f"{day}_{name}") for name in ("count", "sum", "squares")]
        for day in ("today", "yesterday")
    )
    # Recentre yesterday's sums on today's reference value once that value is in the baseline.
    reference = F.when(count > 0, F.col("today")).otherwise(F.col("yesterday"))
    delta = F.zeroifnull(F.col("yesterday") - reference)
    count += prev_count
    total += prev_total + prev_count * delta
    sum_squares += prev_sum_squares + delta * (2 * prev_total + prev_count * delta)
    return [
        count.alias("baseline_count"),
        (reference + F.try_divide(total, count)).alias("baseline_mean"),
        (sum_squares - F.try_divide(F.pow(total, 2), count)).alias("squares"),
    ]
