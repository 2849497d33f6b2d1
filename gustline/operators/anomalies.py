"""Detect and summarize power anomalies using per-turbine daily z-scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import to_date, minutes
from gustline.functions.measures import round_half_up
from gustline.model import (
    ANOMALY_THRESHOLD,
    DATE,
    HOUR,
    KEY,
    POWER,
    SITE,
    SPEED,
    TIME,
    TURBINE,
)
from gustline.operators.register import turbines_with_site
from gustline.series import Latest, Readings, Series, per_turbine, series_operator

Z_SCORE = "z_score"
SCORE_PLACES = 4
SWEEP_THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 3.5, 4.0)


def is_anomaly(threshold: float | Column = ANOMALY_THRESHOLD) -> Column:
    """Return whether a reading's absolute z-score is strictly greater than ``threshold``."""
    return F.abs(Z_SCORE) > threshold


@series_operator
def daily_scores(readings: Series) -> Series:
    """Add ``reading_date``, the ``daily_mean`` and ``daily_std`` of power, and ``z_score``.

    The statistics include the reading itself. The z-score is rounded to four decimal places, and
    is 0 if power is constant for the day or null for the reading.
    """
    stats = {"daily_mean": F.avg(POWER), "daily_std": F.stddev_samp(POWER)}
    min_max = {"_least": F.min(POWER), "_greatest": F.max(POWER)}
    with_daily_stats = readings.with_columns({DATE: to_date()}).with_stats(
        stats | min_max, daily=True
    )
    # Merging partial aggregates can give constant values a stddev of 1e-16 instead of 0.
    stddev = F.when(F.col("_least") < F.col("_greatest"), F.col("daily_std"))
    z_score = round_half_up(
        F.try_divide(F.col(POWER) - F.col("daily_mean"), stddev), SCORE_PLACES
    )
    return with_daily_stats.map(
        lambda df: df.withColumn(Z_SCORE, F.zeroifnull(z_score)).drop(*min_max)
    )


@series_operator
def detect_anomalies(
    readings: Series, threshold: float = ANOMALY_THRESHOLD, keep: Sequence[str] = ()
) -> Series:
    """Return readings whose rounded absolute z-score exceeds ``threshold``.

    The output includes the baseline and deviation, followed by the columns named in ``keep``.
    """
    anomalies = daily_scores(readings).where(is_anomaly(threshold))
    baseline_cols = (
        round_half_up(name, SCORE_PLACES).alias(name)
        for name in ("daily_mean", "daily_std")
    )
    deviation = round_half_up(F.col(POWER) - F.col("daily_mean"), SCORE_PLACES).alias(
        "deviation_mw"
    )
    return anomalies.select(
        TIME, TURBINE, POWER, SPEED, *baseline_cols, Z_SCORE, deviation, *keep
    )


@per_turbine
def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Aggregate anomalies by turbine: count, mean signed deviation and maximum absolute z-score."""
    return anomalies.groupBy(TURBINE).agg(
        F.count("*").alias("anomaly_count"),
        round_half_up(F.avg("deviation_mw"), SCORE_PLACES).alias("avg_deviation_mw"),
        _max_abs_z_score(),
    )


def sweep_thresholds(
    readings: Readings, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the alerts each threshold would raise. Thresholds with no alerts get a row of zeros."""
    threshold_col = F.explode(
        F.lit(sorted({float(value) for value in thresholds}))
    ).alias("threshold")
    candidates = daily_scores(Series.of(readings)).where(is_anomaly(min(thresholds)))
    alerts = candidates.select(TURBINE, DATE, Z_SCORE, threshold_col).where(
        is_anomaly(F.col("threshold"))
    )
    per_turbine_counts = alerts.aggregate(
        ["threshold"],
        F.count("*").alias("anomaly_count"),
        F.count_if(F.col(Z_SCORE) > 0).alias("high_count"),
        F.count_if(F.col(Z_SCORE) < 0).alias("low_count"),
        F.lit(1).alias("turbine_count"),
        F.count_distinct(DATE).alias("turbine_days"),
    ).frame()
    all_thresholds = per_turbine_counts.sparkSession.range(1, numPartitions=1).select(
        threshold_col
    )
    counts = per_turbine_counts.drop(TURBINE).unionByName(
        all_thresholds, allowMissingColumns=True
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns[1:]
    )
    return counts.groupBy("threshold").agg(*totals)


@series_operator
def anomaly_episodes(
    readings: Series, threshold: float = ANOMALY_THRESHOLD, max_step_minutes: int = 90
) -> Series:
    """Merge a turbine's consecutive anomalies into episodes, so each incident raises one alert.

    An episode ends at a normal reading or at a gap longer than ``max_step_minutes``.
    """
    scored = daily_scores(readings).select(*KEY, Z_SCORE)
    is_anomalous = is_anomaly(threshold)
    reading_time = F.col(TIME)
    previous_times = {
        "_last_reading": Latest(reading_time, inclusive=False),
        "_last_anomaly": Latest(F.when(is_anomalous, reading_time), inclusive=False),
    }
    continues_episode = (F.col("_last_anomaly") == F.col("_last_reading")) & (
        reading_time - F.col("_last_anomaly") <= minutes(max_step_minutes)
    )
    anomalies = scored.scan(previous_times).where(is_anomalous)
    episodes = anomalies.scan(
        {"first_time": Latest(F.when(continues_episode, None).otherwise(reading_time))}
    )
    return episodes.aggregate(
        ["first_time"],
        F.max(TIME).alias("last_time"),
        F.count("*").alias("anomaly_count"),
        _max_abs_z_score(),
    )


def find_site_anomaly_hours(
    readings: Readings,
    register: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    min_turbines: int = 2,
    min_share: float = 0.5,
) -> DataFrame:
    """Find hours with widespread anomalies at a site, which suggest weather or curtailment."""
    is_anomalous = is_anomaly(threshold)
    turbine_hours = daily_scores(Series.of(readings)).per_hour(
        {
            "anomalous": F.bool_or(is_anomalous),
            "low": F.bool_or(is_anomalous & (F.col(Z_SCORE) < 0)),
        }
    )
    with_site = turbine_hours.join(turbines_with_site(register))
    site_hours = with_site.regroup(SITE, HOUR).agg(
        F.count("*").alias("reporting_turbines"),
        F.count_if("anomalous").alias("anomalous_turbines"),
        F.count_if("low").alias("low_turbines"),
    )
    required_turbines = F.greatest(
        F.lit(min_turbines), F.col("reporting_turbines") * min_share
    )
    return site_hours.where(F.col("anomalous_turbines") >= required_turbines)


def _max_abs_z_score() -> Column:
    return F.max(F.abs(Z_SCORE)).alias("max_abs_z_score")
