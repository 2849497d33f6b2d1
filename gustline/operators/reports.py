"""Dashboard views of the published tables. Only these sort their output, always in a total order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.measures import round_half_up
from gustline.model import DATE, KEY, POWER, TIME, TURBINE
from gustline.operators.anomalies import Z_SCORE
from gustline.operators.quality import FAILED_RULES
from gustline.operators.summaries import RECORD_COUNT


def fleet_daily_power(daily_summary: DataFrame) -> DataFrame:
    """Aggregate fleet power per date, weighting turbines equally regardless of reporting rate."""
    fleet = daily_summary.groupBy(DATE).agg(
        round_half_up(F.avg("mean_power"), 3).alias("avg_mean_power"),
        round_half_up(F.min("min_power"), 3).alias("fleet_min_power"),
        round_half_up(F.max("max_power"), 3).alias("fleet_max_power"),
        F.sum(RECORD_COUNT).alias("total_readings"),
    )
    return fleet.orderBy(DATE)


def power_by_turbine(overall_summary: DataFrame) -> DataFrame:
    """Return each turbine's statistics over the whole period, sorted by turbine id."""
    return _sort_after_shuffle(overall_summary, TURBINE)


def anomaly_hotspots(anomaly_summary: DataFrame) -> DataFrame:
    """Sort turbines by anomaly count and then severity, both descending."""
    sort_cols = (F.desc("anomaly_count"), F.desc("max_abs_z_score"), TURBINE)
    return _sort_after_shuffle(anomaly_summary, *sort_cols)


def top_anomalies(anomalies: DataFrame, count: int = 200) -> DataFrame:
    """Return the anomalies with the largest absolute z-score across all dates."""
    selected = anomalies.select(
        TIME, TURBINE, POWER, "daily_mean", "deviation_mw", Z_SCORE
    )
    return selected.orderBy(F.abs(Z_SCORE).desc(), *KEY).limit(count)


def quarantine_by_rule(quarantine: DataFrame) -> DataFrame:
    """Count quarantined rows per rule, highest first. A row counts under every rule it fails."""
    failures = quarantine.select(F.explode(FAILED_RULES).alias("failed_rule"))
    counts = failures.groupBy("failed_rule").agg(F.count("*").alias("rows_quarantined"))
    return counts.orderBy(F.desc("rows_quarantined"), "failed_rule")


def preview(rows: DataFrame, keys: Sequence[str] = KEY, count: int = 10) -> DataFrame:
    """Return the first rows in key order, to verify a load."""
    return rows.orderBy(*keys).limit(count)


def filter_first_turbines(rows: DataFrame, count: int = 10) -> DataFrame:
    """Filter to the ``count`` lowest turbine ids, the only ones that can appear in a preview."""
    ids = rows.select(TURBINE).distinct().orderBy(TURBINE).take(count)
    return rows.where(F.col(TURBINE).isin([row[0] for row in ids]))


def _sort_after_shuffle(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Shuffle before sorting so that the sort's sampling pass does not compute the input twice."""
    return rows.hint("rebalance").orderBy(*sort_cols)
