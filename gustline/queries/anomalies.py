"""Queries for anomaly scoring, detection and alerting."""

from pyspark.sql import DataFrame, SparkSession

from gustline.model import KEY, POWER, SPEED
from gustline.operators import anomalies, baselines, reports
from gustline.queries import inputs
from gustline.queries import sql_steps as sql
from gustline.series import Series


def daily_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned reading's z-score within its turbine-day, with no threshold applied."""
    scores = anomalies.daily_scores(inputs.cleaned_power(spark, data_dir))
    return scores.select(*KEY, POWER, "daily_mean", anomalies.Z_SCORE).frame()


DAILY_ZSCORE_SQL = f"""
SELECT turbine_id, reading_time, power_output, daily_mean, z_score FROM {sql.SCORED}
"""


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned readings more than two standard deviations from their turbine's daily mean."""
    return _load_anomalies(spark, data_dir).frame()


DETECT_ANOMALIES_SQL = f"SELECT * FROM {sql.ANOMALIES}"


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's anomaly count, mean deviation and max absolute z-score, unsorted."""
    return anomalies.anomaly_summary(_load_anomalies(spark, data_dir)).frame()


ANOMALY_SUMMARY_SQL = f"""
SELECT turbine_id, count(*) AS anomaly_count,
    {sql.rounded("avg(deviation_mw)")} AS avg_deviation_mw, max(abs(z_score)) AS max_abs_z_score
FROM {sql.ANOMALIES} GROUP BY ALL
"""


def anomaly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank turbines by anomaly count and severity for the dashboard."""
    return reports.anomaly_hotspots(anomaly_summary(spark, data_dir))


ANOMALY_HOTSPOTS_SQL = f"""
{ANOMALY_SUMMARY_SQL} ORDER BY anomaly_count DESC, max_abs_z_score DESC, turbine_id
"""


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most severe anomalies for the dashboard's detail view."""
    return reports.top_anomalies(detect_anomalies(spark, data_dir))


TOP_ANOMALIES_SQL = f"""
SELECT reading_time, turbine_id, power_output, daily_mean, deviation_mw, z_score
FROM {sql.ANOMALIES} ORDER BY abs(z_score) DESC, turbine_id, reading_time LIMIT 200
"""


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each z-score threshold from 1.5 to 4 would raise."""
    return anomalies.sweep_thresholds(inputs.cleaned_power(spark, data_dir))


ANOMALY_THRESHOLD_SWEEP_SQL = f"""
SELECT threshold, count(z_score) AS anomaly_count, count(*) FILTER (z_score > 0) AS high_count,
    count(*) FILTER (z_score < 0) AS low_count, count(DISTINCT turbine_id) AS turbine_count,
    count(DISTINCT (turbine_id, reading_date)) FILTER (z_score IS NOT NULL) AS turbine_days
FROM (SELECT unnest([1.5, 2, 2.5, 3, 3.5, 4])::DOUBLE AS threshold)
LEFT JOIN {sql.SCORED} ON abs(z_score) > threshold GROUP BY ALL
"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each turbine's consecutive anomalies into episodes."""
    return anomalies.anomaly_episodes(inputs.cleaned_power(spark, data_dir)).frame()


ANOMALY_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(abs(lag(z_score) OVER series) > 2
        AND reading_time <= lag(reading_time) OVER series + INTERVAL 90 MINUTE, false) AS continues
    FROM {sql.SCORED} WINDOW series AS (PARTITION BY turbine_id ORDER BY reading_time)),
numbered AS (
    SELECT *, count(*) FILTER (NOT continues)
        OVER (PARTITION BY turbine_id ORDER BY reading_time) AS episode
    FROM marked WHERE abs(z_score) > 2)
SELECT turbine_id, min(reading_time) AS first_time, max(reading_time) AS last_time,
    count(*) AS anomaly_count, max(abs(z_score)) AS max_abs_z_score
FROM numbered GROUP BY turbine_id, episode
"""


def site_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-hours where at least half the reporting turbines (minimum two) are anomalous."""
    cleaned = inputs.cleaned_power(spark, data_dir)
    return anomalies.find_site_anomaly_hours(cleaned, inputs.register(spark, data_dir))


SITE_ANOMALY_HOURS_SQL = f"""
SELECT site_id, date_trunc('hour', reading_time) AS hour_start,
    count(DISTINCT turbine_id) AS reporting_turbines,
    count(DISTINCT turbine_id) FILTER (abs(z_score) > 2) AS anomalous_turbines,
    count(DISTINCT turbine_id) FILTER (z_score < -2) AS low_turbines
FROM {sql.SCORED} JOIN turbines USING (turbine_id) WHERE site_id IS NOT NULL
GROUP BY ALL HAVING anomalous_turbines >= 2 AND 2 * anomalous_turbines >= reporting_turbines
"""


def trailing_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in measured power against each turbine's trailing 24-hour baseline."""
    return baselines.trailing_anomalies(inputs.readings(spark, data_dir)).frame()


TRAILING_BASELINE_ANOMALIES_SQL = f"""
SELECT turbine_id, reading_time, power_output, baseline_count, baseline_mean,
    {sql.rounded("(power_output - baseline_mean) / spread")} AS z_score
FROM (SELECT *, count(*) OVER past AS baseline_count, avg(power_output) OVER past AS baseline_mean,
        stddev_samp(power_output) OVER past AS spread,
        min(power_output) OVER past < max(power_output) OVER past AS differ
    FROM {sql.READINGS} WHERE power_output IS NOT NULL
    WINDOW past AS (PARTITION BY turbine_id ORDER BY reading_time
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
WHERE baseline_count >= 12 AND differ AND abs(z_score) > 2
"""


def robust_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in measured power using each turbine-day's median absolute deviation."""
    return baselines.robust_anomalies(inputs.readings(spark, data_dir)).frame()


ROBUST_ANOMALIES_SQL = f"""
WITH centred AS (
    SELECT *, median(power_output) OVER day AS daily_median, count(*) OVER day AS powers
    FROM {sql.READINGS} WHERE power_output IS NOT NULL
    WINDOW day AS (PARTITION BY turbine_id, reading_time::DATE))
SELECT turbine_id, reading_time, power_output, daily_median, daily_mad,
    0.6745 * (power_output - daily_median) / daily_mad AS robust_z
FROM (SELECT *, median(abs(power_output - daily_median))
    OVER (PARTITION BY turbine_id, reading_time::DATE) AS daily_mad FROM centred)
WHERE powers >= 6 AND daily_mad >= 1e-9 AND abs(robust_z) > 3.5
"""


def _load_anomalies(spark: SparkSession, data_dir: str) -> Series:
    return anomalies.detect_anomalies(
        inputs.cleaned_readings(spark, data_dir, [SPEED, POWER])
    )
