"""Queries that run a streaming job over all of a dataset's files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from gustline.model import DATE, DAY_KEY
from gustline.plans.live import run_stream
from gustline.queries import inputs
from gustline.queries import sql_steps as sql
from gustline.sources.scratch import create_scratch_folder
from gustline.sources.warehouse import BATCH, BATCH_BUCKET, Warehouse
from gustline.streaming import days, routing, sites, status


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default validation rules and count valid and quarantined rows per source file."""
    warehouse = _run_stream_to_completion(spark, data_dir, "quality_gate")
    return routing.count_validation_results(
        warehouse.read(routing.VALID), warehouse.read(routing.QUARANTINE)
    )


STREAM_QUALITY_GATE_SQL = f"""
SELECT source_file, count(*) FILTER (failures = 0) AS valid_rows,
    count(*) FILTER (failures > 0) AS quarantined_rows, sum(failures)::BIGINT AS rule_failures
FROM (SELECT source_file, len({sql.failed_rules()}) AS failures FROM raw_readings) GROUP BY ALL
"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid readings, keeping the first to arrive for each key."""
    warehouse = _run_stream_to_completion(spark, data_dir, "deduplicate")
    return warehouse.read(routing.FIRST_SEEN).drop(BATCH, DATE, BATCH_BUCKET)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming summary of measured power per turbine and day."""
    warehouse = _run_stream_to_completion(spark, data_dir, "daily_summary")
    summary_df = warehouse.read(days.DAILY_SUMMARY)
    return summary_df.select(*DAY_KEY, *summary_df.drop(*DAY_KEY).columns)


STREAM_DAILY_SUMMARY_SQL = f"""
SELECT *, record_count >= 24 AS is_complete FROM {sql.summarised(sql.READINGS, "avg(power_output)")}
"""


def stream_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured power values that the stream flags as outliers for their turbine and day."""
    warehouse = _run_stream_to_completion(spark, data_dir, "daily_anomalies")
    return warehouse.read(days.ANOMALIES).drop(DATE)


STREAM_DAILY_ANOMALIES_SQL = f"""
SELECT turbine_id, reading_time, power_output, daily_mean, z_score
FROM {sql.scored(sql.READINGS)} WHERE abs(z_score) > 2
"""


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's last known values and whether it has stopped reporting."""
    warehouse = _run_stream_to_completion(spark, data_dir, "latest_status")
    return status.with_silence_flag(warehouse.read(status.STATUS).drop(status.ID_RANGE))


_LATEST_MEASURES = ", ".join(
    f"first({name} ORDER BY reading_time DESC, {name}) FILTER ({name} IS NOT NULL) AS {name}"
    for name in sql.MEASURES.split(", ")
)

STREAM_LATEST_STATUS_SQL = f"""
SELECT *, last_time + INTERVAL 24 HOUR < max(last_time) OVER () AS is_silent
FROM (SELECT turbine_id, max(reading_time) AS last_time, {_LATEST_MEASURES},
        max(reading_time) FILTER (power_output IS NOT NULL) AS power_time
    FROM {sql.VALID} GROUP BY ALL)
"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's reporting sessions, split on gaps longer than 90 minutes."""
    warehouse = _run_stream_to_completion(spark, data_dir, "reporting_sessions")
    return warehouse.read(status.SESSIONS).drop(BATCH, status.ID_RANGE)


STREAM_REPORTING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, reading_time > lag(reading_time)
        OVER (PARTITION BY turbine_id ORDER BY reading_time) + INTERVAL 90 MINUTE AS after_pause
    FROM {sql.VALID})
SELECT turbine_id, min(reading_time) AS first_time, max(reading_time) AS last_time,
    count(*) AS row_count, max(power_output) AS max_power
FROM (SELECT *, count(*) FILTER (after_pause)
    OVER (PARTITION BY turbine_id ORDER BY reading_time) AS session FROM marked)
GROUP BY turbine_id, session
"""


def stream_site_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind speed and power per site over six-hour windows sliding every three hours."""
    warehouse = _run_stream_to_completion(spark, data_dir, "site_power")
    return warehouse.read(sites.SITE_POWER).drop(DATE)


STREAM_SITE_POWER_SQL = f"""
SELECT site_id, period_start, count(*) AS row_count, avg(wind_speed) AS mean_speed,
    avg(power_output) AS mean_power, max(power_output) AS max_power
FROM (SELECT *,
        time_bucket(INTERVAL 3 HOUR, reading_time) - to_hours(unnest([0, 3])) AS period_start
    FROM {sql.VALID} JOIN turbines USING (turbine_id) WHERE site_id IS NOT NULL)
GROUP BY ALL
"""


def stream_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new power for every resent reading that changed the value."""
    warehouse = _run_stream_to_completion(spark, data_dir, "correction_audit")
    return warehouse.read(routing.POWER_CHANGES).drop(BATCH, DATE, BATCH_BUCKET)


STREAM_CORRECTION_AUDIT_SQL = f"""
SELECT turbine_id, reading_time, was.power_output AS old_power, was.ingested_at AS old_ingested_at,
    now.power_output AS new_power, now.ingested_at AS new_ingested_at
FROM {sql.VALID} was JOIN {sql.valid("resent_readings")} now USING (turbine_id, reading_time)
WHERE now.ingested_at BETWEEN was.ingested_at AND was.ingested_at + INTERVAL 30 DAY
    AND was.power_output IS DISTINCT FROM now.power_output
"""


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, stream_name: str
) -> Warehouse:
    """Run a streaming job over all dataset files in a new namespace and return its warehouse."""
    warehouse = inputs.create_temp_warehouse(spark)
    run_stream(
        spark,
        stream_name,
        data_dir,
        warehouse.namespace,
        create_scratch_folder(spark, "progress"),
    )
    return warehouse
