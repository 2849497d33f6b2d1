"""Queries that summarise the cleaned readings for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from gustline.model import KEY, MEASURES
from gustline.operators import coverage, reports, summaries
from gustline.operators.cleaning import clean
from gustline.queries import inputs
from gustline.queries import sql_steps as sql


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean power per turbine and day."""
    return summaries.daily_summary(inputs.cleaned_power(spark, data_dir)).frame()


DAILY_SUMMARY_SQL = f"SELECT * FROM {sql.summarised(sql.CLEANED)}"


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's power statistics over the whole period, in no particular order."""
    return summaries.overall_summary(inputs.cleaned_power(spark, data_dir)).frame()


OVERALL_SUMMARY_SQL = f"""
SELECT turbine_id, min(power_output) AS min_power, max(power_output) AS max_power,
    {sql.rounded("avg(power_output)")} AS mean_power,
    {sql.rounded("stddev_samp(power_output)")} AS std_power, count(power_output) AS total_records
FROM {sql.CLEANED} GROUP BY ALL
"""


def power_by_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's power statistics, sorted by id, for the dashboard overview."""
    return reports.power_by_turbine(overall_summary(spark, data_dir))


POWER_BY_TURBINE_SQL = f"{OVERALL_SUMMARY_SQL} ORDER BY turbine_id"


def fleet_daily_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide daily power statistics for the dashboard trend."""
    return reports.fleet_daily_power(daily_summary(spark, data_dir))


FLEET_DAILY_POWER_SQL = f"""
SELECT reading_date, {sql.rounded("avg(mean_power)", 3)} AS avg_mean_power,
    {sql.rounded("min(min_power)", 3)} AS fleet_min_power,
    {sql.rounded("max(max_power)", 3)} AS fleet_max_power,
    sum(record_count)::BIGINT AS total_readings
FROM ({DAILY_SUMMARY_SQL}) GROUP BY ALL ORDER BY reading_date
"""


def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turbine-days with fewer than 24 non-null power values."""
    return summaries.incomplete_days(daily_summary(spark, data_dir))


INCOMPLETE_DAYS_SQL = f"""
SELECT turbine_id, reading_date, record_count, 24 - record_count AS missing_count
FROM ({DAILY_SUMMARY_SQL}) WHERE record_count < 24
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, minimum and maximum of each numeric column."""
    return summaries.column_profile(inputs.cleaned_readings(spark, data_dir).frame())


COLUMN_PROFILE_SQL = f"""
WITH cleaned AS {sql.CLEANED}
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean_value,
        stddev_samp({name}) AS std_value, min({name})::DOUBLE AS min_value,
        max({name})::DOUBLE AS max_value FROM cleaned"""
    for name in ("turbine_id", "wind_speed", "wind_direction", "power_output")
)


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten cleaned readings in key order."""
    valid_df = inputs.read_valid_rows(spark, data_dir).select(*KEY, *MEASURES)
    return reports.preview(clean(reports.filter_first_turbines(valid_df)))


ORDERED_PREVIEW_SQL = f"""
SELECT {sql.KEY_FIRST_COLUMNS} FROM {sql.CLEANED} ORDER BY turbine_id, reading_time LIMIT 10
"""


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row that reconciles raw, quarantined, cleaned and anomalous row counts."""
    return coverage.audit_row_counts(inputs.read_raw_readings(spark, data_dir))


RUN_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM raw_readings) AS bronze_rows,
    (SELECT count(DISTINCT source_file) FROM raw_readings) AS source_files,
    (SELECT count(*) FROM raw_readings WHERE len({sql.failed_rules()}) > 0) AS quarantined_rows,
    ((SELECT count(*) FROM {sql.VALID}) - coalesce(sum(readings), 0))::BIGINT AS duplicates_removed,
    coalesce(sum(readings), 0)::BIGINT AS cleaned_rows,
    count(DISTINCT turbine_id) AS cleaned_turbines, count(*) AS turbine_days,
    count(*) FILTER (powers < 24) AS incomplete_days,
    coalesce(sum(flagged), 0)::BIGINT AS anomalies,
    count(DISTINCT turbine_id) FILTER (flagged > 0) AS anomalous_turbines
FROM (SELECT turbine_id, reading_date, count(*) AS readings, count(power_output) AS powers,
        count(*) FILTER (abs(z_score) > 2) AS flagged
    FROM {sql.SCORED} GROUP BY ALL)
"""
