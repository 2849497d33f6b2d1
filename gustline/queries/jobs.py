"""Queries that run a batch job on a dataset in a new namespace and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import to_date
from gustline.model import (
    DATE,
    DAY_KEY,
    INGESTED_AT,
    KEY,
    MEASURES,
    READING_COLUMNS,
    SOURCE_FILE,
    TURBINE,
)
from gustline.operators.anomalies import detect_anomalies
from gustline.operators.summaries import daily_summary, summarise_days
from gustline.plans import corrections, incremental, layers, revisions, silver, tables
from gustline.queries import inputs
from gustline.queries import sql_steps as sql
from gustline.sources.dataset import Dataset, empty_readings
from gustline.sources.landing import land_files
from gustline.sources.scratch import create_scratch_folder
from gustline.sources.warehouse import Warehouse, distinct_dates


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the backlog, restart to ingest the latest files, and return the bronze table."""
    warehouse = inputs.create_temp_warehouse(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    checkpoint_dir = create_scratch_folder(spark, "progress")
    for files_df in inputs.split_backlog_and_latest(spark, data_dir):
        land_files(files_df, landing_dir)
        layers.ingest_bronze(spark, warehouse.namespace, landing_dir, checkpoint_dir)
    return warehouse.read(tables.BRONZE).select(*READING_COLUMNS, SOURCE_FILE)


BRONZE_INGEST_SQL = f"SELECT {sql.VALUES}, source_file FROM {sql.LOADED}"


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, impute and cap the raw readings that pass the default rules."""
    warehouse = inputs.create_bronze_warehouse(spark, data_dir)
    layers.transform_silver(
        spark, warehouse.namespace, Dataset(spark, data_dir).rules()
    )
    return warehouse.read(tables.CLEANED)


SILVER_TRANSFORM_SQL = f"SELECT {sql.KEY_FIRST_COLUMNS} FROM {sql.CLEANED}"


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four gold tables and return summary metrics per turbine."""
    warehouse = inputs.create_temp_warehouse(spark)
    warehouse.overwrite(
        tables.CLEANED, inputs.cleaned_readings(spark, data_dir).frame()
    )
    layers.aggregate_gold(spark, warehouse.namespace)

    day_counts_df = warehouse.read(tables.DAILY_SUMMARY).groupBy(TURBINE).count()
    summary_df = warehouse.read(tables.OVERALL_SUMMARY).join(day_counts_df, TURBINE)
    return summary_df.join(
        warehouse.read(tables.ANOMALY_SUMMARY), TURBINE, "left"
    ).select(
        TURBINE,
        F.col("count").alias("day_count"),
        "total_records",
        "mean_power",
        F.zeroifnull("anomaly_count").alias("anomaly_count"),
        "max_abs_z_score",
    )


GOLD_AGGREGATE_SQL = f"""
SELECT turbine_id, count(DISTINCT reading_date) AS day_count, count(power_output) AS total_records,
    {sql.rounded("avg(power_output)")} AS mean_power,
    count(*) FILTER (abs(z_score) > 2) AS anomaly_count,
    max(abs(z_score)) FILTER (abs(z_score) > 2) AS max_abs_z_score
FROM {sql.SCORED} GROUP BY ALL
"""


def daily_layered_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the backlog, then on all files, and return the daily summary."""
    warehouse = inputs.create_temp_warehouse(spark)
    rules = Dataset(spark, data_dir).rules()
    landing_dir = create_scratch_folder(spark, "landing")
    checkpoint_dir = create_scratch_folder(spark, "progress")
    for files_df in inputs.split_backlog_and_latest(spark, data_dir):
        land_files(files_df, landing_dir)
        layers.run_layers(
            spark, warehouse.namespace, landing_dir, checkpoint_dir, rules
        )
    return warehouse.read(tables.DAILY_SUMMARY)


_CLEANED_FILES = sql.capped(
    sql.filled(sql.deduplicated(sql.valid(sql.LOADED), f"{sql.MEASURES}, source_file"))
)

DAILY_LAYERED_RUN_SQL = f"SELECT * FROM {sql.summarised(_CLEANED_FILES)}"


def declarative_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned readings with their source file, excluding turbines with no power data."""
    warehouse = inputs.create_temp_warehouse(spark)
    rules = Dataset(spark, data_dir).rules()
    landing_dir = inputs.create_landing_folder(spark, data_dir)
    checkpoint_dir = create_scratch_folder(spark, "progress")
    layers.refresh_with_lineage(
        spark, warehouse.namespace, landing_dir, checkpoint_dir, rules
    )
    return warehouse.read(tables.CLEANED).select(*KEY, *MEASURES, SOURCE_FILE)


DECLARATIVE_REFRESH_SQL = f"""
SELECT {sql.KEY_FIRST_COLUMNS}, source_file FROM {_CLEANED_FILES} WHERE power_output IS NOT NULL
"""


def incremental_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary after two incremental runs that each aggregate only new rows."""
    warehouse = _run_incremental_twice(spark, data_dir, refresh_days=False)
    if not warehouse.exists(tables.INCREMENTAL_SUMMARY):
        return daily_summary(empty_readings(spark))
    summary_df = warehouse.read(tables.INCREMENTAL_SUMMARY)
    return summary_df.select(
        *DAY_KEY, "min_power", "max_power", "mean_power", "record_count"
    )


_WITH_TWO_RUNS = f"""
WITH keyed AS (
    SELECT {sql.KEY_FIRST_COLUMNS},
        landed_at::DATE < (SELECT max(landed_at)::DATE FROM landing_files) AS in_backlog
    FROM {sql.LOADED} WHERE turbine_id IS NOT NULL AND reading_time IS NOT NULL),
backlog AS (SELECT * FROM keyed WHERE in_backlog),
added AS (SELECT * FROM keyed ANTI JOIN backlog USING (turbine_id, reading_time)),
first_run AS {sql.capped(sql.filled(sql.repaired(sql.deduplicated("backlog"))))},
second_run AS {sql.capped(sql.filled(sql.repaired(sql.deduplicated("added"))))}
"""

INCREMENTAL_MERGE_RUN_SQL = f"""{_WITH_TWO_RUNS}, replaced AS {sql.summarised("second_run")}
SELECT * FROM {sql.summarised("first_run")} ANTI JOIN replaced USING (turbine_id, reading_date)
UNION ALL SELECT * FROM replaced
"""


def incremental_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalies after two incremental runs that recompute each affected turbine-day."""
    warehouse = _run_incremental_twice(spark, data_dir, refresh_days=True)
    if not warehouse.exists(tables.INCREMENTAL_ANOMALIES):
        return detect_anomalies(empty_readings(spark))
    return warehouse.read(tables.INCREMENTAL_ANOMALIES).drop(DATE)


INCREMENTAL_DAY_REFRESH_SQL = f"""{_WITH_TWO_RUNS}
SELECT * FROM {sql.anomalies("(FROM first_run UNION ALL FROM second_run)")}
"""


def new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resent rows whose (turbine, time) key is absent from the stored valid rows."""
    warehouse = inputs.create_temp_warehouse(spark)
    warehouse.overwrite(
        tables.VALID, inputs.read_valid_rows(spark, data_dir).select(*KEY)
    )
    return incremental.new_records(
        warehouse, tables.VALID, inputs.read_resent_readings(spark, data_dir)
    )


NEW_RECORDS_SQL = f"""
SELECT {sql.VALUES}, ingested_at, source_file
FROM resent_readings ANTI JOIN {sql.VALID} USING (turbine_id, reading_time)
"""


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw rows, then daily batches of resent rows; return one row per key with its origin."""
    warehouse = inputs.create_temp_warehouse(spark)
    columns = (*KEY, *MEASURES, INGESTED_AT)
    raw_df = inputs.read_raw_readings(spark, data_dir).select(
        *columns, F.lit("raw").alias("origin")
    )
    resent_df = inputs.read_resent_readings(spark, data_dir).select(
        *columns, F.lit("resent").alias("origin")
    )
    for batch_df in (raw_df, *inputs.split_by_arrival_date(resent_df, INGESTED_AT)):
        corrections.merge_delivery(spark, warehouse.namespace, batch_df)
    return warehouse.read(tables.MERGED).drop(DATE)


_DELIVERIES = """(SELECT *, 'raw' AS origin FROM raw_readings
    UNION ALL SELECT *, 'resent' FROM resent_readings)"""

KEYED_UPSERT_SQL = f"""
SELECT {sql.KEY_FIRST_COLUMNS}, ingested_at, origin
FROM {sql.deduplicated(_DELIVERIES, f"origin DESC, ingested_at DESC, {sql.MEASURES}")}
WHERE turbine_id IS NOT NULL AND reading_time IS NOT NULL
"""


def correction_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish history, backfill resent rows, and return daily restatements per corrected turbine."""
    warehouse = inputs.create_bronze_warehouse(spark, data_dir)
    corrections.publish_history(spark, warehouse.namespace)
    corrections.backfill(
        spark, warehouse.namespace, inputs.read_resent_readings(spark, data_dir)
    )
    return warehouse.read(tables.RESTATEMENTS)


CORRECTION_BACKFILL_SQL = f"""
WITH fixes AS {sql.deduplicated(sql.valid("resent_readings"), f"ingested_at DESC, {sql.MEASURES}")},
fixed AS (
    FROM fixes UNION ALL FROM {sql.READINGS} ANTI JOIN fixes USING (turbine_id, reading_time)),
tally AS (
    SELECT turbine_id, reading_time::DATE AS reading_date, count(*) AS n FROM fixes GROUP BY ALL)
SELECT turbine_id, reading_date, coalesce(n, 0) AS corrections,
    coalesce(was.record_count, 0) AS old_count, now.record_count AS new_count,
    was.mean_power AS old_mean, now.mean_power AS new_mean
FROM {sql.summarised(sql.capped(sql.filled("fixed")), "avg(power_output)")} now
LEFT JOIN {sql.summarised(sql.CLEANED, "avg(power_output)")} was USING (turbine_id, reading_date)
LEFT JOIN tally USING (turbine_id, reading_date)
WHERE turbine_id IN (SELECT turbine_id FROM fixes)
"""


def history_restatement_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish with the default rules, then restate with the relaxed rules and corrections.

    Return each turbine-day's restated metrics, with counts of corrected rows and of rows
    released from quarantine.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = inputs.create_bronze_warehouse(spark, data_dir)
    warehouse_args = (warehouse.namespace, warehouse.location)
    layers.republish(spark, *warehouse_args, dataset.rules())
    corrections.restate(
        spark,
        *warehouse_args,
        dataset.rules("relaxed"),
        dataset.table("resent_readings"),
    )

    origins_df = warehouse.read(tables.CLEANED).select(
        TURBINE, to_date(), silver.ORIGIN
    )
    anomalies_df = warehouse.read(tables.ANOMALIES).select(
        TURBINE, to_date(), "z_score"
    )
    summary_df = summarise_days(warehouse.read(tables.DAILY_MOMENTS), places=None)
    restated_df = origins_df.where(F.col(silver.ORIGIN) != silver.GATE)
    grouped_by_day = (
        restated_df.unionByName(anomalies_df, True)
        .unionByName(summary_df, True)
        .groupBy(*DAY_KEY)
    )
    return grouped_by_day.agg(
        F.count_if(F.col(silver.ORIGIN) == silver.CORRECTION).alias("corrected_rows"),
        F.count_if(F.col(silver.ORIGIN) == silver.REPLAY).alias("released_rows"),
        *(F.max(name).alias(name) for name in summary_df.drop(*DAY_KEY).columns),
        F.count("z_score").alias("anomaly_count"),
    )


HISTORY_RESTATEMENT_RUN_SQL = f"""
WITH offered AS (
    SELECT {sql.KEY_FIRST_COLUMNS}, 1 AS source FROM resent_readings
    WHERE len({sql.RELAXED_FAILURES}) = 0
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY turbine_id, reading_time)
    UNION ALL SELECT {sql.KEY_FIRST_COLUMNS}, 2 FROM {sql.VALID}
    UNION ALL SELECT {sql.KEY_FIRST_COLUMNS}, 3 FROM raw_readings
    WHERE len({sql.failed_rules()}) > 0 AND len({sql.RELAXED_FAILURES}) = 0),
taken AS {sql.deduplicated("offered", f"source, {sql.MEASURES}")}
SELECT turbine_id, reading_date, count(*) FILTER (source = 1) AS corrected_rows,
    count(*) FILTER (source = 3) AS released_rows, min(power_output) AS min_power,
    max(power_output) AS max_power, avg(power_output) AS mean_power,
    count(power_output) AS record_count, count(*) FILTER (abs(z_score) > 2) AS anomaly_count
FROM {sql.scored(sql.capped(sql.filled("taken")))} GROUP BY ALL
"""


def summary_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each turbine-day's summary.

    Build the history for all but the latest ingestion date, then extend it to include that date.
    """
    warehouse = inputs.create_bronze_warehouse(spark, data_dir)
    ingestion_dates = distinct_dates(
        warehouse.read(tables.BRONZE).select(to_date(INGESTED_AT))
    )
    for cutoff_date in (*ingestion_dates[-2:-1], None):
        revisions.extend_revisions(spark, warehouse.namespace, cutoff_date)
    revisions_df = warehouse.read(tables.REVISIONS)
    return revisions_df.select(*DAY_KEY, *revisions_df.drop(*DAY_KEY).columns)


SUMMARY_REVISION_HISTORY_SQL = f"""
WITH arrived AS (
    SELECT *, reading_time::DATE AS reading_date, ingested_at::DATE AS arrival FROM {sql.VALID}),
known AS (
    FROM arrived JOIN (SELECT DISTINCT turbine_id, reading_date, arrival AS night FROM arrived)
        USING (turbine_id, reading_date)
    WHERE arrival <= night QUALIFY row_number() OVER (
        PARTITION BY turbine_id, reading_time, night ORDER BY {sql.MEASURES}) = 1),
compared AS (
    SELECT *, lag(night) OVER reading IS NULL
        OR lag(power_output) OVER reading IS DISTINCT FROM power_output AS changed
    FROM known WINDOW reading AS (PARTITION BY turbine_id, reading_time ORDER BY night))
SELECT turbine_id, reading_date, (row_number() OVER day)::INT AS version_no, night AS valid_from,
    lead(night) OVER day AS valid_to, count(power_output) AS record_count,
    min(power_output) AS min_power, max(power_output) AS max_power, avg(power_output) AS mean_power
FROM compared GROUP BY turbine_id, reading_date, night HAVING bool_or(changed)
WINDOW day AS (PARTITION BY turbine_id, reading_date ORDER BY night)
"""


def _run_incremental_twice(
    spark: SparkSession, data_dir: str, refresh_days: bool
) -> Warehouse:
    warehouse = inputs.create_temp_warehouse(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    for files_df in inputs.split_backlog_and_latest(spark, data_dir):
        land_files(files_df, landing_dir)
        incremental.run_incremental(
            spark, warehouse.namespace, landing_dir, refresh_days
        )
    return warehouse
