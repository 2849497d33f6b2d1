"""Nightly job that builds the bronze, silver and gold tables from landed CSV files.

Bronze is append-only. Silver and gold are fully recomputed from the upstream layer, because a late
reading changes imputed values and outlier caps across its turbine's history. Stages share data only
through persisted tables, so a failed stage can be rerun independently. Every job stores its tables
under ``location``, if given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustline.errors import require_text
from gustline.model import (
    ANOMALY_THRESHOLD,
    CAP_SIGMAS,
    INGESTED_AT,
    LINEAGE,
    READING_SCHEMA,
    SOURCE_PATH,
)
from gustline.operators.anomalies import anomaly_summary, detect_anomalies
from gustline.operators.quality import validate_rules
from gustline.operators.summaries import (
    daily_moments,
    summarise_days,
    summarise_turbines,
)
from gustline.plans import tables
from gustline.plans.definitions import TableDefinition, refresh
from gustline.plans.silver import Silver
from gustline.plans.tables import Report, log_report, reporting_failure
from gustline.sources.csv_files import small_file_settings, stream_csv, with_lineage
from gustline.sources.dataset import empty_readings
from gustline.sources.rules import Rule
from gustline.sources.warehouse import Warehouse
from gustline.streaming.runner import resolve_checkpoint_location

POWER_PRESENT = Rule("power_output_present", "power_output IS NOT NULL")


def gold_tables(
    threshold: float = ANOMALY_THRESHOLD, lineage: Sequence[str] = ()
) -> list[TableDefinition]:
    """Define the four reporting tables. Both summaries share a single scan of the readings."""

    def build_anomalies(cleaned: DataFrame) -> DataFrame:
        return detect_anomalies(cleaned, threshold, keep=lineage)

    return [
        TableDefinition(
            tables.DAILY_MOMENTS, tables.CLEANED, daily_moments, is_reported=False
        ),
        TableDefinition(tables.DAILY_SUMMARY, tables.DAILY_MOMENTS, summarise_days),
        TableDefinition(
            tables.OVERALL_SUMMARY, tables.DAILY_MOMENTS, summarise_turbines
        ),
        TableDefinition(tables.ANOMALIES, tables.CLEANED, build_anomalies),
        TableDefinition(tables.ANOMALY_SUMMARY, tables.ANOMALIES, anomaly_summary),
    ]


def ingest_bronze(
    spark: SparkSession,
    namespace: str,
    landing_folder: str,
    progress_folder: str,
    schema: StructType = READING_SCHEMA,
    batch_bytes: int | None = None,
    location: str | None = None,
) -> Report:
    """Append each new file to bronze exactly once, with lineage columns, then stop.

    Files are discovered recursively, regardless of age. ``progress_folder`` holds the checkpoint
    and must be kept or reset together with the table. A backlog is committed in micro-batches of
    about ``batch_bytes``, if given. If ``schema`` has new columns, existing rows read them as
    null.
    """
    require_text(
        namespace=namespace,
        landing_folder=landing_folder,
        progress_folder=progress_folder,
    )
    warehouse = Warehouse(spark, namespace, location)
    checkpoint = resolve_checkpoint_location(warehouse, tables.BRONZE, progress_folder)
    # Spark lists the folder as soon as the stream is defined, so the settings are needed here too.
    with small_file_settings(spark):
        stream_df = with_lineage(stream_csv(spark, landing_folder, schema, batch_bytes))
    if warehouse.exists(tables.BRONZE):
        warehouse.add_columns(tables.BRONZE, stream_df.schema)
    else:
        warehouse.folder(tables.BRONZE).create()
    writer = stream_df.writeStream.format("parquet").trigger(availableNow=True)
    writer = writer.options(
        path=warehouse.path(tables.BRONZE), checkpointLocation=checkpoint
    )
    with small_file_settings(spark):
        writer.toTable(warehouse.name(tables.BRONZE)).awaitTermination()
    return log_report("bronze", warehouse.row_counts(tables.BRONZE))


def transform_silver(
    spark: SparkSession,
    namespace: str,
    rules: Sequence[Rule],
    sigmas: float = CAP_SIGMAS,
    location: str | None = None,
) -> Report:
    """Quarantine bronze rows that fail a rule, and clean and publish the valid rows."""
    require_text(namespace=namespace)
    silver = Silver(get_validated_rules(spark, rules), sigmas)
    warehouse = Warehouse(spark, namespace, location)
    return log_report("silver", refresh(warehouse, silver.tables(warehouse)))


def aggregate_gold(
    spark: SparkSession,
    namespace: str,
    threshold: float = ANOMALY_THRESHOLD,
    location: str | None = None,
) -> Report:
    """Publish summaries and anomalies computed from the cleaned readings table."""
    return log_report(
        "gold", refresh(Warehouse(spark, namespace, location), gold_tables(threshold))
    )


def run_layers(
    spark: SparkSession,
    namespace: str,
    landing_folder: str,
    progress_folder: str,
    rules: Sequence[Rule],
    sigmas: float = CAP_SIGMAS,
    threshold: float = ANOMALY_THRESHOLD,
    batch_bytes: int | None = None,
    location: str | None = None,
) -> Report:
    """Run bronze, silver and gold in order, and return the row counts of all seven tables."""
    rules = get_validated_rules(spark, rules)
    folders = (landing_folder, progress_folder)
    return {
        **ingest_bronze(
            spark, namespace, *folders, batch_bytes=batch_bytes, location=location
        ),
        **transform_silver(spark, namespace, rules, sigmas),
        **aggregate_gold(spark, namespace, threshold),
    }


@reporting_failure("republish")
def republish(
    spark: SparkSession,
    namespace: str,
    location: str,
    rules: Sequence[Rule],
    sigmas: float = CAP_SIGMAS,
    threshold: float = ANOMALY_THRESHOLD,
) -> Report:
    """Rebuild all six silver and gold tables with updated rules. On failure, none is replaced."""
    require_text(namespace=namespace, location=location)
    silver = Silver(get_validated_rules(spark, rules), sigmas)
    warehouse = Warehouse(spark, namespace, location)
    definitions = [*silver.tables(warehouse), *gold_tables(threshold)]
    return log_report("republish", refresh(warehouse, definitions))


def refresh_with_lineage(
    spark: SparkSession,
    namespace: str,
    landing_folder: str,
    progress_folder: str,
    rules: Sequence[Rule],
    expectations: Sequence[Rule] = (POWER_PRESENT,),
    sigmas: float = CAP_SIGMAS,
    threshold: float = ANOMALY_THRESHOLD,
    location: str | None = None,
) -> Report:
    """Refresh all seven tables as one DAG, with lineage and expectations on the silver rows.

    Unlike :func:`run_layers`, silver keeps each row's source file and ingestion time, and cleaned
    rows that fail any of ``expectations`` are dropped. By default, this drops rows from turbines
    with no power values at all. Dropped row counts are reported as ``dropped_by_<name>``.
    """
    silver = Silver(get_validated_rules(spark, rules), sigmas, LINEAGE, expectations)
    counts = ingest_bronze(
        spark, namespace, landing_folder, progress_folder, location=location
    )
    warehouse = Warehouse(spark, namespace)
    definitions = [*silver.tables(warehouse), *gold_tables(threshold)]
    return log_report("refresh", counts | refresh(warehouse, definitions))


def run_traced(
    spark: SparkSession,
    namespace: str,
    location: str,
    landing_folder: str,
    rules: Sequence[Rule],
    sigmas: float = CAP_SIGMAS,
    threshold: float = ANOMALY_THRESHOLD,
) -> Report:
    """Run all layers, recording the source path on each quarantined, cleaned and anomalous row.

    For identical duplicates, the row whose path sorts first is kept. Tables and checkpoints are
    stored under ``location``.
    """
    require_text(namespace=namespace, location=location, landing_folder=landing_folder)
    silver = Silver(
        get_validated_rules(spark, rules), sigmas, (SOURCE_PATH, INGESTED_AT)
    )
    warehouse = Warehouse(spark, namespace, location)
    counts = ingest_bronze(
        spark, namespace, landing_folder, f"{warehouse.location}/progress"
    )
    definitions = [*silver.tables(warehouse), *gold_tables(threshold, silver.lineage)]
    return log_report("trace", counts | refresh(warehouse, definitions))


def get_validated_rules(spark: SparkSession, rules: Sequence[Rule]) -> list[Rule]:
    """Return the usable rules, checking that each is a predicate over the five reading columns."""
    return validate_rules(empty_readings(spark), rules)
