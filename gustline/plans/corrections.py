"""Jobs that apply resent readings to existing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.errors import require_text
from gustline.functions.clock import to_date
from gustline.functions.measures import is_valid
from gustline.model import (
    ANOMALY_THRESHOLD,
    DATE,
    DAY_KEY,
    INGESTED_AT,
    KEY,
    LINEAGE,
    MEASURES,
    POWER,
    TURBINE,
)
from gustline.operators.cleaning import clean, deduplicate_latest
from gustline.operators.keys import flag_existing_rows, filter_new_rows
from gustline.operators.quality import tag_failures
from gustline.operators.summaries import RECORD_COUNT, daily_summary
from gustline.plans import tables
from gustline.plans.definitions import refresh
from gustline.plans.layers import get_validated_rules, gold_tables
from gustline.plans.quarantine import release_rows
from gustline.plans.silver import Silver, accepted_corrections
from gustline.plans.tables import Report, log_report
from gustline.series import Series
from gustline.series.sizing import KeyLoad, repartition_by_range
from gustline.session import run_concurrently, scoped_settings
from gustline.sources.rules import PLAUSIBILITY_RULES, Rule
from gustline.sources.scratch import lookup_table, materialize, scratch_scope
from gustline.sources.warehouse import Warehouse, cluster_by_date

# Keep input partitions small: each task sorts its rows, which expand to about 20x their file size.
_SMALL_PARTITION_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16MB"}


@scratch_scope()
def merge_delivery(
    spark: SparkSession, namespace: str, resent: DataFrame, location: str | None = None
) -> Report:
    """Upsert a delivery by turbine and time, keeping its most recently ingested row per key.

    That row overwrites the entire stored row, including with nulls. Rows with a null key are dropped.
    """
    warehouse = Warehouse(spark, namespace, location)
    rows = _deduplicate_by_date(resent.dropna(subset=list(KEY)))
    if warehouse.exists(tables.MERGED):
        # A merge scans the source several times; creating the table scans it only once.
        rows = materialize(rows, "delivery")
    with scoped_settings(spark, _SMALL_PARTITION_SETTINGS):
        warehouse.upsert(tables.MERGED, rows, KEY, check_keys=False, is_clustered=True)
    return log_report("merge", warehouse.row_counts(tables.MERGED))


def _deduplicate_by_date(delivery: DataFrame) -> DataFrame:
    """Keep the latest row per key, using one shuffle to both deduplicate and cluster by date."""
    key_load = KeyLoad.of(delivery)
    if key_load.is_crowded:
        # Range partitioning cannot split a hot key, so collapse its duplicates map-side first.
        delivery = deduplicate_latest(delivery)
    partitioned = repartition_by_range(
        delivery.withColumn(DATE, to_date()), key_load.tasks, DATE, *KEY
    )
    return deduplicate_latest(partitioned, within=[DATE])


def restate(
    spark: SparkSession,
    namespace: str,
    location: str,
    rules: Sequence[Rule],
    resent: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
) -> Report:
    """Apply the quarantined and resent rows that pass ``rules`` to the silver and gold tables.

    For each turbine and time, corrections take precedence, then originally valid rows, then released
    rows. Readings are re-cleaned from their raw values. Rows that still fail stay in quarantine.
    Each step persists its result, so the job is safe to rerun after success or failure.
    """
    require_text(namespace=namespace, location=location)
    rules = get_validated_rules(spark, rules)
    warehouse = Warehouse(spark, namespace, location)
    silver = Silver.last_published(warehouse)
    release_rows(warehouse, rules)
    _store_corrections(warehouse, resent, rules)
    definitions = [*silver.tables(warehouse), *gold_tables(threshold)]
    return log_report("restate", refresh(warehouse, definitions))


@scratch_scope()
def publish_history(
    spark: SparkSession, namespace: str, location: str | None = None
) -> Report:
    """Write the unrounded daily summary of bronze, applying all corrections received so far."""
    warehouse = Warehouse(spark, namespace, location)
    rows = warehouse.read(tables.BRONZE).select(*KEY, *MEASURES)
    if warehouse.exists(tables.CORRECTIONS):
        rows = _apply_corrections(
            rows, _get_active_corrections(accepted_corrections(warehouse))
        )
    warehouse.overwrite(
        tables.HISTORY, cluster_by_date(_build_daily_summary(rows)), [DATE]
    )
    return log_report("history", warehouse.row_counts(tables.HISTORY))


@scratch_scope()
def backfill(
    spark: SparkSession,
    namespace: str,
    resent: DataFrame,
    rules: Sequence[Rule] = PLAUSIBILITY_RULES,
    location: str | None = None,
) -> Report:
    """Apply the resent rows that pass ``rules`` to the history and, if it is published, to silver.

    A correction changes imputed values and outlier caps, so all days of an affected turbine are
    recomputed from bronze and every correction so far; other turbines are unchanged. The
    restatements table compares each recomputed day with its uncorrected metrics. Idempotent.
    """
    rules = get_validated_rules(spark, rules)
    warehouse = Warehouse(spark, namespace, location)
    if not warehouse.exists(tables.HISTORY):
        publish_history(spark, namespace)
    _store_corrections(warehouse, resent, rules)
    _restate_history(
        warehouse, lookup_table(resent.where(is_valid()).select(TURBINE).distinct())
    )
    counts = warehouse.row_counts(tables.HISTORY, tables.RESTATEMENTS)
    if warehouse.exists(tables.SILVER_SETTINGS):
        counts |= refresh(warehouse, Silver.last_published(warehouse).tables(warehouse))
    return log_report("backfill", counts)


@scratch_scope()
def _store_corrections(
    warehouse: Warehouse, resent: DataFrame, rules: Sequence[Rule]
) -> None:
    """Store resent rows with their failed rules. Redelivered rows replace their stored copies."""
    columns = [*KEY, *MEASURES, *(name for name in LINEAGE if name in resent.columns)]
    rows = tag_failures(resent.select(columns), rules)
    if warehouse.exists(tables.CORRECTIONS):
        existing = warehouse.read(tables.CORRECTIONS)
        existing = flag_existing_rows(
            existing, resent, [*KEY, *MEASURES, INGESTED_AT], "is_resent"
        )
        rows = (
            existing.where(~F.col("is_resent"))
            .drop("is_resent")
            .unionByName(rows, True)
        )
    warehouse.overwrite(tables.CORRECTIONS, rows)


def _restate_history(warehouse: Warehouse, turbine_ids: DataFrame) -> None:
    corrections = _get_active_corrections(
        accepted_corrections(warehouse).join(turbine_ids, TURBINE, "semi")
    )
    originals = warehouse.read(tables.BRONZE).join(turbine_ids, TURBINE, "semi")
    originals = materialize(originals.select(*KEY, *MEASURES), "originals")

    old, new = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(_build_daily_summary(originals), "old"),
            lambda: materialize(
                _build_daily_summary(_apply_corrections(originals, corrections)), "new"
            ),
        ],
    )
    warehouse.overwrite(tables.RESTATEMENTS, _build_restatements(old, new, corrections))
    warehouse.replace(tables.HISTORY, new, scope=turbine_ids)


def _get_active_corrections(corrections: DataFrame) -> DataFrame:
    valid_corrections = corrections.where(is_valid()).select(
        *KEY, *MEASURES, INGESTED_AT
    )
    return materialize(
        deduplicate_latest(valid_corrections).drop(INGESTED_AT), "corrections"
    )


def _apply_corrections(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    return filter_new_rows(rows, corrections, unique_keys=True).unionByName(corrections)


def _build_daily_summary(rows: DataFrame) -> DataFrame:
    cleaned = clean(Series.of(rows).where(is_valid()), measures=[POWER])
    return daily_summary(cleaned, places=None).frame()


def _build_restatements(
    old: DataFrame, new: DataFrame, corrections: DataFrame
) -> DataFrame:
    def select_metrics(summary: DataFrame, prefix: str) -> DataFrame:
        renames = {RECORD_COUNT: f"{prefix}_count", "mean_power": f"{prefix}_mean"}
        return summary.select(*DAY_KEY, *renames).withColumnsRenamed(renames)

    counts = corrections.groupBy(TURBINE, to_date()).agg(
        F.count("*").alias("corrections")
    )
    daily = select_metrics(new, "new").join(
        select_metrics(old, "old"), list(DAY_KEY), "left"
    )
    daily = daily.join(counts, list(DAY_KEY), "left").fillna(
        0, ["corrections", "old_count"]
    )
    return daily.select(
        *DAY_KEY, "corrections", "old_count", "new_count", "old_mean", "new_mean"
    )
