"""Streaming jobs that validate readings, deduplicate them and audit corrections.

Each micro-batch is stored under its batch ID, so a retry replaces the previous attempt.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.clock import to_date, hours
from gustline.functions.measures import is_valid
from gustline.model import DATE, INGESTED_AT, KEY, MEASURES, POWER, SOURCE_FILE
from gustline.operators.keys import filter_new_rows
from gustline.operators.quality import (
    FAILED_RULES,
    validate_rules,
    quarantined_rows,
    valid_rows,
)
from gustline.series import least_copies
from gustline.session import run_concurrently
from gustline.sources.rules import Rule
from gustline.sources.scratch import lookup_table
from gustline.sources.warehouse import BATCH, Warehouse, cluster_by_date, distinct_dates
from gustline.streaming.journal import Journal
from gustline.streaming.runner import resolve_checkpoint_location, start_foreach_batch

VALID = "live_valid_readings"
QUARANTINE = "live_quarantine"
FIRST_SEEN = "live_first_seen_readings"
POWER_CHANGES = "live_power_changes"


def start_quality_gate(
    readings: DataFrame,
    namespace: str,
    progress_folder: str,
    rules: Sequence[Rule],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that routes rows to the valid table or, with failed rules, to quarantine."""
    rules = validate_rules(readings, rules)
    warehouse = Warehouse(readings.sparkSession, namespace)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = [
            lambda: warehouse.put_batch(VALID, valid_rows(batch_df, rules), batch_id),
            lambda: warehouse.put_batch(
                QUARANTINE, quarantined_rows(batch_df, rules), batch_id
            ),
        ]
        run_concurrently(warehouse.spark, writes)

    checkpoint = resolve_checkpoint_location(warehouse, VALID, progress_folder)
    return start_foreach_batch(readings, route_batch, checkpoint, interval)


def count_validation_results(
    valid_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Count valid rows, quarantined rows and rule failures per source file."""
    passed_df = valid_df.select(SOURCE_FILE, F.lit(0).alias("failures"))
    rejected_df = quarantine_df.select(
        SOURCE_FILE, F.size(FAILED_RULES).alias("failures")
    )
    grouped_by_file = passed_df.union(rejected_df).groupBy(SOURCE_FILE)
    return grouped_by_file.agg(
        F.count_if(F.col("failures") == 0).alias("valid_rows"),
        F.count_if(F.col("failures") > 0).alias("quarantined_rows"),
        F.sum("failures").alias("rule_failures"),
    )


def start_deduplication(
    readings: DataFrame,
    namespace: str,
    progress_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends only the first valid reading for each turbine and timestamp.

    Keys are checked against the output table, so duplicates are dropped however late they arrive.
    """
    warehouse = Warehouse(readings.sparkSession, namespace)

    def append_new_readings(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = least_copies(batch_df).withColumn(DATE, to_date())
        dates = distinct_dates(batch_df.select(to_date()))
        if warehouse.exists(FIRST_SEEN):
            warehouse.recover(FIRST_SEEN)
            existing_df = warehouse.read_days(FIRST_SEEN, dates)
            deduplicated_df = filter_new_rows(
                deduplicated_df, existing_df.where(F.col(BATCH) != batch_id)
            )
        warehouse.put_batch(
            FIRST_SEEN, cluster_by_date(deduplicated_df), batch_id, dates
        )

    valid_df = readings.where(is_valid()).select(*KEY, *MEASURES)
    checkpoint = resolve_checkpoint_location(warehouse, FIRST_SEEN, progress_folder)
    return start_foreach_batch(valid_df, append_new_readings, checkpoint, interval)


def start_correction_audit(
    originals: DataFrame,
    resent: DataFrame,
    namespace: str,
    progress_folder: str,
    max_days: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that logs valid readings resent within ``max_days`` with a different power.

    Each original/resent pair is logged by the micro-batch that completes it, from either stream.
    """
    warehouse = Warehouse(originals.sparkSession, namespace)
    journal = Journal(warehouse, POWER_CHANGES)

    def audit_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal_df, dates = journal.record(batch_df, batch_id)
        changes_df = _find_power_changes(journal_df, batch_id, max_days).withColumn(
            DATE, to_date()
        )
        warehouse.put_batch(POWER_CHANGES, cluster_by_date(changes_df), batch_id, dates)

    def tag_valid_rows(df: DataFrame, version: str) -> DataFrame:
        valid_df = df.where(is_valid()).withColumn("version", F.lit(version))
        return valid_df.select(*KEY, POWER, INGESTED_AT, "version", to_date())

    combined_df = tag_valid_rows(originals, "old").union(tag_valid_rows(resent, "new"))
    checkpoint = resolve_checkpoint_location(warehouse, POWER_CHANGES, progress_folder)
    return start_foreach_batch(combined_df, audit_batch, checkpoint, interval)


def _find_power_changes(
    journal_df: DataFrame, batch_id: int, max_days: int
) -> DataFrame:
    """Return the old/new row pairs completed by this micro-batch whose power values differ.

    Resent rows are deduplicated for the comparison and joined back only if the power changed, so
    heavy duplication on both sides costs no more than the pairs it adds to the audit log.
    """
    old_df, new_df = (
        journal_df.where(F.col("version") == version).select(
            *KEY, F.struct(POWER, INGESTED_AT, BATCH).alias(version)
        )
        for version in ("old", "new")
    )
    old, new = F.col("old"), F.col("new")
    distinct_new_df = lookup_table(new_df.distinct())
    # Limit one side of each join to the current batch so historical pairs are not joined again.
    old_batch_pairs_df = old_df.where(old[BATCH] == batch_id).join(
        distinct_new_df, list(KEY)
    )
    new_batch_pairs_df = old_df.where(old[BATCH] != batch_id)
    new_batch_pairs_df = new_batch_pairs_df.join(
        distinct_new_df.where(new[BATCH] == batch_id), list(KEY)
    )
    changes_df = old_batch_pairs_df.union(new_batch_pairs_df).where(
        (new[INGESTED_AT] - old[INGESTED_AT]).between(hours(0), hours(24 * max_days))
        & ~old[POWER].eqNullSafe(new[POWER])
    )
    return new_df.join(lookup_table(changes_df), [*KEY, "new"]).select(
        *KEY,
        old[POWER].alias("old_power"),
        old[INGESTED_AT].alias("old_ingested_at"),
        new[POWER].alias("new_power"),
        new[INGESTED_AT].alias("new_ingested_at"),
    )
