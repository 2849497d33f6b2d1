"""Jobs that quarantine invalid rows and replay them after the rules are relaxed."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.model import READING_COLUMNS
from gustline.operators.quality import (
    FAILED_RULES,
    OUTCOME,
    QUARANTINED_AT,
    RELEASED,
    STILL_FAILING,
    quarantined_rows,
    revalidate_quarantine,
    valid_rows,
)
from gustline.plans import tables
from gustline.plans.definitions import refresh
from gustline.plans.layers import get_validated_rules
from gustline.plans.silver import ORIGIN, REPLAY, Silver
from gustline.plans.tables import Report, log_report
from gustline.session import run_concurrently
from gustline.sources.rules import Rule
from gustline.sources.scratch import scratch_scope
from gustline.sources.warehouse import BATCH, Warehouse

_VALIDATION_BATCH_ID = 0


def validate_bronze(
    spark: SparkSession,
    namespace: str,
    rules: Sequence[Rule],
    location: str | None = None,
) -> Report:
    """Split all bronze rows between the valid and quarantine tables, overwriting both."""
    rules = get_validated_rules(spark, rules)
    warehouse = Warehouse(spark, namespace, location)
    bronze = warehouse.read(tables.BRONZE).select(*READING_COLUMNS)
    valid = valid_rows(bronze, rules).withColumn(BATCH, F.lit(_VALIDATION_BATCH_ID))
    writes = [
        lambda: warehouse.stage(tables.VALID, valid, [BATCH]),
        lambda: warehouse.stage(tables.QUARANTINE, quarantined_rows(bronze, rules)),
    ]
    staged_tables = run_concurrently(spark, writes)
    warehouse.publish(*staged_tables)
    return log_report(
        "gate", {staged.table: staged.row_count for staged in staged_tables}
    )


def replay_quarantine(
    spark: SparkSession,
    namespace: str,
    rules: Sequence[Rule],
    location: str | None = None,
) -> Report:
    """Revalidate quarantined rows against ``rules`` and release those that now pass.

    Released rows are added to the silver job's cleaned table and the validation job's valid table,
    whichever exist. They stay released across later replays and silver runs.
    """
    rules = get_validated_rules(spark, rules)
    warehouse = Warehouse(spark, namespace, location)
    counts = release_rows(warehouse, rules)
    if warehouse.exists(tables.SILVER_SETTINGS):
        counts |= refresh(
            warehouse, [Silver.last_published(warehouse).cleaned_table(warehouse)]
        )
    return log_report("replay", counts)


@scratch_scope()
def release_rows(warehouse: Warehouse, rules: Sequence[Rule]) -> Report:
    """Move quarantined rows that pass ``rules`` to the released table, and record each outcome.

    The quarantine table is written last, so an interrupted run can be retried safely.
    """
    quarantine = warehouse.read(tables.QUARANTINE)
    has_valid_table = warehouse.exists(tables.VALID)
    if has_valid_table:
        batch_id = _replay_batch_id(quarantine, rules)
        accepted = warehouse.read(tables.VALID).where(F.col(BATCH) != batch_id)
    else:
        accepted = warehouse.read(tables.CLEANED)
        if ORIGIN in accepted.columns:
            accepted = accepted.where(F.col(ORIGIN) != REPLAY)
    warehouse.overwrite(
        tables.REPLAY_OUTCOMES, revalidate_quarantine(quarantine, accepted, rules)
    )

    outcomes = warehouse.read(tables.REPLAY_OUTCOMES)
    outcome = F.col(OUTCOME)
    passing = outcomes.where(outcome != STILL_FAILING).drop(
        OUTCOME, FAILED_RULES, QUARANTINED_AT
    )
    if warehouse.exists(tables.RELEASED):
        passing = warehouse.read(tables.RELEASED).unionByName(
            passing, allowMissingColumns=True
        )
    warehouse.overwrite(tables.RELEASED, passing.distinct())
    if has_valid_table:
        released = outcomes.where(outcome == RELEASED).select(*READING_COLUMNS)
        warehouse.put_batch(tables.VALID, released, batch_id)
    warehouse.overwrite(
        tables.QUARANTINE, outcomes.where(outcome == STILL_FAILING).drop(OUTCOME)
    )
    return warehouse.row_counts(
        tables.VALID if has_valid_table else tables.RELEASED, tables.QUARANTINE
    )


def _replay_batch_id(quarantine: DataFrame, rules: Sequence[Rule]) -> int:
    """Hash the quarantined rows and rules into a deterministic batch ID, so retries reuse it."""
    checksum = quarantine.agg(
        F.sum(F.xxhash64(*quarantine.columns).cast("decimal(38)"))
    ).first()[0]
    return (
        1 + zlib.crc32(repr([checksum, *(rule.sql for rule in rules)]).encode()) % 2**30
    )
