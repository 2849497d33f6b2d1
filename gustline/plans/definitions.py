"""Declarative table definitions, each derived from a source table and refreshed together."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from gustline.operators.quality import validate_rules, expect_or_drop
from gustline.plans.tables import Report
from gustline.session import run_concurrently
from gustline.sources.rules import Rule
from gustline.sources.scratch import scratch_scope
from gustline.sources.warehouse import StagedTable, Warehouse


@dataclass(frozen=True)
class TableDefinition:
    """A table built by applying ``build`` to ``source`` and dropping rows that fail expectations.

    Set ``is_reported`` to False to omit an internal table from the job report.
    """

    name: str
    source: str
    build: Callable[[DataFrame], DataFrame]
    expectations: Sequence[Rule] = ()
    is_reported: bool = True


def refresh(warehouse: Warehouse, definitions: Sequence[TableDefinition]) -> Report:
    """Stage the tables in dependency order and publish them once all writes succeed.

    A failed write leaves every table unchanged. Returns each reported table's row count, and the
    number of rows dropped by each expectation as ``dropped_by_<name>``.
    """
    by_name = {table.name: table for table in definitions}
    graph = TopologicalSorter(
        {name: {by_name[name].source} & by_name.keys() for name in by_name}
    )
    graph.prepare()
    staged, dropped = {}, {}
    while ready := graph.get_ready():
        writes = [
            partial(_stage_table, warehouse, by_name[name], staged) for name in ready
        ]
        for staged_table, failures in run_concurrently(warehouse.spark, writes):
            staged[staged_table.table] = staged_table
            dropped.update(
                {f"dropped_by_{name}": count for name, count in failures.items()}
            )
        graph.done(*ready)
    warehouse.publish(*staged.values())
    return {
        name: staged[name].row_count for name in by_name if by_name[name].is_reported
    } | dropped


@scratch_scope()
def _stage_table(
    warehouse: Warehouse, table: TableDefinition, staged: dict[str, StagedTable]
) -> tuple[StagedTable, dict[str, int]]:
    source = (
        staged[table.source].rows
        if table.source in staged
        else warehouse.read(table.source)
    )
    df = table.build(source)
    if not table.expectations:
        return warehouse.stage(table.name, df), {}
    df, failures = expect_or_drop(df, validate_rules(df, table.expectations))
    return warehouse.stage(table.name, df), failures.get
