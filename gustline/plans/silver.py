"""Silver table definitions: validated bronze rows, amended by replays and corrections.

Amendments are stored uncleaned in separate tables and included in every silver recompute:

- ``silver_released_readings``: distinct readings released from quarantine by a replay;
- ``silver_corrections``: resent rows, each with the rules it failed when it was received.

Once amendments exist, the cleaned table records each reading's source in an ``origin`` column.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import utc_now
from gustline.model import CAP_SIGMAS, KEY, MEASURES, READING_COLUMNS
from gustline.operators.cleaning import clean, deduplicate_latest
from gustline.operators.keys import flag_existing_rows
from gustline.operators.quality import (
    FAILED_RULES,
    QUARANTINED_AT,
    quarantined_rows,
    valid_rows,
)
from gustline.plans import tables
from gustline.plans.definitions import TableDefinition
from gustline.series import Series
from gustline.sources.rules import Rule
from gustline.sources.scratch import materialize
from gustline.sources.warehouse import Warehouse

ORIGIN = "origin"
# Deduplication keeps the row whose origin sorts first for each turbine and timestamp.
CORRECTION = "correction"
GATE = "gate"
REPLAY = "replay"


@dataclass(frozen=True)
class Silver:
    """Settings for building the silver layer. ``lineage`` lists extra bronze columns to keep."""

    rules: Sequence[Rule]
    sigmas: float = CAP_SIGMAS
    lineage: Sequence[str] = ()
    expectations: Sequence[Rule] = ()

    @classmethod
    def last_published(cls, warehouse: Warehouse) -> "Silver":
        """Load the settings of the published silver tables, for use when applying amendments."""
        settings = json.loads(warehouse.read(tables.SILVER_SETTINGS).first()[0])
        rules = {
            name: [Rule(**rule) for rule in settings[name]]
            for name in ("rules", "expectations")
        }
        return cls(**settings | rules)

    def tables(self, warehouse: Warehouse) -> list[TableDefinition]:
        """Define the quarantine, cleaned readings and settings tables."""
        settings_json = F.lit(json.dumps(asdict(self))).alias("settings")
        settings_df = warehouse.spark.range(1, numPartitions=1).select(settings_json)
        return [
            self.quarantine_table(warehouse),
            self.cleaned_table(warehouse),
            TableDefinition(
                tables.SILVER_SETTINGS,
                tables.BRONZE,
                lambda _: settings_df,
                is_reported=False,
            ),
        ]

    def quarantine_table(self, warehouse: Warehouse) -> TableDefinition:
        build = partial(self._quarantine, warehouse)
        return TableDefinition(tables.QUARANTINE, tables.BRONZE, build)

    def cleaned_table(self, warehouse: Warehouse) -> TableDefinition:
        build = partial(self._cleaned, warehouse)
        return TableDefinition(tables.CLEANED, tables.BRONZE, build, self.expectations)

    def _quarantine(self, warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
        df = quarantined_rows(
            bronze.select(*READING_COLUMNS, *self.lineage), self.rules
        )
        columns = df.columns
        if warehouse.exists(tables.CORRECTIONS):
            rejected = warehouse.read(tables.CORRECTIONS).where(
                F.size(FAILED_RULES) > 0
            )
            df = df.unionByName(rejected.withColumn(QUARANTINED_AT, utc_now()), True)
        return (
            _mark_released(warehouse, df).where(~F.col("is_released")).select(columns)
        )

    def _cleaned(self, warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
        columns = [*KEY, *MEASURES, *self.lineage]
        amendments = {}
        if warehouse.exists(tables.RELEASED):
            amendments[REPLAY] = warehouse.read(tables.RELEASED)
        if warehouse.exists(tables.CORRECTIONS):
            amendments[CORRECTION] = materialize(
                deduplicate_latest(accepted_corrections(warehouse))
            )
        if not amendments:
            valid = valid_rows(Series.of(bronze.select(columns)), self.rules)
            return clean(valid, self.sigmas).frame()

        df = valid_rows(bronze.select(columns), self.rules).withColumn(
            ORIGIN, F.lit(GATE)
        )
        for origin, amendment_df in amendments.items():
            df = df.unionByName(amendment_df.withColumn(ORIGIN, F.lit(origin)), True)
        return clean(
            df.select(*columns, ORIGIN), self.sigmas, order_by=[ORIGIN, *MEASURES]
        )


def accepted_corrections(warehouse: Warehouse) -> DataFrame:
    """Return the corrections that passed every rule or were later released by a replay."""
    corrections = _mark_released(warehouse, warehouse.read(tables.CORRECTIONS))
    accepted = corrections.where((F.size(FAILED_RULES) == 0) | F.col("is_released"))
    return accepted.drop(FAILED_RULES, "is_released")


def _mark_released(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    if not warehouse.exists(tables.RELEASED):
        return df.withColumn("is_released", F.lit(False))
    return flag_existing_rows(
        df, warehouse.read(tables.RELEASED), READING_COLUMNS, "is_released"
    )
