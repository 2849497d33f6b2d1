"""Table-backed state for streams that must update results for arbitrarily late data.

This state never expires, so it would outgrow a state store. It is kept in a date-partitioned table
instead: batch writes are idempotent, only the dates affected by a batch are read, and the file
count per date stays bounded regardless of the number of batches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.sources.scratch import lookup_table
from gustline.sources.warehouse import BATCH, Partitions, Warehouse, distinct_dates


@dataclass(frozen=True)
class Journal:
    """Input history used to compute the published ``table``. Rows must have a ``reading_date``."""

    warehouse: Warehouse
    table: str

    @property
    def name(self) -> str:
        return f"{self.table}_journal"

    def record(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, Partitions]:
        """Write a micro-batch. Return all rows for its dates, with ``batch_id``, and the dates."""
        dates = distinct_dates(batch_df)
        self.warehouse.put_batch(self.name, batch_df, batch_id, dates)
        return self.warehouse.read_days(self.name, dates), dates

    def record_and_publish(
        self,
        batch_df: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Write a micro-batch, then recompute and publish each affected group of ``keys``.

        A group must not span dates. Its published rows are replaced even if the result is empty.
        """
        journal_df, dates = self.record(batch_df, batch_id)
        is_current_batch = F.col(BATCH) == batch_id
        affected_keys_df = lookup_table(
            journal_df.where(is_current_batch).select(*keys).distinct()
        )
        previous_df = journal_df.where(~is_current_batch).join(
            affected_keys_df, list(keys), "left_semi"
        )
        affected_rows_df = (
            journal_df.where(is_current_batch).unionByName(previous_df).drop(BATCH)
        )
        self.warehouse.replace(
            self.table, transform(affected_rows_df), affected_keys_df, dates
        )
