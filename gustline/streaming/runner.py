"""Helpers for starting streaming jobs.

Each job's ``start_*`` function takes its input streams, a namespace, a checkpoint root
(``progress_folder``) and an optional trigger ``interval``, and returns the running query. Without
an interval the query processes all available data and stops; with one, such as ``"5 minutes"``, it
runs until stopped.

No job uses a watermark, because readings must be processed however late they arrive. State that is
small relative to the data is kept in Spark's state store. State that must be retained indefinitely
is kept in a date-partitioned table, from which each micro-batch reads only the affected dates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gustline.errors import UsageError, require_text
from gustline.session import scoped_settings
from gustline.sources.folders import Folder
from gustline.sources.scratch import scratch_scope
from gustline.sources.warehouse import Warehouse

# A streaming query copies the session configuration when it starts.
_STREAM_SETTINGS = {
    # Keep state off-heap and upload only the changes at each checkpoint.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def resolve_checkpoint_location(
    warehouse: Warehouse, table: str, progress_folder: str
) -> str:
    """Validate and return the checkpoint location for the stream that writes ``table``.

    The checkpoint and table must be consistent. A lost checkpoint would silently skip or duplicate
    rows, and a lost table would silently stay incomplete because its rows are never replayed.
    """
    require_text(progress_folder=progress_folder)
    checkpoint = Folder(warehouse.spark, progress_folder).child(table)
    table_dir = warehouse.folder(table)
    if table_dir.holds("[^._]*") and not checkpoint.holds("offsets/[0-9]*"):
        raise UsageError(
            f"{checkpoint.path} has no progress for the rows in {table_dir.path}"
        )
    started, committed = (
        checkpoint.names(f"{log}/[0-9]*") for log in ("offsets", "commits")
    )
    # A batch that failed while replacing the table may have left it missing; the retry rewrites it.
    if committed and set(started) <= set(committed) and not table_dir.holds("*"):
        raise UsageError(
            f"{table_dir.path} is gone; start it anew with another progress folder"
        )
    return checkpoint.path


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch. It must be idempotent: the last batch may replay."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(scratch_scope()(write_batch)).trigger(
        **trigger
    )
    with scoped_settings(stream_df.sparkSession, _STREAM_SETTINGS):
        return writer.start(outputMode=output_mode, checkpointLocation=checkpoint)
