"""Scratch storage shared by all executors, located under ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from gustline.sources.folders import Folder, WorkingFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

BROADCAST_BYTES_SETTING = "spark.gustline.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Estimated bytes per row, and per value or array element, in a join's hash table.
_ROW_BYTES, _VALUE_BYTES = 64, 8

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a ``with`` block or decorated function on exit.

    Jobs that write all their results to tables use this so that a long-running application does not
    accumulate intermediate data. A DataFrame built inside the scope must not be used after it.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_active_scope.reset, _active_scope.set(cleanup_stack))
        yield


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder and return its fully qualified path.

    It is deleted when the active scope exits or, if there is none, when the application ends.
    """
    scope = _active_scope.get()
    if not scope:
        return create_application_folder(spark, label).qualified()
    folder = WorkingFolder(Folder(spark, shared_root(spark)), f"gustline-{label}")
    scope.callback(folder.remove)
    return folder.qualified()


def create_application_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty shared folder that is deleted when the application ends."""
    folder = WorkingFolder(Folder(spark, shared_root(spark)), f"gustline-{label}")
    folder.remove_on_exit()
    return folder


def materialize(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and return a scan of the result.

    This truncates the lineage and tolerates executor loss. Unlike an RDD checkpoint, it is
    columnar, computes its input only once, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_by(
    rows: DataFrame, key: str, n_buckets: int | None = None
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so grouping or joining by ``key`` needs no shuffle.

    The write does not shuffle either. Each task writes one file per bucket, so each input partition
    should contain only a few keys.
    """
    spark = rows.sparkSession
    table_name = f"gustline_scratch_{uuid.uuid4().hex}"
    n_buckets = min(
        n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    path = f"{create_scratch_folder(spark, 'buckets')}/rows"
    rows.write.bucketBy(n_buckets, key).saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a table. Dropping it keeps the files, so the scan remains valid.
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df), observation.get


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it is within the size limit.

    Broadcasting avoids shuffling the other side, however skewed. A larger table uses a shuffle
    join, where Spark can split skewed partitions because it is a plain scan, not an aggregate.
    """
    lookup_df, metrics = materialize_with_metrics(
        rows, fits=_within_broadcast_limit(rows)
    )
    return F.broadcast(lookup_df) if metrics["fits"] else lookup_df


def fits_broadcast(rows: DataFrame) -> bool:
    """Run an aggregation to check whether ``rows`` is small enough to broadcast."""
    return rows.agg(_within_broadcast_limit(rows)).first()[0]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size for a single join, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the join hash table size of ``rows``, or of each group."""
    return F.zeroifnull(
        F.sum(sum(map(_estimate_field_bytes, rows.schema), F.lit(_ROW_BYTES)))
    )


def _within_broadcast_limit(rows: DataFrame) -> Column:
    return broadcast_bytes(rows) <= broadcast_limit(rows.sparkSession)


def _estimate_field_bytes(field: StructField) -> Column | int:
    """Estimate a field's in-memory size, assuming structs and arrays hold fixed-width values."""
    if isinstance(field.dataType, StructType):
        return _VALUE_BYTES * (1 + len(field.dataType))
    if isinstance(field.dataType, StringType | BinaryType):
        return _VALUE_BYTES + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType):
        return _VALUE_BYTES * (1 + F.zeroifnull(F.array_size(field.name)))
    return _VALUE_BYTES


def shared_root(spark: SparkSession) -> str:
    """Return the root folder for scratch data. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )
