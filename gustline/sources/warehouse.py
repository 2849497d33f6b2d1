"""Publish DataFrames as Parquet tables in a catalog namespace.

Writes are fully staged before they modify published data, so a failed write leaves it readable:

- A full overwrite goes to the table's inactive directory, ``a`` or ``b``, and the catalog is then
  pointed at it. The previous version is retained for running queries until the next overwrite.
- Partitions are replaced by Spark's dynamic overwrite, which stages them and then renames each.

Unless documented otherwise, writes are idempotent and can be retried without losing or duplicating
rows. Parquet has no transactions, so a table must have one writer at a time, and a reader may see
some partitions of a merge before the others.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.errors import MissingTableError, UsageError, require_text
from gustline.model import DATE
from gustline.sources.folders import Folder
from gustline.sources.scratch import (
    broadcast_bytes,
    broadcast_limit,
    fits_broadcast,
    materialize,
)

BATCH = "batch_id"
BATCH_BUCKET = "batch_lane"
# Batches share this many partitions per date, which bounds the file count for each date.
NUM_BATCH_BUCKETS = 8

Partitions = Collection[date | int | str]

# Marker files for a directory's table version, a completed catalog registration, and a staged
# write that needs no recovery. Spark's ``_SUCCESS`` is unreliable because clusters may disable it.
_VERSION = "_VERSION_"
_COMPLETE = "_COMPLETE"
_SETTLED = "_SETTLED"

_DATA_FILES = "{*.parquet,*=*/*.parquet,*=*/*=*/*.parquet}"

# Changes up to this fraction of the existing rows do not justify a full shuffle.
_SMALL_CHANGE_RATIO = 0.1


@dataclass(frozen=True)
class StagedTable:
    """A table version that is fully written but not yet visible to readers."""

    table: str
    version: int
    rows: DataFrame
    row_count: int
    partition_by: Sequence[str]
    partitions: list[Row]


class Warehouse:
    """Manage the tables in a namespace, creating the namespace if it does not exist.

    Each table is stored in a directory named after it under ``location``, which defaults to the
    namespace's catalog location. Tables that exist in storage but not in the catalog, such as after
    restarting a session without a metastore, are re-registered.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        require_text(
            namespace=namespace, **({} if location is None else {"location": location})
        )
        if not re.fullmatch(r"\w+(\.\w+)?", namespace, re.ASCII):
            raise UsageError(f"Not a valid namespace: {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        self._registering = Lock()
        requested_uri = location and Folder(spark, str(location)).qualified()
        location_clause = f" LOCATION {requested_uri!r}" if requested_uri else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{location_clause}")
        self._root = Folder(
            spark, unquote(spark.catalog.getDatabase(namespace).locationUri)
        )
        self.location = self._root.qualified()
        if requested_uri and requested_uri != self.location:
            raise UsageError(
                f"Namespace {namespace} lies in {self.location}, not in {requested_uri}"
            )

    def name(self, table: str) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{self.namespace}.{table}"

    def folder(self, table: str) -> Folder:
        """Return the directory that contains all versions of a table."""
        return self._root.child(table)

    def path(self, table: str) -> str:
        """Return the data path of the published version."""
        return self._files(table, self._version(table)).path

    def exists(self, table: str) -> bool:
        with self._registering:
            version = self._version(table)
            data_dir = self._files(table, version)
            is_current = not version or data_dir.holds(_COMPLETE)
            if is_current and self.spark.catalog.tableExists(self.name(table)):
                return True
            return self._register_again(table, data_dir)

    def read(self, table: str) -> DataFrame:
        """Read a table, raising :class:`MissingTableError` if it does not exist."""
        if not self.exists(table):
            raise MissingTableError(f"Table {self.name(table)} does not exist")
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def read_days(self, table: str, dates: Partitions) -> DataFrame:
        """Read the rows for the given dates, pruning all other partitions."""
        return self.read_partitions(table, DATE, dates)

    def read_partitions(self, table: str, by: str, values: Partitions) -> DataFrame:
        """Read the rows whose partition column ``by`` matches one of ``values``."""
        return _filter_partitions(self.read(table), by, values)

    def row_counts(self, *tables: str) -> dict[str, int]:
        """Count each table's rows in one job that reads no columns. Missing tables count as 0."""
        counts = dict.fromkeys(tables, 0)
        count_dfs = [
            self.read(t).select(F.lit(t), F.count("*"))
            for t in tables
            if self.exists(t)
        ]
        if count_dfs:
            counts.update(reduce(DataFrame.union, count_dfs).collect())
        return counts

    def link(self, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as an external source table without copying them."""
        self.spark.catalog.createTable(self.name(table), path, "parquet", schema)

    def overwrite(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table's data and schema with ``df``, which may be derived from that table."""
        self.publish(self.stage(table, df, partition_by))

    def stage(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StagedTable:
        """Write the next version of a table without modifying the published version."""
        # Also repoints the catalog if a failed job left it on the inactive directory.
        self.exists(table)
        version = self._version(table) + 1
        path = self._files(table, version).path
        row_count, partitions = _write(df, path, partition_by, "overwrite", "static")
        staged_df = self.spark.read.schema(df.schema).parquet(path)
        return StagedTable(
            table, version, staged_df, row_count, partition_by, partitions
        )

    def publish(self, *staged_tables: StagedTable) -> None:
        """Publish staged table versions without moving any data."""
        for staged in staged_tables:
            data_dir = self._files(staged.table, staged.version)
            with self._registering:
                data_dir.mark(f"{_VERSION}{staged.version}")
                self._register(
                    staged.table, data_dir, staged.rows.schema, staged.partition_by
                )
                self._add_partitions(
                    staged.table, staged.partition_by, staged.partitions
                )
                data_dir.mark(_COMPLETE)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table. New columns extend the schema and are null for existing rows.

        Not idempotent: a retry duplicates the rows. Use :meth:`put_batch` for safe retries.
        """
        if self.exists(table):
            self._write_into(table, df, "append")
        else:
            self.overwrite(table, df, partition_by)

    def put_batch(
        self, table: str, df: DataFrame, batch_id: int, dates: Partitions | None = None
    ) -> None:
        """Like :meth:`append`, but idempotent: a retried batch replaces its previous attempt.

        Each batch gets its own partition unless it has a ``reading_date`` column. In that case it
        is assigned to a bucket within each of its ``dates`` and merged with the batches already
        there. This bounds the file count per date, and a batch rewrites only part of each date.
        """
        batch_df = df.withColumn(BATCH, F.lit(batch_id).cast("int"))
        partition_by = [BATCH]
        if DATE in df.columns:
            batch_df = batch_df.withColumn(
                BATCH_BUCKET, F.lit(batch_id % NUM_BATCH_BUCKETS)
            )
            partition_by = [DATE, BATCH_BUCKET]
        if not self.exists(table):
            return self.overwrite(table, batch_df, partition_by)
        self.recover(table)
        if DATE in df.columns:
            existing_df = self.read_days(
                table, distinct_dates(df) if dates is None else dates
            )
            previous_df = existing_df.where(
                f"{BATCH_BUCKET} = {batch_id % NUM_BATCH_BUCKETS} AND {BATCH} != {batch_id}"
            )
            batch_df = cluster_by_date(
                previous_df.unionByName(batch_df, allowMissingColumns=True)
            )
        self._write_into(table, batch_df, "overwrite")

    def add_columns(self, table: str, schema: StructType) -> None:
        """Add any columns in ``schema`` that the table lacks, without rewriting data files."""
        existing_types = {
            name.lower(): dtype for name, dtype in self.read(table).dtypes
        }
        new_fields = StructType()
        for field in schema.toNullable():
            existing_type = existing_types.get(field.name.lower())
            if existing_type is None:
                new_fields.add(field)
            elif existing_type != field.dataType.simpleString():
                raise TypeError(
                    f"{self.name(table)} stores {field.name} as {existing_type}"
                )
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD COLUMNS ({new_fields.toDDL()})"
            )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        check_keys: bool = True,
        is_clustered: bool = False,
    ) -> None:
        """Upsert ``df`` on ``keys``: replace matching rows, insert new ones and delete nothing.

        If ``df`` has a ``reading_date``, which must be determined by the keys, only the affected
        dates are rewritten. Null or duplicate keys raise ``ValueError`` before anything is
        written; callers that have already validated them can disable ``check_keys`` to skip a scan.
        Set ``is_clustered`` if ``df`` is clustered by date to create the table without a rebalance.
        """
        if check_keys:
            _require_unique_keys(df, keys)
        if not self.exists(table):
            if is_clustered:
                return self.overwrite(table, df, [DATE])
        elif DATE not in keys and self._partition_columns(table) == [DATE]:
            keys = [*keys, DATE]
        self.replace(table, df, scope=df.select(*keys))

    def replace(
        self,
        table: str,
        df: DataFrame,
        scope: DataFrame,
        partitions: Partitions | None = None,
        by: str = DATE,
    ) -> None:
        """Delete existing rows that match ``scope`` on all of its columns, and insert ``df``.

        A new table is partitioned by the column ``by``, if present. Only ``partitions`` are
        written, once each. They must cover all deleted and inserted rows, and default to the
        partitions in ``df``. If ``scope`` has the partition column, they may be written in groups.
        """
        if not self.exists(table):
            partition_by = [by] if by in df.columns else []
            return self.overwrite(
                table, df.hint("rebalance", by) if partition_by else df, partition_by
            )
        if self._partition_columns(table) != [by]:
            return self.overwrite(table, _merge_rows(self.read(table), df, scope))

        self.recover(table)
        partitions = distinct_values(df, by) if partitions is None else partitions
        if partitions:
            written = set()
            for merged_df in self._merges(table, df, scope, partitions, by):
                written |= {
                    value
                    for (value,) in self._write_into(table, merged_df, "overwrite")
                }
            self._clear(table, by, set(map(str, partitions)) - written)

    def recover(self, table: str) -> None:
        """Complete a merge that failed while Spark was committing its partitions.

        Uncommitted partitions remain in Spark's staging directory. Call this before deriving data
        from a table that is a merge target.
        """
        data_dir = self._files(table, self._version(table))
        for staging_dir in map(data_dir.child, data_dir.names(".spark-staging-*")):
            if staging_dir.holds("*=*") and not staging_dir.holds(
                f"{{_temporary,{_SETTLED}}}"
            ):
                reader = self.spark.read.option("basePath", staging_dir.path)
                self._write_into(
                    table, reader.parquet(f"{staging_dir.path}/*=*"), "overwrite"
                )
                self.spark.catalog.recoverPartitions(self.name(table))
                staging_dir.mark(_SETTLED)

    def _merges(
        self,
        table: str,
        df: DataFrame,
        scope: DataFrame,
        partitions: Partitions,
        by: str,
    ) -> Iterator[DataFrame]:
        """Yield the merged partition contents as one or more groups to write sequentially.

        Existing rows are already clustered by partition, so a small change avoids shuffling them.
        If it exceeds the broadcast limit, partitions are grouped so that each group's scope fits.
        """
        existing_df = self.read_partitions(table, by, partitions)
        can_broadcast = fits_broadcast(scope)
        if (
            can_broadcast
            or by not in scope.columns
            or scope.count() > _SMALL_CHANGE_RATIO * existing_df.count()
        ):
            yield _merge_and_rebalance(existing_df, df, scope, by, can_broadcast)
            return
        # Every group reads both inputs, which may depend on partitions an earlier group overwrites.
        df, scope = materialize(df, "changes"), materialize(scope, "scope")
        for group, can_broadcast in _group_partitions_for_broadcast(
            scope, partitions, by
        ):
            group_dfs = (
                _filter_partitions(input_df, by, group)
                for input_df in (self.read(table), df, scope)
            )
            yield _merge_and_rebalance(*group_dfs, by, can_broadcast)

    def _version(self, table: str) -> int:
        """Return the published version number, or 0 for unversioned files in the table root."""
        markers = self.folder(table).names(f"{{a,b}}/{_VERSION}*")
        return max(
            (int(marker.removeprefix(_VERSION)) for marker in markers), default=0
        )

    def _files(self, table: str, version: int) -> Folder:
        return self.folder(
            f"{table}/{'a' if version % 2 else 'b'}" if version else table
        )

    def _clear(self, table: str, by: str, values: Partitions) -> None:
        """Truncate partitions that have no remaining rows, since dynamic overwrite skips them."""
        for value in values:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name(table)} PARTITION ({by} = '{value}') "
                "BY NAME SELECT * FROM {nothing}",
                nothing=self.spark.createDataFrame(
                    [], self.read(table).drop(by).schema
                ).limit(0),
            )

    def _write_into(self, table: str, df: DataFrame, mode: str) -> list[Row]:
        """Append to or overwrite the partitions present in ``df``, and return those partitions."""
        self.add_columns(table, df.schema)
        partition_by = self._partition_columns(table)
        _, partitions = _write(df, self.path(table), partition_by, mode, "dynamic")
        self._add_partitions(table, partition_by, partitions)
        self.spark.catalog.refreshTable(self.name(table))
        return partitions

    def _add_partitions(
        self, table: str, by: Sequence[str], partitions: list[Row]
    ) -> None:
        def format_partition_spec(values: Row) -> str:
            literals = ("NULL" if value is None else repr(value) for value in values)
            return f"PARTITION ({', '.join(map('{} = {}'.format, by, literals))})"

        if clauses := " ".join(map(format_partition_spec, partitions)):
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {clauses}"
            )

    def _partition_columns(self, table: str) -> list[str]:
        lines = [
            row.col_name
            for row in self.spark.sql(f"DESCRIBE {self.name(table)}").collect()
        ]
        return lines[lines.index("# col_name") + 1 :] if "# col_name" in lines else []

    def _register(
        self, table: str, data_dir: Folder, schema: StructType, by: Sequence[str]
    ) -> None:
        """Register ``data_dir`` as a table. Tables are external, so dropping one keeps its data."""
        partition_clause = f"PARTITIONED BY ({', '.join(by)})" if by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({schema.toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {data_dir.path!r}"
        )

    def _register_again(self, table: str, data_dir: Folder) -> bool:
        is_committed = data_dir.holds(
            f"{{{_VERSION}*,{_COMPLETE},_spark_metadata/[0-9]*}}"
        )
        # If a merge failed while committing the only partition, infer the schema from staged files.
        candidates = [
            data_dir,
            *map(data_dir.child, data_dir.names(".spark-staging-*")),
        ]
        sample_dir = next(
            (folder for folder in candidates if folder.holds(_DATA_FILES)), None
        )
        if not (is_committed and sample_dir):
            return False
        reader = self.spark.read.options(mergeSchema="true", basePath=sample_dir.path)
        schema = reader.parquet(
            sample_dir.path if sample_dir is data_dir else f"{sample_dir.path}/*=*"
        ).schema
        trailing_columns = (name for name in schema.names[-2:] if name.isidentifier())
        by = [
            name
            for name in trailing_columns
            if sample_dir.holds(f"{{{name}=*,*=*/{name}=*}}")
        ]
        self._register(table, data_dir, schema, by)
        if by:
            self.spark.catalog.recoverPartitions(self.name(table))
        data_dir.mark(_COMPLETE)
        return True


def distinct_values(df: DataFrame, column: str) -> list[str]:
    """Collect sorted, distinct partition values as strings. Bounded by the partition count."""
    values = F.sort_array(F.collect_list(column)).cast("array<string>")
    return df.select(column).distinct().agg(values).first()[0]


def distinct_dates(df: DataFrame) -> list[str]:
    """Collect sorted, distinct dates as ISO strings. Low cardinality keeps the result small."""
    return distinct_values(df, DATE)


def cluster_by_date(df: DataFrame) -> DataFrame:
    """Rebalance for a date-partitioned write, avoiding small files and splitting skewed dates."""
    return df.hint("rebalance", DATE)


def _write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    overwrite_mode: str,
) -> tuple[int, list[Row]]:
    """Write ``df`` as Parquet and return the row count and the partition values written."""
    observation = Observation()
    metrics = [F.count("*").alias("rows")]
    if partition_by:
        partitions_type = (
            f"array<struct<{', '.join(f'{name}: string' for name in partition_by)}>>"
        )
        metrics.append(
            F.collect_set(F.struct(*partition_by))
            .cast(partitions_type)
            .alias("partitions")
        )
    writer = (
        df.observe(observation, *metrics).write.mode(mode).partitionBy(*partition_by)
    )
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(path)
    return observation.get["rows"], observation.get.get("partitions", [])


def _merge_rows(
    existing_df: DataFrame, updates_df: DataFrame, scope: DataFrame
) -> DataFrame:
    unchanged_df = existing_df.join(scope, scope.columns, "left_anti").select(
        existing_df.columns
    )
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)


def _merge_and_rebalance(
    existing_df: DataFrame,
    updates_df: DataFrame,
    scope: DataFrame,
    by: str,
    can_broadcast: bool,
) -> DataFrame:
    if can_broadcast:
        return _merge_rows(
            existing_df, updates_df.hint("rebalance", by), F.broadcast(scope)
        )
    return _merge_rows(existing_df, updates_df, scope).hint("rebalance", by)


def _group_partitions_for_broadcast(
    scope: DataFrame, partitions: Partitions, by: str
) -> list[tuple[list[str], bool]]:
    """Return partition groups, each paired with whether its ``scope`` rows can be broadcast."""
    max_bytes = broadcast_limit(scope.sparkSession)
    sizes = dict(
        scope.groupBy(F.col(by).cast("string")).agg(broadcast_bytes(scope)).collect()
    )
    groups, oversized, remaining_bytes = [], [], -1
    for value in sorted(set(map(str, partitions))):
        size = sizes.get(value, 0)
        if size > max_bytes:
            oversized.append(value)
            continue
        if size > remaining_bytes:
            groups.append([])
            remaining_bytes = max_bytes
        groups[-1].append(value)
        remaining_bytes -= size
    return [(group, True) for group in groups] + (
        [(oversized, False)] if oversized else []
    )


def _filter_partitions(df: DataFrame, by: str, values: Partitions) -> DataFrame:
    dtype = df.schema[by].dataType.simpleString()
    literals = ", ".join(f"CAST({str(value)!r} AS {dtype})" for value in values)
    return df.where(f"{by} IN ({literals})" if literals else "false")


def _require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    is_invalid = reduce(
        lambda acc, name: acc | F.col(name).isNull(), keys, F.col("count") > 1
    )
    if invalid_count := df.groupBy(*keys).count().where(is_invalid).count():
        raise ValueError(
            f"Cannot merge by {', '.join(keys)}: {invalid_count} null or repeated keys"
        )
