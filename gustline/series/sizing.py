"""Size shuffle partitions by row count.

Spark coalesces small partitions but never adds any, and it measures them by compressed size.
Readings are many times larger in memory, so partitions would grow with the data until they spill.
"""

import math
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.model import KEY
from gustline.series.density import sample_keys, task_rows
from gustline.session import scoped_settings

SHUFFLE_ROWS_SETTING = "spark.gustline.shuffleRowsPerTask"
DEFAULT_SHUFFLE_ROWS = 750_000


@dataclass(frozen=True)
class KeyLoad:
    """Partition count and key skew estimates for a shuffle by turbine and time.

    ``is_crowded`` is true if the duplicates of a single key exceed the per-task row limit.
    """

    tasks: int | None
    is_crowded: bool

    @classmethod
    def of(cls, df: DataFrame) -> "KeyLoad":
        """Estimate the partition count and skew in one job that reads only the key columns."""
        spark = df.sparkSession
        sampled_keys, samples_per_task = sample_keys(df.select(*KEY))
        key_counts = sampled_keys.groupBy(*KEY).count()
        total, max_count = key_counts.agg(
            F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
        ).first()
        return cls(
            required_partitions(spark, total * task_rows(spark) / samples_per_task),
            max_count > samples_per_task,
        )


def estimate_coalesced_partitions(spark: SparkSession) -> int:
    """Estimate how many partitions remain after Spark coalesces a small shuffle."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(partitions, spark.sparkContext.defaultParallelism)


def required_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Return the partition count for ``row_count`` rows, rounded up to full task waves.

    Returns None if Spark's default partitioning is sufficient.
    """
    rows_per_task = int(spark.conf.get(SHUFFLE_ROWS_SETTING, str(DEFAULT_SHUFFLE_ROWS)))
    tasks_per_wave = estimate_coalesced_partitions(spark)
    n_waves = math.ceil(row_count / rows_per_task / tasks_per_wave)
    return n_waves * tasks_per_wave if n_waves > 1 else None


def spread(df: DataFrame, tasks: int | None, *keys: Column | str) -> DataFrame:
    """Hash-partition by ``keys``, using a partition count from :func:`required_partitions`."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def repartition_if_large(
    df: DataFrame, tasks: int | None, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` if ``tasks`` is set.

    Use before an operation on the same keys whose own shuffle could have too few partitions.
    """
    return spread(df, tasks, *keys) if tasks else df


def repartition_by_range(
    df: DataFrame, tasks: int | None, *keys: Column | str
) -> DataFrame:
    """Like :func:`spread`, but with range partitioning."""
    return (
        df.repartitionByRange(tasks, *keys) if tasks else df.repartitionByRange(*keys)
    )


def scan_parallelism(spark: SparkSession, tasks: int | None) -> AbstractContextManager:
    """Return a context manager in which large file scans use at least ``tasks`` partitions."""
    return scoped_settings(
        spark, {"spark.sql.files.minPartitionNum": str(tasks)} if tasks else {}
    )
