"""Match the (turbine, time) keys of an incoming batch against a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.model import KEY
from gustline.series.sizing import KeyLoad, spread
from gustline.sources.scratch import fits_broadcast, lookup_table, materialize


def find_existing_keys(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Return a lookup table of the distinct keys in ``batch`` that already exist in ``target``.

    A small batch is broadcast to avoid shuffling ``target``. Otherwise the target keys are
    repartitioned according to their volume. They are nearly all unique, so deduplicating before
    that shuffle is worthwhile only if a hot key would overload a task.
    """
    batch_keys = materialize(batch.select(*KEY).dropna().distinct(), "keys")
    existing = target.select(*KEY).dropna()
    if fits_broadcast(batch_keys):
        batch_keys = F.broadcast(batch_keys)
    else:
        load = KeyLoad.of(existing)
        existing = spread(
            existing.distinct() if load.is_crowded else existing, load.tasks, *KEY
        )
        batch_keys = batch_keys.hint("merge")
    # Avoid a semi join, which Spark would push below the repartition that was sized for it.
    return lookup_table(existing.join(batch_keys, list(KEY)).distinct())


def filter_new_rows(
    batch: DataFrame, target: DataFrame, unique_keys: bool = False
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``target``. Null keys always count as new.

    Set ``unique_keys`` if ``target`` has one row per key. A single anti join is then enough,
    because only the batch can have a hot key, and Spark can split skewed partitions on that side.
    """
    existing = target.select(*KEY)
    if not unique_keys:
        existing = find_existing_keys(batch, target)
    elif fits_broadcast(existing):
        existing = F.broadcast(existing)
    return batch.join(existing, list(KEY), "left_anti").select(batch.columns)


def flag_existing_rows(
    rows: DataFrame, target: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    """Flag rows that match ``target`` on ``columns``. The join is null-safe and NaN equals NaN."""
    join_key = F.struct(*columns).alias("_values")
    existing = lookup_table(
        target.select(join_key).distinct().withColumn(name, F.lit(True))
    )
    joined = rows.select("*", join_key).join(existing, "_values", "left")
    return joined.select(*rows.columns, F.col(name).isNotNull().alias(name))
