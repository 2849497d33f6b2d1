"""Deduplication of rows that share a turbine id and timestamp.

Keeps the first row in ascending order of the given columns: numbers, then NaN, then null. The
remaining columns break ties, so the result never depends on input order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.model import KEY, MEASURES, TIME
from gustline.series.sizing import spread


def least_copies(
    rows: DataFrame,
    order_by: Sequence[str] = MEASURES,
    prefer: Sequence[Column] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate with a top-1 per key, which Spark also applies before the shuffle.

    Duplicates are therefore reduced map-side. The sort orders in ``prefer`` take precedence.
    ``within`` names columns derived from the key, so an existing partitioning by them is reused.
    """
    window = Window.partitionBy(*within, *KEY).orderBy(
        *prefer, *_total_order(rows, order_by)
    )
    ranked_df = rows.withColumn("_rank", F.row_number().over(window))
    return ranked_df.where(F.col("_rank") == 1).drop("_rank")


def first_copies(
    rows: DataFrame,
    order_by: Sequence[str],
    within: Sequence[Column | str],
    tasks: int | None,
) -> DataFrame:
    """Deduplicate by sorting each ``within`` group, so later windows reuse the shuffle and sort."""
    window = Window.partitionBy(*within).orderBy(TIME, *_total_order(rows, order_by))
    has_previous_row = F.lag(F.lit(True), default=False).over(window)
    is_duplicate = has_previous_row & F.lag(TIME).over(window).eqNullSafe(F.col(TIME))
    flagged_df = spread(rows, tasks, *within).withColumn("_repeats", is_duplicate)
    return flagged_df.where(~F.col("_repeats")).drop("_repeats")


def _total_order(rows: DataFrame, order_by: Sequence[str]) -> list[Column]:
    tiebreakers = (name for name in rows.columns if name not in (*KEY, *order_by))
    return [F.asc_nulls_last(name) for name in (*order_by, *tiebreakers)]
