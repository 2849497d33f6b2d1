"""Cumulative window computations over a time series, run on the whole series or per time slice."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.clock import epoch
from gustline.model import TIME
from gustline.sources.scratch import lookup_table, materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class Fold(ABC):
    """Base class for accumulating a value over a series, ignoring nulls.

    :meth:`over` defines the result. The other methods compute the same result on a sliced series.
    """

    value: Column

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Compute each row's result over an ordered window of its entire series."""

    def inside(self, window: WindowSpec) -> Column:
        """Compute each row's partial result within its own slice."""
        return self.over(window)

    @abstractmethod
    def summary(self, backward: bool) -> Column:
        """Aggregate a slice into the summary that the other slices depend on."""

    @abstractmethod
    def outside(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a slice's carry-over from the other slices, using their ordered summaries."""

    def combine(self, partial_result: Column, carry: Column) -> Column:
        """Combine a row's partial result with the carry-over from the other slices."""
        return F.coalesce(partial_result, carry)

    def _time_of_value(self) -> Column:
        # Rows with a null timestamp have their own slice, so any constant works as a placeholder.
        return F.when(self.value.isNotNull(), F.coalesce(TIME, epoch()))


@dataclass(frozen=True)
class Latest(Fold):
    """The last non-null value in scan order, including the current row if ``inclusive``."""

    inclusive: bool = True

    def over(self, window: WindowSpec) -> Column:
        frame = (
            _cumulative_frame(window) if self.inclusive else _preceding_frame(window)
        )
        return F.last(self.value, ignorenulls=True).over(frame)

    def summary(self, backward: bool) -> Column:
        return (F.min_by if backward else F.max_by)(self.value, self._time_of_value())

    def outside(self, summary: Column, summary_window: WindowSpec) -> Column:
        return Latest(summary, inclusive=False).over(summary_window)


@dataclass(frozen=True)
class Filled(Latest):
    """Like :class:`Latest`, but also backfills leading nulls with the first non-null value."""

    def over(self, window: WindowSpec) -> Column:
        return F.coalesce(super().over(window), _first_non_null(self.value, window))

    def inside(self, window: WindowSpec) -> Column:
        return super().over(window)

    def summary(self, backward: bool) -> Column:
        first, last = super().summary(not backward), super().summary(backward)
        return F.struct(first.alias("first"), last.alias("last"))

    def outside(self, summary: Column, summary_window: WindowSpec) -> Column:
        carry = super().outside(summary["last"], summary_window)
        return F.coalesce(carry, _first_non_null(summary["first"], summary_window))


@dataclass(frozen=True)
class RunningTotal(Fold):
    """A cumulative sum from 0, including all rows at the current timestamp if ``inclusive``."""

    inclusive: bool = True

    def over(self, window: WindowSpec) -> Column:
        range_frame = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        frame = range_frame if self.inclusive else _preceding_frame(window)
        return F.zeroifnull(F.sum(self.value).over(frame))

    def summary(self, backward: bool) -> Column:
        return F.sum(self.value)

    def outside(self, summary: Column, summary_window: WindowSpec) -> Column:
        return RunningTotal(summary, inclusive=False).over(summary_window)

    def combine(self, partial_result: Column, carry: Column) -> Column:
        return partial_result + carry


def fold_unsliced(
    df: DataFrame, folds: Mapping[str, Fold], keys: Sequence[str], backward: bool
) -> DataFrame:
    """Add a column per fold, using a single window partitioned by ``keys``."""
    window = _ordered_window(keys, TIME, backward)
    return df.withColumns({name: fold.over(window) for name, fold in folds.items()})


def fold_sliced(
    df: DataFrame,
    folds: Mapping[str, Fold],
    keys: Sequence[str],
    backward: bool,
    slice_id: Column,
) -> DataFrame:
    """Compute the same result as :func:`fold_unsliced`, sorting per slice instead of per group.

    Partial results are materialized once, then scanned and joined to one carry-over row per slice.
    """
    slice_keys = [*keys, _SLICE]
    slice_window = _ordered_window(slice_keys, TIME, backward)
    summary_window = _ordered_window(keys, _SLICE, backward)
    partial_cols = {
        f"_inside_{name}": fold.inside(slice_window) for name, fold in folds.items()
    }
    partial_df = materialize(
        df.withColumn(_SLICE, slice_id).withColumns(partial_cols), "slices"
    )

    summaries_df = partial_df.groupBy(slice_keys).agg(
        *(fold.summary(backward).alias(name) for name, fold in folds.items())
    )
    carry_df = summaries_df.withColumns(
        {
            name: fold.outside(F.col(name), summary_window)
            for name, fold in folds.items()
        }
    )
    carry_df = lookup_table(
        carry_df.toDF(*(f"_outside_{name}" for name in carry_df.columns))
    )

    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_outside_{name}")) for name in slice_keys
    ]
    result_cols = {
        name: fold.combine(F.col(f"_inside_{name}"), F.col(f"_outside_{name}"))
        for name, fold in folds.items()
    }
    joined_df = partial_df.join(carry_df, join_conditions, "left")
    return joined_df.withColumns(result_cols).drop(
        _SLICE, *partial_cols, *carry_df.columns
    )


def _ordered_window(keys: Sequence[str], order_by: str, backward: bool) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        F.desc(order_by) if backward else F.asc(order_by)
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _first_non_null(value: Column, window: WindowSpec) -> Column:
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.first(value, ignorenulls=True).over(full_frame)
