"""The :class:`Series` class and decorators that let operators accept a Series or a DataFrame."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce, wraps
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gustline.functions.clock import truncate_to_hour
from gustline.model import DAY_KEY, HOUR, TIME, TURBINE
from gustline.series.copies import first_copies, least_copies
from gustline.series.density import Census, SkewedTurbines, Slicing
from gustline.series.folds import Fold, fold_sliced, fold_unsliced
from gustline.series.medians import exact_median
from gustline.series.sizing import spread, repartition_if_large, required_partitions
from gustline.sources.scratch import (
    lookup_table,
    materialize,
    materialize_by,
    shared_root,
)

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Series:
    """Readings split into ordinary turbines and skewed (``dense``) turbines, if any.

    Transformations on ordinary turbines are lazy. Those that need two passes over skewed turbines
    run eagerly and materialize the input of the second pass. ``is_settled`` means such a pass would
    not recompute a shuffle. ``tasks`` and ``dense_tasks`` are the shuffle partition counts of each
    path, or None to let Spark decide. ``is_clustered`` means the ordinary turbines are already
    partitioned by id.
    """

    ordinary: DataFrame
    dense: DataFrame | None = None
    dense_turbines: SkewedTurbines | None = None
    slicing: Slicing | None = None
    is_settled: bool = True
    tasks: int | None = None
    dense_tasks: int | None = None
    is_clustered: bool = False

    @classmethod
    def of(cls, readings: "Readings") -> "Series":
        """Detect skewed turbines and split ``readings``. Runs a Spark job over the id column."""
        if isinstance(readings, Series):
            return readings
        # Only skewed turbines need shared scratch storage, but always check for it so that a job
        # does not start failing when a turbine's data grows.
        shared_root(readings.sparkSession)
        skew_stats = Census.of(readings)
        skewed_turbines = skew_stats.dense_turbines
        return replace(
            (
                cls(*skewed_turbines.split(readings), skewed_turbines)
                if skewed_turbines
                else cls(readings)
            ),
            tasks=required_partitions(readings.sparkSession, skew_stats.ordinary_rows),
            dense_tasks=required_partitions(
                readings.sparkSession, skew_stats.dense_rows
            ),
        )

    @property
    def columns(self) -> list[str]:
        return self.ordinary.columns

    def frame(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        return (
            self.ordinary
            if self.dense is None
            else self.ordinary.unionByName(self.dense)
        )

    def route(self, ordinary_step: Step, skewed_step: Step) -> "Series":
        """Apply one step to ordinary turbines and its skew-safe equivalent to skewed ones."""
        skewed_df = None if self.dense is None else skewed_step(self.dense)
        return replace(self, ordinary=ordinary_step(self.ordinary), dense=skewed_df)

    def map(self, step: Step) -> "Series":
        """Apply a step that processes each turbine independently and needs no skew handling."""
        return self.route(step, step)

    def where(self, condition: Column) -> "Series":
        return self.map(lambda df: df.where(condition))

    def select(self, *columns: Column | str) -> "Series":
        return self.map(lambda df: df.select(*columns))

    def with_columns(self, columns: Mapping[str, Column]) -> "Series":
        return self.map(lambda df: df.withColumns(dict(columns)))

    def union(self, other: "Series") -> "Series":
        """Union with another subset of the same series."""
        combined = self.route(
            lambda df: df.unionByName(other.ordinary),
            lambda df: df.unionByName(other.dense),
        )
        return replace(
            combined,
            is_settled=self.is_settled and other.is_settled,
            is_clustered=False,
        )

    def clustered(self) -> "Series":
        """Repartition ordinary turbines by id once, for reuse by later aggregations and windows."""
        if self.is_clustered:
            return self
        return replace(
            self, ordinary=spread(self.ordinary, self.tasks, TURBINE), is_clustered=True
        )

    def aggregate(self, by: Sequence[Column | str], *aggregates: Column) -> "Series":
        """Aggregate by turbine and ``by``, reusing the partitioning of ordinary turbines."""
        aggregated = self.map(lambda df: df.groupBy(TURBINE, *by).agg(*aggregates))
        return replace(aggregated, is_settled=False)

    def per_hour(self, aggregates: Mapping[str, Column]) -> "Series":
        """Aggregate to one row per turbine and clock hour, with a column per aggregate function.

        Most turbines have about as many hours as readings, so ``groupBy`` would hold them all in
        two hash tables. Clustered data uses one sort instead, which later windows and joins reuse.
        """

        def aggregate_with_group_by(df: DataFrame) -> DataFrame:
            agg_exprs = (value.alias(name) for name, value in aggregates.items())
            return df.groupBy(TURBINE, truncate_to_hour()).agg(*agg_exprs)

        def aggregate_with_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(TURBINE, HOUR).orderBy(TIME)
            full_frame = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            agg_exprs = (
                value.over(full_frame).alias(name) for name, value in aggregates.items()
            )
            rank = F.row_number().over(window).alias("_rank")
            ranked_df = df.withColumn(HOUR, truncate_to_hour()).select(
                TURBINE, HOUR, *agg_exprs, rank
            )
            return ranked_df.where(F.col("_rank") == 1).drop("_rank")

        hourly = self.route(
            aggregate_with_window if self.is_clustered else aggregate_with_group_by,
            aggregate_with_group_by,
        )
        return replace(hourly, is_settled=False)

    def regroup(self, *keys: str) -> GroupedData:
        """Group hourly rows across turbines, using as many partitions as the readings needed.

        In a large fleet, neighbouring turbines are in different partitions, so their hourly rows
        are not combined map-side. The keys should include the hour, so that a group has at most
        one row per turbine.
        """
        num_partitions = max(self.tasks or 0, self.dense_tasks or 0)
        return repartition_if_large(self.frame(), num_partitions, *keys).groupBy(*keys)

    def join(
        self, lookup_df: DataFrame, by: Sequence[str] = (), how: str = "inner"
    ) -> "Series":
        """Join a lookup table that has one row per turbine and value of ``by``.

        Ordinary turbines keep their partitioning. Skewed turbines avoid a shuffle by id by joining
        only the small subset of the lookup table that matches them.
        """
        join_keys = [TURBINE, *by]

        def join_skewed(df: DataFrame) -> DataFrame:
            _, skewed_lookup_df = self.dense_turbines.split(lookup_df)
            return df.join(lookup_table(skewed_lookup_df), join_keys, how)

        return self.route(lambda df: df.join(lookup_df, join_keys, how), join_skewed)

    def store(self) -> "Series":
        """Materialize all rows for a caller that will read them several times.

        A large series stays clustered, so later passes do not need to shuffle it again.
        """
        if self.is_clustered and self.tasks:
            materialize_bucketed = partial(
                materialize_by, key=TURBINE, n_buckets=self.tasks
            )
            return replace(
                self.route(materialize_bucketed, materialize), is_settled=True
            )
        return replace(self.map(materialize), is_settled=True, is_clustered=False)

    def settle(self) -> "Series":
        """Materialize the skewed rows if later passes would otherwise recompute a shuffle."""
        if self.dense is None or self.is_settled:
            return self
        return replace(self, dense=materialize(self.dense), is_settled=True)

    def with_slicing(self) -> "Series":
        """Choose the time slice length for the skewed rows, unless there are none or it is set."""
        if self.dense is None or self.slicing:
            return self
        return replace(self, slicing=Slicing.of(self.dense))

    def one_per_time(self, order_by: Sequence[str]) -> "Series":
        """Deduplicate by turbine and time, keeping the first row by ``order_by`` (nulls last)."""
        series = self.with_slicing()
        deduplicate_unsliced = partial(
            first_copies, order_by=order_by, within=[TURBINE], tasks=self.tasks
        )
        if series.slicing and series.slicing.is_crowded:
            # Time slices cannot split duplicates of one reading. Deduplicate first, then check for
            # skew again, as the duplicates may have been its only cause.
            deduplicated = Series.of(
                materialize(least_copies(series.dense, order_by), "survivors")
            )
            num_partitions = (self.tasks or 0) + (deduplicated.tasks or 0) or None
            ordinary_df = deduplicate_unsliced(
                series.ordinary.unionByName(deduplicated.ordinary), tasks=num_partitions
            )
            return replace(
                deduplicated,
                ordinary=ordinary_df,
                tasks=num_partitions,
                is_clustered=True,
            )

        def deduplicate_sliced(df: DataFrame) -> DataFrame:
            partition_cols = [TURBINE, series.slicing.number()]
            return first_copies(df, order_by, partition_cols, self.dense_tasks)

        return replace(
            series.route(deduplicate_unsliced, deduplicate_sliced),
            is_settled=False,
            is_clustered=True,
        )

    def scan(
        self, folds: Mapping[str, Fold], daily: bool = False, backward: bool = False
    ) -> "Series":
        """Add a column per fold, accumulated over each turbine's series in time order.

        Null timestamps count as the earliest. ``daily`` resets on every ``reading_date``, and
        ``backward`` accumulates in descending time order.
        """
        keys = _group_keys(daily)
        series = self._sized().with_slicing()
        scanned = series.route(
            lambda df: fold_unsliced(df, folds, keys, backward),
            lambda df: fold_sliced(df, folds, keys, backward, series.slicing.number()),
        )
        return replace(scanned, is_settled=True)

    def with_stats(self, stats: Mapping[str, Column], daily: bool = False) -> "Series":
        """Add per-turbine aggregates to each row, computed per ``reading_date`` if ``daily``.

        Rows with a null grouping key (id or date) get null statistics.
        """
        keys = _group_keys(daily)
        agg_exprs = [stat.alias(name) for name, stat in stats.items()]
        return self._annotate(stats, keys, lambda df: df.groupBy(keys).agg(*agg_exprs))

    def with_median(self, name: str, value: Column, daily: bool = False) -> "Series":
        """Like :meth:`with_stats`, for an exact median, whose aggregation state is unbounded."""
        keys = _group_keys(daily)
        compute_medians = partial(exact_median, keys=keys, value=value, name=name)
        return self._annotate({name: F.median(value)}, keys, compute_medians)

    def _annotate(
        self, stats: Mapping[str, Column], keys: list[str], summarise: Step
    ) -> "Series":
        def add_stats_with_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(keys)
            keys_not_null = reduce(and_, (F.col(key).isNotNull() for key in keys))
            return df.withColumns(
                {
                    name: F.when(keys_not_null, stat.over(window))
                    for name, stat in stats.items()
                }
            )

        def add_stats_with_join(df: DataFrame) -> DataFrame:
            return df.join(lookup_table(summarise(df)), keys, "left")

        return self._sized().settle().route(add_stats_with_window, add_stats_with_join)

    def _sized(self) -> "Series":
        """Repartition before a window whose own shuffle could have too few partitions."""
        return self.clustered() if self.tasks else self


Readings = DataFrame | Series


def series_operator(operator: Callable[..., Series]) -> Callable[..., Readings]:
    """Wrap a :class:`Series` operator so that, given a DataFrame, it returns a DataFrame.

    Chaining operators on a ``Series`` runs skew detection and shuffles the readings only once.
    """

    @wraps(operator)
    def wrapper(readings: Readings, *args, **kwargs) -> Readings:
        result = operator(Series.of(readings), *args, **kwargs)
        return result if isinstance(readings, Series) else result.frame()

    return wrapper


def per_turbine(operator: Callable[..., DataFrame]) -> Callable[..., Readings]:
    """Let a DataFrame operator that processes turbines independently accept a :class:`Series`."""

    @wraps(operator)
    def wrapper(readings: Readings, *args, **kwargs) -> Readings:
        if isinstance(readings, Series):
            return readings.map(lambda df: operator(df, *args, **kwargs))
        return operator(readings, *args, **kwargs)

    return wrapper


def as_frame(readings: Readings) -> DataFrame:
    """Convert a Series to a DataFrame. A DataFrame is returned unchanged."""
    return readings.frame() if isinstance(readings, Series) else readings


def as_series(readings: Readings) -> Series:
    """Wrap a DataFrame in a Series without skew detection. A Series is returned unchanged."""
    return readings if isinstance(readings, Series) else Series(readings)


def aggregate_per_hour(
    readings: Readings, aggregates: Mapping[str, Column]
) -> Readings:
    """Apply :meth:`Series.per_hour`. A DataFrame is aggregated without skew detection."""
    hourly = as_series(readings).per_hour(aggregates)
    return hourly if isinstance(readings, Series) else hourly.frame()


def aggregate_per_turbine(
    readings: Readings, by: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate by turbine and ``by``. Partial aggregation makes skew detection unnecessary."""
    return as_series(readings).aggregate(by, *aggregates).frame()


def join_per_turbine(
    summary: Readings, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join hourly or daily rows to a turbine lookup table, reusing their partitioning by id."""
    return as_series(summary).join(lookup_df, how=how).frame()


def _group_keys(daily: bool) -> list[str]:
    return list(DAY_KEY) if daily else [TURBINE]
