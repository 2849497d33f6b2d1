"""Skew detection: find turbines that exceed the per-task row limit and choose their slice length.

Row counts are estimated from a small sample of the keys, as in Spark's range partitioning. The
estimates only affect partitioning: every row is processed, and the result is the same either way.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import SECONDS_PER_MINUTE, period_index
from gustline.model import KEY, TIME, TURBINE
from gustline.sources.scratch import lookup_table, materialize

TASK_ROWS_SETTING = "spark.gustline.maxSeriesRowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Keys sampled per full task of rows. Near the limit, this gives a sampling error of about 6%.
SAMPLES_PER_TASK = 256
# Up to this many ids go in an IN filter, which is pushed down to the scan. Larger sets use a join.
MAX_LISTED_TURBINES = 1_000

# Candidate slice lengths, from one second (at most a million distinct timestamps) to half a year.
SLICE_SECONDS = (1, *(SECONDS_PER_MINUTE * 4**exponent for exponent in range(10)))
# Slices are hash partitioned, so the load is only balanced if each task gets several.
SLICES_PER_TASK = 8


@dataclass(frozen=True)
class SkewedTurbines:
    """The ids, possibly null, of the turbines that exceed the per-task row limit."""

    ids: tuple[int | None, ...] | DataFrame

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split any DataFrame with a turbine id column into (ordinary, skewed) rows."""
        turbine_id = F.col(TURBINE)
        if isinstance(self.ids, DataFrame):
            join_condition = turbine_id.eqNullSafe(F.col("_dense_id"))
            return df.join(self.ids, join_condition, "left_anti"), df.join(
                self.ids, join_condition, "left_semi"
            )
        is_skewed = turbine_id.isNotNull() & turbine_id.isin(
            [id_ for id_ in self.ids if id_ is not None]
        )
        if None in self.ids:
            is_skewed |= turbine_id.isNull()
        return df.where(~is_skewed), df.where(is_skewed)


@dataclass(frozen=True)
class Census:
    """Skew statistics: the skewed turbines, if any, and estimated ordinary and skewed row counts."""

    dense_turbines: SkewedTurbines | None
    ordinary_rows: float
    dense_rows: float

    @classmethod
    def of(cls, readings: DataFrame) -> "Census":
        """Estimate the statistics in one Spark job that reads only the id column."""
        sample_df, samples_per_task = sample_keys(readings.select(TURBINE))
        counts_df = sample_df.groupBy(TURBINE).count()
        is_skewed = F.col("count") > samples_per_task
        # All ordinary turbines form one group, which sorts before the skewed ones.
        group_cols = is_skewed.alias("is_dense"), F.when(
            is_skewed, F.col(TURBINE)
        ).alias("_dense_id")
        estimated_rows = F.sum("count") * (
            task_rows(readings.sparkSession) / samples_per_task
        )
        groups_df = counts_df.groupBy(*group_cols).agg(estimated_rows.alias("rows"))
        collected_groups = groups_df.orderBy("is_dense").take(MAX_LISTED_TURBINES + 2)
        ordinary_count = sum(
            group.rows for group in collected_groups if not group.is_dense
        )
        skewed_counts = {
            group["_dense_id"]: group.rows
            for group in collected_groups
            if group.is_dense
        }
        if len(skewed_counts) > MAX_LISTED_TURBINES:
            skewed_df = materialize(groups_df.where("is_dense"), "dense")
            skewed_turbines = SkewedTurbines(
                lookup_table(skewed_df.select("_dense_id"))
            )
            return cls(
                skewed_turbines, ordinary_count, skewed_df.agg(F.sum("rows")).first()[0]
            )
        skewed_turbines = (
            SkewedTurbines(tuple(skewed_counts)) if skewed_counts else None
        )
        return cls(skewed_turbines, ordinary_count, sum(skewed_counts.values()))


@dataclass(frozen=True)
class Slicing:
    """The time slice length used to partition skewed turbines.

    ``is_crowded`` means a single second exceeds the per-task row limit, for example because one
    reading is heavily duplicated.
    """

    seconds: int
    is_crowded: bool

    @classmethod
    def of(cls, skewed_df: DataFrame) -> "Slicing":
        """Choose the longest slice length that fits several slices per task, in one Spark job."""
        sample_df, samples_per_task = sample_keys(skewed_df.select(*KEY))
        candidates_df = sample_df.withColumn(
            "seconds", F.explode(F.lit(list(SLICE_SECONDS)))
        )
        counts_df = candidates_df.groupBy(
            "seconds", TURBINE, period_index(TIME, F.col("seconds"))
        ).count()
        max_counts = dict(counts_df.groupBy("seconds").max("count").collect())
        # Rows within the shortest slice, such as duplicates of a reading, cannot be split further.
        baseline_count = max_counts.get(SLICE_SECONDS[0], 0)
        count_limit = baseline_count + samples_per_task / SLICES_PER_TASK
        seconds = max(
            length
            for length in SLICE_SECONDS
            if max_counts.get(length, 0) <= count_limit
        )
        return cls(seconds, is_crowded=baseline_count > samples_per_task)

    def number(self) -> Column:
        """Return a row's slice index, which is non-decreasing in time and null for a null time."""
        return period_index(TIME, self.seconds)


def task_rows(spark: SparkSession) -> int:
    """Return the configured per-task row limit for a single group."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def sample_keys(keys: DataFrame) -> tuple[DataFrame, int]:
    """Return a sample of ``keys`` and the sample count equivalent to the per-task row limit."""
    row_limit = task_rows(keys.sparkSession)
    samples_per_task = min(SAMPLES_PER_TASK, row_limit)
    return keys.sample(samples_per_task / row_limit, seed=0), samples_per_task
