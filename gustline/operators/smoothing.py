"""Exponential smoothing: a running baseline that gives more weight to recent readings."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.measures import round_half_up
from gustline.model import KEY, POWER, TIME, TURBINE
from gustline.operators.cleaning import measured_powers
from gustline.series import Series, series_operator
from gustline.sources.scratch import lookup_table

SMOOTHED = "smoothed_mw"


@series_operator
def smoothed_power(readings: Series, weight: float = 0.2) -> Series:
    """Compute the exponential moving average of deduplicated power, with ``weight`` as alpha.

    The level is seeded with the first power value. The recurrence runs in pandas, one batch at a
    time. It is linear, so each slice's initial level is derived from aggregates of earlier slices.
    """
    if not 0 < weight <= 1:
        raise ValueError("The weight must be above 0 and at most 1")
    series = measured_powers(readings).clustered().settle().with_slicing()

    def smooth_by_turbine(powers: DataFrame) -> DataFrame:
        # Seed each series with its first power value, so the first level equals that value.
        return _smooth_groups(
            powers.withColumn("start", F.col(POWER)), [TURBINE], weight
        )

    def smooth_by_slice(powers: DataFrame) -> DataFrame:
        sliced = powers.withColumn("slice", series.slicing.number())
        seeds = lookup_table(_initial_slice_levels(sliced, weight))
        return _smooth_groups(
            sliced.join(seeds, [TURBINE, "slice"]), [TURBINE, "slice"], weight
        )

    smoothed = series.route(smooth_by_turbine, smooth_by_slice)
    return smoothed.with_columns({SMOOTHED: round_half_up(SMOOTHED, 6)})


def _smooth_groups(powers: DataFrame, keys: list[str], weight: float) -> DataFrame:
    """Smooth each ``keys`` group from its initial level ``start``, carrying state across batches."""

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_level = 0.0
        for batch in filter(len, batches):
            is_start = (
                batch["start"].is_valid().to_numpy(zero_copy_only=False, writable=True)
            )
            # A group that began in an earlier batch resumes from its last smoothed level.
            is_start[0] = True
            offsets = np.flatnonzero(is_start)
            seeds = batch["start"].fill_null(last_level).to_numpy()[offsets]
            values = pd.Series(
                np.insert(batch[POWER].to_numpy().astype(float), offsets, seeds)
            )
            is_seed = np.insert(np.zeros_like(is_start), offsets, True)
            means = (
                values.groupby(is_seed.cumsum()).ewm(alpha=weight, adjust=False).mean()
            )
            levels = means.to_numpy()[~is_seed]
            last_level = levels[-1]
            yield batch.drop_columns("start").append_column(SMOOTHED, pa.array(levels))

    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(TIME, POWER)) == 1
    seeded = powers.withColumn("start", F.when(is_first, F.col("start").cast("double")))
    rows = seeded.sortWithinPartitions(*keys, TIME, POWER).select(*KEY, POWER, "start")
    return rows.mapInArrow(
        smooth_batches, rows.withColumnRenamed("start", SMOOTHED).schema
    )


def _initial_slice_levels(sliced: DataFrame, weight: float) -> DataFrame:
    """Compute the smoothed level just before each slice."""
    lag = (
        F.row_number().over(Window.partitionBy(TURBINE, "slice").orderBy(F.desc(TIME)))
        - 1
    )
    weighted = sliced.withColumn(
        "share", weight * F.pow(F.lit(1 - weight), lag) * F.col(POWER)
    )
    slices = weighted.groupBy(TURBINE, "slice").agg(
        F.min_by(POWER, TIME).alias("first_power"),
        F.sum("share").alias("added"),
        F.pow(F.lit(1 - weight), F.count("*")).alias("remembered"),
    )

    def propagate_levels(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("slice")
        levels = [pdf["first_power"].iloc[0]]
        for contribution, decay in zip(pdf["added"], pdf["remembered"]):
            levels.append(contribution + decay * levels[-1])
        return pdf[[TURBINE, "slice"]].assign(start=levels[:-1])

    return slices.groupBy(TURBINE).applyInPandas(
        propagate_levels, f"{TURBINE} long, slice long, start double"
    )
