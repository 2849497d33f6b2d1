"""Power curves: load, as a fraction of rated power, by turbine model and wind speed."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import to_date
from gustline.functions.measures import clamp, constant_array, is_finite
from gustline.learning.holdout import HOLDOUT_DAYS, is_holdout
from gustline.model import KEY, MODEL, PLAUSIBLE_RANGES, POWER, RATED, SPEED
from gustline.operators.register import turbines_with_rated_power, normalize_model_names
from gustline.series import Readings, Series, exact_median
from gustline.sources.scratch import lookup_table, materialize

EXPECTED_LOAD = "expected_load"

BIN_WIDTH = 0.25
NUM_BINS = int(PLAUSIBLE_RANGES[SPEED][1] / BIN_WIDTH) + 1
# A turbine model with fewer readings in a bin falls back to the fleet-wide value.
MIN_BIN_READINGS = 3

# Sentinel for the fleet-wide curve. Normalized model names are never empty.
_FLEET_KEY = ""


@dataclass(frozen=True)
class PowerCurve:
    """Median load per narrow wind speed bin, which is robust to stops, spikes and curtailment.

    ``fleet`` has a load for every bin, interpolated for empty bins, and is the fallback wherever
    ``by_model`` has no value.
    """

    by_model: DataFrame
    fleet: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame) -> "PowerCurve":
        """Fit the curve to rows with speed, power, ``model_name`` and ``rated_mw``."""
        load = F.try_divide(POWER, RATED).alias("load")
        loads = points.select(MODEL, speed_bin(F.col(SPEED)).alias("bin"), load)
        loads = loads.where(F.col("bin").isNotNull() & is_finite(F.col("load")))
        exploded = loads.withColumn(
            MODEL, F.explode(F.array(MODEL, F.lit(_FLEET_KEY)))
        ).dropna()
        curves = materialize(
            exact_median(
                exploded,
                [MODEL, "bin"],
                F.col("load"),
                "median_load",
                count_name="readings",
            )
        )

        fleet = curves.where(F.col(MODEL) == _FLEET_KEY).select("bin", "median_load")
        observed_bins = sorted(fleet.collect()) or [(0, 0.0)]
        reliable_bins = curves.where(F.col("readings") >= MIN_BIN_READINGS)
        by_model = lookup_table(reliable_bins.drop("readings"))
        return cls(by_model, np.interp(range(NUM_BINS), *zip(*observed_bins)))

    def with_expected_load(self, df: DataFrame) -> DataFrame:
        """Add ``expected_load`` based on speed and ``model_name``; null if the speed is null."""
        binned = df.withColumn("bin", speed_bin(F.col(SPEED)))
        expected_load = F.coalesce("median_load", self.fleet_load(F.col("bin"))).alias(
            EXPECTED_LOAD
        )
        return binned.join(self.by_model, [MODEL, "bin"], "left").select(
            *df.columns, expected_load
        )

    def fleet_load(self, bin_index: Column, speed_delta: float = 0.0) -> Column:
        """Return the fleet-wide load for a :func:`speed_bin`, shifted by ``speed_delta`` m/s."""
        shifted = np.interp(
            np.arange(NUM_BINS) + speed_delta / BIN_WIDTH, range(NUM_BINS), self.fleet
        )
        return F.get(constant_array(shifted), bin_index)

    def speed_at(self, load: Column) -> Column:
        """Invert the rising part of the curve to get speed from load; null where it is flat."""
        monotonic_loads = np.maximum.accumulate(self.fleet)
        speeds = (
            np.searchsorted(monotonic_loads, np.linspace(0, 1, 101)) + 0.5
        ) * BIN_WIDTH
        is_invertible = load.between(0.05, min(0.95, float(monotonic_loads[-1])))
        return F.when(
            is_invertible,
            F.get(constant_array(speeds), F.floor(load * 100).cast("int")),
        )


def speed_bin(speed: Column) -> Column:
    """Return the power curve bin index for a wind speed."""
    return clamp(F.floor(speed / BIN_WIDTH), 0, NUM_BINS - 1).cast("int")


def score_recent_power(
    readings: Readings, register: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict ``expected_power`` for the holdout period using a curve fitted on all earlier days."""
    turbines = normalize_model_names(turbines_with_rated_power(register))
    points = Series.of(readings).join(turbines).frame().dropna(subset=[SPEED, POWER])
    points = materialize(
        points.select(*KEY, SPEED, POWER, MODEL, RATED, to_date()), "points"
    )
    in_holdout = is_holdout(points, holdout_days)

    scored = PowerCurve.fit(points.where(~in_holdout)).with_expected_load(
        points.where(in_holdout)
    )
    expected_power = clamp(
        F.col(EXPECTED_LOAD) * F.col(RATED), *PLAUSIBLE_RANGES[POWER]
    )
    return scored.select(*KEY, SPEED, POWER, expected_power.alias("expected_power"))
