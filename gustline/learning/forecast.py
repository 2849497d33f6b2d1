"""Hour-ahead power forecasting for each turbine."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import to_date, hours
from gustline.functions.measures import clamp, is_stopped
from gustline.learning.holdout import HOLDOUT_DAYS, is_holdout
from gustline.learning.hours import LOAD, over_site_hour, apply_per_site, rated_hours
from gustline.learning.linear import fit_ridge_predictor
from gustline.learning.power_curve import PowerCurve, speed_bin
from gustline.model import DATE, HOUR, PLAUSIBLE_RANGES, POWER, RATED, SPEED, TURBINE
from gustline.series import Readings, as_frame, per_turbine
from gustline.series.sizing import scan_parallelism, required_partitions
from gustline.sources.scratch import materialize_with_metrics

ACTUAL = "actual_power"

# Wind speed changes (m/s) whose effects on the power curve are used as features.
WIND_SPEED_DELTAS = (-3.0, -1.5, -0.5, 0.5, 1.5, 3.0)
# Rolling window size, in reported hours, for a turbine's persistent deviation from its site.
RECENT_HOURS = 6
RIDGE_PENALTY = 1e-3


def forecast_next_hour(
    readings: Readings, register: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Forecast each hour of the holdout period from the previous hour, training on earlier days.

    A ridge regression predicts the change in load, so without training data it is a persistence
    forecast. It beats that baseline because local gusts are transient while site-wide weather
    persists, and because the power curve limits how far output can move in either direction.
    """
    spark = register.sparkSession
    hourly = as_frame(_shift_to_next_hour(rated_hours(readings, register)))
    known, metrics = materialize_with_metrics(hourly, hours=F.count("*"))
    load_delta = (F.col(ACTUAL) - F.col(POWER)) / F.col(RATED)
    with scan_parallelism(spark, required_partitions(spark, metrics["hours"])):
        in_holdout = is_holdout(known.dropna(subset=[POWER, ACTUAL]), holdout_days)
        curve = PowerCurve.fit(known.where(~in_holdout))
        train_df, features = _with_features(
            apply_per_site(known.where(~in_holdout), _build_samples), curve
        )
        # These weights measure the errors in MW, even though the model predicts loads.
        predicted_delta = fit_ridge_predictor(
            train_df, features, load_delta, F.pow(RATED, 2), RIDGE_PENALTY
        )

    holdout_df, _ = _with_features(
        apply_per_site(known.where(in_holdout), _build_samples), curve
    )
    forecast = clamp(
        F.col(POWER) + predicted_delta * F.col(RATED), *PLAUSIBLE_RANGES[POWER]
    )
    previous_power = F.col(POWER).alias("previous_power")
    return holdout_df.select(
        TURBINE, HOUR, previous_power, ACTUAL, forecast.alias("forecast_power")
    )


def _build_samples(known: DataFrame) -> DataFrame:
    """Add site-wide hourly means, then keep rows that have both previous and actual power."""
    site_means = {
        f"site_{name}": over_site_hour(F.avg(name))
        for name in (SPEED, LOAD, "recent_load")
    }
    return known.withColumns(site_means).dropna(subset=[POWER, ACTUAL])


@per_turbine
def _shift_to_next_hour(hourly: DataFrame) -> DataFrame:
    """Shift each row forward one hour and add that hour's actual power, if available."""
    turbine_window = Window.partitionBy(TURBINE).orderBy(HOUR)
    rolling_window = turbine_window.rowsBetween(1 - RECENT_HOURS, Window.currentRow)
    next_hour = F.col(HOUR) + hours(1)
    actual = F.when(
        F.lead(HOUR).over(turbine_window) == next_hour,
        F.lead(POWER).over(turbine_window),
    )
    shifted_cols = {
        ACTUAL: actual,
        "recent_load": F.avg(LOAD).over(rolling_window),
        HOUR: next_hour,
    }
    return hourly.withColumns(shifted_cols).withColumn(DATE, to_date(HOUR))


def _with_features(
    samples: DataFrame, curve: PowerCurve
) -> tuple[DataFrame, list[Column]]:
    """Add the feature columns, filling nulls with 0, and return the DataFrame and those columns."""
    shared_cols = {
        "wind": speed_bin(F.coalesce(f"site_{SPEED}", SPEED)),
        "time_of_day": F.hour(HOUR) * (math.tau / 24),
        "broken_down": F.coalesce(is_stopped(), F.lit(False)),
    }
    wind_bin, time_of_day, stopped = map(F.col, shared_cols)
    load = F.col(LOAD)
    expected_load = curve.fleet_load(wind_bin)
    slope = curve.fleet_load(wind_bin, 1.5) - curve.fleet_load(wind_bin, -1.5)
    operating_features = {
        "level": load,
        "excess": F.greatest(load - 1, F.lit(0.0)),
        "gap_to_site": F.col("site_load") - load,
        "lasting_gap": F.col("site_recent_load") - F.col("recent_load"),
        "gap_to_own_wind": curve.fleet_load(speed_bin(F.col(SPEED))) - load,
        "gap_to_site_wind": expected_load - load,
        "daily_sine": slope * F.sin(time_of_day),
        "daily_cosine": slope * F.cos(time_of_day),
    }
    for i, speed_delta in enumerate(WIND_SPEED_DELTAS):
        operating_features[f"effect_{i}"] = (
            curve.fleet_load(wind_bin, speed_delta) - expected_load
        )

    features = {
        name: F.when(~stopped, value) for name, value in operating_features.items()
    }
    features["restart"] = F.when(stopped, expected_load)
    filled_cols = {name: F.zeroifnull(value) for name, value in features.items()}
    return samples.withColumns(shared_cols).withColumns(filled_cols), [
        F.col(name) for name in features
    ]
