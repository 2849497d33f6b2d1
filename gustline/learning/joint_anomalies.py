"""Multivariate anomaly detection, for readings such as full power at a low wind speed."""

from functools import reduce
from itertools import combinations_with_replacement
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.measures import unit_vector
from gustline.learning.power_curve import EXPECTED_LOAD, PowerCurve
from gustline.model import (
    CAP_SIGMAS,
    DIRECTION,
    KEY,
    MEASURES,
    MODEL,
    POWER,
    RATED,
    SPEED,
    TURBINE,
)
from gustline.operators.register import turbines_with_rated_power, normalize_model_names
from gustline.series import Series, series_operator

# Maps each feature to its resolution, the smallest meaningful difference. Including the expected
# load at the measured speed as a feature linearizes the power curve.
RESOLUTIONS = {
    SPEED: 0.1,
    "east": 0.02,
    "north": 0.02,
    EXPECTED_LOAD: 0.01,
    POWER: 0.05,
}


@series_operator
def joint_anomaly_scores(
    readings: Series,
    register: DataFrame,
    threshold: float = 5.0,
    min_readings: int = 24,
) -> Series:
    """Score each complete reading by its Mahalanobis distance from its turbine's mean.

    ``joint_score`` is that distance. ``single_score`` is the largest absolute z-score of any one
    feature, and ``is_joint_anomaly`` flags a distance above ``threshold`` where no single feature
    is an outlier. Turbines with fewer than ``min_readings`` complete readings are excluded.
    """
    turbines = normalize_model_names(register).select(TURBINE, MODEL, RATED)
    complete = readings.map(lambda rows: rows.select(*KEY, *MEASURES).dropna())
    points = complete.join(turbines, how="left").settle()
    curve = PowerCurve.fit(turbines_with_rated_power(points.frame()))
    east, north = unit_vector(F.col(DIRECTION))
    points = points.map(curve.with_expected_load).with_columns(
        {"east": east, "north": north}
    )

    moments = {"readings": F.count("*")} | {
        f"mean_{name}": F.avg(name) for name in RESOLUTIONS
    }
    for first, second in combinations_with_replacement(RESOLUTIONS, 2):
        moments[f"{first}_by_{second}"] = F.avg(F.col(first) * F.col(second))
    eligible = points.with_stats(moments).where(F.col("readings") >= min_readings)
    is_joint_anomaly = (F.col("joint_score") > threshold) & (
        F.col("single_score") <= CAP_SIGMAS
    )
    return eligible.map(_with_anomaly_scores).with_columns(
        {"is_joint_anomaly": is_joint_anomaly}
    )


def _with_anomaly_scores(rows: DataFrame) -> DataFrame:
    """Compute both scores from the features and per-turbine moments, using Gaussian elimination.

    Each feature in turn adds its squared offset divided by its variance to the squared distance,
    and is then regressed out of the offsets and covariances of the remaining features.
    """
    features = list(RESOLUTIONS)
    centred_cols = {
        f"offset_{name}": F.col(name) - F.col(f"mean_{name}") for name in features
    }
    for a, b in combinations_with_replacement(features, 2):
        variance_floor = RESOLUTIONS[a] ** 2 if a == b else 0.0
        centred_cols[f"{a}_by_{b}"] = (
            _covariance(a, b) - F.col(f"mean_{a}") * F.col(f"mean_{b}") + variance_floor
        )
    rows = rows.withColumns(centred_cols)
    rows = rows.withColumn(
        "single_score", F.sqrt(F.greatest(*map(_squared_score, features)))
    )

    for i, name in enumerate(features[:-1]):
        remaining = features[i + 1 :]
        slopes = {
            other: _covariance(name, other) / _covariance(name, name)
            for other in remaining
        }
        residual_cols = {
            f"offset_{a}": F.col(f"offset_{a}") - slopes[a] * F.col(f"offset_{name}")
            for a in remaining
        }
        for a, b in combinations_with_replacement(remaining, 2):
            residual_cols[f"{a}_by_{b}"] = _covariance(a, b) - slopes[a] * _covariance(
                name, b
            )
        rows = rows.withColumns(residual_cols)
    joint_score = F.sqrt(reduce(add, map(_squared_score, features)))
    return rows.select(
        *KEY, *MEASURES, joint_score.alias("joint_score"), "single_score"
    )


def _covariance(first: str, second: str) -> Column:
    return F.col(f"{first}_by_{second}")


def _squared_score(name: str) -> Column:
    return F.pow(f"offset_{name}", 2) / _covariance(name, name)
