"""Predict next-day turbine stoppage risk for inspection planning."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.measures import clamp, is_stopped
from gustline.learning import UNBOUNDED_MAX_ITER
from gustline.learning.holdout import HOLDOUT_DAYS, is_holdout
from gustline.learning.hours import LOAD, rated_hours
from gustline.learning.linear import linear_score
from gustline.learning.power_curve import EXPECTED_LOAD, PowerCurve
from gustline.model import DATE, DAY_KEY, HOUR, POWER, TURBINE
from gustline.series import Readings, as_frame
from gustline.sources.scratch import materialize

MIN_STOPPED_HOURS = 6
# Exponential decay per hour before midnight, for the two underperformance features.
DECAY_FACTORS = {"day": 1.0, "evening": 0.8}


def predict_stoppage_risk(
    readings: Readings, register: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict each holdout turbine-day's ``risk`` of being ``stopped`` from the previous day.

    A day is labelled stopped if the turbine stopped in usable wind during at least six of its
    hours. A logistic regression is trained on earlier days, with features such as an ongoing stop
    at midnight and underperformance against the turbine's usual output for the wind conditions.
    """
    hourly = rated_hours(
        readings, register, (F.count_if(is_stopped()) > 0).alias("still")
    )
    hourly = materialize(as_frame(hourly), "hours")
    turbine_window = Window.partitionBy(TURBINE).orderBy(DATE)
    has_previous_day = F.lag(DATE).over(turbine_window) == F.date_sub(DATE, 1)
    dates = (
        hourly.select(*DAY_KEY)
        .distinct()
        .withColumn("is_case", has_previous_day)
        .where("is_case")
    )
    in_holdout = is_holdout(dates, holdout_days)

    daily = _aggregate_daily(
        PowerCurve.fit(hourly.where(~in_holdout)).with_expected_load(hourly)
    )
    samples = daily.withColumn(
        "signs", F.array(*_build_risk_features(turbine_window))
    ).select(
        *DAY_KEY,
        (F.col("still_hours") >= MIN_STOPPED_HOURS).alias("stopped"),
        F.when(has_previous_day, F.lag("signs").over(turbine_window)).alias("signs"),
    )
    samples = materialize(samples.dropna(), "cases")
    risk = _fit_risk_predictor(samples.where(~in_holdout))
    return samples.where(in_holdout).select(*DAY_KEY, "stopped", risk.alias("risk"))


def _fit_risk_predictor(train_df: DataFrame) -> Column:
    """Fit a model of ``stopped`` on the ``signs`` features and return its probability column."""
    examples = train_df.select(
        array_to_vector(F.col("signs")).alias("features"),
        F.col("stopped").cast("double").alias("label"),
    )
    if examples.select("label").distinct().count() < 2:
        # Training needs both classes. Fall back to ranking turbines by their largest feature.
        return F.array_max("signs")
    model = LogisticRegression(regParam=1e-3, maxIter=UNBOUNDED_MAX_ITER, tol=1e-6).fit(
        examples
    )
    features = [F.col("signs")[i] for i in range(model.numFeatures)]
    return 1 / (1 + F.exp(-linear_score(model.intercept, model.coefficients, features)))


def _aggregate_daily(hourly: DataFrame) -> DataFrame:
    """Aggregate stoppages, and delivered and expected load while running, per turbine-day."""
    is_running = (F.col(POWER) > 0) & (F.col(EXPECTED_LOAD) >= 0.1)
    has_known_state = F.col("still") | (F.col(POWER) > 0)
    delivered = F.least(F.col(LOAD), F.col(EXPECTED_LOAD) * 1.5)
    load_sums = []
    for period, decay in DECAY_FACTORS.items():
        weight = F.when(is_running, F.pow(F.lit(decay), 23 - F.hour(HOUR)))
        load_sums.append(
            F.zeroifnull(F.sum(weight * delivered)).alias(f"{period}_delivered")
        )
        load_sums.append(
            F.zeroifnull(F.sum(weight * F.col(EXPECTED_LOAD))).alias(
                f"{period}_expected"
            )
        )
    return hourly.groupBy(*DAY_KEY).agg(
        F.count_if("still").alias("still_hours"),
        F.zeroifnull(
            F.max_by(
                F.col("still").cast("double"), F.when(has_known_state, F.col(HOUR))
            )
        ).alias("ends_still"),
        *load_sums,
    )


def _build_risk_features(turbine_window: WindowSpec) -> list[Column]:
    history_window = turbine_window.rowsBetween(Window.unboundedPreceding, -1)
    delivered, expected = (
        F.zeroifnull(F.sum(name).over(history_window)) + 1
        for name in ("day_delivered", "day_expected")
    )
    features = [F.col("ends_still"), F.col("still_hours") / 24]
    for period in DECAY_FACTORS:
        baseline = F.col(f"{period}_expected") * delivered / expected
        # Smooth the denominator so near-zero output on a calm day is not read as underperformance.
        features.append(
            clamp(
                (baseline - F.col(f"{period}_delivered")) / (baseline + 0.1), -0.1, 0.5
            )
        )
    return features
