"""Tests for the machine learning models, evaluated on held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gustline.learning.forecast import forecast_next_hour
from gustline.learning.gap_filling import fill_from_neighbours
from gustline.learning.joint_anomalies import joint_anomaly_scores
from gustline.learning.linear import fit_ridge_predictor
from gustline.learning.power_curve import score_recent_power
from gustline.learning.profiles import cluster_daily_profiles
from gustline.learning.stoppage_risk import predict_stoppage_risk
from gustline.learning.weibull import fit_weibull
from gustline.model import (
    DIRECTION,
    KEY,
    MEASURES,
    PLAUSIBLE_RANGES,
    POWER,
    TIME,
    TURBINE,
)
from gustline.operators.cleaning import FILL_SOURCE_COLUMNS, impute_missing
from gustline.queries import models
from gustline.queries import sql_steps as sql
from gustline.queries.inputs import readings, register
from tests.builders import REGISTER_SCHEMA, at, frame, make_hourly_readings, reading
from tests.comparison import assert_same_rows, run_sql, query_turbine_series
from tests.odd_fleet import DAYS

RATED_READINGS_SQL = f"(FROM {sql.READINGS} JOIN turbines USING (turbine_id) WHERE {sql.HAS_RATED_POWER})"
RATED_HOURS_SQL = f"""(FROM {sql.hourly(sql.READINGS)} JOIN turbines USING (turbine_id)
    WHERE {sql.HAS_RATED_POWER} AND power IS NOT NULL)"""


def to_pandas(df, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def split_by_date(query: str, dataset: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return (train, test) sorted by the first two columns, holding out the latest seven ``day`` values."""
    pdf = run_sql(f"{query} ORDER BY 1, 2", dataset).to_pandas()
    is_held_out = pdf["day"].isin(sorted(pdf["day"].unique())[-7:])
    return pdf[~is_held_out], pdf[is_held_out].reset_index(drop=True)


def perturb_power_from_hour(spark, dataset: str, first_hour: int):
    is_perturbed = F.col(TIME) >= F.lit(str(at(first_hour))).cast("timestamp_ntz")
    perturbed_power = F.when(is_perturbed, F.col(POWER) * 0).otherwise(F.col(POWER))
    return readings(spark, dataset).with_columns({POWER: perturbed_power})


def make_single_turbine_register(spark):
    return frame(spark, [(1, 1, 1, "AX-300", 3.0)], REGISTER_SCHEMA)


def fit_weibull_mle(speeds: list[float]) -> tuple[float, float]:
    """Return the maximum likelihood (shape, scale), using a coarse-to-fine grid search over shape."""
    log_speeds = np.log(np.array(speeds) / max(speeds))

    def log_likelihood(shape: float) -> float:
        return (
            math.log(shape)
            - math.log(np.exp(shape * log_speeds).mean())
            + shape * log_speeds.mean()
        )

    log_shape, width = 0.0, 25.0
    while width > 1e-8:
        log_shape = max(
            log_shape + np.linspace(-width, width, 21),
            key=lambda x: log_likelihood(math.exp(x)),
        )
        width /= 5
    shape = math.exp(log_shape)
    return shape, max(speeds) * np.exp(shape * log_speeds).mean() ** (1 / shape)


def test_ridge_regression_fits_linear_target_with_constant_and_duplicate_features(
    spark,
):
    x1, x2 = F.sin("id"), F.cos(F.col("id") * 3)
    target, df = 2 * x1 - 3 * x2 + 5, spark.range(500)
    features = [x1, x2, x2, F.lit(7.0)]
    predicted = fit_ridge_predictor(
        df, features, target, F.col("id") + 1.0, penalty=1e-6
    )
    assert df.agg(F.max(F.abs(predicted - target))).first()[0] < 1e-4


class TestWeibullFit:
    def test_matches_maximum_likelihood_estimate(self, spark, odd_dataset):
        speeds_by_turbine = query_turbine_series("nullif(wind_speed, 0)", odd_dataset)
        expected = {
            turbine: pytest.approx((len(speeds), *fit_weibull_mle(speeds)), rel=1e-5)
            for turbine, speeds in speeds_by_turbine.items()
            if len(speeds) >= 24 and len(set(speeds)) >= 5
        }
        fits = models.wind_weibull_fit(spark, odd_dataset).collect()
        assert {row[0]: row[1:] for row in fits} == expected

    def test_handles_near_constant_wind_speeds(self, spark, both_routes):
        speeds = [12 + step % 7 * 1e-6 for step in range(50)]
        rows = [reading(hour, speed=speed) for hour, speed in enumerate(speeds)]
        [fit] = fit_weibull(frame(spark, rows)).collect()
        assert fit[2:] == pytest.approx(fit_weibull_mle(speeds), rel=1e-5)


class TestPowerCurve:
    @pytest.mark.parametrize("rating_factor", [1, 1000, 0.05])
    def test_outperforms_constant_load_baseline_on_held_out_days(
        self, spark, medium_dataset, rating_factor
    ):
        train_pdf, test_pdf = split_by_date(
            f"""SELECT turbine_id, reading_time, power_output, rated_mw, reading_time::DATE AS day
            FROM {RATED_READINGS_SQL} WHERE wind_speed + power_output IS NOT NULL""",
            medium_dataset,
        )
        rescaled_columns = {"rated_mw": F.col("rated_mw") * rating_factor}
        turbines_df = register(spark, medium_dataset).withColumns(rescaled_columns)
        scored_pdf = to_pandas(
            score_recent_power(readings(spark, medium_dataset), turbines_df), *KEY
        )
        assert scored_pdf[[*KEY, POWER]].equals(test_pdf[[*KEY, POWER]])

        baseline = test_pdf.rated_mw * (train_pdf[POWER] / train_pdf.rated_mw).mean()
        mae = (scored_pdf.expected_power - scored_pdf[POWER]).abs().mean()
        assert mae <= 0.3 * (baseline - test_pdf[POWER]).abs().mean()
        assert scored_pdf.expected_power.between(0, 15).all()

    def test_no_leakage_from_held_out_power(self, spark, odd_dataset):
        perturbed = perturb_power_from_hour(spark, odd_dataset, 24 * (DAYS - 7))
        scored_df = score_recent_power(perturbed, register(spark, odd_dataset))
        original_df = models.power_curve_model(spark, odd_dataset)
        assert_same_rows(scored_df.drop(POWER), original_df.drop(POWER))


class TestForecast:
    def test_outperforms_persistence_baseline(self, spark, medium_dataset):
        _, test_pdf = split_by_date(
            f"""SELECT turbine_id, hour_start, lag(power) OVER hours AS previous_power,
                power AS actual_power, hour_start::DATE AS day
            FROM {RATED_HOURS_SQL} WINDOW hours AS (PARTITION BY turbine_id ORDER BY hour_start)
            QUALIFY lag(hour_start) OVER hours = hour_start - INTERVAL 1 HOUR""",
            medium_dataset,
        )
        forecasts_df = models.next_hour_power_forecast(spark, medium_dataset)
        forecasts_pdf = to_pandas(forecasts_df, TURBINE, "hour_start")
        pd.testing.assert_frame_equal(forecasts_pdf.iloc[:, :4], test_pdf.iloc[:, :4])

        squared_errors = (
            forecasts_pdf[["forecast_power", "previous_power"]].sub(
                forecasts_pdf.actual_power, axis=0
            )
            ** 2
        )
        assert (
            squared_errors.forecast_power.mean() < squared_errors.previous_power.mean()
        )
        assert forecasts_pdf.forecast_power.between(0, 15).all()

    def test_no_leakage_from_target_hour(self, spark, odd_dataset):
        cutoff_hour = 24 * (DAYS - 3) + 5
        perturbed = perturb_power_from_hour(spark, odd_dataset, cutoff_hour)
        forecasts_df = forecast_next_hour(perturbed, register(spark, odd_dataset))
        original_df = models.next_hour_power_forecast(spark, odd_dataset)
        cutoff_filter = f"hour_start <= TIMESTAMP_NTZ '{at(cutoff_hour)}'"
        assert_same_rows(
            *(
                df.where(cutoff_filter).drop("actual_power")
                for df in (forecasts_df, original_df)
            )
        )

    def test_falls_back_to_persistence_without_training_data(self, spark):
        forecasts_df = forecast_next_hour(
            frame(spark, make_hourly_readings([1.0, 2.0, None, 3.0])),
            make_single_turbine_register(spark),
        )
        assert [row[2:] for row in forecasts_df.collect()] == [(1.0, 2.0, 1.0)]


class TestDailyProfiles:
    def test_clusters_explain_variance_and_converge(self, spark, medium_dataset):
        expected_pdf = run_sql(
            f"""SELECT turbine_id, hour_start::DATE AS reading_date,
                list(power / rated_mw ORDER BY hour_start) AS profile
            FROM {RATED_HOURS_SQL} GROUP BY ALL HAVING count(*) = 24 ORDER BY ALL""",
            medium_dataset,
        ).to_pandas()
        clustered_df = models.daily_profile_clusters(spark, medium_dataset)
        clustered_pdf = to_pandas(clustered_df, TURBINE, "reading_date")
        assert clustered_pdf.iloc[:, :2].equals(expected_pdf.iloc[:, :2])
        assert set(clustered_pdf.cluster_no) == set(range(6))

        profiles = np.stack(expected_pdf.profile)
        centroids = np.stack(
            [profiles[clustered_pdf.cluster_no == n].mean(axis=0) for n in range(6)]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assigned_distances = distances[clustered_pdf.index, clustered_pdf.cluster_no]
        np.testing.assert_allclose(clustered_pdf.centre_distance, assigned_distances)
        np.testing.assert_allclose(clustered_pdf.mean_load, profiles.mean(axis=1))
        assert (assigned_distances**2).sum() <= 0.55 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()
        assert (distances.argmin(axis=1) == clustered_pdf.cluster_no).mean() >= 0.95

    @pytest.mark.parametrize("kinds", [1, 2, 6])
    def test_rare_profiles_are_assigned_to_unused_clusters(self, spark, kinds):
        levels = [0.0] * 60 + [0.001 * i for i in range(kinds)]
        df = frame(
            spark, make_hourly_readings(level for level in levels for _ in range(24))
        )
        clustered_pdf = cluster_daily_profiles(
            df, make_single_turbine_register(spark)
        ).toPandas()
        assert clustered_pdf.cluster_no.nunique() == kinds
        assert clustered_pdf.centre_distance.max() < 1e-9


class TestStoppageRisk:
    def test_meets_auc_threshold_on_held_out_days(self, spark, medium_dataset):
        _, test_pdf = split_by_date(
            f"""SELECT turbine_id, reading_time::DATE AS day, count(DISTINCT hour(reading_time))
                FILTER (power_output = 0 AND wind_speed BETWEEN 5 AND 25) >= 6 AS stopped
            FROM {RATED_READINGS_SQL} GROUP BY turbine_id, day
            QUALIFY lag(day) OVER (PARTITION BY turbine_id ORDER BY day) = day - 1""",
            medium_dataset,
        )
        risks_df = models.stoppage_risk_model(spark, medium_dataset)
        risks_pdf = to_pandas(risks_df, TURBINE, "reading_date")
        assert risks_pdf.iloc[:, :3].to_numpy().tolist() == test_pdf.to_numpy().tolist()

        n_positive = risks_pdf.stopped.sum()
        n_negative = (~risks_pdf.stopped).sum()
        auc = (
            risks_pdf.risk.rank()[risks_pdf.stopped].mean() - (n_positive + 1) / 2
        ) / n_negative
        assert auc >= 0.8
        assert risks_pdf.risk.between(0, 1).all()

    def test_no_leakage_from_target_day(self, spark, odd_dataset):
        cutoff_hour = 24 * (DAYS - 3)
        perturbed = perturb_power_from_hour(spark, odd_dataset, cutoff_hour)
        risks_df = predict_stoppage_risk(perturbed, register(spark, odd_dataset))
        original_df = models.stoppage_risk_model(spark, odd_dataset)
        cutoff_filter = F.col("reading_date") <= at(cutoff_hour).date()
        assert_same_rows(
            *(df.where(cutoff_filter).drop("stopped") for df in (risks_df, original_df))
        )


class TestGapFilling:
    def test_outperforms_forward_fill_on_masked_days(self, spark, medium_dataset):
        original_df = readings(spark, medium_dataset).frame()
        is_masked = F.xxhash64(TURBINE, F.dayofmonth(TIME)) % 25 == 0
        masked_df = original_df.withColumns(
            {name: F.when(~is_masked, F.col(name)) for name in MEASURES}
        )
        model_filled = fill_from_neighbours(masked_df, register(spark, medium_dataset))
        ground_truth, model_filled, forward_filled = (
            to_pandas(df.where(is_masked), *KEY)
            for df in (original_df, model_filled, impute_missing(masked_df))
        )

        def mean_absolute_error(filled_pdf: pd.DataFrame, measure: str) -> float:
            abs_error = (filled_pdf[measure] - ground_truth[measure]).abs()
            return (
                np.minimum(abs_error, 360 - abs_error)
                if measure == DIRECTION
                else abs_error
            ).mean()

        for measure in MEASURES:
            assert mean_absolute_error(
                model_filled, measure
            ) < 0.5 * mean_absolute_error(forward_filled, measure)

    def test_preserves_measured_values_and_imputes_within_plausible_ranges(
        self, spark, odd_dataset
    ):
        original_pdf = to_pandas(readings(spark, odd_dataset).frame(), *KEY)
        filled_pdf = to_pandas(models.learned_gap_filling(spark, odd_dataset), *KEY)
        assert filled_pdf[list(KEY)].equals(original_pdf[list(KEY)])
        for measure, source_col in FILL_SOURCE_COLUMNS.items():
            assert (
                filled_pdf[measure]
                .where(filled_pdf[source_col] == "measured")
                .equals(original_pdf[measure])
            )
            assert filled_pdf[measure].isna().equals(filled_pdf[source_col] == "none")
            assert (
                filled_pdf[measure].dropna().between(*PLAUSIBLE_RANGES[measure]).all()
            )


class TestJointAnomalies:
    def test_flags_multivariate_outliers_with_normal_univariate_values(
        self, spark, both_routes
    ):
        rng = random.Random(4)
        rows = []
        for hour in range(600):
            speed = rng.uniform(3, 14)
            power = min(3.0, 3 * (speed / 12) ** 3) + rng.uniform(0, 0.05)
            rows.append(reading(hour, power, 1, speed, rng.uniform(0, 360)))
        rows += [
            reading(600, 2.9, speed=4.0),
            reading(601, 0.2, speed=13.0),
            reading(602, None),
        ]

        scores_pdf = to_pandas(
            joint_anomaly_scores(
                frame(spark, rows), make_single_turbine_register(spark)
            ),
            TIME,
        )
        assert len(scores_pdf) == 602
        assert scores_pdf.index[scores_pdf.is_joint_anomaly].tolist() == [600, 601]

    def test_scores_constant_and_unrated_turbines(self, spark, odd_dataset):
        scores_pdf = to_pandas(
            models.multivariate_anomaly_scores(spark, odd_dataset), *KEY
        )
        assert {9, 10, 21} <= set(scores_pdf[TURBINE])
        assert np.isfinite(scores_pdf[["joint_score", "single_score"]]).all(axis=None)
        assert (scores_pdf.joint_score >= scores_pdf.single_score - 1e-9).all()
