"""Queries that fit a model to the readings and apply it."""

from pyspark.sql import DataFrame, SparkSession

from gustline.learning.forecast import forecast_next_hour
from gustline.learning.gap_filling import fill_from_neighbours
from gustline.learning.joint_anomalies import joint_anomaly_scores
from gustline.learning.power_curve import score_recent_power
from gustline.learning.profiles import cluster_daily_profiles
from gustline.learning.stoppage_risk import predict_stoppage_risk
from gustline.learning.weibull import fit_weibull
from gustline.queries.inputs import readings, register


def wind_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each turbine's wind speeds."""
    return fit_weibull(readings(spark, data_dir))


def power_curve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict power from wind speed for the last seven days, training on earlier readings."""
    return score_recent_power(readings(spark, data_dir), register(spark, data_dir))


def next_hour_power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly power and its one-hour-ahead forecast for the last seven days."""
    return forecast_next_hour(readings(spark, data_dir), register(spark, data_dir))


def daily_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete turbine-day to one of six production profile clusters."""
    return cluster_daily_profiles(readings(spark, data_dir), register(spark, data_dir))


def stoppage_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each turbine's day-ahead stoppage risk for the last seven days."""
    return predict_stoppage_risk(readings(spark, data_dir), register(spark, data_dir))


def learned_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values from neighbours and other sensors, recording each value's source."""
    return fill_from_neighbours(
        readings(spark, data_dir), register(spark, data_dir)
    ).frame()


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each reading with no missing measures."""
    return joint_anomaly_scores(
        readings(spark, data_dir), register(spark, data_dir)
    ).frame()
