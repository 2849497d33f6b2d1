"""Tests for summaries, anomaly scores and dashboard reports, using hand-computed values."""

from datetime import date

import pytest

from gustline.operators.anomalies import (
    anomaly_episodes,
    anomaly_summary,
    daily_scores,
    detect_anomalies,
    sweep_thresholds,
)
from gustline.operators.reports import fleet_daily_power, top_anomalies
from gustline.operators.summaries import (
    column_profile,
    daily_summary,
    incomplete_days,
    overall_summary,
)
from tests.builders import collect_column, frame, make_hourly_readings, reading

DAILY_POWERS_WITH_SPIKE = [3.0] * 23 + [12.0]


def test_daily_summary_rounds_to_four_decimal_places(spark):
    [summary] = daily_summary(
        frame(spark, make_hourly_readings(float(hour % 5) for hour in range(24)))
    ).collect()
    assert tuple(summary) == (1, date(2025, 3, 1), 0.0, 4.0, 1.9167, 24)


def test_daily_summary_splits_at_midnight_and_counts_only_non_null_power(spark):
    daily_df = daily_summary(
        frame(
            spark,
            make_hourly_readings([1.0] * 25) + make_hourly_readings([None], turbine=2),
        )
    )
    sort_columns = ("turbine_id", "reading_date")
    assert collect_column(daily_df, "record_count", sort_columns) == [24, 1, 0]
    assert collect_column(daily_df, "mean_power", sort_columns) == [1.0, 1.0, None]
    assert collect_column(incomplete_days(daily_df), "missing_count", sort_columns) == [
        23,
        24,
    ]


def test_overall_summary_uses_sample_stddev(spark):
    readings_df = frame(
        spark,
        make_hourly_readings([3.0, 4.0, 5.0, 6.0, 7.0])
        + make_hourly_readings([2.0], turbine=2),
    )
    assert sorted(map(tuple, overall_summary(readings_df).collect())) == [
        (1, 3.0, 7.0, 5.0, 1.5811, 5),
        (2, 2.0, 2.0, 2.0, None, 1),
    ]


def test_column_profile_covers_each_numeric_column(spark):
    profile_df = column_profile(
        frame(spark, [reading(0, 1.0, speed=None), reading(1, 3.0)])
    )
    stats_by_column = {name: values for name, *values in profile_df.collect()}
    assert list(stats_by_column) == [
        "turbine_id",
        "wind_speed",
        "wind_direction",
        "power_output",
    ]
    assert stats_by_column["wind_speed"] == [1, 10.0, None, 10.0, 10.0]
    assert stats_by_column["power_output"] == pytest.approx([2, 2.0, 2**0.5, 1.0, 3.0])


def test_spike_is_flagged_with_baseline_stats(spark, both_routes):
    anomalies_df = detect_anomalies(
        frame(spark, make_hourly_readings(DAILY_POWERS_WITH_SPIKE))
    )
    assert [row[2:] for row in anomalies_df.collect()] == [
        (12.0, 10.0, 3.375, 1.8371, 4.6949, 8.625)
    ]
    assert anomaly_summary(anomalies_df).collect() == [(1, 1, 8.625, 4.6949)]


def test_z_score_is_zero_for_constant_power_single_reading_null_power_or_null_id(
    spark, both_routes
):
    rows = (
        make_hourly_readings([0.1] * 25)
        + make_hourly_readings([None] * 5, 2)
        + make_hourly_readings(DAILY_POWERS_WITH_SPIKE, turbine=None)
    )
    assert set(collect_column(daily_scores(frame(spark, rows)), "z_score")) == {0.0}


def test_timezone_aware_timestamps_give_same_score_in_utc_session(spark, both_routes):
    readings_df = frame(spark, make_hourly_readings(DAILY_POWERS_WITH_SPIKE))
    tz_aware_df = readings_df.withColumn(
        "reading_time", readings_df["reading_time"].cast("timestamp")
    )
    assert collect_column(detect_anomalies(tz_aware_df), "z_score") == [4.6949]


def test_anomaly_requires_six_readings_per_day(spark):
    rows = make_hourly_readings(
        DAILY_POWERS_WITH_SPIKE[-5:], turbine=5
    ) + make_hourly_readings(DAILY_POWERS_WITH_SPIKE[-6:], turbine=6)
    [anomaly] = detect_anomalies(frame(spark, rows)).collect()
    assert (anomaly.turbine_id, anomaly.z_score) == (6, 2.0412)


def test_rounded_z_score_must_exceed_threshold(spark):
    readings_df = frame(spark, make_hourly_readings(DAILY_POWERS_WITH_SPIKE[-6:]))
    assert detect_anomalies(readings_df, threshold=2.0412).isEmpty()
    assert detect_anomalies(readings_df, threshold=2.0411).count() == 1


def test_opposite_deviations_cancel_in_anomaly_summary(spark):
    readings_df = frame(
        spark, make_hourly_readings([5.0] * 23 + [9.0] + [5.0] * 23 + [1.0])
    )
    [summary] = anomaly_summary(detect_anomalies(readings_df)).collect()
    assert (summary.anomaly_count, summary.avg_deviation_mw) == (2, 0.0)


def test_sweep_includes_thresholds_with_no_anomalies(spark):
    sweep_df = sweep_thresholds(
        frame(spark, make_hourly_readings(DAILY_POWERS_WITH_SPIKE)), thresholds=[2, 9]
    )
    assert sorted(sweep_df.collect()) == [(2.0, 1, 1, 0, 1, 1), (9.0, 0, 0, 0, 0, 0)]


def test_anomaly_episode_spans_midnight_but_splits_on_gap(spark, both_routes):
    consecutive_rows = make_hourly_readings(
        DAILY_POWERS_WITH_SPIKE + DAILY_POWERS_WITH_SPIKE[::-1]
    )
    rows_with_gap = make_hourly_readings(
        DAILY_POWERS_WITH_SPIKE, 2
    ) + make_hourly_readings(DAILY_POWERS_WITH_SPIKE[:0:-1], 2, first_hour=25)
    episodes_df = anomaly_episodes(frame(spark, consecutive_rows + rows_with_gap))
    assert collect_column(
        episodes_df, "anomaly_count", ("turbine_id", "first_time")
    ) == [2, 1, 1]


def test_fleet_mean_weights_turbines_equally(spark):
    daily_df = daily_summary(
        frame(
            spark,
            make_hourly_readings([1.0] * 20) + make_hourly_readings([4.0], turbine=2),
        )
    )
    assert fleet_daily_power(daily_df).collect() == [
        (date(2025, 3, 1), 2.5, 1.0, 4.0, 21)
    ]


def test_top_anomalies_breaks_ties_at_limit_by_lowest_id(spark):
    rows = [
        row
        for turbine in range(230, 0, -1)
        for row in make_hourly_readings(DAILY_POWERS_WITH_SPIKE[-6:], turbine)
    ]
    top_df = top_anomalies(detect_anomalies(frame(spark, rows)))
    assert [row.turbine_id for row in top_df.collect()] == list(range(1, 201))
