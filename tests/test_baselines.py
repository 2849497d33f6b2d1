"""Test smoothing, sigma clipping and trailing baselines against pure Python references."""

import statistics

import pytest

from gustline.operators.baselines import trailing_anomalies
from gustline.operators.clipping import sigma_clip
from gustline.operators.smoothing import smoothed_power
from gustline.queries import cleaning as queries
from gustline.series import TASK_ROWS_SETTING
from gustline.session import scoped_settings
from tests.builders import collect_column, frame, make_hourly_readings, reading
from tests.comparison import get_query_plan, query_turbine_series


def smooth(powers: list[float], weight: float = 0.2) -> list[float]:
    levels = powers[:1]
    for power in powers[1:]:
        levels.append(weight * power + (1 - weight) * levels[-1])
    return levels


def clip(powers: list[float]) -> tuple:
    inliers, iterations = powers, 0
    while len(inliers) > 1:
        mean, threshold = statistics.mean(inliers), 3 * statistics.stdev(inliers) + 1e-9
        next_inliers = [power for power in inliers if abs(power - mean) <= threshold]
        if next_inliers == inliers:
            break
        inliers, iterations = next_inliers, iterations + 1
    return (
        iterations,
        len(inliers),
        len(powers) - len(inliers),
        min(inliers),
        max(inliers),
        statistics.mean(inliers),
    )


@pytest.mark.parametrize("task_rows", ["100000", "600"])
def test_smoothing_matches_ewma_reference(spark, odd_dataset, task_rows):
    series = query_turbine_series("power_output", odd_dataset).values()
    with scoped_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        levels = collect_column(
            queries.smoothed_power(spark, odd_dataset), "smoothed_mw"
        )
    assert levels == pytest.approx(
        [v for powers in series for v in smooth(powers)], abs=5.1e-7
    )


def test_smoothing_with_small_weight_carries_state_across_many_slices(
    spark, both_routes
):
    powers = [15.0] + [float(step % 3) for step in range(200)]
    df = frame(spark, [reading(step / 40, power) for step, power in enumerate(powers)])
    levels = collect_column(smoothed_power(df, weight=0.01), "smoothed_mw")
    assert levels == pytest.approx(smooth(powers, 0.01), abs=5.1e-7)


def test_smoothing_avoids_collect_list_and_carries_state_across_arrow_batches(
    spark, both_routes
):
    series = [
        [float(step * step % 11) for step in range(1, end)] for end in (8, 2, 31, 6)
    ]
    rows = [
        row
        for turbine, powers in enumerate(series, 1)
        for row in make_hourly_readings(powers, turbine)
    ]
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        smoothed_df = smoothed_power(frame(spark, rows[::-1]))
        levels = collect_column(smoothed_df, "smoothed_mw")
    assert "collect_list" not in get_query_plan(smoothed_df)
    assert levels == pytest.approx(
        [v for powers in series for v in smooth(powers)], abs=5.1e-7
    )


@pytest.mark.parametrize("task_rows", ["100000", "1000", "20"])
def test_sigma_clip_matches_iterative_reference(spark, odd_dataset, task_rows):
    series = query_turbine_series("power_output", odd_dataset)
    with scoped_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        results = queries.iterative_sigma_clip(spark, odd_dataset).collect()
    stats_by_turbine = {row[0]: row[1:] for row in results}
    assert stats_by_turbine == {
        turbine: pytest.approx(clip(powers)) for turbine, powers in series.items()
    }


def test_sigma_clip_iteratively_removes_masked_outliers(spark, both_routes):
    [result] = sigma_clip(
        frame(spark, make_hourly_readings([1.0] * 20 + [1.01, 1.5, 14.0]))
    ).collect()
    assert tuple(result) == pytest.approx((1, 3, 20, 3, 1.0, 1.0, 1.0))


def test_trailing_baseline_lookback_is_exactly_one_day(spark, both_routes):
    powers = [15.0] + [1.0, 2.0] * 12 + [9.0]
    anomalies_df = trailing_anomalies(frame(spark, make_hourly_readings(powers)))
    z_score = round((9.0 - 1.5) / statistics.stdev(powers[1:-1]), 4)
    assert [row[2:] for row in anomalies_df.collect()] == [
        pytest.approx((9.0, 24, 1.5, z_score))
    ]


def test_zero_variance_baseline_flags_nothing_even_after_varying_readings(
    spark, both_routes
):
    varying_powers = [0.1, 14.3] * 5
    anomalies_df = trailing_anomalies(
        frame(spark, make_hourly_readings(varying_powers + [7.3] * 30 + [7.4]))
    )
    assert anomalies_df.isEmpty()
