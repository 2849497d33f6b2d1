"""Tests for comparing turbines with their site peers, using small hand-computed cases."""

import pytest
from pyspark.sql import functions as F

from gustline.operators import neighbours
from gustline.operators.anomalies import find_site_anomaly_hours
from gustline.operators.baselines import robust_anomalies
from gustline.operators.production import peer_outlier_days, lowest_load_turbines
from gustline.operators.wind import power_curve_bins, vane_offsets
from gustline.series import exact_median
from tests.builders import REGISTER_SCHEMA, at, frame, make_hourly_readings, reading


def make_site_register(
    spark, site_by_turbine: dict[int, int | None], rated_power: float = 2.0
):
    return frame(
        spark,
        [
            (turbine, 1, site, "M", rated_power)
            for turbine, site in site_by_turbine.items()
        ],
        REGISTER_SCHEMA,
    )


def fleet(spark, powers_by_turbine: dict[int, list]):
    return frame(
        spark,
        [
            row
            for turbine, powers in powers_by_turbine.items()
            for row in make_hourly_readings(powers, turbine)
        ],
    )


def test_site_anomaly_requires_two_turbines_and_half_of_those_reporting(spark):
    high, low, flat = ([3.0] * 8 + [last_power] for last_power in (9.0, 0.0, 3.0))
    powers = (
        [high, low, flat, flat] + [high, low, flat, flat, flat] + [high] + [high, high]
    )
    site_by_turbine = dict(enumerate([1] * 4 + [2] * 5 + [3] + [None] * 2, 1))
    anomaly_hours_df = find_site_anomaly_hours(
        fleet(spark, dict(enumerate(powers, 1))),
        make_site_register(spark, site_by_turbine),
    )
    assert anomaly_hours_df.collect() == [(1, at(8), 4, 2, 1)]


def test_single_peer_outlier_is_detected_among_six_turbines_but_not_five(spark):
    # A single outlier among n otherwise equal loads has an absolute z-score of (n - 1) / sqrt(n).
    powers = dict(
        enumerate([[0.0]] + [[1.2]] * 5 + [[0.0]] + [[1.2]] * 4 + [[None]], 1)
    )
    site_by_turbine = {turbine: (turbine - 1) // 6 for turbine in powers}
    (outlier_day,) = peer_outlier_days(
        fleet(spark, powers), make_site_register(spark, site_by_turbine)
    ).collect()
    assert outlier_day == (1, at(0).date(), 0, 0.0, pytest.approx(0.5), 6, -2.0412)


def test_lowest_load_ranking_requires_24_power_values_and_breaks_ties_by_lowest_id(
    spark,
):
    powers = {
        1: [0.0] * 23 + [None],
        2: [1.5] * 24,
        3: [1.0] * 24,
        4: [1.0] * 24,
        5: [1.5] * 24,
    }
    lowest_load_df = lowest_load_turbines(
        fleet(spark, powers), make_site_register(spark, dict.fromkeys(powers, 1))
    )
    assert [row[2:] for row in sorted(lowest_load_df.collect())] == [
        (1, 3, 0.5, 4),
        (2, 4, 0.5, 4),
        (3, 2, 0.75, 4),
    ]


def test_power_curve_bins_include_lower_bound_and_normalize_model_names(
    spark, both_routes
):
    register_df = frame(
        spark,
        [(1, 1, 1, " m1 ", 2.0), (2, 1, 1, "M1", None), (3, 1, 1, " ", 2.0)],
        REGISTER_SCHEMA,
    )
    points = [
        (1, 5.0, 1.0),
        (1, 5.49, 2.0),
        (2, 5.2, 2.5),
        (2, 5.2, 8.5),
        (1, 5.5, 4.0),
    ]
    points += [(1, 5.0, None), (1, None, 1.0), (3, 5.0, 1.0)]
    rows = [
        reading(hour, power, turbine, speed)
        for hour, (turbine, speed, power) in enumerate(points)
    ]
    assert sorted(power_curve_bins(frame(spark, rows), register_df).collect()) == [
        ("M1", 5.0, 4, 2, 3.5, 2.25),
        ("M1", 5.5, 1, 1, 4.0, 4.0),
    ]


@pytest.mark.parametrize("count", [4000, 4001])
def test_median_is_exact_for_tightly_clustered_values(spark, both_routes, count):
    df = spark.range(count).withColumn("key", F.lit(1))
    median = exact_median(df, ["key"], 3 + F.col("id") / 2**40, "median").first()[
        "median"
    ]
    assert median == 3 + (count - 1) / 2**41


def test_robust_score_requires_six_power_values_and_nonzero_mad(spark, both_routes):
    powers = {1: [1.0, 2.0, 3.0, 4.0, 5.0, 14.0], 2: [1.0, 2.0, 3.0, 4.0, None, 14.0]}
    (anomaly,) = robust_anomalies(
        fleet(spark, powers | {3: [1.0] * 5 + [14.0]})
    ).collect()
    assert anomaly == (1, at(5), 14.0, 3.5, 1.5, pytest.approx(0.6745 * 7))


def test_reference_turbine_requires_variance_and_overlap_and_breaks_ties_by_lowest_id(
    spark,
):
    speeds = {1: [2, 4, 6], 2: [1, 2, 3], 3: [4, 8, 12], 6: [1, 3, 2]}
    speeds |= {4: [5, 5, 5], 5: [1, 2, None]}
    rows = [
        reading(h, turbine=t, speed=s)
        for t, values in speeds.items()
        for h, s in enumerate(values)
    ]
    register_df = make_site_register(spark, dict.fromkeys(speeds, 1))
    assert sorted(
        neighbours.find_best_reference_turbines(
            frame(spark, rows), register_df, 3
        ).collect()
    ) == [
        (1, 2, 1.0, 3, 2.0),
        (2, 1, 1.0, 3, 0.5),
        (3, 1, 1.0, 3, 2.0),
        (6, 1, 0.5, 3, 0.5),
    ]


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [
        (0.79, [(1, 3, 1), (1, 3, 2), (1, 3, 1)]),
        (0.8, [(1, 1, 0), (2, 1, 0), (3, 1, 0)]),
    ],
)
def test_clusters_transitively_link_correlations_strictly_above_threshold(
    spark, monkeypatch, threshold, expected
):
    monkeypatch.setattr(neighbours, "BLOCK_HOURS", 3)
    # Turbine 2 has a correlation of 0.8 with turbines 1 and 3; between 1 and 3 it is 0.6.
    powers = {1: [2, 1, 3, 4], 2: [1, 2, 3, 4], 3: [1, 2, 4, 3], 4: [1, 2, 3, 4]}
    register_df = make_site_register(spark, {1: 1, 2: 1, 3: 1, 4: 2})
    clusters_df = neighbours.correlated_clusters(
        fleet(spark, powers), register_df, threshold, 4
    )
    assert [row[1:] for row in sorted(clusters_df.collect())] == [*expected, (4, 1, 0)]


def test_vane_offset_uses_circular_difference_and_requires_two_peers(
    spark, both_routes
):
    directions = dict(enumerate([20, 350, 350, 0, 180, 180, 10, 50, None], 1))
    rows = [
        reading(0, turbine=turbine, direction=angle)
        for turbine, angle in directions.items()
    ]
    register_df = make_site_register(
        spark, {turbine: (turbine - 1) // 3 for turbine in directions}
    )
    assert sorted(vane_offsets(frame(spark, rows), register_df).collect()) == [
        (1, 0, 1, 30.0),
        (2, 0, 1, -15.0),
        (3, 0, 1, -15.0),
        (4, 1, 1, 180.0),
    ]
