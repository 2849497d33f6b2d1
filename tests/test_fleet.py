"""Edge cases for the coverage, wind and production operators, with hand-computed expected values."""

import pytest
from gustline.operators.coverage import find_missing_turbine_days
from gustline.operators.production import (
    energy_rollup,
    detect_level_shifts,
    site_power_ramps,
    stoppages,
)
from gustline.operators.wind import daily_wind_summary, wind_rose
from gustline.series import Series
from tests.builders import (
    REGISTER_SCHEMA,
    at,
    collect_column,
    frame,
    make_hourly_readings,
    reading,
)


@pytest.fixture
def register(spark):
    """Three 4 MW turbines on one site. The first two share a logger."""
    return frame(
        spark, [(t, 1 + t // 3, 7, "AX-400", 4.0) for t in (1, 2, 3)], REGISTER_SCHEMA
    )


def test_mean_direction_wraps_at_north_and_is_null_for_opposite_directions(spark):
    directions = {0: 350.0, 1: 10.0, 24: 90.0, 25: 270.0}
    df = frame(
        spark, [reading(hour, direction=value) for hour, value in directions.items()]
    )
    assert collect_column(
        daily_wind_summary(df), "mean_direction", ["reading_date"]
    ) == [0.0, None]


def test_wind_rose_north_sector_wraps_and_top_speed_bin_is_unbounded(spark, register):
    directions = [348.75, 360.0, 0.0, 11.25]
    rows = [
        reading(hour, speed=99.0, direction=value)
        for hour, value in enumerate(directions)
    ]
    rose_df = wind_rose(frame(spark, rows), register)
    assert sorted(rose_df.collect()) == [
        (7, 0, 25, 3, 0.75, 3.0),
        (7, 1, 25, 1, 0.25, 3.0),
    ]


def test_energy_rollup_uses_hourly_mean_power_regardless_of_sampling_rate(
    spark, register
):
    df = frame(spark, [reading(0, 1.0), reading(0.5, 3.0), reading(5, 4.0, turbine=2)])
    fleet = energy_rollup(df, register).where("unit_level = 'fleet'").first()
    assert (fleet.turbine_hours, fleet.energy_mwh, fleet.capacity_factor) == (
        2,
        6.0,
        0.75,
    )


def test_missing_turbine_readings_do_not_cause_power_ramp(spark, register):
    df = frame(
        spark,
        make_hourly_readings([4.0, 4.0, 1.0]) + make_hourly_readings([4.0], turbine=2),
    )
    assert site_power_ramps(df, register).collect() == [(7, at(2), 1, 4.0, 1.0, -0.75)]


def test_stoppage_energy_loss_is_estimated_from_same_logger_group(spark, register):
    rows = (
        make_hourly_readings([0.0, 0.0, None, 0.0])
        + make_hourly_readings([2.0, 3.0], 2)
        + make_hourly_readings([4.0] * 4, turbine=3)
    )
    stoppages_df = stoppages(frame(spark, rows), register)
    assert sorted(stoppages_df.collect()) == [(1, at(0), 2, 5.0), (1, at(3), 1, 0.0)]


def test_level_shift_is_dated_to_first_day_of_sustained_drop(spark, register):
    rows = [
        reading(24 * day, 1.0 if turbine == 1 and day >= 9 else 2.0, turbine)
        for turbine in (1, 2, 3)
        for day in range(20)
    ]
    shifts_df = detect_level_shifts(frame(spark, rows), register)
    assert shifts_df.collect() == [(1, at(24 * 9).date(), 1.0, 0.5)]


def test_distinguishes_missing_logger_file_from_single_turbine_outage(spark, register):
    turbines_by_hour = {0: (1, 2), 24: (1, 3), 48: (1, 99)}
    rows = [
        reading(hour, turbine=t)
        for hour, turbines in turbines_by_hour.items()
        for t in turbines
    ]
    missing_df = find_missing_turbine_days(frame(spark, rows), register)
    assert sorted(missing_df.collect()) == [
        (2, at(24).date(), 1, False),
        (3, at(0).date(), 2, True),
    ]
