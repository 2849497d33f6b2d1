"""Test data quality checks on ingested data using small, hand-computed cases."""

import math

from gustline.operators import coverage
from gustline.operators.files import summarize_file_contributions
from gustline.operators.monitors import frequent_invalid_values
from tests.builders import (
    INGESTED_SCHEMA,
    FILES_SCHEMA,
    REGISTER_SCHEMA,
    at,
    frame,
    make_hourly_readings,
    reading,
)


def delivered(spark, **rows_by_file: list[tuple]):
    rows = [
        (*row, at(26), name)
        for name, file_rows in rows_by_file.items()
        for row in file_rows
    ]
    return frame(spark, rows, INGESTED_SCHEMA)


def groups(spark, group_by_turbine: dict[int, int]):
    return frame(
        spark,
        [(turbine, group, 1, "M", 3.0) for turbine, group in group_by_turbine.items()],
        REGISTER_SCHEMA,
    )


def test_audit_accounts_for_every_row(spark):
    full_day = make_hourly_readings([3.0] * 23 + [9.0])
    null_power_rows = make_hourly_readings([None] * 25, turbine=2)
    bronze_df = delivered(
        spark,
        a=full_day + null_power_rows,
        b=[full_day[0], reading(None), reading(1, 15.1)],
    )
    assert coverage.audit_row_counts(bronze_df).first().asDict() == {
        "bronze_rows": 52,
        "source_files": 2,
        "quarantined_rows": 2,
        "duplicates_removed": 1,
        "cleaned_rows": 49,
        "cleaned_turbines": 2,
        "turbine_days": 3,
        "incomplete_days": 2,
        "anomalies": 1,
        "anomalous_turbines": 1,
    }


def test_reconcile_register_counts_any_row_with_a_turbine_id(spark):
    rows = [reading(None, -999.0), reading(5, turbine=-1), reading(2, turbine=-1)]
    rows += [reading(None, turbine=9), reading(0, turbine=None)]
    mismatches_df = coverage.reconcile_register(
        frame(spark, rows), groups(spark, {1: 1, 2: 1})
    )
    assert sorted(mismatches_df.collect()) == [
        (-1, "unregistered", 2, at(2), at(5)),
        (2, "never_reported", 0, None, None),
        (9, "unregistered", 1, None, None),
    ]


def test_assigns_file_to_most_frequent_group_and_breaks_ties_by_lowest_id(spark):
    first, second, third, unregistered = (
        reading(0, turbine=turbine) for turbine in (1, 2, 3, 99)
    )
    df = delivered(
        spark,
        most=[first, second, *[third] * 3],
        tie=[third, first, *[unregistered] * 5],
    )
    misfiled_df = coverage.find_misfiled_readings(
        df, groups(spark, {1: 10, 2: 10, 3: 20})
    )
    assert sorted(misfiled_df.collect()) == [
        ("most", 1, 10, 20, 1),
        ("most", 2, 10, 20, 1),
        ("tie", 3, 20, 10, 1),
    ]


def test_scorecard_distinguishes_duplicates_from_conflicts_with_null_safe_equality(
    spark,
):
    rows = [*[reading(0)] * 2, reading(1), reading(1, None), *[reading(2, None)] * 2]
    rows += [
        reading(3, math.nan),
        reading(None),
        reading(0, turbine=0),
        reading(0, turbine=None),
    ]
    assert sorted(coverage.build_quality_scorecard(frame(spark, rows)).collect()) == [
        (0, 1, 1, 0, 0, 0, 0, 0.0),
        (1, 8, 2, 3, 3, 1, 1, 0.25),
    ]


def test_lateness_is_calendar_days_until_first_arrival(spark):
    arrivals = [(23.9, 1, 24), (23.9, 1, 100), (0, 1, 47.9), (0, 2, 23.9), (1, 2, 72)]
    rows = [
        (*reading(hour, turbine=turbine), at(arrival_hour), "a")
        for hour, turbine, arrival_hour in arrivals
    ]
    profile_df = coverage.profile_late_arrivals(frame(spark, rows, INGESTED_SCHEMA))
    assert [row[1:] for row in sorted(profile_df.collect())] == [
        (0, 1, 1, 0.25),
        (1, 2, 1, 0.75),
        (3, 1, 1, 1.0),
    ]


def test_sentinel_detection_requires_two_percent_of_finite_invalid_values(spark):
    powers = [-999.0] * 97 + [99.0] * 2 + [-1.0, 15.0, 0.0, None, math.nan, math.inf]
    assert sorted(
        frequent_invalid_values(frame(spark, make_hourly_readings(powers))).collect()
    ) == [
        ("power_output", -999.0, 100, 97),
        ("power_output", 99.0, 100, 2),
    ]


def test_file_contribution_summary_includes_empty_files(spark):
    readings_df = delivered(
        spark, a=[reading(4, math.nan), reading(2, None), reading(None, turbine=None)]
    )
    files_df = frame(
        spark, [(name, at(0), "") for name in ("a", "empty")], FILES_SCHEMA
    )
    assert sorted(summarize_file_contributions(readings_df, files_df).collect()) == [
        ("a", 3, 1, at(2), at(4), 3, 3, 2),
        ("empty", 0, 0, None, None, 0, 0, 0),
    ]
