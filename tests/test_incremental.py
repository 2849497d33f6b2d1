"""Tests for the incremental job: new record detection, late-arriving data and crash recovery."""

import pytest

from gustline.operators.anomalies import detect_anomalies
from gustline.operators.summaries import daily_summary
from gustline.plans.incremental import new_records, run_incremental
from gustline.plans.tables import (
    INCREMENTAL_ANOMALIES,
    INCREMENTAL_READINGS,
    INCREMENTAL_SUMMARY,
)
from tests.builders import (
    collect_column,
    frame,
    make_hourly_readings,
    reading,
    write_csv,
)
from tests.comparison import assert_same_rows
from tests.crashes import crash, list_data_files

MORNING_READINGS = make_hourly_readings([3.0] * 8 + [9.0])
AFTERNOON_READINGS = make_hourly_readings([9.0] * 5, first_hour=12)
NEXT_DAY_READINGS = make_hourly_readings([3.0] * 8 + [0.0], first_hour=24)


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a function that overwrites a single source file with the given rows and runs the job."""

    def run_job(rows, **options):
        write_csv(tmp_path, "logger.csv", rows)
        return run_incremental(spark, warehouse.namespace, str(tmp_path), **options)

    return run_job


def test_new_records_excludes_only_exact_key_matches(spark, warehouse):
    stored_rows = make_hourly_readings([1.0] * 3)
    new_rows = [reading(0.001), reading(None), reading(0, turbine=None)]
    batch_df = frame(spark, make_hourly_readings([2.0] * 3) + new_rows * 2)
    assert_same_rows(new_records(warehouse, "stored", batch_df), batch_df)
    warehouse.overwrite("stored", frame(spark, stored_rows * 2 + [reading(None)]))
    assert_same_rows(
        new_records(warehouse, "stored", batch_df), frame(spark, new_rows * 2)
    )


def test_run_reports_loaded_and_stored_row_counts(run):
    assert run([*MORNING_READINGS, MORNING_READINGS[0], reading(None)]) == {
        "loaded_rows": 11,
        "keyless_rows": 1,
        "new_rows": 10,
        "incomplete_days": 1,
        INCREMENTAL_READINGS: 9,
        INCREMENTAL_SUMMARY: 1,
        INCREMENTAL_ANOMALIES: 1,
    }


def test_updates_to_existing_keys_are_not_written(run, warehouse):
    run(MORNING_READINGS)
    files_before = list_data_files(warehouse, "")
    assert run([*MORNING_READINGS, reading(0, 1.0)])["new_rows"] == 0
    assert list_data_files(warehouse, "") == files_before


def test_late_arriving_rows_replace_daily_summary_by_default(run, warehouse):
    run(MORNING_READINGS)
    counts = run(MORNING_READINGS + AFTERNOON_READINGS)
    assert (counts[INCREMENTAL_READINGS], counts[INCREMENTAL_ANOMALIES]) == (14, 1)
    assert warehouse.read(INCREMENTAL_SUMMARY).first().record_count == 5


def test_refresh_days_removes_stale_anomaly_without_affecting_other_turbines(
    run, warehouse
):
    other_turbine_rows = make_hourly_readings([3.0] * 8 + [9.0], turbine=2)
    run(MORNING_READINGS + other_turbine_rows, refresh_days=True)
    run(MORNING_READINGS + other_turbine_rows + AFTERNOON_READINGS, refresh_days=True)
    assert collect_column(
        warehouse.read(INCREMENTAL_SUMMARY), "record_count", ["turbine_id"]
    ) == [14, 9]
    assert collect_column(warehouse.read(INCREMENTAL_ANOMALIES), "turbine_id") == [2]


@pytest.mark.parametrize(
    ("method", "table"),
    [
        ("replace", INCREMENTAL_SUMMARY),
        ("replace", INCREMENTAL_READINGS),
        ("_write_into", INCREMENTAL_ANOMALIES),
        ("_write_into", INCREMENTAL_READINGS),
    ],
)
def test_recovers_from_crash_between_writes_without_data_loss(
    run, warehouse, method, table
):
    run(MORNING_READINGS, refresh_days=True)
    with crash(method, table):
        run(
            MORNING_READINGS + AFTERNOON_READINGS + NEXT_DAY_READINGS, refresh_days=True
        )
    assert (
        run(
            MORNING_READINGS + AFTERNOON_READINGS + NEXT_DAY_READINGS, refresh_days=True
        )[INCREMENTAL_READINGS]
        == 23
    )

    readings_df = warehouse.read(INCREMENTAL_READINGS)
    summary_df = daily_summary(readings_df)
    anomalies_df = detect_anomalies(readings_df)
    assert_same_rows(
        warehouse.read(INCREMENTAL_SUMMARY).select(summary_df.columns), summary_df
    )
    assert_same_rows(
        warehouse.read(INCREMENTAL_ANOMALIES).select(anomalies_df.columns), anomalies_df
    )
