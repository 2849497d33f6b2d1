"""Tests that streaming output is consistent across micro-batch boundaries and restarts."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from gustline.functions.measures import is_valid
from gustline.model import KEY, MEASURES, POWER
from gustline.plans.live import run_stream
from gustline.queries import streams
from gustline.queries.sql_steps import KEY_FIRST_COLUMNS, READINGS
from gustline.series import TASK_ROWS_SETTING
from gustline.session import scoped_settings
from gustline.sources.dataset import SCHEMAS, Dataset
from gustline.sources.rules import PLAUSIBILITY_RULES
from gustline.sources.warehouse import NUM_BATCH_BUCKETS
from gustline.streaming import days, routing, sites, status
from tests.builders import (
    INGESTED_SCHEMA,
    REGISTER_SCHEMA,
    at,
    collect_column,
    frame,
    make_hourly_readings,
    reading,
    table,
)
from tests.comparison import assert_same_rows, get_query_plan, run_sql
from tests.crashes import backdate_file, crash, list_data_files, clear_catalog


class FileStreamSource:
    """A streaming Parquet source backed by a folder that tests write input files to."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.folder = folder
        self.stream = spark.readStream.schema(SCHEMAS["raw_readings"]).parquet(
            str(folder)
        )

    def add(self, arrow_table) -> None:
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_file = self.folder / ".arriving"
        pq.write_table(arrow_table, temp_file)
        temp_file.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")

    def add_readings(self, rows) -> None:
        self.add(table([(*row, at(50), "night.csv") for row in rows], INGESTED_SCHEMA))


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "arrivals")


@pytest.fixture
def drain(feed, warehouse, tmp_path):
    """Run a stream over all available input, clearing the catalog to simulate a new session."""

    def run(start_query) -> None:
        clear_catalog(warehouse)
        query_kwargs = {
            "namespace": warehouse.namespace,
            "progress_folder": str(tmp_path / "progress"),
        }
        start_query(feed.stream, **query_kwargs).awaitTermination()

    return run


@pytest.fixture
def deliver_roughly(feed, drain, odd_dataset):
    """Send out-of-order rows in three batches. The second crashes after writing and is replayed."""

    def run(start_query, write_method: str, table_name: str) -> None:
        rows = pq.read_table(f"{odd_dataset}/raw_readings.parquet")
        feed.add(rows[:3000])
        drain(start_query)
        feed.add(rows[3000:-40])
        with crash(write_method, table_name, after=True):
            drain(start_query)
        feed.add(rows[-40:])
        drain(start_query)

    return run


@pytest.fixture
def assert_matches(odd_dataset):
    def check(actual_df, reference_sql: str) -> None:
        expected = run_sql(reference_sql, odd_dataset)
        assert_same_rows(actual_df.select(expected.column_names), expected)

    return check


def test_quality_gate_writes_each_row_exactly_once(
    deliver_roughly, warehouse, assert_matches
):
    start_query = partial(routing.start_quality_gate, rules=PLAUSIBILITY_RULES)
    deliver_roughly(start_query, "put_batch", routing.QUARANTINE)
    counts_df = routing.count_validation_results(
        warehouse.read(routing.VALID), warehouse.read(routing.QUARANTINE)
    )
    assert_matches(counts_df, streams.STREAM_QUALITY_GATE_SQL)


def test_deduplication_emits_one_unmodified_row_per_key(
    spark, deliver_roughly, warehouse, odd_dataset
):
    deliver_roughly(routing.start_deduplication, "put_batch", routing.FIRST_SEEN)
    deduplicated_df = warehouse.read(routing.FIRST_SEEN).select(*KEY, *MEASURES)
    valid_df = Dataset(spark, odd_dataset).table("raw_readings").where(is_valid())
    assert_same_rows(deduplicated_df.select(*KEY), valid_df.select(*KEY).distinct())
    assert deduplicated_df.exceptAll(valid_df.select(deduplicated_df.columns)).isEmpty()


def test_deduplication_keeps_smallest_duplicate_within_batch(
    spark, odd_dataset, assert_matches
):
    deduplicated_df = streams.stream_deduplicate(spark, odd_dataset)
    assert_matches(deduplicated_df, f"SELECT {KEY_FIRST_COLUMNS} FROM {READINGS}")


def test_deduplication_never_replaces_emitted_reading(feed, drain, warehouse):
    for power in (-999.0, 5.0, 1.0):
        feed.add_readings([reading(0, power)])
        drain(routing.start_deduplication)
    assert collect_column(warehouse.read(routing.FIRST_SEEN), POWER) == [5.0]


def test_daily_summary_handles_late_duplicates(
    deliver_roughly, warehouse, assert_matches
):
    deliver_roughly(days.start_daily_summary, "replace", days.DAILY_SUMMARY)
    assert_matches(warehouse.read(days.DAILY_SUMMARY), streams.STREAM_DAILY_SUMMARY_SQL)


def test_anomalies_are_scored_against_full_day(
    deliver_roughly, warehouse, assert_matches
):
    deliver_roughly(days.start_daily_anomalies, "replace", days.ANOMALIES)
    assert_matches(warehouse.read(days.ANOMALIES), streams.STREAM_DAILY_ANOMALIES_SQL)


def test_sole_anomaly_is_retracted_when_late_rows_shift_baseline(
    feed, drain, warehouse
):
    feed.add_readings(make_hourly_readings([3.0] * 8 + [9.0]))
    drain(days.start_daily_anomalies)
    assert collect_column(warehouse.read(days.ANOMALIES), POWER) == [9.0]
    feed.add_readings(make_hourly_readings([9.0] * 5, first_hour=12))
    drain(days.start_daily_anomalies)
    assert warehouse.read(days.ANOMALIES).isEmpty()


def test_late_row_does_not_overwrite_newer_status(
    deliver_roughly, warehouse, assert_matches
):
    deliver_roughly(status.start_latest_status, "replace", status.STATUS)
    status_df = status.with_silence_flag(warehouse.read(status.STATUS))
    assert_matches(status_df, streams.STREAM_LATEST_STATUS_SQL)


def test_late_rows_are_merged_into_sessions(deliver_roughly, warehouse, assert_matches):
    deliver_roughly(status.start_reporting_sessions, "replace", status.SESSIONS)
    assert_matches(
        warehouse.read(status.SESSIONS), streams.STREAM_REPORTING_SESSIONS_SQL
    )


def test_gap_of_exactly_ninety_minutes_continues_session(feed, drain, warehouse):
    for hours in ([0, 3, 4.5001], [1.5]):
        feed.add_readings(map(reading, hours))
        drain(status.start_reporting_sessions)
    assert collect_column(
        warehouse.read(status.SESSIONS), "row_count", ["first_time"]
    ) == [3, 1]


def test_high_frequency_rows_are_preaggregated_by_period_before_shuffle(spark):
    hours = [step / 100 for step in range(101)] + [2.5, 4.0001, 4.5]
    readings_df = frame(
        spark, [reading(hour, hour if hour < 3 else None) for hour in hours]
    )
    with scoped_settings(spark, {TASK_ROWS_SETTING: "10"}):
        sessions_df = status._sessionize_batch(readings_df, 90)
    pre_shuffle_plan = get_query_plan(sessions_df).rpartition("Exchange ")[2]
    assert (
        "partial_count" in pre_shuffle_plan and "session_window" not in pre_shuffle_plan
    )
    actual = sorted(row[1:5] for row in sessions_df.collect())
    assert actual == [(at(0), at(2.5), 102, 2.5), (at(4.0001), at(4.5), 2, None)]


def test_site_power_windows_include_late_rows(
    spark, deliver_roughly, warehouse, odd_dataset, assert_matches
):
    register_df = Dataset(spark, odd_dataset).table("turbines")
    deliver_roughly(
        partial(sites.start_site_power, register=register_df),
        "replace",
        sites.SITE_POWER,
    )
    assert_matches(warehouse.read(sites.SITE_POWER), streams.STREAM_SITE_POWER_SQL)


def test_corrections_are_logged_once_regardless_of_stream_arrival_order(
    spark, tmp_path, deliver_roughly, drain, warehouse, odd_dataset, assert_matches
):
    resent_source = FileStreamSource(spark, tmp_path / "resent")
    start_query = partial(routing.start_correction_audit, resent=resent_source.stream)
    rows = pq.read_table(f"{odd_dataset}/resent_readings.parquet")
    resent_source.add(rows[:150])
    deliver_roughly(start_query, "put_batch", routing.POWER_CHANGES)
    resent_source.add(rows[150:])
    drain(start_query)
    assert_matches(
        warehouse.read(routing.POWER_CHANGES), streams.STREAM_CORRECTION_AUDIT_SQL
    )


def test_stream_keeps_running_with_trigger_interval(feed, warehouse, tmp_path):
    checkpoint_dir = str(tmp_path / "progress")
    query = days.start_daily_summary(
        feed.stream, warehouse.namespace, checkpoint_dir, "1 second"
    )
    try:
        for hour in range(2):
            feed.add_readings([reading(hour)])
            query.processAllAvailable()
            assert warehouse.read(days.DAILY_SUMMARY).first().record_count == hour + 1
    finally:
        query.stop()


def test_backdated_file_batches_are_processed_once_into_few_output_files(
    spark, warehouse, tmp_path
):
    def run() -> int:
        stream_args = (str(tmp_path), warehouse.namespace, str(tmp_path / "progress"))
        return run_stream(spark, "deduplicate", *stream_args, batch_bytes=1)[
            routing.FIRST_SEEN
        ]

    feed = FileStreamSource(spark, tmp_path / "raw_readings.parquet")
    feed.add_readings([reading(0)])
    assert run() == 1
    for hour in range(1, 20):
        feed.add_readings([reading(hour - 1), reading(hour)])
        backdate_file(feed.folder / f"{hour + 1}.parquet")
    assert [run(), run()] == [20, 20]
    assert (
        warehouse.read(routing.FIRST_SEEN).selectExpr("max(batch_id)").first()[0]
        > 2 * NUM_BATCH_BUCKETS
    )
    assert len(list_data_files(warehouse, routing.FIRST_SEEN)) <= NUM_BATCH_BUCKETS


@pytest.mark.parametrize(
    ("start", "name"),
    [
        (status.start_latest_status, status.STATUS),
        (status.start_reporting_sessions, status.SESSIONS),
    ],
)
def test_batch_does_not_rewrite_other_turbine_id_partitions(
    feed, drain, warehouse, start, name
):
    feed.add_readings([reading(0), reading(0, turbine=10_000)])
    drain(start)
    files_before = list_data_files(warehouse, name)
    feed.add_readings([reading(1)])
    drain(start)
    assert len(files_before & list_data_files(warehouse, name)) == 1
    assert collect_column(warehouse.read(name), "last_time", ["turbine_id"]) == [
        at(1),
        at(0),
    ]


def test_status_uses_latest_non_null_value_of_each_measure(feed, drain, warehouse):
    rows = [
        reading(30, None, speed=None),
        reading(29, 2.0, speed=7.0),
        reading(29, 1.0, speed=8.0),
    ]
    rows += [reading(40, -999.0), reading(6, None, turbine=2), reading(5.99, turbine=3)]
    feed.add_readings(rows)
    drain(status.start_latest_status)
    status_df = status.with_silence_flag(
        warehouse.read(status.STATUS).drop(status.ID_RANGE)
    )
    assert sorted(status_df.collect()) == [
        (1, at(30), 7.0, 180.0, 1.0, at(29), False),
        (2, at(6), 10.0, 180.0, None, None, False),
        (3, at(5.99), 10.0, 180.0, 3.0, at(5.99), True),
    ]


def test_row_is_counted_in_both_overlapping_site_windows(spark, feed, drain, warehouse):
    register_df = frame(
        spark,
        [(1, 1, 7, "M", 3.0), (2, 1, 7, "M", 3.0), (3, 1, None, "M", 3.0)],
        REGISTER_SCHEMA,
    )
    feed.add_readings(
        [reading(3, 1.0)] * 2 + [reading(6, None, 2, 4.0), reading(3, turbine=3)]
    )
    drain(partial(sites.start_site_power, register=register_df))
    assert sorted(warehouse.read(sites.SITE_POWER).drop("reading_date").collect()) == [
        (7, at(0), 2, 10.0, 1.0, 1.0),
        (7, at(3), 3, 8.0, 1.0, 1.0),
        (7, at(6), 1, 4.0, None, None),
    ]


def test_correction_is_logged_for_each_changed_row_resent_within_thirty_days(
    spark, tmp_path, feed, drain, warehouse
):
    feed.add_readings(make_hourly_readings([1.0] * 4 + [None]))
    resent_cases = [
        (0, 2.0, 720),
        (0, 2.0, 720),
        (1, 2.0, 720.1),
        (2, 2.0, -1),
        (3, None, 0),
        (4, None, 1),
    ]
    resent_source = FileStreamSource(spark, tmp_path / "resent")
    resent_source.add(
        table(
            [(*reading(h, p), at(50 + delay), "r.csv") for h, p, delay in resent_cases],
            INGESTED_SCHEMA,
        )
    )
    drain(partial(routing.start_correction_audit, resent=resent_source.stream))
    assert collect_column(warehouse.read(routing.POWER_CHANGES), "new_power") == [
        2.0,
        2.0,
        None,
    ]
