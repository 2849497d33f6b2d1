"""Tests for overwrite, append and upsert on Parquet tables, including failure recovery."""

from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from gustline.functions.clock import to_date
from gustline.model import DATE, DAY_KEY, KEY, POWER
from gustline.session import scoped_settings
from gustline.sources.scratch import BROADCAST_BYTES_SETTING, materialize
from gustline.sources.warehouse import Warehouse
from tests.builders import at, collect_column, frame, make_hourly_readings, reading
from tests.comparison import get_query_plan
from tests.crashes import CRASH_MESSAGE, crash, list_data_files, clear_catalog

TABLE = "readings"


def dated(spark, rows):
    return frame(spark, rows).withColumn(DATE, to_date())


@pytest.mark.parametrize("namespace", ["", "  ", None, "a; DROP TABLE b"])
def test_rejects_blank_and_malformed_namespaces(spark, namespace):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, namespace)


def test_missing_table_has_zero_row_count_and_raises_on_read(warehouse):
    assert warehouse.row_counts(TABLE) == {TABLE: 0}
    with pytest.raises(LookupError, match=TABLE):
        warehouse.read(TABLE)


def test_overwrite_replaces_rows_schema_and_partitions(spark, warehouse):
    warehouse.overwrite(TABLE, dated(spark, make_hourly_readings([1.0] * 30)), [DATE])
    warehouse.overwrite(TABLE, spark.range(2))
    assert sorted(spark.sql(f"SELECT * FROM {warehouse.name(TABLE)}").collect()) == [
        (0,),
        (1,),
    ]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    warehouse.append(TABLE, frame(spark, [reading(0)]))
    warehouse.append(
        TABLE, frame(spark, [reading(1)]).withColumn("rotor_rpm", F.lit(11.5))
    )
    assert collect_column(warehouse.read(TABLE), "rotor_rpm") == [None, 11.5]
    with pytest.raises(TypeError, match="rotor_rpm"):
        warehouse.append(
            TABLE, frame(spark, [reading(2)]).withColumn("rotor_rpm", F.lit("fast"))
        )


@pytest.mark.parametrize("build", [dated, frame])
def test_upsert_replaces_matched_rows_and_inserts_unmatched_rows(
    spark, warehouse, build
):
    warehouse.upsert(TABLE, build(spark, make_hourly_readings([1.0] * 48)), KEY)
    for _ in range(2):
        warehouse.upsert(
            TABLE, build(spark, make_hourly_readings([None] * 42, first_hour=30)), KEY
        )
        assert collect_column(warehouse.read(TABLE), POWER) == [1.0] * 30 + [None] * 42


def test_upsert_too_large_to_broadcast_gives_same_result(spark, warehouse):
    with scoped_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        warehouse.upsert(TABLE, dated(spark, make_hourly_readings([1.0] * 48)), KEY)
        warehouse.upsert(
            TABLE, dated(spark, make_hourly_readings([None] * 42, first_hour=30)), KEY
        )
    assert collect_column(warehouse.read(TABLE), POWER) == [1.0] * 30 + [None] * 42


@pytest.mark.parametrize(
    ("hours", "shuffled"), [([0, 24, 48, 72], 0), ([0, 24, 25, 26, 48], 1)]
)
def test_small_upsert_shuffles_only_date_partitions_whose_keys_exceed_broadcast_limit(
    spark, warehouse, hours, shuffled
):
    warehouse.upsert(TABLE, dated(spark, make_hourly_readings([1.0] * 72)), KEY)
    with (
        scoped_settings(spark, {BROADCAST_BYTES_SETTING: "200"}),
        mock.patch.object(
            warehouse, "_write_into", wraps=warehouse._write_into
        ) as write_spy,
    ):
        warehouse.upsert(
            TABLE, dated(spark, [reading(hour, None) for hour in hours]), KEY
        )
    plans_above_union = [
        get_query_plan(call.args[1]).partition("Union")[0]
        for call in write_spy.call_args_list
    ]
    assert (
        len(plans_above_union) == 2
        and sum("Exchange" in plan for plan in plans_above_union) == shuffled
    )
    expected = [None if hour in hours else 1.0 for hour in sorted({*range(72), *hours})]
    assert collect_column(warehouse.read(TABLE), POWER) == expected


def test_upsert_does_not_rewrite_other_date_partitions(spark, warehouse):
    warehouse.upsert(TABLE, dated(spark, make_hourly_readings([1.0] * 48)), KEY)
    files_before = list_data_files(warehouse, TABLE)
    warehouse.upsert(TABLE, dated(spark, [reading(30)]), KEY)
    first_day_files = list_data_files(warehouse, TABLE, f"{DATE}=2025-03-01")
    assert (
        first_day_files
        and files_before & list_data_files(warehouse, TABLE) == first_day_files
    )


def test_upsert_handles_extreme_partition_dates(spark, warehouse):
    timestamps = [
        datetime(25, 3, 1),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31, 23),
    ]
    for turbine in (1, 2):
        warehouse.upsert(
            TABLE, dated(spark, [(timestamp, turbine) for timestamp in timestamps]), KEY
        )
    assert warehouse.row_counts(TABLE) == {TABLE: 6}


@pytest.mark.parametrize(
    "rows", [[reading(0), reading(0, 1.0)], [reading(0, turbine=None)]]
)
def test_upsert_rejects_duplicate_and_null_keys(spark, warehouse, rows):
    with pytest.raises(ValueError, match="null or repeated"):
        warehouse.upsert(TABLE, dated(spark, rows), KEY)
    assert not warehouse.exists(TABLE)


def test_replace_can_delete_all_rows_in_date_partition(spark, warehouse):
    warehouse.upsert(TABLE, dated(spark, [reading(0, 1.0), reading(24, 2.0)]), KEY)
    replace_keys_df = dated(spark, [reading(24)]).select(*DAY_KEY)
    warehouse.replace(TABLE, dated(spark, []), replace_keys_df, [at(24).date()])
    assert collect_column(warehouse.read(TABLE), POWER) == [1.0]


def inject_failure_on_last_row(rows):
    """Return a DataFrame that raises only when its last row (hour 5) is evaluated during a write."""
    power = F.when(F.hour("reading_time") == 5, F.raise_error(CRASH_MESSAGE)).otherwise(
        F.col(POWER)
    )
    return rows.withColumn(POWER, power)


@pytest.mark.parametrize("earlier_versions", [1, 2])
def test_overwrite_failing_mid_write_preserves_table(
    spark, warehouse, earlier_versions
):
    for version in range(earlier_versions):
        warehouse.overwrite(TABLE, frame(spark, [reading(0, float(version))]))
    with pytest.raises(Exception, match=CRASH_MESSAGE):
        warehouse.overwrite(
            TABLE,
            inject_failure_on_last_row(
                materialize(frame(spark, make_hourly_readings([9.0] * 6)))
            ),
        )
    for _ in range(2):
        assert collect_column(warehouse.read(TABLE), POWER) == [earlier_versions - 1]
        clear_catalog(warehouse)
    warehouse.overwrite(
        TABLE, warehouse.read(TABLE).withColumn(POWER, F.col(POWER) + 5)
    )
    assert collect_column(spark.table(warehouse.name(TABLE)), POWER) == [
        earlier_versions + 4
    ]


def test_recovers_table_version_not_registered_in_catalog(spark, warehouse):
    warehouse.overwrite(TABLE, frame(spark, [reading(0, 1.0)]))
    with crash("_register", TABLE):
        warehouse.overwrite(TABLE, dated(spark, [reading(0, 2.0)]), [DATE])
    assert collect_column(warehouse.read_days(TABLE, [at(0).date()]), POWER) == [2.0]


@pytest.mark.parametrize("build", [dated, frame])
def test_upsert_failing_mid_write_loses_no_rows(spark, warehouse, build):
    warehouse.upsert(TABLE, build(spark, make_hourly_readings([1.0] * 5)), KEY)
    corrections_df = materialize(
        build(spark, make_hourly_readings([2.0] * 2, first_hour=4))
    )
    with pytest.raises(Exception, match=CRASH_MESSAGE):
        warehouse.upsert(TABLE, inject_failure_on_last_row(corrections_df), KEY)
    assert collect_column(warehouse.read(TABLE), POWER) == [1.0] * 5

    clear_catalog(warehouse)
    warehouse.upsert(TABLE, corrections_df, KEY)
    warehouse.upsert(TABLE, build(spark, [reading(0, 3.0)]), KEY)
    warehouse.recover(TABLE)
    assert collect_column(warehouse.read(TABLE), POWER) == [
        3.0,
        1.0,
        1.0,
        1.0,
        2.0,
        2.0,
    ]


def test_upsert_recovers_from_interrupted_partition_commit(spark, warehouse):
    warehouse.upsert(TABLE, dated(spark, make_hourly_readings([1.0] * 3)), KEY)
    # Simulate a crash between delete and rename: the partition exists only in Spark's staging folder.
    partition_dir = list_data_files(warehouse, TABLE).pop().parent
    (staging_dir := partition_dir.parent / ".spark-staging-1").mkdir()
    partition_dir.rename(staging_dir / partition_dir.name)

    clear_catalog(warehouse)
    for hour in range(2):
        warehouse.upsert(TABLE, dated(spark, [reading(hour, 2.0)]), KEY)
    assert collect_column(warehouse.read(TABLE), POWER) == [2.0, 2.0, 1.0]


def test_table_missing_from_catalog_is_recovered_with_full_schema(spark, warehouse):
    warehouse.put_batch(TABLE, dated(spark, [reading(0)]), 0)
    warehouse.put_batch(
        TABLE, dated(spark, [reading(30)]).withColumn("rotor_rpm", F.lit(9.0)), 1
    )
    clear_catalog(warehouse)
    assert collect_column(warehouse.read(TABLE), "rotor_rpm") == [None, 9.0]
    assert warehouse.read_days(TABLE, [at(30).date()]).count() == 1


def test_namespace_uses_given_location_and_rejects_conflicting_or_blank_ones(
    spark, tmp_path
):
    location = tmp_path / "reçu 1"
    Warehouse(spark, "placed", str(location)).overwrite(TABLE, spark.range(3))
    assert list(location.glob(f"{TABLE}/*/*.parquet"))
    assert Warehouse(spark, "placed", f"{location}/").read(TABLE).count() == 3
    for invalid_location, expected_error in (
        (str(tmp_path), "lies in"),
        (" ", "blank: location"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            Warehouse(spark, "placed", invalid_location)
