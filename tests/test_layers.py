"""End-to-end tests for the nightly job, from landing files to the seven output tables."""

import pytest
from pyspark.sql.types import StructType

from gustline.errors import RuleError, UsageError
from gustline.model import READING_COLUMNS, READING_SCHEMA
from gustline.plans import layers, tables
from gustline.plans.dashboard import VIEWS, dashboard_view, file_lineage
from gustline.queries.inputs import create_temp_warehouse
from gustline.sources.csv_files import read_csv
from gustline.sources.rules import PLAUSIBILITY_RULES, Rule
from tests.builders import (
    CSV_HEADER,
    at,
    collect_column,
    frame,
    make_hourly_readings,
    reading,
    write_csv,
)
from tests.comparison import assert_same_rows
from tests.crashes import backdate_file, crash, list_data_files, clear_catalog

TURBINE_1_READINGS = make_hourly_readings(3.0 + hour % 5 for hour in range(30))
TURBINE_2_READINGS = make_hourly_readings(
    (2.0 + hour % 4 for hour in range(30)), turbine=2
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def places(warehouse, landing, tmp_path):
    return warehouse.namespace, str(landing), str(tmp_path / "progress")


def collect_daily_means(warehouse) -> list[float]:
    summary_df = warehouse.read(tables.DAILY_SUMMARY)
    return collect_column(summary_df, "mean_power", ("turbine_id", "reading_date"))


def test_bronze_ingests_each_file_once_across_restarts(
    spark, warehouse, landing, places
):
    def ingest() -> int:
        return layers.ingest_bronze(spark, *places)[tables.BRONZE]

    write_csv(landing, "a.csv", TURBINE_1_READINGS[:2])
    assert [ingest(), ingest()] == [2, 2]
    write_csv(landing, "a.csv", TURBINE_1_READINGS)
    write_csv(landing, "b.csv", TURBINE_1_READINGS[2:3])
    clear_catalog(warehouse)
    assert ingest() == 3
    assert collect_column(warehouse.read(tables.BRONZE), "source_file") == [
        "a.csv",
        "a.csv",
        "b.csv",
    ]
    assert None not in collect_column(warehouse.read(tables.BRONZE), "ingested_at")


def test_bronze_does_not_duplicate_written_but_uncommitted_batch(
    spark, landing, places, tmp_path
):
    write_csv(landing, "a.csv", TURBINE_1_READINGS)
    layers.ingest_bronze(spark, *places)
    for commit_file in (tmp_path / "progress" / tables.BRONZE / "commits").iterdir():
        commit_file.unlink()
    write_csv(landing, "b.csv", TURBINE_2_READINGS)
    assert layers.ingest_bronze(spark, *places) == {
        tables.BRONZE: len(TURBINE_1_READINGS + TURBINE_2_READINGS)
    }


def test_bronze_rejects_mismatched_checkpoint_and_table(spark, landing, places):
    namespace, landing_dir, checkpoint_dir = places
    write_csv(landing, "a.csv", TURBINE_1_READINGS)
    layers.ingest_bronze(spark, *places)
    with pytest.raises(UsageError, match="has no progress"):
        layers.ingest_bronze(spark, namespace, landing_dir, f"{checkpoint_dir}-new")
    with pytest.raises(UsageError, match="is gone"):
        layers.ingest_bronze(
            spark, create_temp_warehouse(spark).namespace, landing_dir, checkpoint_dir
        )


def test_bronze_schema_evolution_adds_new_column(spark, warehouse, landing, places):
    write_csv(landing, "a.csv", [reading(0)])
    layers.ingest_bronze(spark, *places)
    write_csv(landing, "b.csv", [(*reading(1), 11.5)])
    layers.ingest_bronze(
        spark, *places, StructType([*READING_SCHEMA]).add("rotor_rpm", "double")
    )
    assert collect_column(warehouse.read(tables.BRONZE), "rotor_rpm") == [None, 11.5]


def test_rerun_is_idempotent_and_late_file_updates_only_affected_day(
    spark, warehouse, landing, places
):
    write_csv(
        landing,
        "night.csv",
        [
            *TURBINE_1_READINGS,
            *TURBINE_2_READINGS,
            TURBINE_1_READINGS[0],
            reading(40, -5.0),
        ],
    )
    for _ in range(2):
        counts = layers.run_layers(spark, *places, PLAUSIBILITY_RULES)
        assert list(counts.values()) == [62, 1, 60, 4, 2, 0, 0]
        assert collect_daily_means(warehouse) == [4.9167, 5.3333, 3.5, 3.1667]

    write_csv(landing, "late.csv", [reading(12.5, 7.0, turbine=2)])
    assert layers.run_layers(spark, *places, PLAUSIBILITY_RULES)[tables.ANOMALIES] == 1
    assert collect_daily_means(warehouse) == [4.9167, 5.3333, 3.64, 3.1667]
    assert not any(
        dashboard_view(spark, warehouse.namespace, view).isEmpty() for view in VIEWS
    )


def test_failed_stage_can_rerun_independently_in_new_session(
    spark, warehouse, landing, places
):
    write_csv(landing, "night.csv", TURBINE_1_READINGS)
    with crash("stage", tables.DAILY_SUMMARY):
        layers.run_layers(spark, *places, PLAUSIBILITY_RULES)
    silver_files = list_data_files(warehouse, tables.CLEANED)
    clear_catalog(warehouse)
    layers.aggregate_gold(spark, warehouse.namespace)
    assert collect_daily_means(warehouse) == [4.9167, 5.3333]
    assert list_data_files(warehouse, tables.CLEANED) == silver_files


def test_silver_keeps_valid_row_over_invalid_duplicate(spark, warehouse):
    warehouse.overwrite(
        tables.BRONZE, frame(spark, [reading(0, -999.0), reading(0, 2.0)])
    )
    layers.transform_silver(spark, warehouse.namespace, PLAUSIBILITY_RULES)
    assert collect_column(warehouse.read(tables.CLEANED), "power_output") == [2.0]


@pytest.mark.parametrize(
    "rules", [None, [], [Rule("# off", "true")], [Rule("typo", "powr > 0")]]
)
def test_missing_or_invalid_rules_fail_before_any_write(
    spark, warehouse, landing, places, rules
):
    write_csv(landing, "night.csv", TURBINE_1_READINGS)
    with pytest.raises(RuleError):
        layers.run_layers(spark, *places, rules)
    assert not warehouse.exists(tables.BRONZE)


def test_error_message_lists_blank_arguments(spark):
    with pytest.raises(ValueError, match="namespace, progress_folder"):
        layers.run_layers(spark, " ", "landing", "", PLAUSIBILITY_RULES)
    with pytest.raises(ValueError, match="namespace"):
        layers.aggregate_gold(spark, "")


def test_refresh_preserves_lineage_and_drops_turbines_with_all_null_power(
    spark, warehouse, landing, places
):
    write_csv(
        landing,
        "b.csv",
        [reading(0), reading(1), *make_hourly_readings([None] * 3, turbine=2)],
    )
    write_csv(landing, "a.csv", [reading(1), reading(2, -5.0)])
    counts = layers.refresh_with_lineage(spark, *places, PLAUSIBILITY_RULES)

    assert counts["dropped_by_power_output_present"] == 3
    assert counts[tables.OVERALL_SUMMARY] == 1
    assert collect_column(warehouse.read(tables.CLEANED), "source_file") == [
        "b.csv",
        "a.csv",
    ]
    assert collect_column(warehouse.read(tables.QUARANTINE), "source_file") == ["a.csv"]
    assert layers.refresh_with_lineage(spark, *places, PLAUSIBILITY_RULES) == counts


def test_year_old_backlog_is_ingested_once_with_configured_batch_size(
    spark, warehouse, landing, places, tmp_path
):
    write_csv(landing, "today.csv", TURBINE_1_READINGS[:1])
    layers.ingest_bronze(spark, *places)
    for site in ("north", "south"):
        write_csv(landing / site, "old.csv", TURBINE_1_READINGS[1:2])
        backdate_file(landing / site / "old.csv")
    for _ in range(2):
        layers.ingest_bronze(spark, *places, batch_bytes=1)

    paths = collect_column(
        warehouse.read(tables.BRONZE), "source_path", ["source_path"]
    )
    assert paths == [
        f"file:{landing}/{name}.csv" for name in ("north/old", "south/old", "today")
    ]
    assert (tmp_path / "progress" / tables.BRONZE / "commits" / "2").exists()


def test_each_malformed_line_yields_one_row_in_batch_and_streaming(
    spark, warehouse, landing, places
):
    # Synthetic malformed lines: 200,000 extra fields, a tab, NUL bytes, and a mid-line carriage return.
    wide_line = f"{at(0)},1,10,180,3" + ',"x"' * 200_000
    landing.mkdir()
    (landing / "a.csv").write_text(
        "\n".join([CSV_HEADER, wide_line, "\t", "\0\0", f"{at(1)},1,1\r0,180,3"])
    )
    layers.ingest_bronze(spark, *places)
    expected_df = frame(spark, [reading(0), (), (), reading(1, speed=None)])
    assert_same_rows(
        warehouse.read(tables.BRONZE).select(*READING_COLUMNS), expected_df
    )
    assert_same_rows(read_csv(spark, str(landing)), expected_df)


def test_failed_republish_leaves_all_six_tables_unchanged(spark, warehouse, caplog):
    warehouse.overwrite(
        tables.BRONZE,
        frame(spark, [*TURBINE_1_READINGS, reading(40, 0.0), reading(41, -5.0)]),
    )
    warehouse_args = (warehouse.namespace, warehouse.location)
    counts = layers.republish(spark, *warehouse_args, PLAUSIBILITY_RULES)
    assert list(counts.values()) == [1, 31, 2, 1, 0, 0]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        layers.republish(
            spark, *warehouse_args, [Rule("ratio", "wind_speed / power_output < 2")]
        )
    assert "republish failed: [DIVIDE_BY_ZERO]" in caplog.text
    with crash("stage", tables.ANOMALY_SUMMARY):
        layers.republish(spark, *warehouse_args, [Rule("strong", "power_output > 5")])
    clear_catalog(warehouse)
    assert warehouse.row_counts(*counts) == counts


def test_traced_run_reports_row_counts_per_source_file(spark, warehouse, landing):
    landing.mkdir()
    write_csv(landing / "b", "night.csv", make_hourly_readings([3.0] * 8 + [9.0]))
    write_csv(landing / "a", "night.csv", [reading(0), reading(0), reading(1, -5.0)])
    warehouse_args = (warehouse.namespace, warehouse.location)
    layers.run_traced(spark, *warehouse_args, str(landing), PLAUSIBILITY_RULES)
    assert sorted(file_lineage(spark, *warehouse_args).collect()) == [
        (f"file:{landing}/a/night.csv", 3, 1, 1, 1, 0),
        (f"file:{landing}/b/night.csv", 9, 0, 1, 8, 1),
    ]
