"""Tests for correcting stored data by backfilling resent readings and replaying quarantined rows."""

from unittest import mock

import pytest

from gustline.operators.quality import quarantined_rows
from gustline.plans import layers, tables
from gustline.plans.corrections import (
    backfill,
    merge_delivery,
    publish_history,
    restate,
)
from gustline.plans.quarantine import validate_bronze, replay_quarantine
from gustline.sources.rules import PLAUSIBILITY_RULES, Rule
from gustline.sources.warehouse import Warehouse
from tests.builders import (
    INGESTED_SCHEMA,
    at,
    collect_column,
    frame,
    make_hourly_readings,
    reading,
    write_csv,
)
from tests.comparison import assert_same_rows, get_query_plan
from tests.crashes import crash

RELAXED_RULES = [Rule("small_negatives_pass", "power_output >= -0.5")]


def resent(spark, rows, night: int):
    return frame(
        spark, [(*row, at(24 * night), "resent.csv") for row in rows], INGESTED_SCHEMA
    )


def history(warehouse) -> list[float]:
    return collect_column(
        warehouse.read(tables.HISTORY), "mean_power", ("turbine_id", "reading_date")
    )


def test_initial_merge_uses_single_shuffle(spark, warehouse):
    with mock.patch.object(Warehouse, "overwrite") as mock_overwrite:
        merge_delivery(
            spark,
            warehouse.namespace,
            resent(spark, make_hourly_readings([1.0] * 30), night=40),
        )
    assert get_query_plan(mock_overwrite.call_args.args[1]).count("Exchange ") == 1


def test_merge_keeps_latest_duplicate_and_breaks_ties_by_lowest_value(
    spark, warehouse, both_routes
):
    earlier_df = resent(spark, [reading(0, 1.0)] * 9 + [reading(30, 2.0)], night=40)
    later_df = resent(
        spark, [reading(0, None), reading(0, 5.0), reading(0, 4.0)], night=41
    )
    merge_delivery(spark, warehouse.namespace, earlier_df.union(later_df))
    assert collect_column(warehouse.read(tables.MERGED), "power_output") == [4.0, 2.0]


def test_backfill_matches_full_recompute_and_is_idempotent(spark, warehouse):
    bronze_rows = make_hourly_readings(
        [1.0, 1.0, None], first_hour=22
    ) + make_hourly_readings([5.0], turbine=2)
    warehouse.overwrite(tables.BRONZE, frame(spark, bronze_rows))
    first_batch_df = resent(
        spark, [reading(23, 3.0), reading(0, -999.0, turbine=2)], night=40
    )
    second_batch_df = resent(spark, [reading(23, 2.0), reading(50, 4.0)], night=41)

    backfill(spark, warehouse.namespace, first_batch_df)
    assert history(warehouse) == [2.0, 3.0, 5.0]
    for batch_df in (second_batch_df, first_batch_df):
        backfill(spark, warehouse.namespace, batch_df)
        assert history(warehouse) == [1.5, 2.0, 4.0, 5.0]

    backfilled_history = warehouse.read(tables.HISTORY).toArrow()
    publish_history(spark, warehouse.namespace)
    assert_same_rows(warehouse.read(tables.HISTORY), backfilled_history)


@pytest.mark.parametrize("stops_midway", [False, True])
def test_quarantine_replay_is_idempotent(spark, warehouse, stops_midway):
    superseded = reading(0, -0.1)
    released = reading(1, -0.2)
    still_invalid = reading(2, -999.0)
    bronze_rows = [reading(0, 1.0), superseded, released, released, still_invalid]
    warehouse.overwrite(tables.BRONZE, frame(spark, bronze_rows))
    validate_bronze(spark, warehouse.namespace, PLAUSIBILITY_RULES)
    if stops_midway:
        with crash("overwrite", tables.QUARANTINE):
            replay_quarantine(spark, warehouse.namespace, RELAXED_RULES)

    for _ in range(2):
        replay_quarantine(spark, warehouse.namespace, RELAXED_RULES)
        assert collect_column(warehouse.read(tables.VALID), "power_output") == [
            1.0,
            -0.2,
            -0.2,
        ]
        quarantine_df = warehouse.read(tables.QUARANTINE)
        assert collect_column(quarantine_df, "failed_rules") == [
            ["small_negatives_pass"]
        ]


def test_second_replay_with_same_rules_preserves_previously_released_rows(
    spark, warehouse
):
    warehouse.overwrite(tables.BRONZE, frame(spark, make_hourly_readings([1.0, -0.1])))
    validate_bronze(spark, warehouse.namespace, PLAUSIBILITY_RULES)
    replay_quarantine(spark, warehouse.namespace, RELAXED_RULES)
    newly_quarantined_df = quarantined_rows(
        frame(spark, [reading(2, -0.2)]), PLAUSIBILITY_RULES
    )
    warehouse.append(tables.QUARANTINE, newly_quarantined_df)
    replay_quarantine(spark, warehouse.namespace, RELAXED_RULES)
    assert collect_column(warehouse.read(tables.VALID), "power_output") == [
        1.0,
        -0.1,
        -0.2,
    ]


def test_released_and_corrected_rows_propagate_to_gold_and_persist_across_runs(
    spark, warehouse, tmp_path
):
    def read_summary_and_quarantine() -> tuple:
        summary = warehouse.read(tables.DAILY_SUMMARY).first()
        return *summary[2:], collect_column(
            warehouse.read(tables.QUARANTINE), "power_output"
        )

    write_csv(
        tmp_path / "landing",
        "night.csv",
        make_hourly_readings([1.0, 2.0, -0.2, -999.0]),
    )
    pipeline_args = (
        warehouse.namespace,
        str(tmp_path / "landing"),
        str(tmp_path / "progress"),
    )
    layers.run_layers(spark, *pipeline_args, PLAUSIBILITY_RULES)
    replay_quarantine(spark, warehouse.namespace, RELAXED_RULES)
    backfill(
        spark,
        warehouse.namespace,
        resent(spark, [reading(1, 5.2), reading(0, -7.0)], 40),
    )
    layers.aggregate_gold(spark, warehouse.namespace)
    assert read_summary_and_quarantine() == (-0.2, 5.2, 2.0, 3, [-7.0, -999.0])

    replay_quarantine(
        spark, warehouse.namespace, [Rule("no_code", "power_output > -10")]
    )
    layers.run_layers(spark, *pipeline_args, PLAUSIBILITY_RULES)
    assert read_summary_and_quarantine() == (-7.0, 5.2, -0.6667, 3, [-999.0])


def test_restate_prefers_corrections_then_originals_and_is_idempotent(spark, warehouse):
    bronze_rows = [
        *make_hourly_readings([1.0, 1.0, -0.1, -0.1, None]),
        reading(1, -0.3),
        reading(2, -0.2),
    ]
    warehouse.overwrite(tables.BRONZE, frame(spark, bronze_rows))
    warehouse_args = (warehouse.namespace, warehouse.location)
    layers.republish(spark, *warehouse_args, PLAUSIBILITY_RULES)
    later_df = resent(
        spark, [reading(0, 4.0), reading(0, 3.0), *[reading(1, -9.0)] * 2], 41
    )
    corrections_df = resent(spark, [reading(0, 0.5), reading(3, 2.0)], 40).union(
        later_df
    )
    for _ in range(2):
        assert (
            restate(spark, *warehouse_args, RELAXED_RULES, corrections_df)[
                tables.QUARANTINE
            ]
            == 2
        )
    cleaned_df = warehouse.read(tables.CLEANED)
    assert collect_column(cleaned_df, "power_output") == [3.0, 1.0, -0.2, 2.0, 2.0]
    assert collect_column(cleaned_df, "origin") == [
        "correction",
        "gate",
        "replay",
        "correction",
        "gate",
    ]
