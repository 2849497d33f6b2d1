"""Tests for matching a batch against stored keys when the batch is too large to broadcast."""

import re
from unittest import mock

import pytest

from gustline.model import POWER
from gustline.operators import keys
from gustline.series.sizing import SHUFFLE_ROWS_SETTING
from gustline.session import scoped_settings
from gustline.sources.scratch import BROADCAST_BYTES_SETTING
from tests.builders import collect_column, frame, make_hourly_readings, reading
from tests.comparison import get_query_plan


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings | {SHUFFLE_ROWS_SETTING: "10000"}):
        yield


def test_stored_keys_are_repartitioned_without_hash_aggregate(spark):
    stored_df = frame(spark, make_hourly_readings([1.0] * 2)).drop("turbine_id")
    stored_df = stored_df.selectExpr(
        "*", "explode(sequence(1L, 100000L)) AS turbine_id"
    )
    with mock.patch.object(keys, "lookup_table", wraps=keys.lookup_table) as lookup_spy:
        new_df = keys.filter_new_rows(
            frame(spark, make_hourly_readings([5.0, 6.0, 7.0])), stored_df
        )
    join_subplan = get_query_plan(lookup_spy.call_args.args[0]).partition(
        "SortMergeJoin"
    )[2]
    assert "HashAggregate" not in join_subplan
    assert (
        min(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", join_subplan))) >= 16
    )
    assert collect_column(new_df, POWER) == [7.0]


def test_filter_new_rows_handles_duplicates_and_null_keys(spark, both_routes):
    stored_df = frame(spark, [reading(0)] * 20 + [reading(1), reading(None)])
    batch_rows = [reading(0, 1.0), reading(None, 2.0), reading(2, 4.0), reading(2, 4.0)]
    assert collect_column(
        keys.filter_new_rows(frame(spark, batch_rows), stored_df), POWER
    ) == [2.0, 4.0, 4.0]
