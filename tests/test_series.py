"""Tests that dense turbines are split across tasks and give the same results as ordinary ones."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from gustline.functions.clock import to_date
from gustline.model import DATE, KEY, POWER, TURBINE
from gustline.operators.cleaning import clean_with_repair, deduplicate
from gustline.series import (
    TASK_ROWS_SETTING,
    Filled,
    Latest,
    RunningTotal,
    Series,
    density,
    exact_median,
)
from gustline.session import scoped_settings
from gustline.sources.scratch import BROADCAST_BYTES_SETTING
from tests.builders import REGISTER_SCHEMA, frame, make_hourly_readings, reading
from tests.comparison import assert_same_rows

TASK_ROWS = 40


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with scoped_settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        yield


@pytest.fixture
def fleet(spark):
    """Readings where turbine 1 and the null turbine ID are dense, with gaps spanning many slices."""
    rng = random.Random(3)
    rows = make_hourly_readings([1.0, None, 2.0], turbine=2) + [
        reading(None, 7.0),
        reading(None, None, None),
    ]
    for turbine in (1, None):
        for step in range(400):
            is_gap = step < 30 or 150 < step < 260 or rng.random() < 0.3
            rows.append(
                reading(step / 7, None if is_gap else rng.randrange(9) / 4, turbine)
            )
    return frame(spark, rows)


def test_only_turbines_above_task_row_limit_are_dense(fleet):
    series = Series.of(fleet)
    assert set(series.dense_turbines.ids) == {1, None}
    assert series.ordinary.count() == 3
    assert_same_rows(series.frame(), fleet)


def test_slices_stay_within_task_row_limit_during_burst(spark):
    burst_rows = [reading(100 + step / 1000) for step in range(1000)]
    series = Series.of(
        frame(spark, make_hourly_readings([1.0] * 90) + burst_rows)
    ).with_slicing()
    slice_counts_df = series.dense.groupBy(series.slicing.number()).count()
    assert slice_counts_df.agg(F.max("count")).first()[0] <= TASK_ROWS


def test_low_frequency_series_gets_wide_slices_despite_duplicates(spark):
    daily_rows = [reading(24 * day) for day in range(300)] + [reading(0)] * (
        TASK_ROWS // 2
    )
    assert (
        Series.of(frame(spark, daily_rows)).with_slicing().slicing.seconds
        > 2 * 24 * 3600
    )


@pytest.mark.parametrize("daily", [False, True])
@pytest.mark.parametrize("backward", [False, True])
def test_scan_propagates_state_across_slices(fleet, daily, backward):
    power = F.col(POWER)
    aggregates = {
        "latest": Latest(power),
        "previous": Latest(power, inclusive=False),
        "filled": Filled(power),
        "total": RunningTotal(power),
        "total_before": RunningTotal(power, inclusive=False),
    }
    dated_df = fleet.withColumn(DATE, to_date())
    sliced, unsliced = (
        s.scan(aggregates, daily, backward)
        for s in (Series.of(dated_df), Series(dated_df))
    )
    assert_same_rows(sliced.frame(), unsliced.frame())


def test_stats_medians_and_joins_apply_to_dense_rows(spark, fleet):
    register_df = frame(spark, [(1, 7, 1, "AX-300", 3.0)], REGISTER_SCHEMA)

    def enrich(series: Series):
        daily_series = series.with_columns({DATE: to_date()}).with_median(
            "mid", F.col(POWER), daily=True
        )
        return (
            daily_series.with_stats({"mean": F.avg(POWER)})
            .join(register_df, how="left")
            .frame()
        )

    assert_same_rows(enrich(Series.of(fleet)), enrich(Series(fleet)))


def test_results_match_with_broadcast_disabled(spark, fleet):
    expected = clean_with_repair(Series(fleet)).frame().toArrow()
    no_broadcast_conf = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, no_broadcast_conf):
        assert_same_rows(clean_with_repair(fleet), expected)


def test_dense_turbine_filter_falls_back_to_join_above_list_limit(fleet, monkeypatch):
    monkeypatch.setattr(density, "MAX_LISTED_TURBINES", 1)
    assert Series.of(fleet).ordinary.count() == 3
    assert_same_rows(clean_with_repair(fleet), clean_with_repair(Series(fleet)).frame())


def test_heavily_duplicated_turbine_is_not_dense_after_deduplication(spark, fleet):
    duplicates_df = frame(spark, [reading(5, i / 100, turbine=3) for i in range(500)])
    deduplicated = deduplicate(Series.of(fleet.union(duplicates_df)))
    assert set(deduplicated.dense_turbines.ids) == {1, None}
    assert [
        row[POWER] for row in deduplicated.ordinary.where(F.col(TURBINE) == 3).collect()
    ] == [0.0]
    assert deduplicated.frame().count() == fleet.select(*KEY).distinct().count() + 1


def test_exact_median_matches_python_median_per_group(spark):
    rng = random.Random(5)
    groups = {
        "one": [4.0],
        "middles far apart": [0.0, 0.0, 15.0, 15.0],
        "one narrow band": [3 + rng.random() * 1e-9 for _ in range(200)],
        "both signs": [rng.gauss(0, 50) for _ in range(301)],
        "mostly equal": [2.5] * 99 + [0.0, 9.0],
    }
    rows = [(name, value) for name, group in groups.items() for value in (*group, None)]
    df = spark.createDataFrame(
        [*rows, ("no values", None)], "name string, value double"
    )
    medians = dict(exact_median(df, ["name"], F.col("value"), "median").collect())
    assert medians == {name: statistics.median(group) for name, group in groups.items()}
