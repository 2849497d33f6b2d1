"""Test deduplication, imputation and outlier capping against hand-computed values."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gustline.operators.cleaning import (
    backward_fill,
    cap_outliers,
    clean,
    clean_with_repair,
    deduplicate_with_counts,
    deduplicate,
    forward_fill,
    compare_cleaning_strategies,
    impute_missing,
    deduplicate_latest,
    null_out_of_range,
)
from tests.builders import (
    INGESTED_SCHEMA,
    at,
    collect_column,
    frame,
    make_hourly_readings,
    reading,
)
from tests.comparison import assert_same_rows

POWERS_WITH_SPIKE = [3.0] * 23 + [50.0]
CAPPED_SPIKE_POWER = 33.739838


def test_deduplicate_keeps_lowest_value_per_turbine_and_timestamp(spark, both_routes):
    duplicates = [reading(0, power) for power in (None, math.nan, 4.0, 2.0, 2.0)]
    other_rows = [
        reading(0, None, turbine=2),
        reading(0, math.nan, turbine=2),
        reading(1, 9.0),
    ]
    powers = collect_column(
        deduplicate(frame(spark, duplicates + other_rows)), "power_output"
    )
    assert powers == pytest.approx([2.0, 9.0, math.nan], nan_ok=True)


def test_deduplicate_respects_custom_order_by(spark):
    df = frame(spark, [reading(0, 1.0), reading(0, 2.0)])
    ranked_df = df.withColumn("rank", -F.col("power_output"))
    assert collect_column(
        deduplicate(ranked_df, order_by=["rank"]), "power_output"
    ) == [2.0]


def test_deduplicate_latest_keeps_latest_record_even_with_null_values(spark):
    rows = [
        (*reading(0, 1.0), at(26), "first.csv"),
        (*reading(0, None), at(50), "second.csv"),
    ]
    assert collect_column(
        deduplicate_latest(frame(spark, rows, INGESTED_SCHEMA)), "power_output"
    ) == [None]


def test_variant_count_includes_null_and_nan_once_each(spark, both_routes):
    rows = [reading(None, power) for power in (None, None, math.nan, math.nan, 1.0)]
    [result] = deduplicate_with_counts(frame(spark, rows)).collect()
    assert (result.power_output, result.copies, result.variants) == (1.0, 5, 3)


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (forward_fill, [None, 2.0, 2.0, 2.0, 4.0, 4.0]),
        (backward_fill, [2.0, 2.0, 4.0, 4.0, 4.0, None]),
        (impute_missing, [2.0, 2.0, 2.0, 2.0, 4.0, 4.0]),
    ],
)
def test_fills_across_days_but_not_across_turbines(spark, both_routes, fill, expected):
    rows = make_hourly_readings(
        [None, 2.0, None, None, 4.0, None], first_hour=21
    ) + make_hourly_readings([None] * 4, turbine=2)
    assert (
        collect_column(fill(frame(spark, rows)), "power_output")
        == expected + [None] * 4
    )


def test_imputes_and_marks_each_measure_independently(spark, both_routes):
    values = [(None, 1.0), (7.0, None), (None, 2.0), (None, None)]
    rows = [
        reading(hour, power, 1, speed, None)
        for hour, (speed, power) in enumerate(values)
    ]
    imputed_df = impute_missing(frame(spark, rows), mark_sources=True)
    assert collect_column(imputed_df, "wind_speed") == [7.0] * 4
    assert collect_column(imputed_df, "speed_fill") == [
        "backward",
        "measured",
        "forward",
        "forward",
    ]
    assert collect_column(imputed_df, "power_fill") == [
        "measured",
        "forward",
        "measured",
        "forward",
    ]
    assert collect_column(imputed_df, "direction_fill") == ["none"] * 4


def test_caps_outlier_once_using_stats_that_include_it(spark, both_routes):
    capped_df = cap_outliers(frame(spark, make_hourly_readings(POWERS_WITH_SPIKE)))
    assert collect_column(capped_df, "power_output") == pytest.approx(
        [3.0] * 23 + [CAPPED_SPIKE_POWER]
    )


def test_capping_skips_single_readings_constant_series_and_null_turbine_ids(
    spark, both_routes
):
    df = frame(
        spark,
        make_hourly_readings([14.0])
        + make_hourly_readings([0.1] * 30, 2)
        + make_hourly_readings(POWERS_WITH_SPIKE, turbine=None),
    )
    assert collect_column(cap_outliers(df), "power_output") == collect_column(
        df, "power_output"
    )


def test_capping_replaces_null_with_upper_bound_unless_keep_nulls(spark):
    df = frame(spark, make_hourly_readings([*POWERS_WITH_SPIKE, None]))
    assert collect_column(cap_outliers(df), "power_output")[-1] == pytest.approx(
        CAPPED_SPIKE_POWER
    )
    assert collect_column(cap_outliers(df, keep_nulls=True), "power_output")[-1] is None


def test_clean_forward_fills_null_measures(spark, both_routes):
    first = reading(0, 2.0)
    last = reading(2, 4.0, speed=12.0, direction=200.0)
    rows = [first, first, reading(1, None, speed=None, direction=None), last]
    assert_same_rows(
        clean(frame(spark, rows)), frame(spark, [first, reading(1, 2.0), last])
    )


def test_unselected_measures_still_determine_deduplication_order(spark):
    df = frame(spark, [reading(0, 1.0, speed=9.0), reading(0, 2.0, speed=8.0)])
    cleaned_df = clean(df, measures=["power_output"])
    assert cleaned_df.columns == ["reading_time", "turbine_id", "power_output"]
    assert collect_column(cleaned_df, "power_output") == [2.0]


def test_nulls_out_of_range_values_with_inclusive_bounds(spark):
    df = frame(
        spark,
        [*make_hourly_readings([-5.0, 0.0, 15.0, math.nan]), reading(4, speed=500.0)],
    )
    assert collect_column(null_out_of_range(df), "power_output") == [
        None,
        0.0,
        15.0,
        None,
        3.0,
    ]
    assert collect_column(null_out_of_range(df), "wind_speed") == [10.0] * 4 + [None]


def test_repair_preserves_all_readings(spark, both_routes):
    rows = [reading(None, 1.0), *make_hourly_readings([-999.0, 2.0, math.nan, 3.0])]
    repaired_df = clean_with_repair(frame(spark, rows))
    assert collect_column(repaired_df, "power_output") == [1.0, 1.0, 2.0, 2.0, 3.0]


def test_clean_is_invariant_to_row_order_duplicates_and_partitioning(spark):
    rng = random.Random(1)
    powers = [None, 1.0, 1.5, 2.0, 14.0]
    rows = [reading(rng.randrange(60), rng.choice(powers), t) for t in (1, 2) * 90]
    shuffled_df = frame(spark, rng.sample(rows * 2, len(rows) * 2)).repartition(5)
    assert_same_rows(clean(shuffled_df), clean(frame(spark, rows)))


def test_deduplication_and_imputation_are_idempotent(spark):
    first_pass_df = impute_missing(
        deduplicate(frame(spark, make_hourly_readings([None, 1.0, None, 2.0]) * 2))
    )
    assert_same_rows(impute_missing(deduplicate(first_pass_df)), first_pass_df)


def test_validation_drops_repairable_rows_and_may_keep_a_different_duplicate(
    spark, both_routes
):
    rows = [
        reading(0, 8.0, speed=-1.0),
        reading(0, 2.0),
        reading(1, -999.0),
        reading(2, None),
    ]
    comparison_df = compare_cleaning_strategies(
        frame(spark, [*rows, reading(0, 99.0, turbine=2), reading(None)])
    )
    assert sorted(comparison_df.collect()) == [
        (1, 2, 3, 2.0, 8.0, 2.0, 8.0),
        (2, 0, 1, None, None, None, None),
    ]
