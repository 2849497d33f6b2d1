"""Tests for data quality checks and quarantine triage tools."""

import math
from collections import Counter

from gustline.model import READING_COLUMNS
from gustline.operators.quality import (
    compare_rules,
    expect_or_drop,
    quarantined_rows,
    tag_failures,
    sample_quarantine,
    valid_rows,
)
from gustline.queries.quality import quarantine_triage_sample, rule_set_comparison
from gustline.queries.sql_steps import VALUES, failed_rules
from gustline.sources.dataset import Dataset
from gustline.sources.rules import PLAUSIBILITY_RULES, Rule
from tests.builders import collect_column, frame, make_hourly_readings, reading
from tests.comparison import assert_same_rows, run_sql

POWER_RULE = Rule("power", "power_output BETWEEN 0 AND 15", number=1)
ID_RULE = Rule("id", "turbine_id BETWEEN 1 AND 15", number=2)


def test_each_row_is_either_valid_or_quarantined(spark, odd_dataset):
    raw_df = Dataset(spark, odd_dataset).table("raw_readings").select(*READING_COLUMNS)
    quarantined_df = quarantined_rows(raw_df, PLAUSIBILITY_RULES).select(
        *READING_COLUMNS
    )
    assert_same_rows(
        valid_rows(raw_df, PLAUSIBILITY_RULES).union(quarantined_df), raw_df
    )


def test_quarantined_row_has_ordered_failed_rules_and_timestamp(spark):
    df = frame(spark, [reading(0), reading(1, -5.0), reading(2, -5.0, turbine=99)])
    quarantined_df = quarantined_rows(df, [POWER_RULE, ID_RULE])
    assert collect_column(quarantined_df, "failed_rules") == [
        ["power"],
        ["power", "id"],
    ]
    assert None not in collect_column(quarantined_df, "quarantined_at")


def test_range_rule_accepts_nulls_and_boundary_values_but_rejects_nan(spark):
    tagged_df = tag_failures(
        frame(spark, make_hourly_readings([None, 0.0, 15.0, 15.01, math.nan])),
        [POWER_RULE],
    )
    assert collect_column(tagged_df, "failed_rules") == [
        [],
        [],
        [],
        ["power"],
        ["power"],
    ]


def test_rule_can_reference_time_column_by_csv_header_name(spark):
    df = frame(spark, [reading(0), reading(None)])
    valid_df = valid_rows(df, [Rule("time", "timestamp IS NOT NULL")])
    assert (valid_df.columns, valid_df.count()) == (df.columns, 1)


def test_expect_or_drop_drops_and_counts_failing_rows(spark):
    rules = [Rule("present", "power_output IS NOT NULL"), POWER_RULE]
    valid_df, drop_counts = expect_or_drop(
        frame(spark, make_hourly_readings([1.0, None, None, 99.0])), rules
    )
    assert [row.power_output for row in valid_df.collect()] == [1.0]
    assert drop_counts.get == {"present": 2, "power": 1}


def test_rule_comparison_matches_evaluating_each_predicate_independently(
    spark, small_dataset, odd_dataset
):
    for dataset in (small_dataset, odd_dataset):
        rules = Dataset(spark, dataset).rules(None)
        predicates = ", ".join(f"({rule.sql}) AS rule_{rule.number}" for rule in rules)
        result_rows = run_sql(
            f"SELECT {predicates} FROM raw_readings", dataset
        ).to_pylist()
        expected = {rule.number: [rule.rule_set, rule.name, 0, 0, 0] for rule in rules}
        for row in result_rows:
            rule_results = list(zip(rules, row.values()))
            failure_counts = Counter(
                rule.rule_set for rule, result in rule_results if result is False
            )
            for rule, result in rule_results:
                expected[rule.number][2] += result is False
                expected[rule.number][3] += result is None
                expected[rule.number][4] += (
                    result is False and failure_counts[rule.rule_set] == 1
                )
        actual = rule_set_comparison(spark, dataset).collect()
        assert {rule_no: metrics for rule_no, *metrics in actual} == expected


def test_compare_rules_lists_all_rules_for_empty_input(spark):
    comparison_df = compare_rules(frame(spark, []), [POWER_RULE, ID_RULE])
    assert collect_column(comparison_df, "rows_failed", order=["rule_no"]) == [0, 0]


def test_triage_sample_is_stratified_by_failed_rule(spark, odd_dataset):
    query = (
        f"SELECT unnest({failed_rules()}) AS failed_rule, {VALUES} FROM raw_readings"
    )
    failures = run_sql(query, odd_dataset)
    sample = quarantine_triage_sample(spark, odd_dataset).toArrow()

    sampled_failures = sample.select(failures.column_names)
    assert Counter(map(str, sampled_failures.to_pylist())) <= Counter(
        map(str, failures.to_pylist())
    )
    for rule, total in Counter(failures["failed_rule"].to_pylist()).items():
        rule_sample = [row for row in sample.to_pylist() if row["failed_rule"] == rule]
        assert sorted(row["sample_no"] for row in rule_sample) == list(
            range(1, min(total, 100) + 1)
        )
        assert {row["rule_total"] for row in rule_sample} == {total}


def test_triage_sample_weights_duplicates_by_frequency_and_ignores_row_order(spark):
    rows = [reading(0, -999.0)] * 3000 + make_hourly_readings([-1.0] * 1000)
    forward_df, reversed_df = (
        sample_quarantine(
            quarantined_rows(frame(spark, ordered_rows), [POWER_RULE]), size=400
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert 0.68 < collect_column(forward_df, "power_output").count(-999.0) / 400 < 0.82
    assert_same_rows(forward_df, reversed_df)
