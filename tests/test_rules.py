"""Tests for loading and validating data quality rules."""

from pathlib import Path

import pytest

from gustline.errors import RuleError
from gustline.functions.measures import is_valid
from gustline.operators.quality import validate_rules, tag_failures, valid_rows
from gustline.sources.dataset import Dataset, empty_readings
from gustline.sources.rules import PLAUSIBILITY_RULES, Rule, rules_from_csv
from tests.comparison import assert_same_rows

BUNDLED_RULES_PATH = str(Path(__file__).parents[1] / "conf" / "quality_rules.csv")


def load(spark, tmp_path, text: str) -> list[Rule]:
    (tmp_path / "rules.csv").write_text(text)
    return rules_from_csv(spark, str(tmp_path / "rules.csv"))


def test_skips_blank_and_commented_out_rules(spark, tmp_path):
    lines = [
        "name,constraint",
        " first , a > 1 ",
        "# off,a > 2",
        ",a > 3",
        "empty, ",
        "second,b",
    ]
    rules = load(spark, tmp_path, "\n".join(lines))
    assert [(rule.name, rule.sql) for rule in rules] == [
        ("first", "a > 1"),
        ("second", "b"),
    ]


def test_parses_multiline_fields_and_escaped_quotes(spark, tmp_path):
    text = 'name,constraint,description\ncodes,"wind_speed NOT IN (1,\n 2)","the ""usual"" ones"\n'
    [rule] = load(spark, tmp_path, text)
    assert (rule.sql, rule.description) == (
        "wind_speed NOT IN (1,\n 2)",
        'the "usual" ones',
    )


def test_rejects_file_without_usable_rules(spark, tmp_path):
    with pytest.raises(RuleError, match="rules.csv"):
        load(spark, tmp_path, "name,constraint,description\n")


def test_rule_set_loads_in_order_and_requires_exact_name(spark, odd_dataset):
    dataset = Dataset(spark, odd_dataset)
    assert [rule.name for rule in dataset.rules()] == [
        rule.name for rule in PLAUSIBILITY_RULES
    ]
    with pytest.raises(RuleError, match="retired"):
        dataset.rules("retired")


def test_validation_error_lists_all_invalid_rules(spark):
    invalid_rules = {
        "misspelt": "powr > 0",
        "unfinished": "power_output >",
        "numeric": "power_output + 1",
        "windowed": "lag(power_output) OVER (ORDER BY reading_time) > 0",
        "aggregated": "max(power_output) > 0",
    }
    rules = [
        Rule("sound", "power_output > 0"),
        *(Rule(*rule_args) for rule_args in invalid_rules.items()),
    ]
    with pytest.raises(RuleError) as exc_info:
        validate_rules(empty_readings(spark), rules)
    assert [rule.name for rule in rules if rule.name in str(exc_info.value)] == list(
        invalid_rules
    )


def test_builtin_rules_match_bundled_csv_and_is_valid_filter(spark, odd_dataset):
    raw_df = Dataset(spark, odd_dataset).table("raw_readings")
    tagged_df = tag_failures(raw_df, rules_from_csv(spark, BUNDLED_RULES_PATH))
    assert tagged_df.exceptAll(tag_failures(raw_df, PLAUSIBILITY_RULES)).isEmpty()
    assert_same_rows(valid_rows(raw_df, PLAUSIBILITY_RULES), raw_df.where(is_valid()))
