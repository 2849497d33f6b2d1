"""Data quality queries for valid rows, quarantined rows and rule failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.model import READING_COLUMNS
from gustline.operators import quality, reports
from gustline.plans import tables
from gustline.plans.definitions import refresh
from gustline.plans.layers import POWER_PRESENT, get_validated_rules
from gustline.plans.quarantine import validate_bronze, replay_quarantine
from gustline.plans.silver import Silver
from gustline.queries import inputs
from gustline.queries import sql_steps as sql
from gustline.sources.dataset import Dataset
from gustline.sources.rules import DEFAULT_SET, Rule


def rule_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw row with a comma-separated list of failed default rules, or null if none."""
    tagged_df = quality.tag_failures(
        inputs.read_raw_readings(spark, data_dir), _load_rules(spark, data_dir)
    )
    return tagged_df.select(*READING_COLUMNS, _joined_rule_names())


RULE_TAGGING_SQL = f"""
SELECT {sql.VALUES}, nullif(array_to_string({sql.failed_rules()}, ','), '') AS failed_rules
FROM raw_readings
"""


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that pass all default rules, including duplicates."""
    raw_df = inputs.read_raw_readings(spark, data_dir).select(*READING_COLUMNS)
    return quality.valid_rows(raw_df, _load_rules(spark, data_dir))


VALID_ROWS_SQL = f"SELECT {sql.VALUES} FROM {sql.VALID}"


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that fail any default rule and return them with their failed rules."""
    warehouse = inputs.create_bronze_warehouse(spark, data_dir)
    refresh(
        warehouse, [Silver(_load_rules(spark, data_dir)).quarantine_table(warehouse)]
    )
    return warehouse.read(tables.QUARANTINE).select(
        *READING_COLUMNS, _joined_rule_names()
    )


QUARANTINE_ROWS_SQL = (
    f"SELECT * FROM ({RULE_TAGGING_SQL}) WHERE failed_rules IS NOT NULL"
)


def quarantine_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per default rule, sorted by descending count."""
    return reports.quarantine_by_rule(_quarantine(spark, data_dir))


QUARANTINE_BY_RULE_SQL = f"""
SELECT failed_rule, count(*) AS rows_quarantined
FROM (SELECT unnest({sql.failed_rules()}) AS failed_rule FROM raw_readings)
GROUP BY ALL ORDER BY rows_quarantined DESC, failed_rule
"""


def quarantine_triage_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 quarantined rows per rule for manual review."""
    return quality.sample_quarantine(_quarantine(spark, data_dir))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine with default rules, replay with relaxed rules, and return each row's outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = inputs.create_bronze_warehouse(spark, data_dir)
    default_rules = dataset.rules()
    relaxed_rules = dataset.rules("relaxed")
    validate_bronze(spark, warehouse.namespace, default_rules)
    replay_quarantine(spark, warehouse.namespace, relaxed_rules)
    outcomes_df = warehouse.read(tables.REPLAY_OUTCOMES)
    return outcomes_df.select(*READING_COLUMNS, quality.OUTCOME, _joined_rule_names())


QUARANTINE_REPLAY_SQL = f"""
SELECT {sql.VALUES},
    CASE WHEN len({sql.RELAXED_FAILURES}) > 0 THEN 'still_failing'
        WHEN taken THEN 'superseded' ELSE 'released' END AS outcome,
    nullif(array_to_string({sql.RELAXED_FAILURES}, ','), '') AS failed_rules
FROM raw_readings
LEFT JOIN (SELECT DISTINCT turbine_id, reading_time, true AS taken FROM {sql.VALID})
    USING (turbine_id, reading_time)
WHERE len({sql.failed_rules()}) > 0
"""


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw row failures for every valid rule across all rule sets."""
    return quality.compare_rules(
        inputs.read_raw_readings(spark, data_dir), _load_rules(spark, data_dir, None)
    )


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned readings that meet the non-null power expectation."""
    cleaned_df = inputs.cleaned_readings(spark, data_dir).frame()
    valid_df, _ = quality.expect_or_drop(cleaned_df, [POWER_PRESENT])
    return valid_df


EXPECT_OR_DROP_SQL = (
    f"SELECT {sql.KEY_FIRST_COLUMNS} FROM {sql.CLEANED} WHERE power_output IS NOT NULL"
)


def _load_rules(
    spark: SparkSession, data_dir: str, rule_set: str | None = DEFAULT_SET
) -> list[Rule]:
    return get_validated_rules(spark, Dataset(spark, data_dir).rules(rule_set))


def _quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantined_rows(
        inputs.read_raw_readings(spark, data_dir), _load_rules(spark, data_dir)
    )


def _joined_rule_names() -> Column:
    failed_rules = F.col(quality.FAILED_RULES)
    return F.when(F.size(failed_rules) > 0, F.array_join(failed_rules, ",")).alias(
        quality.FAILED_RULES
    )
