"""The quality gate: checking rows against rules, and looking into what they reject."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NullType

from gustline.errors import RuleError
from gustline.functions.clock import utc_now
from gustline.model import CSV_TIME, KEY, READING_COLUMNS, TIME
from gustline.operators.keys import find_existing_keys
from gustline.series import per_turbine
from gustline.sources.rules import Rule, usable_rules

FAILED_RULES = "failed_rules"
QUARANTINED_AT = "quarantined_at"
OUTCOME = "outcome"
RELEASED = "released"
SUPERSEDED = "superseded"
STILL_FAILING = "still_failing"


def validate_rules(rows: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Return the usable rules after making sure that each is a predicate over ``rows``.

    Nothing is executed. Raises :class:`RuleError` that names every invalid rule, so that a job can
    fail before it writes.
    """
    rules = usable_rules(rules or ())
    visible = _with_timestamp_alias(rows)
    if _get_validation_error(visible, rules):
        faults = {rule: _get_validation_error(visible, [rule]) for rule in rules}
        named = (
            f"{rule.name} ({rule.sql}): {fault}"
            for rule, fault in faults.items()
            if fault
        )
        raise RuleError("Invalid quality rules: " + "; ".join(named))
    return rules


def tag_failures(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules``, the names of the rules that each row breaks, in the rules' order."""
    names = [F.when(~_passes(rule), F.lit(rule.name)) for rule in rules]
    failed = F.array_compact(F.array(*names))
    return _with_timestamp_alias(rows).select(*rows.columns, failed.alias(FAILED_RULES))


@per_turbine
def valid_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that break no rule."""
    return _with_timestamp_alias(rows).where(_passes_all(rules)).select(rows.columns)


def quarantined_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that break a rule, with ``failed_rules`` and the time ``quarantined_at``."""
    failing = (
        _with_timestamp_alias(rows).where(~_passes_all(rules)).select(rows.columns)
    )
    return tag_failures(failing, rules).withColumn(QUARANTINED_AT, utc_now())


def expect_or_drop(
    rows: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, Observation]:
    """Drop the rows that break an expectation, and count them while the result is written.

    After an action on the rows, the observation maps each rule's name to its number of failures.
    """
    dropped = Observation()
    counts = (F.count_if(~_passes(rule)).alias(rule.name) for rule in rules)
    observed = _with_timestamp_alias(rows).observe(dropped, *counts)
    return observed.where(_passes_all(rules)).select(rows.columns), dropped


def compare_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Show, in one pass and without switching them on, what rules of any sets would catch.

    Per rule: the rows it fails, those on which it is null, and those that no other rule of its set
    fails as well. Rows are counted by their combination of verdicts, of which there are few.
    """
    verdicts = F.array(*map(_rule_predicate, rules)).alias("verdicts")
    combinations = _with_timestamp_alias(rows).groupBy(verdicts).count()
    # A combination that no row has keeps the rules in the result when there are no rows at all.
    unseen = rows.sparkSession.range(1, numPartitions=1).select(
        F.array_repeat(F.lit(True), len(rules)), F.lit(0)
    )
    described = F.array(*(_rule_metadata(rule) for rule in rules))
    lines = combinations.union(unseen).select(
        "*", F.posexplode("verdicts").alias("at", "verdict")
    )

    failed = F.col("verdict").eqNullSafe(False)
    set_failures = F.count_if(failed).over(
        Window.partitionBy("verdicts", "rule.rule_set")
    )
    lines = lines.withColumn("rule", described[F.col("at")]).withColumn(
        "failures", set_failures
    )
    conditions = {
        "rows_failed": failed,
        "rows_unknown": F.col("verdict").isNull(),
        "rows_failed_alone": failed & (F.col("failures") == 1),
    }
    totals = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return lines.groupBy("at", "rule").agg(*totals).select("rule.*", *conditions)


def revalidate_quarantine(
    quarantine: DataFrame, accepted: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Judge quarantined rows by other rules, renewing ``failed_rules`` and adding an ``outcome``.

    A row that now passes is ``released``, unless ``accepted`` already holds a reading for its
    turbine and time, which makes it ``superseded``. The others are ``still_failing``.
    """
    tagged = tag_failures(quarantine.drop(FAILED_RULES), rules)
    taken = find_existing_keys(tagged.where(F.size(FAILED_RULES) == 0), accepted)
    outcome = (
        F.when(F.size(FAILED_RULES) > 0, STILL_FAILING)
        .when(F.col("_taken"), SUPERSEDED)
        .otherwise(RELEASED)
    )
    matched = tagged.join(taken.withColumn("_taken", F.lit(True)), list(KEY), "left")
    return matched.select(*quarantine.columns, outcome.alias(OUTCOME))


def sample_quarantine(
    quarantine: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw up to ``size`` quarantined rows per rule, uniformly and without replacement.

    Each row enters a race with an exponential waiting time, and the first ``size`` win. The times
    are hashes of the values, so a rerun or a retried task draws the same rows. Identical rows are
    counted rather than shuffled: among ``n`` that still wait, the next arrives ``n`` times as fast.
    """
    rule = "failed_rule"
    values = list(READING_COLUMNS)
    failures = quarantine.select(
        F.explode(F.array_distinct(FAILED_RULES)).alias(rule), *values
    )
    distinct = failures.groupBy(rule, *values).agg(F.count("*").alias("copies"))
    totals = distinct.groupBy(rule).agg(F.sum("copies").alias("rule_total"))

    contenders = F.sequence(F.lit(0), F.least("copies", F.lit(size)).cast("int") - 1)
    copies = distinct.withColumn("copy", F.explode(contenders))
    ticket = F.xxhash64(F.lit(seed), rule, F.struct(*values).cast("string"), "copy")
    uniform = (F.shiftrightunsigned(ticket, 12) + 0.5) / float(2**52)
    wait = -F.log(uniform) / (F.col("copies") - F.col("copy"))
    arrivals = copies.withColumn(
        "arrival", F.sum(wait).over(Window.partitionBy(rule, *values).orderBy("copy"))
    )

    race = Window.partitionBy(rule).orderBy("arrival", *values)
    ranked = arrivals.withColumn("sample_no", F.row_number().over(race))
    winners = ranked.where(F.col("sample_no") <= size)
    return winners.join(totals, rule).select(rule, "sample_no", "rule_total", *values)


def _get_validation_error(rows: DataFrame, rules: Sequence[Rule]) -> str | None:
    """Why some of the rules are not predicates over ``rows``, or None if all are."""
    try:
        verdicts = rows.select(*(F.expr(rule.sql) for rule in rules)).schema
        for verdict in verdicts:
            if not isinstance(verdict.dataType, BooleanType | NullType):
                return f"yields {verdict.dataType.simpleString()}"
        # A filter refuses what a projection accepts, such as aggregates and windows.
        rows.where(_passes_all(rules))
    except AnalysisException as error:
        return error.getCondition() or "cannot be resolved"
    return None


def _with_timestamp_alias(rows: DataFrame) -> DataFrame:
    """Let rules also call the time ``timestamp``, as the CSV header does."""
    if TIME in rows.columns and CSV_TIME not in rows.columns:
        return rows.withColumn(CSV_TIME, F.col(TIME))
    return rows


def _rule_metadata(rule: Rule) -> Column:
    return F.struct(
        F.lit(rule.number).cast("long").alias("rule_no"),
        F.lit(rule.rule_set).alias("rule_set"),
        F.lit(rule.name).alias("rule_name"),
    )


def _rule_predicate(rule: Rule) -> Column:
    return F.expr(rule.sql).cast("boolean")


def _passes(rule: Rule) -> Column:
    return F.coalesce(_rule_predicate(rule), F.lit(True))


def _passes_all(rules: Sequence[Rule]) -> Column:
    return reduce(and_, map(_passes, rules))
