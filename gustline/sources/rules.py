"""Data quality rules: named SQL predicates that operators can edit without changing code."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gustline.errors import RuleError, require_text
from gustline.model import PLAUSIBLE_RANGES, TIME, TURBINE

DEFAULT_SET = "default"

# Rules become part of the query plan, so by default a longer list is rejected, not collected.
DEFAULT_MAX_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    """A Spark SQL predicate over a reading. A row fails only on a false result; null passes."""

    name: str
    sql: str
    description: str = ""
    rule_set: str = DEFAULT_SET
    number: int = 0


PLAUSIBILITY_RULES = (
    Rule("valid_timestamp", f"{TIME} IS NOT NULL"),
    Rule("valid_turbine_id", f"{TURBINE} IS NOT NULL AND {TURBINE} > 0"),
    *(
        Rule(f"valid_{measure}", f"{measure} BETWEEN {low} AND {high}")
        for measure, (low, high) in PLAUSIBLE_RANGES.items()
    ),
)


def rules_from_table(
    table: DataFrame,
    rule_set: str | None = DEFAULT_SET,
    max_rules: int = DEFAULT_MAX_RULES,
) -> list[Rule]:
    """Load the usable rules in ``rule_set`` (all sets if None), ordered by ``rule_no``.

    ``table`` has the columns ``rule_no``, ``rule_set``, ``rule_name``, ``rule_sql`` and
    ``description``.
    """
    rules_df = table if rule_set is None else table.where(F.col("rule_set") == rule_set)
    rows = _collect_lines(rules_df.orderBy("rule_no"), max_rules)
    rules = (
        Rule(r.rule_name, r.rule_sql, r.description, r.rule_set, r.rule_no)
        for r in rows
    )
    return usable_rules(
        rules, "the rule table" if rule_set is None else f"rule set {rule_set!r}"
    )


def rules_from_csv(
    spark: SparkSession, path: str, max_rules: int = DEFAULT_MAX_RULES
) -> list[Rule]:
    """Load the usable rules of a CSV file with the header ``name,constraint[,description]``.

    Quoted fields may hold commas, doubled quotes and line breaks.
    """
    require_text(rules=path)
    rules_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    rows = (row.asDict() for row in _collect_lines(rules_df, max_rules))
    rules = (
        Rule(
            row.get("name"),
            row.get("constraint"),
            row.get("description"),
            number=number,
        )
        for number, row in enumerate(rows, start=1)
    )
    return usable_rules(rules, path)


def usable_rules(rules: Iterable[Rule], source: str = "the given rules") -> list[Rule]:
    """Strip whitespace and skip rules with a blank name or predicate or a name starting with ``#``.

    Raises :class:`RuleError` if none remain, since the quality gate would then accept every row.
    """
    usable = []
    for rule in rules:
        name, sql, description = (
            (text or "").strip() for text in (rule.name, rule.sql, rule.description)
        )
        if name and sql and name[0] != "#":
            usable.append(Rule(name, sql, description, rule.rule_set, rule.number))
    if not usable:
        raise RuleError(f"No usable quality rule in {source}")
    return usable


def _collect_lines(rules_df: DataFrame, max_rules: int) -> list[Row]:
    rows = rules_df.limit(max_rules + 1).collect()
    if len(rows) > max_rules:
        raise RuleError(
            f"More than {max_rules} quality rules; raise max_rules if that is meant"
        )
    return rows
