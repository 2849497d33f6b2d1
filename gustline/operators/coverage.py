"""Ingestion checks for completeness, misfiled readings, late arrivals and data quality."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import to_date
from gustline.functions.measures import is_valid
from gustline.model import (
    DATE,
    GROUP,
    INGESTED_AT,
    KEY,
    MEASURES,
    POWER,
    READINGS_PER_DAY,
    SOURCE_FILE,
    TIME,
    TURBINE,
)
from gustline.operators.anomalies import daily_scores, is_anomaly
from gustline.operators.cleaning import clean
from gustline.series import Series
from gustline.sources.scratch import lookup_table, materialize


def audit_row_counts(bronze: DataFrame) -> DataFrame:
    """Return one row of audit counts for ingestion, validation, cleaning and anomaly detection.

    Invariant: ``bronze_rows = quarantined_rows + duplicates_removed + cleaned_rows``.
    """
    inputs = bronze.agg(
        F.count("*").alias("bronze_rows"),
        F.count_distinct(SOURCE_FILE).alias("source_files"),
        F.count_if(~is_valid()).alias("quarantined_rows"),
    )
    cleaned = clean(
        Series.of(bronze.select(*KEY, *MEASURES)).where(is_valid()), measures=[POWER]
    )
    daily_counts = daily_scores(cleaned).aggregate(
        [DATE],
        F.count("*").alias("readings"),
        F.count(POWER).alias("powers"),
        F.count_if(is_anomaly()).alias("flagged"),
    )
    turbine_counts = daily_counts.aggregate(
        [],
        F.sum("readings").alias("cleaned_rows"),
        F.lit(1).alias("cleaned_turbines"),
        F.count("*").alias("turbine_days"),
        F.count_if(F.col("powers") < READINGS_PER_DAY).alias("incomplete_days"),
        F.sum("flagged").alias("anomalies"),
        (F.sum("flagged") > 0).cast("int").alias("anomalous_turbines"),
    )
    outputs = turbine_counts.frame().drop(TURBINE)
    combined = inputs.unionByName(outputs, allowMissingColumns=True)
    totals = combined.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns)
    )
    duplicates = (
        F.col("bronze_rows") - F.col("quarantined_rows") - F.col("cleaned_rows")
    )
    return totals.select(
        *inputs.columns, duplicates.alias("duplicates_removed"), *outputs.columns
    )


def reconcile_register(rows: DataFrame, register: DataFrame) -> DataFrame:
    """Find turbines only in the data (``unregistered``) or the register (``never_reported``)."""
    reported = rows.where(F.col(TURBINE).isNotNull()).groupBy(TURBINE)
    reported = reported.agg(
        F.count("*").alias("rows"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
    )
    registered = register.select(TURBINE, F.lit(True).alias("known"))
    finding = F.when(F.col("known").isNull(), "unregistered")
    finding = finding.when(F.col("rows").isNull(), "never_reported")
    findings = reported.join(registered, TURBINE, "full").select(
        TURBINE,
        finding.alias("finding"),
        F.zeroifnull("rows").alias("row_count"),
        "first_time",
        "last_time",
    )
    return findings.where(F.col("finding").isNotNull())


def find_misfiled_readings(rows: DataFrame, register: DataFrame) -> DataFrame:
    """Find turbines in another group's file. A file belongs to the group with most rows in it."""
    counts = rows.groupBy(SOURCE_FILE, TURBINE).agg(F.count("*").alias("row_count"))
    counts = materialize(counts.join(register.select(TURBINE, GROUP), TURBINE), "files")
    group_ranks = counts.groupBy(SOURCE_FILE, GROUP).agg(
        (-F.sum("row_count")).alias("rank")
    )
    file_groups = group_ranks.groupBy(SOURCE_FILE).agg(
        F.min(F.struct("rank", GROUP))[GROUP].alias("file_group_id"),
        (F.count("*") > 1).alias("is_mixed"),
    )
    mixed_files = counts.join(lookup_table(file_groups.where("is_mixed")), SOURCE_FILE)
    misfiled = mixed_files.where(~F.col(GROUP).eqNullSafe(F.col("file_group_id")))
    return misfiled.select(SOURCE_FILE, TURBINE, GROUP, "file_group_id", "row_count")


def build_quality_scorecard(rows: DataFrame) -> DataFrame:
    """Score each turbine's data by its invalid, duplicate, conflicting and null-power readings."""
    # Null the timestamp of invalid rows so that they form a single group per turbine.
    valid_time = F.when(is_valid(), F.col(TIME)).alias(TIME)
    conflict_checks = (
        (F.count(name) > 0)
        & ((F.count(name) < F.count("*")) | (F.min(name) < F.max(name)))
        for name in MEASURES
    )
    by_key = rows.where(F.col(TURBINE).isNotNull()).groupBy(TURBINE, valid_time)
    by_key = by_key.agg(
        F.count("*").alias("rows"),
        reduce(or_, conflict_checks).alias("conflicting"),
        (F.count(POWER) == 0).alias("powerless"),
    )
    is_reading = F.col(TIME).isNotNull()
    scorecard = by_key.groupBy(TURBINE).agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(is_reading, 0).otherwise(F.col("rows"))).alias("invalid_rows"),
        F.count(TIME).alias("reading_count"),
        F.sum(F.when(is_reading, F.col("rows") - 1).otherwise(0)).alias(
            "duplicate_rows"
        ),
        F.count_if(is_reading & F.col("conflicting")).alias("conflicting_times"),
        F.count_if(is_reading & F.col("powerless")).alias("powerless_times"),
    )
    usable_count = F.col("reading_count") - F.col("powerless_times")
    return scorecard.withColumn("usable_share", usable_count / F.col("total_rows"))


def profile_late_arrivals(valid_rows: DataFrame) -> DataFrame:
    """Count readings by date and days until first ingestion, with each date's cumulative share."""
    arrivals = valid_rows.groupBy(*KEY).agg(F.min(INGESTED_AT).alias(INGESTED_AT))
    lag = F.datediff(F.col(INGESTED_AT).cast("date"), F.col(TIME).cast("date")).alias(
        "lag_days"
    )
    lag_counts = arrivals.groupBy(to_date(), lag).agg(
        F.count("*").alias("reading_count"),
        F.count_distinct(TURBINE).alias("turbine_count"),
    )
    date_window = Window.partitionBy(DATE)
    total = F.sum("reading_count")
    return lag_counts.withColumn(
        "cumulative_share",
        total.over(date_window.orderBy("lag_days")) / total.over(date_window),
    )


def find_missing_turbine_days(
    valid_rows: DataFrame, register: DataFrame, operating_share: float = 0.5
) -> DataFrame:
    """Find the operating dates on which a registered turbine has no readings.

    An operating date has readings from at least ``operating_share`` of the registered turbines,
    which excludes dates caused by clock resets. ``group_silent`` means the whole group is missing,
    indicating a lost file. Dates are compared as per-turbine sets, bounded by the number of days.
    """
    reported = valid_rows.groupBy(TURBINE).agg(F.collect_set(to_date()).alias("dates"))
    turbines = register.select(TURBINE, GROUP).join(reported, TURBINE, "left")
    turbines = materialize(
        turbines.withColumn("dates", F.coalesce("dates", F.array())), "dates"
    )
    turbine_days = turbines.select(GROUP, F.explode("dates").alias(DATE))

    min_turbines = register.agg(F.count("*") * operating_share).scalar()
    operating_days = (
        turbine_days.groupBy(DATE).count().where(F.col("count") >= min_turbines)
    )
    expected_dates = operating_days.agg(F.collect_list(DATE)).scalar()
    gaps = turbines.select(
        TURBINE, GROUP, F.array_except(expected_dates, "dates").alias("missed")
    )

    group_dates = lookup_table(
        turbine_days.groupBy(GROUP).agg(F.collect_set(DATE).alias("heard"))
    )
    missing_days = gaps.join(group_dates, GROUP, "left").withColumn(
        DATE, F.explode("missed")
    )
    group_reported = F.coalesce(F.array_contains("heard", F.col(DATE)), F.lit(False))
    return missing_days.select(
        TURBINE, DATE, GROUP, (~group_reported).alias("group_silent")
    )
