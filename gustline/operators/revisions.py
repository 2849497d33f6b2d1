"""Version history (SCD Type 2) of daily turbine summaries as nightly loads add late-arriving rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import to_date
from gustline.functions.measures import min_row
from gustline.model import DAY_KEY, INGESTED_AT, KEY, MEASURES, POWER, TIME, TURBINE
from gustline.operators.summaries import RECORD_COUNT
from gustline.series import Series, series_operator

VALID_FROM, VALID_TO = "valid_from", "valid_to"


@series_operator
def daily_versions(valid_rows: Series) -> Series:
    """Return every version of each turbine-day's measured power summary, numbered from 1.

    An ingestion date (the date of ``ingested_at``) starts a version if it adds a reading or changes
    a reading's power. ``valid_to`` is the ingestion date of the next version, or null.

    Loads are not replayed. Each power value of a reading gets a validity interval, and readings
    with the same interval are pre-aggregated before the intervals are matched to versions.
    """
    ingest_date = to_date(INGESTED_AT).alias(VALID_FROM)
    nightly = valid_rows.clustered().aggregate(
        [TIME, ingest_date], min_row(MEASURES).alias("least")
    )
    return nightly.map(
        lambda rows: _aggregate_versions(_aggregate_validity_intervals(rows))
    )


def is_valid_as_of(as_of: Column) -> Column:
    """Check whether the ingestion date ``as_of`` is within a row's ``[valid_from, valid_to)``."""
    return (F.col(VALID_FROM) <= as_of) & (
        F.col(VALID_TO).isNull() | (F.col(VALID_TO) > as_of)
    )


def _aggregate_validity_intervals(nightly: DataFrame) -> DataFrame:
    window = Window.partitionBy(*KEY).orderBy(VALID_FROM)
    resolved = nightly.withColumn(POWER, F.min("least").over(window)[POWER])
    is_first = F.lag(VALID_FROM).over(window).isNull()
    is_change = is_first | ~F.lag(POWER).over(window).eqNullSafe(F.col(POWER))
    changes = resolved.withColumn("is_change", is_change).where("is_change")
    intervals = changes.withColumn(VALID_TO, F.lead(VALID_FROM).over(window))
    return intervals.groupBy(TURBINE, to_date(), VALID_FROM, VALID_TO).agg(
        F.count(POWER).alias("powers"),
        F.sum(POWER).alias("total"),
        F.min(POWER).alias("low"),
        F.max(POWER).alias("high"),
    )


def _aggregate_versions(intervals: DataFrame) -> DataFrame:
    version_dates = F.sort_array(
        F.collect_set(VALID_FROM).over(Window.partitionBy(*DAY_KEY))
    )
    expanded = intervals.withColumn("nights", version_dates)
    expanded = expanded.select("*", F.posexplode("nights").alias("at", "night"))
    versions = expanded.where(is_valid_as_of(F.col("night"))).groupBy(
        *DAY_KEY,
        (F.col("at") + 1).alias("version_no"),
        F.col("night").alias(VALID_FROM),
        F.get("nights", F.col("at") + 1).alias(VALID_TO),
    )
    return versions.agg(
        F.sum("powers").alias(RECORD_COUNT),
        F.min("low").alias("min_power"),
        F.max("high").alias("max_power"),
        F.try_divide(F.sum("total"), F.sum("powers")).alias("mean_power"),
    )
