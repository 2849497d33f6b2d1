"""Versioned history of each turbine's daily summary, for point-in-time queries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import date_literal, to_date
from gustline.functions.measures import is_valid
from gustline.model import DAY_KEY, INGESTED_AT, KEY, MEASURES
from gustline.operators.revisions import daily_versions, is_valid_as_of
from gustline.plans import tables
from gustline.plans.tables import Report, log_report
from gustline.sources.scratch import lookup_table, scratch_scope
from gustline.sources.warehouse import Warehouse, distinct_dates


@scratch_scope()
def extend_revisions(
    spark: SparkSession,
    namespace: str,
    through: date | str | None = None,
    location: str | None = None,
) -> Report:
    """Add summary versions for bronze load dates up to ``through`` (all dates by default).

    Only turbine-days with rows ingested on or after the last processed load date are recomputed,
    which closes any superseded versions. Reprocessing a load date is idempotent.
    """
    warehouse = Warehouse(spark, namespace, location)
    load_date = to_date(INGESTED_AT)
    readings = warehouse.read(tables.BRONZE).where(is_valid())
    readings = readings.select(*KEY, *MEASURES, INGESTED_AT, to_date())
    warehouse.recover(tables.REVISIONS)
    last_load_date = _last_load_date(warehouse)
    if through:
        readings = readings.where(
            load_date <= F.greatest(date_literal(through), last_load_date)
        )

    # Publish the high-water mark only after all affected date partitions are written.
    high_water_mark = readings.agg(
        F.greatest(F.max(load_date), last_load_date).alias("night")
    )
    staged_progress = warehouse.stage(tables.REVISED_THROUGH, high_water_mark)
    if warehouse.exists(tables.REVISIONS):
        new_readings = readings.where(
            last_load_date.isNull() | (load_date >= last_load_date)
        )
        affected_days = lookup_table(new_readings.select(*DAY_KEY).distinct())
        versions = daily_versions(
            readings.join(affected_days, list(DAY_KEY), "left_semi")
        )
        warehouse.replace(
            tables.REVISIONS, versions, affected_days, distinct_dates(affected_days)
        )
    else:
        warehouse.upsert(
            tables.REVISIONS, daily_versions(readings), DAY_KEY, check_keys=False
        )
    warehouse.publish(staged_progress)
    return log_report("revisions", warehouse.row_counts(tables.REVISIONS))


def get_summary_as_of(versions: DataFrame, load_date: date | str) -> DataFrame:
    """Return the daily summary versions that were current after the load on ``load_date``."""
    return versions.where(is_valid_as_of(date_literal(load_date)))


def _last_load_date(warehouse: Warehouse) -> Column:
    """Return the last processed load date as a literal column, or null if there is none."""
    load_date = None
    if warehouse.exists(tables.REVISED_THROUGH):
        (load_date,) = (
            warehouse.read(tables.REVISED_THROUGH).selectExpr("string(night)").first()
        )
    return F.lit(load_date).cast("date")
