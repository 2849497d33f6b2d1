"""Streaming wind and power aggregates per site over sliding windows."""

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.clock import to_date
from gustline.functions.measures import is_valid
from gustline.model import DATE, POWER, SITE, SPEED, TIME, TURBINE
from gustline.operators.register import turbines_with_site
from gustline.sources.scratch import materialize
from gustline.sources.warehouse import Warehouse, cluster_by_date
from gustline.streaming.journal import Journal
from gustline.streaming.runner import resolve_checkpoint_location, start_foreach_batch

SITE_POWER = "live_site_power"
PERIOD = "period_start"

_TOTAL_COLUMNS = ("row_count", "speeds", "speed_sum", "powers", "power_sum")


def start_site_power(
    readings: DataFrame,
    register: DataFrame,
    namespace: str,
    progress_folder: str,
    period_hours: int = 6,
    slide_hours: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates site wind and power over windows sliding by ``slide_hours``.

    Each micro-batch is pre-aggregated per turbine before joining the register. Joining raw rows
    would skew a high-frequency logger onto one task once the register is too large to broadcast.
    """
    journal = Journal(Warehouse(readings.sparkSession, namespace), SITE_POWER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = cluster_by_date(
            _aggregate_period_totals(batch_df, register, period_hours, slide_hours)
        )
        journal.record_and_publish(
            materialize(totals), batch_id, [SITE, PERIOD], _summarize_site_totals
        )

    valid_df = readings.where(is_valid()).select(TURBINE, TIME, SPEED, POWER)
    checkpoint = resolve_checkpoint_location(
        journal.warehouse, SITE_POWER, progress_folder
    )
    return start_foreach_batch(valid_df, process_batch, checkpoint, interval)


def _aggregate_period_totals(
    df: DataFrame, register: DataFrame, period_hours: int, slide_hours: int
) -> DataFrame:
    """Compute totals per site and sliding window from shared tumbling-window aggregates."""
    tumbling_start = F.window(TIME, f"{gcd(period_hours, slide_hours)} hours")[
        "start"
    ].alias("span_start")
    partial_totals_df = df.groupBy(TURBINE, tumbling_start).agg(
        F.count("*").alias("row_count"),
        F.count(SPEED).alias("speeds"),
        F.sum(SPEED).alias("speed_sum"),
        F.count(POWER).alias("powers"),
        F.sum(POWER).alias("power_sum"),
        F.max(POWER).alias("max_power"),
    )
    sliding_start = F.window(
        "span_start", f"{period_hours} hours", f"{slide_hours} hours"
    )["start"]
    grouped = partial_totals_df.join(turbines_with_site(register), TURBINE).groupBy(
        SITE, sliding_start.alias(PERIOD)
    )
    totals = grouped.agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        F.max("max_power").alias("max_power"),
    )
    return totals.withColumn(DATE, to_date(PERIOD))


def _summarize_site_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(SITE, PERIOD, DATE).agg(
        F.sum("row_count").alias("row_count"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
        F.try_divide(F.sum("power_sum"), F.sum("powers")).alias("mean_power"),
        F.max("max_power").alias("max_power"),
    )
