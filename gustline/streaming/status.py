"""Streaming views with few rows per turbine: latest values and reporting sessions.

The tables are partitioned by turbine ID range, and each micro-batch rewrites only the partitions
of the turbines it contains.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.clock import SECONDS_PER_MINUTE, hours, minutes, period_index
from gustline.functions.measures import is_valid
from gustline.model import MEASURES, POWER, TIME, TURBINE
from gustline.series import Series
from gustline.sources.scratch import lookup_table, materialize
from gustline.sources.warehouse import BATCH, Warehouse, distinct_values
from gustline.streaming.runner import resolve_checkpoint_location, start_foreach_batch

STATUS = "live_turbine_status"
SESSIONS = "live_reporting_sessions"

ID_RANGE = "turbine_range"
# Adjacent IDs tend to report together. Ranges wrap around to cap the partitions corrupt IDs create.
_IDS_PER_RANGE, _RANGES = 4096, 256


def start_latest_status(
    readings: DataFrame,
    namespace: str,
    progress_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that tracks the latest non-null value of each measure per turbine.

    Late rows never overwrite newer values. Timestamp ties resolve to the smallest value.
    """
    warehouse = Warehouse(readings.sparkSession, namespace)

    def latest_non_null(measure: str) -> Column:
        sort_key = F.struct(TIME, (-F.col(measure)).alias("negated"))
        return F.max(F.when(F.col(measure).isNotNull(), sort_key)).alias(measure)

    grouped = readings.where(is_valid()).groupBy(TURBINE)
    status_df = grouped.agg(
        F.max(TIME).alias("last_time"), *map(latest_non_null, MEASURES)
    ).select(
        TURBINE,
        "last_time",
        *((-F.col(f"{measure}.negated")).alias(measure) for measure in MEASURES),
        F.col(f"{POWER}.{TIME}").alias("power_time"),
        _turbine_id_bucket(),
    )

    def upsert_status(updates_df: DataFrame, _batch_id: int) -> None:
        updates_df = materialize(updates_df, "status")
        warehouse.replace(STATUS, updates_df, updates_df.select(TURBINE), by=ID_RANGE)

    checkpoint = resolve_checkpoint_location(warehouse, STATUS, progress_folder)
    return start_foreach_batch(status_df, upsert_status, checkpoint, interval, "update")


def with_silence_flag(status_df: DataFrame, silent_hours: int = 24) -> DataFrame:
    """Add ``is_silent``, true for turbines over ``silent_hours`` behind the latest reading."""
    fleet_last_time = status_df.agg(F.max("last_time")).scalar()
    return status_df.withColumn(
        "is_silent", fleet_last_time - F.col("last_time") > hours(silent_hours)
    )


def start_reporting_sessions(
    readings: DataFrame,
    namespace: str,
    progress_folder: str,
    max_pause_minutes: int = 90,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that sessionizes each turbine's readings. A late row can merge two sessions.

    The output table is the only state. Each micro-batch's sessions are merged with their turbines'
    existing sessions and tagged with its ``batch_id``, so a retry skips turbines already processed.
    """
    warehouse = Warehouse(readings.sparkSession, namespace)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions_df = materialize(
            _sessionize_batch(batch_df, max_pause_minutes), "sessions"
        )
        id_ranges = distinct_values(sessions_df, ID_RANGE)
        if not warehouse.exists(SESSIONS):
            affected_keys_df = sessions_df.select(TURBINE)
        else:
            warehouse.recover(SESSIONS)
            existing_df = warehouse.read_partitions(SESSIONS, ID_RANGE, id_ranges)
            processed_df = existing_df.where(F.col(BATCH) == batch_id)
            affected_keys_df = lookup_table(
                sessions_df.select(TURBINE).subtract(processed_df.select(TURBINE))
            )
            combined_df = sessions_df.unionByName(existing_df.drop(BATCH)).join(
                affected_keys_df, TURBINE, "left_semi"
            )
            sessions_df = _merge_sessions(combined_df, max_pause_minutes)
        sessions_df = sessions_df.withColumn(BATCH, F.lit(batch_id))
        warehouse.replace(
            SESSIONS, sessions_df, affected_keys_df, id_ranges, by=ID_RANGE
        )

    valid_df = readings.where(is_valid()).select(TURBINE, TIME, POWER)
    checkpoint = resolve_checkpoint_location(warehouse, SESSIONS, progress_folder)
    return start_foreach_batch(valid_df, merge_batch, checkpoint, interval)


def _turbine_id_bucket() -> Column:
    return (
        F.expr(f"{TURBINE} div {_IDS_PER_RANGE} % {_RANGES}")
        .cast("int")
        .alias(ID_RANGE)
    )


def _sessionize_batch(batch_df: DataFrame, max_pause_minutes: int) -> DataFrame:
    """Sessionize a micro-batch without shuffling all of a dense turbine's rows to one task."""
    aggregations = (
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        F.count("*").alias("row_count"),
        F.max(POWER).alias("max_power"),
    )

    def sessionize_regular(regular_df: DataFrame) -> DataFrame:
        grouped = regular_df.groupBy(
            TURBINE, F.session_window(TIME, f"{max_pause_minutes} minutes")
        )
        return (
            grouped.agg(*aggregations)
            .drop("session_window")
            .select("*", _turbine_id_bucket())
        )

    def sessionize_dense(dense_df: DataFrame) -> DataFrame:
        # Rows in a bucket as wide as the gap share a session, so aggregate them before the shuffle.
        time_bucket = period_index(TIME, max_pause_minutes * SECONDS_PER_MINUTE).alias(
            "period"
        )
        partial_df = dense_df.groupBy(TURBINE, time_bucket).agg(*aggregations)
        return _merge_sessions(
            partial_df.select("*", _turbine_id_bucket()), max_pause_minutes
        )

    return (
        Series.of(batch_df)
        .clustered()
        .route(sessionize_regular, sessionize_dense)
        .frame()
    )


def _merge_sessions(sessions_df: DataFrame, max_pause_minutes: int) -> DataFrame:
    """Merge each turbine's sessions that overlap or are at most ``max_pause_minutes`` apart."""
    window = Window.partitionBy(TURBINE).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions_df.withColumn(
        "is_new", F.col("first_time") - max_previous_end > minutes(max_pause_minutes)
    )
    numbered_df = flagged_df.withColumn("number", F.count_if("is_new").over(window))
    merged_df = numbered_df.groupBy(TURBINE, ID_RANGE, "number").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("row_count").alias("row_count"),
        F.max("max_power").alias("max_power"),
    )
    return merged_df.drop("number")
