"""Streaming jobs that maintain daily metrics for each turbine.

A late duplicate can supersede a reading, and a running minimum or standard deviation cannot retract
the old value. Incoming rows are therefore written to a journal, and each turbine-day affected by a
micro-batch is recomputed from it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.clock import to_date
from gustline.functions.measures import is_valid
from gustline.model import (
    ANOMALY_THRESHOLD,
    DATE,
    DAY_KEY,
    KEY,
    MEASURES,
    POWER,
    READINGS_PER_DAY,
)
from gustline.operators.anomalies import Z_SCORE, daily_scores, is_anomaly
from gustline.operators.cleaning import deduplicate
from gustline.operators.summaries import RECORD_COUNT, daily_summary
from gustline.series import Series
from gustline.sources.warehouse import Warehouse
from gustline.streaming.journal import Journal
from gustline.streaming.runner import resolve_checkpoint_location, start_foreach_batch

DAILY_SUMMARY = "live_daily_summary"
ANOMALIES = "live_anomalies"


def start_daily_summary(
    readings: DataFrame,
    namespace: str,
    progress_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that summarizes deduplicated power measurements per turbine-day."""

    def summarize(series: Series) -> Series:
        is_complete = F.col(RECORD_COUNT) >= READINGS_PER_DAY
        return daily_summary(series, places=None).with_columns(
            {"is_complete": is_complete}
        )

    return _start_daily_stream(
        readings, summarize, DAILY_SUMMARY, namespace, progress_folder, interval
    )


def start_daily_anomalies(
    readings: DataFrame,
    namespace: str,
    progress_folder: str,
    threshold: float = ANOMALY_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that flags anomalies in measured power and retracts those late data clears."""

    def detect_anomalies(series: Series) -> Series:
        anomalies = daily_scores(series).where(is_anomaly(threshold))
        return anomalies.select(*KEY, POWER, "daily_mean", Z_SCORE, DATE)

    return _start_daily_stream(
        readings, detect_anomalies, ANOMALIES, namespace, progress_folder, interval
    )


def _start_daily_stream(
    readings: DataFrame,
    transform: Callable[[Series], Series],
    table: str,
    namespace: str,
    progress_folder: str,
    interval: str | None,
) -> StreamingQuery:
    journal = Journal(Warehouse(readings.sparkSession, namespace), table)

    def deduplicate_and_transform(df: DataFrame) -> DataFrame:
        return transform(deduplicate(Series.of(df.drop(DATE)))).frame()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.record_and_publish(
            batch_df, batch_id, DAY_KEY, deduplicate_and_transform
        )

    valid_df = readings.where(is_valid()).select(*KEY, *MEASURES, to_date())
    checkpoint = resolve_checkpoint_location(journal.warehouse, table, progress_folder)
    return start_foreach_batch(valid_df, process_batch, checkpoint, interval)
