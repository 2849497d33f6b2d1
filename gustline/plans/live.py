"""Registry and runner for streaming jobs that process new files in a dataset folder."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gustline.errors import require_text
from gustline.plans.tables import Report, log_report
from gustline.sources.dataset import Dataset
from gustline.sources.warehouse import Warehouse
from gustline.streaming import days, routing, sites, status


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job's start function, output tables and inputs other than the raw readings."""

    start: Callable[..., StreamingQuery]
    tables: Sequence[str]
    inputs: Mapping[str, Callable[[Dataset], object]] = field(default_factory=dict)


STREAMS = {
    "quality_gate": StreamingJob(
        routing.start_quality_gate,
        [routing.VALID, routing.QUARANTINE],
        {"rules": Dataset.rules},
    ),
    "deduplicate": StreamingJob(routing.start_deduplication, [routing.FIRST_SEEN]),
    "daily_summary": StreamingJob(days.start_daily_summary, [days.DAILY_SUMMARY]),
    "daily_anomalies": StreamingJob(days.start_daily_anomalies, [days.ANOMALIES]),
    "latest_status": StreamingJob(status.start_latest_status, [status.STATUS]),
    "reporting_sessions": StreamingJob(
        status.start_reporting_sessions, [status.SESSIONS]
    ),
    "site_power": StreamingJob(
        sites.start_site_power,
        [sites.SITE_POWER],
        {"register": lambda dataset: dataset.table("turbines")},
    ),
    "correction_audit": StreamingJob(
        routing.start_correction_audit,
        [routing.POWER_CHANGES],
        {"resent": lambda dataset: dataset.stream("resent_readings")},
    ),
}


def run_stream(
    spark: SparkSession,
    stream: str,
    data_dir: str,
    namespace: str,
    progress_folder: str,
    interval: str | None = None,
    batch_bytes: int | None = None,
    location: str | None = None,
) -> Report:
    """Run a streaming job over the available data, or continuously at a trigger interval.

    The job resumes from its checkpoint in ``progress_folder``. With an ``interval``, it runs until
    stopped. A backlog is committed in micro-batches of about ``batch_bytes``, if given.
    """
    require_text(
        data_dir=data_dir, namespace=namespace, progress_folder=progress_folder
    )
    job = STREAMS[stream]
    dataset = Dataset(spark, data_dir, batch_bytes)
    warehouse = Warehouse(spark, namespace, location)
    query = job.start(
        dataset.stream("raw_readings"),
        **{name: read(dataset) for name, read in job.inputs.items()},
        namespace=namespace,
        progress_folder=progress_folder,
        interval=interval,
    )
    query.awaitTermination()
    return log_report(stream, warehouse.row_counts(*job.tables))
