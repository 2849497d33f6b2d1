"""Output table names and logging helpers for the batch jobs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

BRONZE = "bronze_readings"
QUARANTINE = "silver_quarantine"
CLEANED = "silver_cleaned_readings"
DAILY_SUMMARY = "gold_daily_summary"
OVERALL_SUMMARY = "gold_overall_summary"
ANOMALIES = "gold_anomalies"
ANOMALY_SUMMARY = "gold_anomaly_summary"

SILVER_SETTINGS = "silver_settings"
DAILY_MOMENTS = "gold_daily_moments"

INCREMENTAL_READINGS = "cleaned_readings"
INCREMENTAL_SUMMARY = "daily_summary"
INCREMENTAL_ANOMALIES = "anomalies"

VALID = "silver_valid_readings"
REPLAY_OUTCOMES = "silver_replay_outcomes"
RELEASED = "silver_released_readings"
CORRECTIONS = "silver_corrections"
HISTORY = "gold_daily_history"
RESTATEMENTS = "gold_restatements"
REVISIONS = "gold_daily_revisions"
REVISED_THROUGH = "gold_revised_through"

LOADED = "loaded_readings"
WELL_FORMED = "well_formed_lines"
REJECTED = "rejected_lines"
EXTENDED = "extended_readings"
SET_ASIDE = "set_aside_files"
MERGED = "merged_readings"

Report = dict[str, int]

log = logging.getLogger("gustline")


def log_report(job: str, counts: Report) -> Report:
    """Log and return a job's final counts."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={count}" for name, count in counts.items())
    )
    return counts


@contextmanager
def reporting_failure(job: str) -> Iterator[None]:
    """Log a one-line error message if the job fails, then re-raise the exception."""
    try:
        yield
    except Exception as exc:
        log.error("%s failed: %s", job, str(exc).strip().partition("\n")[0])
        raise
