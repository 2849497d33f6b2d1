"""Incremental job that cleans new rows and merges them into date-partitioned tables.

Input files are reread on every run, which supports loggers that keep appending to the same file.
Implausible values are repaired rather than quarantined. Stored readings are immutable, and
imputation and outlier capping use only the new rows, so results can differ from a full recompute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gustline.errors import require_text
from gustline.functions.clock import to_date
from gustline.model import (
    ANOMALY_THRESHOLD,
    CAP_SIGMAS,
    DATE,
    DAY_KEY,
    KEY,
    MEASURES,
    READINGS_PER_DAY,
    TIME,
    TURBINE,
)
from gustline.operators.anomalies import detect_anomalies
from gustline.operators.cleaning import clean_with_repair
from gustline.operators.keys import filter_new_rows
from gustline.operators.summaries import RECORD_COUNT, daily_summary
from gustline.plans.tables import (
    INCREMENTAL_ANOMALIES,
    INCREMENTAL_READINGS,
    INCREMENTAL_SUMMARY,
    Report,
    log_report,
)
from gustline.session import run_concurrently
from gustline.sources.csv_files import small_file_settings, read_csv
from gustline.sources.scratch import (
    lookup_table,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from gustline.sources.warehouse import Warehouse, distinct_dates


def new_records(warehouse: Warehouse, table: str, batch_df: DataFrame) -> DataFrame:
    """Return the batch rows whose key is not in ``table``, or all rows if it does not exist."""
    warehouse.recover(table)
    return (
        filter_new_rows(batch_df, warehouse.read(table))
        if warehouse.exists(table)
        else batch_df
    )


@scratch_scope()
def run_incremental(
    spark: SparkSession,
    namespace: str,
    files: str | Sequence[str],
    refresh_days: bool = False,
    sigmas: float = CAP_SIGMAS,
    threshold: float = ANOMALY_THRESHOLD,
    location: str | None = None,
) -> Report:
    """Merge new readings from ``files``, along with their summaries and anomalies.

    By default, summaries and anomalies use only the new rows, so late-arriving data overwrites that
    day's summary. With ``refresh_days``, each affected turbine-day is recomputed from all of its
    readings and stale anomalies are deleted. No table is written if there are no new rows.
    """
    require_text(namespace=namespace, files=files)
    warehouse = Warehouse(spark, namespace, location)
    has_key = F.col(TURBINE).isNotNull() & F.col(TIME).isNotNull()

    # Materialize to parse only once and to snapshot files that are still being appended to.
    with small_file_settings(spark):
        loaded_df, counts = materialize_with_metrics(
            read_csv(spark, files).select(*KEY, *MEASURES, to_date()),
            loaded_rows=F.count("*"),
            keyless_rows=F.count_if(~has_key),
        )
    new_df = loaded_df.where(has_key)
    counts |= {
        "new_rows": counts["loaded_rows"] - counts["keyless_rows"],
        "incomplete_days": 0,
    }
    if warehouse.exists(INCREMENTAL_READINGS):
        new_df, metrics = materialize_with_metrics(
            _new_records_pruned_by_date(warehouse, new_df), new_rows=F.count("*")
        )
        counts |= metrics
    if counts["new_rows"]:
        cleaned = materialize(clean_with_repair(new_df, sigmas), "cleaned")
        counts["incomplete_days"] = _merge_batch(
            warehouse, cleaned, refresh_days, threshold
        )
    table_counts = warehouse.row_counts(
        INCREMENTAL_READINGS, INCREMENTAL_SUMMARY, INCREMENTAL_ANOMALIES
    )
    return log_report("incremental", counts | table_counts)


def _new_records_pruned_by_date(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Like :func:`new_records`, but read only the date partitions present in the batch."""
    warehouse.recover(INCREMENTAL_READINGS)
    existing_df = warehouse.read_days(INCREMENTAL_READINGS, distinct_dates(batch_df))
    return filter_new_rows(batch_df, existing_df, unique_keys=True)


def _merge_batch(
    warehouse: Warehouse, cleaned: DataFrame, refresh_days: bool, threshold: float
) -> int:
    """Write summaries, anomalies and readings, and return the number of incomplete turbine-days.

    Readings are written last. They count as new until then, so retrying a run that failed between
    writes also rewrites the other two tables.
    """
    dates = distinct_dates(cleaned)
    new_keys = cleaned.select(*KEY)
    affected_days = cleaned.select(*DAY_KEY).distinct()
    readings, scored_keys = cleaned, new_keys
    if refresh_days and warehouse.exists(INCREMENTAL_READINGS):
        scored_keys = affected_days = lookup_table(affected_days)
        existing_df = warehouse.read_days(INCREMENTAL_READINGS, dates).join(
            scored_keys, list(DAY_KEY), "semi"
        )
        readings = materialize(cleaned.unionByName(existing_df), "days")

    observation = Observation()
    is_incomplete = F.col(RECORD_COUNT) < READINGS_PER_DAY
    summary = daily_summary(readings).observe(
        observation, F.count_if(is_incomplete).alias("days")
    )
    anomalies = detect_anomalies(readings, threshold).withColumn(DATE, to_date())
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace(
                INCREMENTAL_SUMMARY, summary, affected_days, dates
            ),
            lambda: warehouse.replace(
                INCREMENTAL_ANOMALIES, anomalies, scored_keys, dates
            ),
        ],
    )
    warehouse.replace(INCREMENTAL_READINGS, cleaned, new_keys, dates)
    return observation.get["days"]
