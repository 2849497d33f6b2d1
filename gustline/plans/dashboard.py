"""Dashboard views built from the tables published by the nightly job."""

from pyspark.sql import DataFrame, SparkSession

from gustline.errors import UsageError
from gustline.model import SOURCE_PATH
from gustline.operators import files, reports, summaries
from gustline.plans import tables
from gustline.sources.warehouse import Warehouse

VIEWS = {
    "fleet_daily_power": (tables.DAILY_SUMMARY, reports.fleet_daily_power),
    "power_by_turbine": (tables.OVERALL_SUMMARY, reports.power_by_turbine),
    "anomaly_hotspots": (tables.ANOMALY_SUMMARY, reports.anomaly_hotspots),
    "top_anomalies": (tables.ANOMALIES, reports.top_anomalies),
    "quarantine_by_rule": (tables.QUARANTINE, reports.quarantine_by_rule),
    "incomplete_days": (tables.DAILY_SUMMARY, summaries.incomplete_days),
    "column_profile": (tables.CLEANED, summaries.column_profile),
    "preview": (tables.CLEANED, reports.preview),
}


def dashboard_view(
    spark: SparkSession, namespace: str, view: str, location: str | None = None
) -> DataFrame:
    """Build the named dashboard view from its published table."""
    table, build_view = VIEWS[view]
    return build_view(Warehouse(spark, namespace, location).read(table))


def file_lineage(
    spark: SparkSession, namespace: str, location: str | None = None
) -> DataFrame:
    """Count the quarantined, duplicate, retained and anomalous rows of each source file."""
    warehouse = Warehouse(spark, namespace, location)
    table_names = (tables.BRONZE, tables.QUARANTINE, tables.CLEANED, tables.ANOMALIES)
    layers = [warehouse.read(name) for name in table_names]
    if any(SOURCE_PATH not in layer.columns for layer in layers):
        raise UsageError(
            f"The tables of {namespace} were not published by a traced run"
        )
    return files.trace_file_lineage(*layers)
