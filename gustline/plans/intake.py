"""Batch CSV ingestion outside the bronze stream: bulk, strict and header-based loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.errors import require_text
from gustline.functions.csv_text import parse_fields, normalize_header_names
from gustline.model import CSV_HEADER, DATE, READING_COLUMNS, SOURCE_FILE, TIME, TURBINE
from gustline.operators.files import (
    HEADER,
    REASON,
    parse_by_header,
    validate_lines,
    with_headers,
)
from gustline.plans import tables
from gustline.plans.tables import Report, log, log_report
from gustline.session import cached
from gustline.sources.csv_files import small_file_settings, read_csv, with_lineage
from gustline.sources.warehouse import BATCH, Warehouse


def load_files(
    spark: SparkSession,
    namespace: str,
    files: str | Sequence[str],
    location: str | None = None,
) -> Report:
    """Load all ``files`` into one typed table with lineage columns, without validation."""
    require_text(namespace=namespace, files=files)
    warehouse = Warehouse(spark, namespace, location)
    with small_file_settings(spark):
        warehouse.overwrite(tables.LOADED, with_lineage(read_csv(spark, files)))
    loaded_df = warehouse.read(tables.LOADED)
    row_count, turbine_count = loaded_df.agg(
        F.count("*"), F.count_distinct(TURBINE)
    ).first()
    return log_report("load", {tables.LOADED: row_count, "turbines": turbine_count})


def load_files_strict(
    spark: SparkSession, namespace: str, files: DataFrame, location: str | None = None
) -> Report:
    """Write well-formed lines as typed rows, and malformed lines verbatim with a reject reason."""
    warehouse = Warehouse(spark, namespace, location)
    malformed = F.col(REASON).isNotNull()
    with cached(validate_lines(files)) as lines:
        staged_tables = [
            warehouse.stage(
                tables.WELL_FORMED, lines.where(~malformed).drop(REASON, "line_text")
            ),
            warehouse.stage(
                tables.REJECTED, lines.where(malformed).drop(*READING_COLUMNS)
            ),
        ]
    warehouse.publish(*staged_tables)
    return log_report(
        "strict load", {staged.table: staged.row_count for staged in staged_tables}
    )


def append_by_header(
    spark: SparkSession,
    namespace: str,
    files: DataFrame,
    batch_id: int,
    max_extra_columns: int | None = None,
    location: str | None = None,
) -> Report:
    """Append ``files`` with schema evolution, adding a numeric column for each new header name.

    Existing rows are not rewritten and read new columns as null. Reusing a ``batch_id`` replaces
    that batch. Header names that collide with reserved columns get the prefix ``csv_``. New columns
    are logged and counted in the report as ``added_columns``.

    Added columns are permanent, so ``max_extra_columns`` can guard against corrupt headers. A file
    with more than that many columns beyond the standard five is stored intact in a separate table,
    and the remaining files are loaded as usual.
    """
    warehouse = Warehouse(spark, namespace, location)
    output_tables = [tables.EXTENDED]
    extra_columns = F.array_except(
        normalize_header_names(parse_fields(F.col(HEADER))), F.lit(["", *CSV_HEADER])
    )
    files_df = with_headers(files).select(*files.columns, extra_columns.alias("extras"))
    if max_extra_columns is not None:
        too_wide = F.zeroifnull(F.array_size("extras")) > max_extra_columns
        warehouse.put_batch(
            tables.SET_ASIDE, files_df.where(too_wide).drop("extras"), batch_id
        )
        files_df, output_tables = files_df.where(~too_wide), [
            *output_tables,
            tables.SET_ASIDE,
        ]

    names = sorted(
        row[0] for row in files_df.select(F.explode("extras")).distinct().collect()
    )
    reserved = (TIME, DATE, SOURCE_FILE, BATCH)
    column_mapping = {
        name: f"csv_{name}" if name.split("csv_")[-1] in reserved else name
        for name in names
    }
    existing_columns = (
        warehouse.read(tables.EXTENDED).columns
        if warehouse.exists(tables.EXTENDED)
        else []
    )
    warehouse.put_batch(
        tables.EXTENDED, parse_by_header(files_df, column_mapping), batch_id
    )

    counts = warehouse.row_counts(*output_tables)
    if added_columns := sorted(
        set(column_mapping.values()).difference(existing_columns)
    ):
        log.warning(
            "%s gained the columns %s", tables.EXTENDED, ", ".join(added_columns)
        )
        counts["added_columns"] = len(added_columns)
    return log_report("append", counts)
