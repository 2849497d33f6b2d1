"""Validate and parse raw files, given as rows of ``file_name``, ``landed_at`` and ``csv_text``."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gustline.functions.csv_text import (
    parse_fields,
    normalize_header_names,
    header_position,
    is_filled,
    split_lines,
    parse_as,
)
from gustline.model import (
    CSV_HEADER,
    DIRECTION,
    MEASURES,
    POWER,
    READING_COLUMNS,
    READING_SCHEMA,
    SOURCE_FILE,
    SOURCE_PATH,
    SPEED,
    TIME,
    TURBINE,
)
from gustline.sources.landing import CSV_TEXT, FILE_NAME, LANDED_AT
from gustline.sources.scratch import lookup_table, materialize

REASON = "reason"
HEADER = "header"

# Maximum lines per block when a file's lines are rebalanced across partitions.
BLOCK_LINES = 10_000


def with_headers(files: DataFrame) -> DataFrame:
    """Add each file's ``lines`` and the text and number of its header, the first non-blank line."""
    files = files.withColumn("lines", split_lines(F.col(CSV_TEXT)))
    files = files.withColumn("header_no", header_position(F.col("lines")))
    return files.withColumn(HEADER, F.get("lines", F.col("header_no") - 1))


def check_files(files: DataFrame) -> DataFrame:
    """Validate each file's header against the schema, count data lines and flag duplicate files.

    ``header_status`` is ``ok``, ``extended``, ``reordered``, ``mismatch`` or ``empty``. Duplicates
    are matched by SHA-256 to avoid shuffling file contents. The first to land is the original.
    """
    actual = F.col("names")
    expected = F.lit(list(CSV_HEADER))
    status = (
        F.when(actual.isNull(), "empty")
        .when(actual == expected, "ok")
        .when(F.slice(actual, 1, len(CSV_HEADER)) == expected, "extended")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("mismatch")
    )
    data_lines = F.greatest(F.size(F.filter("lines", is_filled)) - 1, F.lit(0)).cast(
        "long"
    )
    metadata = with_headers(files).withColumn(
        "names", normalize_header_names(F.split(HEADER, ","))
    )
    metadata = metadata.select(
        FILE_NAME,
        LANDED_AT,
        status.alias("header_status"),
        data_lines.alias("data_lines"),
        F.sha2(CSV_TEXT, 256).alias("digest"),
    )
    metadata = materialize(metadata, "files")

    earliest = F.min(F.struct(LANDED_AT, FILE_NAME))[FILE_NAME].alias("original")
    by_digest = metadata.where(F.col("data_lines") > 0).groupBy("digest")
    duplicates = by_digest.agg(earliest, F.count("*").alias("files")).where(
        F.col("files") > 1
    )
    joined = metadata.join(lookup_table(duplicates), "digest", "left")
    duplicate_of = F.nullif("original", FILE_NAME).alias("duplicate_of")
    return joined.select(FILE_NAME, "header_status", "data_lines", duplicate_of)


def validate_lines(files: DataFrame) -> DataFrame:
    """Parse each data line strictly, mapping fields to columns by position.

    Returns ``file_name``, ``line_no``, ``line_text``, the five typed values and a ``reason``: the
    first of ``field_count``, ``bad_time``, ``bad_id`` and ``bad_number`` that applies, else null.
    Empty fields and out-of-range values are well-formed and are left to the data quality checks.
    """
    with_width = with_headers(files).withColumn(
        "width", F.size(parse_fields(F.col(HEADER)))
    )
    raw_fields = {
        name: F.get("fields", position) for position, name in enumerate(READING_COLUMNS)
    }
    parsed = _extract_data_lines(with_width, "width").withColumns(
        {name: _parse_reading_field(name, text) for name, text in raw_fields.items()}
    )
    is_malformed = {
        name: (text != "") & F.col(name).isNull() for name, text in raw_fields.items()
    }
    reason = (
        F.when(F.size("fields") != F.col("width"), "field_count")
        .when(is_malformed[TIME], "bad_time")
        .when(is_malformed[TURBINE], "bad_id")
        .when(
            reduce(or_, (is_malformed[measure] for measure in MEASURES)), "bad_number"
        )
    )
    return parsed.select(
        FILE_NAME, "line_no", reason.alias(REASON), "line_text", *READING_COLUMNS
    )


def parse_by_header(files: DataFrame, extras: Mapping[str, str]) -> DataFrame:
    """Parse each data line permissively, mapping fields to columns by its file's header names.

    Returns ``source_file``, the five values, and for each header name in ``extras`` the numeric
    column that it maps to. A column is null where the file lacks it or the field cannot be parsed.
    """

    def find_indices(names: Sequence[str]) -> Column:
        name_array = F.from_json(F.lit(json.dumps(names)), "array<string>")
        return F.transform(
            name_array, lambda name: F.array_position("names", name).cast("int") - 1
        )

    headers = with_headers(files).withColumn(
        "names", normalize_header_names(parse_fields(F.col(HEADER)))
    )
    indexed = headers.withColumns(
        {"usual": find_indices(CSV_HEADER), "extra": find_indices([*extras])}
    )
    reading_cols = (
        _parse_reading_field(name, F.get("fields", F.col("usual")[i])).alias(name)
        for i, name in enumerate(READING_COLUMNS)
    )
    # Parse all extra fields in one expression to keep the query plan small for wide files.
    extra_values = F.transform(
        "extra", lambda i: parse_as(F.get("fields", i), DoubleType())
    )
    lines = _extract_data_lines(indexed, "usual", "extra").select(
        F.col(FILE_NAME).alias(SOURCE_FILE),
        *reading_cols,
        extra_values.alias("numbers"),
    )
    extra_exprs = (
        f"numbers[{i}] `{name.replace('`', '``')}`"
        for i, name in enumerate(extras.values())
    )
    return lines.selectExpr(SOURCE_FILE, *READING_COLUMNS, *extra_exprs)


def summarize_file_contributions(
    rows: DataFrame, file_names: DataFrame | None = None
) -> DataFrame:
    """Summarize loaded rows per ``source_file``. Pass ``file_names`` to include files with none."""
    counts = {SPEED: "speed_count", DIRECTION: "direction_count", POWER: "power_count"}
    contributions = rows.groupBy(F.col(SOURCE_FILE).alias(FILE_NAME)).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(TURBINE).alias("turbine_count"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        *(F.count(measure).alias(name) for measure, name in counts.items()),
    )
    if file_names is None:
        return contributions
    all_files = file_names.select(FILE_NAME).join(contributions, FILE_NAME, "full")
    return all_files.fillna(0, ["row_count", "turbine_count", *counts.values()])


def trace_file_lineage(
    bronze: DataFrame, quarantine: DataFrame, cleaned: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Count rows per ``source_path`` and layer. Duplicates are valid rows dropped by cleaning."""
    layers = {
        "bronze_rows": bronze,
        "quarantined_rows": quarantine,
        "cleaned_rows": cleaned,
        "anomaly_rows": anomalies,
    }
    tagged = (
        rows.select(SOURCE_PATH, F.lit(name).alias("layer"))
        for name, rows in layers.items()
    )
    by_file = reduce(DataFrame.union, tagged).groupBy(SOURCE_PATH)
    counts = by_file.agg(
        *(F.count_if(F.col("layer") == name).alias(name) for name in layers)
    )
    return counts.selectExpr(
        SOURCE_PATH,
        "bronze_rows",
        "quarantined_rows",
        "bronze_rows - quarantined_rows - cleaned_rows AS duplicate_rows",
        "cleaned_rows",
        "anomaly_rows",
    )


def _extract_data_lines(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return non-blank lines after each header, with ``line_no``, ``line_text`` and ``fields``.

    Parsing costs far more than shuffling, so the lines are rebalanced first. This avoids skew from
    a very large file or a nightly batch with few input splits.
    """
    lines = files.select("*", F.posexplode_outer("lines").alias("index", "line_text"))
    data_lines = lines.where(
        (F.col("index") >= F.col("header_no")) & is_filled(F.col("line_text"))
    )
    line_no = (F.col("index") + 1).cast("long").alias("line_no")
    block = F.floor(F.col("index") / BLOCK_LINES).alias("block")
    numbered = data_lines.select(
        FILE_NAME, *passthrough_cols, line_no, block, "line_text"
    )
    rebalanced = numbered.hint("rebalance", FILE_NAME, "block")
    return rebalanced.withColumn("fields", parse_fields(F.col("line_text")))


def _parse_reading_field(name: str, field: Column) -> Column:
    return parse_as(field, READING_SCHEMA[name].dataType)
