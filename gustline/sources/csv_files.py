"""Batch and streaming readers for the data loggers' CSV files.

Parsing is permissive: blank lines and each file's header are skipped, fields map to the declared
schema by position, any extra fields are ignored, and a missing or unparsable field becomes null.
The quality gate decides how to handle such rows. Two options, named as in Spark's CSV reader, make
parsing stricter: ``mode="FAILFAST"`` fails on lines with too few or too many fields, and
``enforceSchema="false"`` fails on headers that do not match the schema. Other options are passed to
the file source.

Files are read whole and parsed with the same expressions as the file checks, so ingestion and
validation always split lines the same way.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.functions.clock import to_utc_ntz, utc_now
from gustline.functions.csv_text import (
    parse_fields,
    normalize_header_names,
    header_position,
    is_filled,
    split_lines,
    parse_as,
    split_csv_line,
    unquoted,
)
from gustline.model import (
    CSV_TIME,
    INGESTED_AT,
    READING_SCHEMA,
    SOURCE_FILE,
    SOURCE_PATH,
    TIME,
)
from gustline.session import scoped_settings
from gustline.sources.dataset import file_stream_options
from gustline.sources.landing import CSV_TEXT, FILE_NAME, LANDED_AT, decode_landing_path

_WHOLE_TEXT_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}


def small_file_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that tunes Spark to read thousands of files of a few kilobytes.

    By default a stream starts one task per file just to look up its size, and a scan assigns each
    task at most 32 files, which produces tiny Parquet files. Every listing also sends block
    locations to the driver, but data locality does not help a task that reads hundreds of files.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.files.openCostInBytes": "256KB",
    }
    return scoped_settings(spark, settings)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = READING_SCHEMA,
    **options: str,
) -> DataFrame:
    """Read CSV from files, glob patterns or folders (recursively). Rows are not deduplicated."""
    reader = spark.read.format("text").options(**(_WHOLE_TEXT_OPTIONS | options))
    return _parse_columns(
        reader.load([paths] if isinstance(paths, str) else list(paths)), schema, options
    )


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType = READING_SCHEMA,
    batch_bytes: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the CSV files under a folder, reading each once on arrival regardless of its age.

    Lines appended to an already processed file are ignored. ``batch_bytes``, if given, sets the
    approximate micro-batch size.
    """
    reader_options = _WHOLE_TEXT_OPTIONS | file_stream_options(batch_bytes) | options
    return _parse_columns(
        spark.readStream.load(folder, "text", **reader_options), schema, options
    )


def with_lineage(scan_df: DataFrame) -> DataFrame:
    """Add source file name, source path and ingestion time columns to a file scan."""
    return scan_df.withColumns(
        {
            SOURCE_FILE: decode_landing_path(F.col("_metadata.file_name")),
            INGESTED_AT: utc_now(),
            SOURCE_PATH: decode_landing_path(F.col("_metadata.file_path")),
        }
    )


def read_file_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in a landing folder, with its name, landing time and full text.

    Scans skip zero-byte files, so these come from the file listing and have a null landing time.
    """
    scan_df = spark.read.text(folder, wholetext=True)
    non_empty_files = scan_df.select(
        F.col("_metadata.file_name").alias(FILE_NAME),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias(LANDED_AT),
        F.col("value").alias(CSV_TEXT),
    )
    # Fetch the paths as one string, since ``inputFiles`` would call into the JVM once per file.
    listing = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", scan_df._jdf.inputFiles()
    )
    listed_files = spark.createDataFrame(pa.table({"paths": [listing]})).select(
        F.explode(F.regexp_extract_all("paths", F.lit(r"(?md)/([^/\n]++)$"))).alias(
            FILE_NAME
        )
    )
    scanned_files = (
        spark.read.format("binaryFile").load(folder).select("_metadata.file_name")
    )
    empty_files = listed_files.join(scanned_files, FILE_NAME, "left_anti").withColumn(
        CSV_TEXT, F.lit("")
    )
    files = non_empty_files.unionByName(empty_files, allowMissingColumns=True)
    return files.withColumn(FILE_NAME, decode_landing_path(F.col(FILE_NAME)))


def _parse_columns(
    scan_df: DataFrame, schema: StructType, options: dict[str, str]
) -> DataFrame:
    files = scan_df.select(split_lines(F.col("value")).alias("lines"))
    files = files.withColumn("header_no", header_position(F.col("lines")))
    if str(options.get("enforceSchema")).lower() == "false":
        header_names = normalize_header_names(
            parse_fields(F.get("lines", F.col("header_no") - 1))
        )
        expected = [CSV_TIME if name == TIME else name for name in schema.names]
        files = _raise_on_invalid_rows(
            files, header_names != F.lit(expected), "a header that names other columns"
        )

    lines = files.select(
        "header_no", F.posexplode_outer("lines").alias("index", "line")
    )
    lines = lines.where(
        (F.col("index") >= F.col("header_no")) & is_filled(F.col("line"))
    )
    lines = lines.select(split_csv_line(F.col("line")).alias("fields"))
    if options.get("mode", "").upper() == "FAILFAST":
        lines = _raise_on_invalid_rows(
            lines, F.size("fields") != len(schema), "too few or too many fields"
        )
    raw_df = lines.select(*(unquoted(F.get("fields", i)) for i in range(len(schema))))
    raw_df = raw_df.toDF(*schema.names)
    return raw_df.select(
        *(parse_as(raw_df[f.name], f.dataType).alias(f.name) for f in schema)
    )


def _raise_on_invalid_rows(df: DataFrame, is_invalid: Column, reason: str) -> DataFrame:
    message = F.concat("_metadata.file_path", F.lit(f" has {reason}"))
    return df.where(F.when(is_invalid, F.raise_error(message)).otherwise(True))
