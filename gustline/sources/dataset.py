"""A folder of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from gustline.model import INGESTED_AT, READING_SCHEMA, SOURCE_FILE
from gustline.sources.rules import DEFAULT_SET, Rule, rules_from_table

_INGESTED_READING_SCHEMA = StructType(
    [
        *READING_SCHEMA,
        StructField(INGESTED_AT, TimestampNTZType()),
        StructField(SOURCE_FILE, StringType()),
    ]
)

SCHEMAS = {
    "raw_readings": _INGESTED_READING_SCHEMA,
    "resent_readings": _INGESTED_READING_SCHEMA,
    "landing_files": "file_name string, landed_at timestamp_ntz, csv_text string",
    "turbines": "turbine_id long, group_id long, site_id long, model_name string, rated_mw double",
    "quality_rules": (
        "rule_no long, rule_set string, rule_name string, rule_sql string, description string"
    ),
}


def file_stream_options(batch_bytes: int | None = None) -> dict[str, str]:
    """Return stream options to read every file once, in micro-batches of about ``batch_bytes``.

    By default Spark skips files modified more than a week before the newest one it has seen,
    which would drop a backfill copied with its original modification times.
    """
    batch_options = {"maxBytesPerTrigger": str(batch_bytes)} if batch_bytes else {}
    return {"maxFileAge": f"{2**62}ms", **batch_options}


def empty_readings(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the reading schema."""
    return spark.createDataFrame([], READING_SCHEMA)


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables with their declared schemas. A table is a file or a folder.

    When streaming, each micro-batch reads about ``batch_bytes``, or all available files if unset.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream."""
        # The streaming source rejects a path to a single file, but accepts a glob that matches one.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.options(**file_stream_options(self.batch_bytes))
        return reader.schema(SCHEMAS[name]).parquet(pattern)

    def rules(self, rule_set: str | None = DEFAULT_SET) -> list[Rule]:
        return rules_from_table(self.table("quality_rules"), rule_set)
