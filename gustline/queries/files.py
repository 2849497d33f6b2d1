"""Queries that load and validate the CSV landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.model import READING_COLUMNS, SOURCE_FILE
from gustline.operators.files import check_files, summarize_file_contributions
from gustline.plans import intake, tables
from gustline.queries import inputs
from gustline.queries import sql_steps as sql
from gustline.sources.csv_files import read_csv, with_lineage
from gustline.sources.landing import LANDED_AT


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV files permissively and return each row with its source file name."""
    parsed_df = with_lineage(
        read_csv(spark, inputs.create_landing_folder(spark, data_dir))
    )
    return parsed_df.select(*READING_COLUMNS, SOURCE_FILE)


CSV_SCAN_SQL = f"SELECT {sql.VALUES}, source_file FROM {sql.LOADED}"


def csv_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into one table and return per-file statistics, including empty files."""
    warehouse = inputs.create_temp_warehouse(spark)
    intake.load_files(
        spark, warehouse.namespace, inputs.create_landing_folder(spark, data_dir)
    )
    loaded_df = warehouse.read(tables.LOADED)
    return summarize_file_contributions(
        loaded_df, inputs.read_landing_files(spark, data_dir)
    )


CSV_BATCH_LOAD_SQL = f"""
SELECT file_name, count(line_no) AS row_count, count(DISTINCT turbine_id) AS turbine_count,
    min(reading_time) AS first_time, max(reading_time) AS last_time,
    count(wind_speed) AS speed_count, count(wind_direction) AS direction_count,
    count(power_output) AS power_count
FROM landing_files LEFT JOIN {sql.LOADED} USING (file_name) GROUP BY ALL
"""


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that a strict load rejects and a permissive load silently parses as nulls."""
    warehouse = inputs.create_temp_warehouse(spark)
    intake.load_files_strict(
        spark, warehouse.namespace, inputs.read_landing_files(spark, data_dir)
    )
    return warehouse.read(tables.REJECTED)


CSV_MALFORMED_LINES_SQL = f"""
SELECT file_name, line_no, CASE
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN fields[1] <> '' AND reading_time IS NULL THEN 'bad_time'
        WHEN fields[2] <> '' AND turbine_id IS NULL THEN 'bad_id'
        WHEN (fields[3] <> '' AND wind_speed IS NULL)
            OR (fields[4] <> '' AND wind_direction IS NULL)
            OR (fields[5] <> '' AND power_output IS NULL) THEN 'bad_number'
    END AS reason, line_text
FROM {sql.LOADED} WHERE reason IS NOT NULL
"""


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's header status, data line count and the file it duplicates, if any."""
    return check_files(inputs.read_landing_files(spark, data_dir))


LANDING_FILE_CHECK_SQL = r"""
SELECT file_name, CASE
        WHEN len(lines) = 0 THEN 'empty' WHEN names = expected THEN 'ok'
        WHEN names[1:5] = expected THEN 'extended'
        WHEN list_sort(names) = list_sort(expected) THEN 'reordered' ELSE 'mismatch'
    END AS header_status,
    greatest(len(lines) - 1, 0) AS data_lines,
    CASE WHEN len(lines) > 1 THEN nullif(
        first(file_name) OVER (PARTITION BY csv_text ORDER BY landed_at, file_name), file_name)
    END AS duplicate_of
FROM (
    SELECT *,
        list_filter(string_split_regex(csv_text, '\r?\n'), lambda l: trim(l, ' ') <> '') AS lines,
        list_transform(string_split(lines[1], ','), lambda n: lower(trim(n, ' "'))) AS names,
        ['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'] AS expected
    FROM landing_files)
"""


def schema_evolution_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily batches, matching columns by name; ``rotor_rpm`` is null where absent."""
    warehouse = inputs.create_temp_warehouse(spark)
    files_df = inputs.read_landing_files(spark, data_dir)
    for batch_id, batch_df in enumerate(
        inputs.split_by_arrival_date(files_df, LANDED_AT) or [files_df]
    ):
        intake.append_by_header(spark, warehouse.namespace, batch_df, batch_id)
    stored_df = warehouse.read(tables.EXTENDED)
    rotor_rpm = (
        F.col("rotor_rpm")
        if "rotor_rpm" in stored_df.columns
        else F.lit(None).cast("double")
    )
    return stored_df.select(SOURCE_FILE, *READING_COLUMNS, rotor_rpm.alias("rotor_rpm"))


SCHEMA_EVOLUTION_APPEND_SQL = f"""
SELECT file_name AS source_file,
    {sql.parsed_time("fields[list_position(names, 'timestamp')]")} AS reading_time,
    {sql.parsed_id("fields[list_position(names, 'turbine_id')]")} AS turbine_id,
    try_cast(fields[list_position(names, 'wind_speed')] AS DOUBLE) AS wind_speed,
    try_cast(fields[list_position(names, 'wind_direction')] AS DOUBLE) AS wind_direction,
    try_cast(fields[list_position(names, 'power_output')] AS DOUBLE) AS power_output,
    try_cast(fields[list_position(names, 'rotor_rpm')] AS DOUBLE) AS rotor_rpm
FROM (SELECT *, list_transform(header, lambda n: lower(trim(n, ' "'))) AS names
    FROM {sql.DATA_LINES})
"""
