"""Queries for each data cleaning step and for alternative cleaning strategies."""

from pyspark.sql import DataFrame, SparkSession

from gustline.model import KEY, MEASURES, POWER, READING_COLUMNS
from gustline.operators import cleaning, clipping, gaps, smoothing
from gustline.queries import inputs
from gustline.queries import sql_steps as sql


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by turbine and time, with total and distinct row counts per key."""
    return cleaning.deduplicate_with_counts(inputs.read_raw_readings(spark, data_dir))


_WITH_DUPLICATE_COUNTS = f"""(SELECT *, count(*) OVER same_key AS copies,
        count(DISTINCT ({sql.MEASURES})) OVER same_key AS variants
    FROM raw_readings WINDOW same_key AS (PARTITION BY turbine_id, reading_time))"""

DEDUPLICATE_READINGS_SQL = f"""
SELECT {sql.KEY_FIRST_COLUMNS}, copies, variants FROM {sql.deduplicated(_WITH_DUPLICATE_COUNTS)}
"""


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with out-of-range measures set to null."""
    return cleaning.null_out_of_range(
        inputs.read_raw_readings(spark, data_dir).select(*READING_COLUMNS)
    )


NULL_OUT_OF_RANGE_SQL = f"SELECT {sql.VALUES} FROM {sql.repaired('raw_readings')}"


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each null measure with the turbine's previous non-null value."""
    return cleaning.forward_fill(inputs.readings(spark, data_dir)).frame()


FORWARD_FILL_SQL = f"""
SELECT turbine_id, reading_time, {", ".join(f"{sql.forward_fill_expr(name)} AS {name}" for name in MEASURES)}
FROM {sql.READINGS}
"""


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each null measure with the turbine's next non-null value."""
    return cleaning.backward_fill(inputs.readings(spark, data_dir)).frame()


BACKWARD_FILL_SQL = f"""
SELECT turbine_id, reading_time, {", ".join(f"{sql.backward_fill_expr(name)} AS {name}" for name in MEASURES)}
FROM {sql.READINGS}
"""


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill and then backward-fill the readings, recording the source of each value."""
    return cleaning.impute_missing(
        inputs.readings(spark, data_dir), mark_sources=True
    ).frame()


_FILL_SOURCES = ", ".join(
    f"""CASE WHEN {name} IS NOT NULL THEN 'measured'
        WHEN {sql.forward_fill_expr(name)} IS NOT NULL THEN 'forward'
        WHEN {sql.backward_fill_expr(name)} IS NOT NULL THEN 'backward' ELSE 'none' END AS {source}"""
    for name, source in cleaning.FILL_SOURCE_COLUMNS.items()
)

IMPUTE_MISSING_SQL = f"""
SELECT * FROM {sql.filled(f"(SELECT {sql.KEY_FIRST_COLUMNS}, {_FILL_SOURCES} FROM {sql.READINGS})")}
"""


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return power outliers before and after capping, with per-turbine statistics."""
    power_series = inputs.readings(spark, data_dir).select(*KEY, POWER)
    return cleaning.capped_values(
        cleaning.impute_missing(power_series, [POWER])
    ).frame()


CAP_OUTLIERS_SQL = f"""
SELECT turbine_id, reading_time, power_output AS original_power,
    turbine_mean + sign(power_output - turbine_mean) * 3 * turbine_std AS capped_power,
    turbine_mean, turbine_std
FROM (SELECT *, avg(power_output) OVER turbine AS turbine_mean,
        stddev_samp(power_output) OVER turbine AS turbine_std
    FROM {sql.filled(sql.READINGS)} WINDOW turbine AS (PARTITION BY turbine_id))
WHERE abs(power_output - turbine_mean) > 3 * turbine_std + 1e-9
"""


def clean_with_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw rows, nulling and imputing out-of-range values instead of quarantining."""
    return cleaning.clean_with_repair(
        inputs.read_raw_readings(spark, data_dir).select(*KEY, *MEASURES)
    )


_REPAIRED = sql.capped(sql.filled(sql.repaired(sql.deduplicated("raw_readings"))))

CLEAN_WITH_REPAIR_SQL = f"SELECT {sql.KEY_FIRST_COLUMNS} FROM {_REPAIRED}"


def gate_versus_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-turbine statistics when invalid rows are quarantined versus repaired."""
    return cleaning.compare_cleaning_strategies(
        inputs.read_raw_readings(spark, data_dir)
    )


GATE_VERSUS_REPAIR_SQL = f"""
SELECT turbine_id, count(g.reading_time) AS gated_rows, count(*) AS repaired_rows,
    avg(g.power_output) AS gated_mean, avg(r.power_output) AS repaired_mean,
    max(g.power_output) AS gated_max, max(r.power_output) AS repaired_max
FROM {sql.capped(sql.filled(sql.repaired(sql.deduplicated(
    "(FROM raw_readings WHERE reading_time IS NOT NULL AND turbine_id > 0)"))))} r
LEFT JOIN {sql.CLEANED} g USING (turbine_id, reading_time) GROUP BY ALL
"""


def hourly_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each turbine's power to an hourly grid and fill the missing hours."""
    return gaps.hourly_grid(inputs.readings(spark, data_dir)).frame()


HOURLY_GRID_FILL_SQL = f"""
WITH measured AS {sql.hourly(sql.READINGS)},
grid AS (
    SELECT turbine_id, day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT turbine_id, hour_start::DATE AS day FROM measured))
SELECT turbine_id, hour_start, coalesce(powers, 0) AS measured_count,
    coalesce({sql.forward_fill_expr("power")}, {sql.backward_fill_expr("power")}) AS power_output
FROM (SELECT *, hour_start AS reading_time
    FROM grid LEFT JOIN measured USING (turbine_id, hour_start))
"""


def interpolate_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate each missing power value from the surrounding readings."""
    return gaps.interpolate_power(inputs.readings(spark, data_dir)).frame()


_POWER_TIME = "CASE WHEN power_output IS NOT NULL THEN reading_time END"

INTERPOLATE_POWER_SQL = f"""
SELECT turbine_id, reading_time, before_time, after_time, coalesce(
    before + (after - before) * epoch_us(reading_time - before_time)
        / epoch_us(after_time - before_time), before, after) AS estimated_power
FROM (SELECT *, {sql.forward_fill_expr(_POWER_TIME)} AS before_time, {sql.backward_fill_expr(_POWER_TIME)} AS after_time,
        {sql.forward_fill_expr("power_output")} AS before, {sql.backward_fill_expr("power_output")} AS after
    FROM {sql.READINGS})
WHERE power_output IS NULL
"""


def smoothed_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measured power value with the turbine's exponentially smoothed power."""
    return smoothing.smoothed_power(inputs.readings(spark, data_dir)).frame()


def iterative_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's normal power range by sigma clipping until no outliers remain."""
    return clipping.sigma_clip(inputs.readings(spark, data_dir)).frame()
