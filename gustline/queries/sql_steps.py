"""DuckDB SQL fragments used to build the reference queries for the tests.

They favour simplicity over scalability and use one window per turbine.
Validation rules cannot be loaded from a table in SQL, so the default rules are hard-coded.
"""

MEASURES = "wind_speed, wind_direction, power_output"
VALUES = f"reading_time, turbine_id, {MEASURES}"
KEY_FIRST_COLUMNS = f"turbine_id, reading_time, {MEASURES}"
HAS_RATED_POWER = "rated_mw > 0 AND isfinite(rated_mw)"


def failed_rules(
    speed_range: str = "0 AND 100",
    direction_range: str = "0 AND 360",
    power_range: str = "0 AND 15",
) -> str:
    """Return SQL that lists the validation rules a row fails, given each measure's valid range."""
    return f"""list_filter([
        CASE WHEN reading_time IS NULL THEN 'valid_timestamp' END,
        CASE WHEN turbine_id IS NULL OR turbine_id < 1 THEN 'valid_turbine_id' END,
        CASE WHEN isnan(wind_speed) OR wind_speed NOT BETWEEN {speed_range} THEN 'valid_wind_speed' END,
        CASE WHEN isnan(wind_direction) OR wind_direction NOT BETWEEN {direction_range}
            THEN 'valid_wind_direction' END,
        CASE WHEN isnan(power_output) OR power_output NOT BETWEEN {power_range}
            THEN 'valid_power_output' END
    ], lambda name: name IS NOT NULL)"""


def rounded(value: str, scale: int = 4) -> str:
    return f"(round(({value}) + sign({value}) * 1e-13, {scale}) + 0.0)"


def valid(source: str) -> str:
    return f"(SELECT * FROM {source} WHERE len({failed_rules()}) = 0)"


def deduplicated(source: str, order_by: str = MEASURES) -> str:
    return f"""(SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY turbine_id, reading_time ORDER BY {order_by}) = 1)"""


def repaired(source: str) -> str:
    upper_bounds = {"wind_speed": 100, "wind_direction": 360, "power_output": 15}
    repair_exprs = (
        f"CASE WHEN NOT isnan({name}) AND {name} BETWEEN 0 AND {upper} THEN {name} END AS {name}"
        for name, upper in upper_bounds.items()
    )
    return f"(SELECT * REPLACE ({', '.join(repair_exprs)}) FROM {source})"


def forward_fill_expr(value: str) -> str:
    return f"""last_value({value} IGNORE NULLS) OVER (
        PARTITION BY turbine_id ORDER BY reading_time NULLS FIRST ROWS UNBOUNDED PRECEDING)"""


def backward_fill_expr(value: str) -> str:
    return f"""last_value({value} IGNORE NULLS) OVER (
        PARTITION BY turbine_id ORDER BY reading_time DESC NULLS LAST ROWS UNBOUNDED PRECEDING)"""


def filled(source: str) -> str:
    fill_exprs = (
        f"coalesce({forward_fill_expr(name)}, {backward_fill_expr(name)}) AS {name}"
        for name in MEASURES.split(", ")
    )
    return f"(SELECT * REPLACE ({', '.join(fill_exprs)}) FROM {source})"


def capped(source: str) -> str:
    mean = "avg(power_output) OVER turbine"
    max_dev = "3 * stddev_samp(power_output) OVER turbine"
    return f"""(SELECT * REPLACE (CASE
            WHEN turbine_id IS NULL OR {max_dev} = 0 THEN power_output
            WHEN power_output > {mean} + {max_dev} THEN {mean} + {max_dev}
            WHEN power_output < {mean} - {max_dev} THEN {mean} - {max_dev}
            ELSE power_output END AS power_output)
        FROM {source} WINDOW turbine AS (PARTITION BY turbine_id))"""


def scored(source: str) -> str:
    return f"""(SELECT *, CASE WHEN differ THEN {rounded("(power_output - daily_mean) / daily_std")}
            ELSE 0 END AS z_score
        FROM (SELECT *, reading_time::DATE AS reading_date,
                avg(power_output) OVER day AS daily_mean,
                stddev_samp(power_output) OVER day AS daily_std,
                min(power_output) OVER day < max(power_output) OVER day AS differ
            FROM {source} WINDOW day AS (PARTITION BY turbine_id, reading_time::DATE)))"""


def anomalies(source: str) -> str:
    return f"""(SELECT reading_time, turbine_id, power_output, wind_speed,
            {rounded("s.daily_mean")} AS daily_mean, {rounded("s.daily_std")} AS daily_std, z_score,
            {rounded("power_output - s.daily_mean")} AS deviation_mw
        FROM {scored(source)} s WHERE abs(z_score) > 2)"""


def summarised(source: str, mean_expr: str = rounded("avg(power_output)")) -> str:
    return f"""(SELECT turbine_id, reading_time::DATE AS reading_date,
            min(power_output) AS min_power, max(power_output) AS max_power, {mean_expr} AS mean_power,
            count(power_output) AS record_count
        FROM {source} GROUP BY ALL)"""


def hourly(source: str) -> str:
    return f"""(SELECT turbine_id, date_trunc('hour', reading_time) AS hour_start,
            avg(wind_speed) AS speed, avg(power_output) AS power, count(power_output) AS powers
        FROM {source} GROUP BY ALL)"""


def parsed_time(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match({field}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime({field}, '%Y-%m-%d %H:%M:%S') END"""


def parsed_id(field: str) -> str:
    return rf"CASE WHEN regexp_full_match({field}, '[+-]?\d+') THEN try_cast({field} AS BIGINT) END"


RELAXED_FAILURES = failed_rules("-0.5 AND 110", "-360 AND 720", "-0.5 AND 15")
VALID = valid("raw_readings")
READINGS = deduplicated(VALID)
CLEANED = capped(filled(READINGS))
SCORED = scored(CLEANED)
ANOMALIES = anomalies(CLEANED)

# One row per data line in the landing files, with its parsed fields and the file's header fields.
DATA_LINES = r"""(SELECT *, first(fields) OVER file AS header FROM (
        SELECT file_name, landed_at, line_no, line_text, list_transform(
            regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1),
            lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS fields
        FROM (SELECT file_name, landed_at, unnest(lines) AS line_text,
                generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, string_split_regex(csv_text, '\r?\n') AS lines FROM landing_files))
        WHERE trim(line_text, ' ') <> '')
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no) QUALIFY row_number() OVER file > 1)"""

LOADED = f"""(SELECT {parsed_time("fields[1]")} AS reading_time,
        {parsed_id("fields[2]")} AS turbine_id, try_cast(fields[3] AS DOUBLE) AS wind_speed,
        try_cast(fields[4] AS DOUBLE) AS wind_direction,
        try_cast(fields[5] AS DOUBLE) AS power_output, file_name AS source_file, *
    FROM {DATA_LINES})"""
