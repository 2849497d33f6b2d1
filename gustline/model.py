"""The data model: column names, the reading schema and default thresholds.

A reading holds one turbine's measurements at one timestamp. Timestamps are timezone-naive UTC.
"""

from pyspark.sql.types import DoubleType, LongType, StructType, TimestampNTZType

TURBINE = "turbine_id"
TIME = "reading_time"
SPEED = "wind_speed"
DIRECTION = "wind_direction"
POWER = "power_output"

DATE = "reading_date"
HOUR = "hour_start"
WEEK = "week_start"

INGESTED_AT = "ingested_at"
SOURCE_FILE = "source_file"
SOURCE_PATH = "source_path"

GROUP = "group_id"
SITE = "site_id"
MODEL = "model_name"
RATED = "rated_mw"

KEY = (TURBINE, TIME)
DAY_KEY = (TURBINE, DATE)
MEASURES = (SPEED, DIRECTION, POWER)
LINEAGE = (SOURCE_FILE, INGESTED_AT, SOURCE_PATH)

READING_SCHEMA = (
    StructType()
    .add(TIME, TimestampNTZType())
    .add(TURBINE, LongType())
    .add(SPEED, DoubleType())
    .add(DIRECTION, DoubleType())
    .add(POWER, DoubleType())
)
READING_COLUMNS = tuple(READING_SCHEMA.fieldNames())

# CSV header written by the data loggers.
CSV_TIME = "timestamp"
CSV_HEADER = (CSV_TIME, TURBINE, SPEED, DIRECTION, POWER)

# Valid sensor ranges (inclusive), in m/s, degrees and MW.
PLAUSIBLE_RANGES = {SPEED: (0.0, 100.0), DIRECTION: (0.0, 360.0), POWER: (0.0, 15.0)}

# Wind speed range (m/s) in which a healthy turbine produces power.
USABLE_WIND = (5.0, 25.0)

# Power capping and anomaly thresholds in standard deviations, and the expected readings per day.
CAP_SIGMAS = 3.0
ANOMALY_THRESHOLD = 2.0
READINGS_PER_DAY = 24

# Tolerance below which differences are treated as floating-point error.
EPSILON = 1e-9
