"""Date and time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc`` and ``unix_seconds`` convert through the session time zone, which shifts readings
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.model import DATE, HOUR, TIME, WEEK

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600


def to_date(time_col: str = TIME) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(time_col).cast("date").alias(DATE)


def date_literal(day: date | str) -> Column:
    """Build a literal from a date or ISO string. ``lit`` corrupts early years from faulty clocks."""
    return F.expr(f"DATE '{day}'")


def truncate_to_hour(time_col: str = TIME) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return (epoch() + hours(period_index(time_col, SECONDS_PER_HOUR))).alias(HOUR)


def truncate_to_week(time_col: str = TIME) -> Column:
    """Return the Monday on or before a timestamp or date."""
    day = F.col(time_col).cast("date")
    return F.date_sub(day, F.weekday(day)).alias(WEEK)


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp ``hour`` hours after the start of ``day``."""
    return day.cast("timestamp_ntz") + hours(hour)


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr("INTERVAL 1 MINUTE") * count


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def period_index(time_col: str, seconds: Column | int) -> Column:
    """Return a timestamp's period index, counting periods of ``seconds`` from the Unix epoch."""
    timestamp = F.col(time_col)
    # ``unix_timestamp`` truncates fractional seconds towards zero, which rounds up before 1970.
    adjusted = F.when(
        timestamp < epoch(), timestamp - F.expr("INTERVAL 0.999999 SECOND")
    )
    return F.floor(F.unix_timestamp(adjusted.otherwise(timestamp)) / seconds)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("microsecond", F.unix_micros(timestamp), epoch())


def utc_now() -> Column:
    """Return the start time of the current query or micro-batch, in UTC."""
    return to_utc_ntz(F.current_timestamp())
