"""Expressions for sensor values: validity checks, scores and compass arithmetic."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.model import (
    MEASURES,
    PLAUSIBLE_RANGES,
    POWER,
    SPEED,
    TIME,
    TURBINE,
    USABLE_WIND,
)


def in_range(measure: str) -> Column:
    """Check whether a measure is within its plausible range. False for NaN, null for null."""
    return F.col(measure).between(*PLAUSIBLE_RANGES[measure])


def has_valid_key() -> Column:
    """Check whether a row has a timestamp and a positive turbine id. Never null."""
    return F.col(TIME).isNotNull() & F.col(TURBINE).isNotNull() & (F.col(TURBINE) > 0)


def is_valid() -> Column:
    """Check whether a row has a valid key and each measure is null or in range. Never null."""
    checks = (F.col(measure).isNull() | in_range(measure) for measure in MEASURES)
    return reduce(and_, checks, has_valid_key())


def is_finite(value: Column) -> Column:
    """Check whether a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def is_stopped() -> Column:
    """Check whether a turbine produces no power despite a usable wind speed."""
    return (F.col(POWER) == 0) & F.col(SPEED).between(*USABLE_WIND)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to a range. Null bounds are ignored, and a null value stays null."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_half_up(value: Column | str, places: int) -> Column:
    """Round ties away from zero, including those left just short by floating-point error.

    A mean that is an exact decimal tie then rounds the same regardless of summation order. Unlike
    ``round``, this avoids allocating a ``BigDecimal`` per row.
    """
    value = F.col(value) if isinstance(value, str) else value
    scale = 10.0**places
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint((value + F.signum(value) * 1e-13) * scale) / scale + 0.0


def min_row(columns: Sequence[str], among: Column | None = None) -> Column:
    """Aggregate to the minimum row by ``columns``, ordering numbers first, then NaN, then null.

    Returns a struct with each column under its own name. If ``among`` is given, only rows matching
    that predicate are considered, and the result is null if none match.
    """
    fields = []
    for position, name in enumerate(columns):
        fields += [F.col(name).isNull().alias(f"_missing_{position}"), F.col(name)]
    row = F.struct(*fields)
    return F.min(row if among is None else F.when(among, row))


def unit_vector(degrees: Column) -> tuple[Column, Column]:
    """Return the east and north components of a compass bearing."""
    angle = F.radians(degrees % 360)
    return F.sin(angle), F.cos(angle)


def vector_to_bearing(east: Column, north: Column) -> Column:
    """Return the compass bearing of a vector, in degrees within [0, 360)."""
    return F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0))


def constant_array(values: Iterable[float]) -> Column:
    """Build an array of doubles as one constant; ``lit`` would create an expression per element."""
    serialized = ",".join(repr(float(value)) for value in values)
    return F.split(F.lit(serialized), ",").cast("array<double>")
