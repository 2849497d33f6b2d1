"""Expressions that split CSV text and parse its fields.

Shared by loads and checks. Spark's CSV reader discards line numbers, does not distinguish empty
fields from unparsable ones, drops lines of control characters, and fails on very wide lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, TimestampNTZType

# Matches a comma and the next field. Possessive quantifiers keep matching linear on very long lines.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'

# The formats that loggers write. Casts alone are too lenient: they accept a date without a time,
# "1.0" as an id, or "0f" from a hexadecimal fault dump as the number 0.
_TYPE_PATTERNS = {
    TimestampNTZType(): r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
    LongType(): r"\A[+-]?\d+\z",
    DoubleType(): r"(?i)\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf|infinity) *\z",
}


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF, dropping the line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def is_filled(line: Column) -> Column:
    """Check whether a line contains anything other than spaces."""
    return F.trim(line) != ""


def header_position(lines: Column) -> Column:
    """Return the 1-based position of the first non-blank line, or null if there is none."""
    return F.nullif(
        F.array_position(F.transform(lines, is_filled), True), F.lit(0)
    ).cast("int")


def split_csv_line(line: Column) -> Column:
    """Split a line on commas outside double quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquoted(field: Column) -> Column:
    """Strip the enclosing double quotes from a field."""
    return F.when(
        field.startswith('"'), F.regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1")
    ).otherwise(field)


def parse_fields(line: Column) -> Column:
    """Split a line and unquote all fields. Loads unquote only those they keep, using codegen."""
    return F.transform(split_csv_line(line), unquoted)


def normalize_header_names(fields: Column) -> Column:
    """Lowercase header fields and strip surrounding spaces and double quotes."""
    return F.transform(fields, lambda name: F.lower(F.btrim(name, F.lit(' "'))))


def parse_as(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is invalid.

    Timestamps must be valid and formatted as ``yyyy-MM-dd HH:mm:ss``. NaN is accepted as a number.
    """
    value = field.try_cast(data_type)
    return (
        F.when(field.rlike(_TYPE_PATTERNS[data_type]), value)
        if data_type in _TYPE_PATTERNS
        else value
    )
