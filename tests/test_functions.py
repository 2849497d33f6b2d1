"""Tests for column expressions: date arithmetic, rounding, bearings and CSV parsing."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from gustline.functions.clock import (
    to_date,
    truncate_to_hour,
    to_utc_ntz,
    truncate_to_week,
)
from gustline.functions.csv_text import (
    parse_fields,
    header_position,
    split_lines,
    parse_as,
)
from gustline.functions.measures import (
    vector_to_bearing,
    clamp,
    constant_array,
    round_half_up,
    unit_vector,
)
from gustline.session import scoped_settings
from tests.builders import frame


def evaluate(spark, *expressions) -> list:
    return list(spark.range(1).select(*expressions).first())


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns", "Asia/Kathmandu"])
def test_timestamp_truncation_ignores_session_time_zone(spark, zone):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 500_000), dst_gap_timestamp]
    with scoped_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = frame(spark, [(ts,) for ts in timestamps]).select(
            truncate_to_hour(), to_date(), truncate_to_week()
        )
        assert df.toArrow().to_pydict() == {
            "hour_start": [datetime(1969, 12, 31, 23), datetime(2025, 3, 9, 2)],
            "reading_date": [date(1969, 12, 31), date(2025, 3, 9)],
            "week_start": [date(1969, 12, 29), date(2025, 3, 3)],
        }


def test_to_utc_ntz_ignores_session_time_zone(spark):
    with scoped_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        instant = F.expr("TIMESTAMP '2025-11-02 04:45:00.25Z'")
        assert evaluate(spark, to_utc_ntz(instant)) == [
            datetime(2025, 11, 2, 4, 45, 0, 250_000)
        ]


def test_round_half_up_matches_spark_round_on_ties(spark):
    ties_df = spark.range(-30_000, 30_000).select(
        ((F.col("id") * 10 + 5) / 100_000).alias("value")
    )
    assert ties_df.where(round_half_up("value", 4) != F.round("value", 4)).isEmpty()


def test_round_half_up_does_not_return_negative_zero(spark):
    assert math.copysign(1, *evaluate(spark, round_half_up(F.lit(-0.00001), 4))) == 1


def test_clamp_preserves_nulls_and_ignores_null_bounds(spark):
    null_col = F.lit(None).cast("double")
    clamped = [
        clamp(F.lit(9.0), 0.0, 5.0),
        clamp(null_col, 0.0, 5.0),
        clamp(F.lit(9.0), 0, null_col),
    ]
    assert evaluate(spark, *clamped) == [5.0, None, 9.0]


def test_bearing_round_trips_through_unit_vector(spark):
    bearings = (
        vector_to_bearing(*unit_vector(F.lit(degrees)))
        for degrees in (0.0, 90.0, 359.0, 360.0)
    )
    assert evaluate(spark, *bearings) == pytest.approx([0, 90, 359, 0])


def test_constant_array_preserves_precision(spark):
    values = [0.1 + 0.2, -1e-300, 3]
    assert evaluate(spark, constant_array(values)) == [values]


def test_parse_fields_splits_only_outside_quotes(spark):
    lines = ["a,,b,", '"3,4",x,""', 'open,"never closed, though']
    assert evaluate(spark, *(parse_fields(F.lit(line)) for line in lines)) == [
        ["a", "", "b", ""],
        ["3,4", "x", ""],
        ["open", '"never closed, though'],
    ]


def test_header_position_is_first_non_blank_line(spark):
    texts = ["a\nb", "\r\n  \nheader\r\n", " \n", ""]
    positions = (header_position(split_lines(F.lit(text))) for text in texts)
    assert evaluate(spark, *positions) == [1, 3, None, None]


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            DoubleType(),
            ["1", "-.5", "5.", "1e3", "NaN"],
            ["", "0f", "12d", "0x1p3", "1,5", "n/a"],
        ),
        (LongType(), ["7", "-1", "+9000000001"], ["", "1.0", "WT-1", "9" * 20]),
        (
            TimestampNTZType(),
            ["2024-02-29 23:59:59"],
            [
                "2025-02-29 01:00:00",
                "2025-03-01",
                "2025-03-01T01:00:00",
                "2025-03-01 24:00:00",
            ],
        ),
    ],
)
def test_parse_as_accepts_only_logger_formats(spark, kind, accepted, refused):
    is_parsed = (parse_as(F.lit(text), kind).isNotNull() for text in accepted + refused)
    assert evaluate(spark, *is_parsed) == [True] * len(accepted) + [False] * len(
        refused
    )
