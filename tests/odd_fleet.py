"""Generate a small dataset covering the edge cases that the jobs must handle.

All data is synthetic, including the deliberately corrupted CSV text.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    INGESTED_SCHEMA,
    FILES_SCHEMA,
    CSV_HEADER,
    REGISTER_SCHEMA,
    at,
    csv_text,
    reading,
    table,
)

NAN, INF = math.nan, math.inf
DAYS = 17
HIGH_FREQUENCY_TURBINE_ID = 3

TURBINES = [
    *((turbine, 1 + turbine // 5, 1, "AX-300", 3.0) for turbine in range(1, 8)),
    (8, 2, 1, " ax-300 ", 3.0),
    (9, 3, 2, None, 0.0),
    (10, 3, 2, "  ", NAN),
    (11, 3, None, "BY-600", 6.0),
    (12, 4, 2, "BY-600", INF),
    (13, 5, 3, "BY-600", None),
    (20, 4, 2, "BY-600", 6.0),
    (21, 4, 2, "BY-600", 6.0),
]

RULE_LINES = [
    ("default", "# switched off", "1 = 0"),
    ("default", "valid_timestamp", "reading_time IS NOT NULL"),
    (
        "default",
        " valid_turbine_id\t",
        "turbine_id IS NOT NULL\n  AND turbine_id >= 1 ",
    ),
    ("default", " ", "power_output > 1"),
    ("default", "valid_wind_speed", "wind_speed BETWEEN 0 AND 100"),
    ("default", "valid_wind_direction", "wind_direction BETWEEN 0 AND 360"),
    ("default", "valid_power_output", "power_output BETWEEN 0 AND 15"),
    ("default", "not_written_yet", "\n"),
    ("Default", "of_another_set", "false"),
    ("relaxed", "valid_timestamp", "reading_time IS NOT NULL"),
    ("relaxed", "valid_turbine_id", "turbine_id IS NOT NULL AND turbine_id >= 1"),
    ("relaxed", "valid_wind_speed", "wind_speed BETWEEN -0.5 AND 110"),
    ("relaxed", "valid_wind_direction", "wind_direction BETWEEN -360 AND 720"),
    ("relaxed", "valid_power_output", "power_output BETWEEN -0.5 AND 15"),
]

CORRUPT_LINES = [
    "2025-02-30 01:00:00,1,5,5,1",
    "2025-03-02T01:00:00,1,5,5,1",
    "2025-03-02 01:00,1,5,5,1",
    "2025-03-02 01:00:00.5,1,5,5,1",
    "2025-3-2 1:00:00,1,5,5,1",
    "2025-03-02 25:00:00,1,5,5,1",
    "2025-03-02 01:00:00,WT-1,5,5,1",
    "2025-03-02 01:00:00,1.0,5,5,1",
    "2025-03-02 01:00:00,99999999999999999999,5,5,1",
    '2025-03-02 01:30:00,1,"3,4",5,1',
    '"2025-03-02 02:30:00","1","","NaN","1e0"',
    "2025-03-02 03:30:00,+2,.5,5.,n/a",
    "2025-03-02 04:30:00,2,5,5,1,retry,1",
    "2025-03-02 05:30:00,2",
    ",,,,",
    "",
    "   ",
    CSV_HEADER,
    "# not a comment",
    "fault dump " + "0f," * 3000 + "é" * 5000,
]


def write_edge_case_dataset(output_dir: Path) -> None:
    rng = random.Random(7)
    raw_rows = _delivered(
        _generate_weather_driven_readings(rng)
        + _generate_high_frequency_readings(rng)
        + _generate_edge_case_readings(),
        rng,
    )
    rules = [(rule_no, *line, None) for rule_no, line in enumerate(RULE_LINES, 1)]
    string_columns = ("rule_set", "rule_name", "rule_sql", "description")
    tables = {
        "raw_readings": table(raw_rows, INGESTED_SCHEMA),
        "resent_readings": table(
            _generate_resent_readings(raw_rows, rng), INGESTED_SCHEMA
        ),
        "landing_files": table(_files(rng), FILES_SCHEMA),
        "turbines": table(TURBINES, REGISTER_SCHEMA),
        "quality_rules": table(
            rules[::-1],
            pa.schema(
                {"rule_no": pa.int64(), **dict.fromkeys(string_columns, pa.string())}
            ),
        ),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")


def _simulate_wind_speed(hour: float) -> float:
    return 9 + 4 * math.sin(hour / 5) + (5 if hour % 50 < 1 else 0)


def _generate_weather_driven_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for turbine in range(1, 13):
        for hour in range(24 * DAYS):
            speed = round(_simulate_wind_speed(hour) + rng.gauss(0, 0.4), 1)
            power = round(min(3.0, 3 * (speed / 12) ** 3), 1)
            if turbine == 2 and hour >= 24 * 9:
                power = round(power / 2, 2)
            if turbine == 4 and 200 <= hour < 230:
                power = 0.0
            if turbine == 5 and 40 <= hour < 55:
                speed = 7.7
            if turbine == 7:
                power = round(rng.uniform(0, 3), 1)
            if hour == 333 or rng.random() < 0.01:
                power = rng.choice([9.0, 12.5, 15.0])
            values = (speed, (hour * 7 + turbine) % 361, power)
            is_missing_day = turbine in (9, 10, 11) and hour // 24 == 3
            if not is_missing_day and rng.random() > 0.02:
                values_with_nulls = (
                    None if rng.random() < 0.03 else value for value in values
                )
                rows.append((at(hour), turbine, *values_with_nulls))
    return rows


def _generate_high_frequency_readings(rng: random.Random) -> list[tuple]:
    hours = [rng.uniform(20, 80) for _ in range(1500)]
    powers = [None if 40 < hour < 52 else round(rng.gauss(2, 0.3), 3) for hour in hours]
    return [
        reading(h, p, HIGH_FREQUENCY_TURBINE_ID, round(_simulate_wind_speed(h)))
        for h, p in zip(hours, powers)
    ]


def _generate_edge_case_readings() -> list[tuple]:
    bad_values = (NAN, INF, -INF, -999.0, -0.2, 105.0, 6553.5)
    return [
        *(reading(5, 1.5, 1, 0.5) for _ in range(700)),
        *(reading(hour / 3, hour % 5 or None, turbine=None) for hour in range(650)),
        *(
            reading(None, power, turbine)
            for power in (2.0, None)
            for turbine in (None, 1, 3, 30)
        ),
        *(reading(2, turbine=turbine) for turbine in (0, -1, 2**40, 2**63 - 1)),
        *(reading(hour + 0.5, value) for hour, value in enumerate(bad_values)),
        *(
            reading(hour, speed=value, direction=value)
            for hour, value in enumerate(bad_values)
        ),
        *(reading(hour, None, 20, None, None) for hour in range(30)),
        *(reading(hour, 0.1, 21, 0.1, (0.0, 180.0)[hour % 2]) for hour in range(72)),
        *(reading(hour, -999.0, 22) for hour in range(3)),
        *(reading(hour, 15.0, 23, 100.0, 360.0) for hour in (0, 1.5, 3.0003, 50)),
        reading(0, -0.0, 24, -0.0, 0.0),
        reading(8 * 24 + 2.5, turbine=6),
        (datetime(2000, 1, 1), 6, None, 10.0, None),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
            HIGH_FREQUENCY_TURBINE_ID,
            1.0,
            None,
            None,
        ),
    ]


def _delivered(rows: list[tuple], rng: random.Random) -> list[tuple]:
    duplicates = rng.sample(rows, 150)
    conflicts = [
        (*row[:4], rng.choice([None, NAN, 0.7])) for row in rng.sample(rows, 150)
    ]
    ingested_rows = []
    for row in rows + duplicates + conflicts:
        arrival_day = max(0, ((row[0] or at(0)) - at(0)).days) + rng.choice(
            [1] * 9 + [0, 4]
        )
        group = 1 + (row[1] or 0) % 20 // 5 if rng.random() > 0.01 else 1
        ingested_rows.append(
            (
                *row,
                at(24 * arrival_day + 2),
                f"landing/reçu {group}/night {arrival_day}.csv",
            )
        )
    rng.shuffle(ingested_rows)
    return ingested_rows


def _generate_resent_readings(raw_rows: list[tuple], rng: random.Random) -> list[tuple]:
    first_arrival = at(24 * 36 + 2)
    rows = [row[:5] for row in rng.choices(raw_rows[:300], k=250)]
    rows += [
        reading(24 * DAYS + hour, 1.0, turbine)
        for hour in range(5)
        for turbine in (1, 40)
    ]
    resent_rows = []
    for row in rows + rows[:10]:
        power = rng.choice([row[4], row[4], None, 2.2, NAN])
        arrival = first_arrival + timedelta(
            days=rng.randrange(2), minutes=rng.randrange(2)
        )
        resent_rows.append((*row[:4], power, arrival, "resent.csv"))
    return resent_rows + resent_rows[:10]


def _files(rng: random.Random) -> list[tuple]:
    def make_rows(turbines, hours):
        powers = [None, -999.0, 14.0] + [round(0.1 * step, 1) for step in range(20, 50)]
        return [
            reading(hour, rng.choice(powers), t) for t in turbines for hour in hours
        ]

    base_csv = csv_text(make_rows([1, 2], range(40)))
    swapped_header = "timestamp,turbine_id,power_output,wind_direction,wind_speed"
    extended_header = (
        f'{CSV_HEADER},"yaw, `raw`",Rotor_RPM,rotor_rpm,,oil temp.,source_file'
    )
    short_header = '"timestamp",turbine_id'
    extra_values = (0, 11.5, 1, 2, 3, 4)
    file_specs = [
        (0, "b.csv", base_csv),
        (0, "B again 100%+1 é [x].csv", base_csv),
        (1, "a.csv", base_csv),
        (0, "empty.csv", ""),
        (1, "blank.csv", " \n\r\n"),
        (0, "header.csv", CSV_HEADER),
        (1, "header again.csv", CSV_HEADER),
        (
            0,
            "_hidden:name.csv",
            "\n  \n" + csv_text(make_rows([3], range(30))).replace("\n", "\r\n"),
        ),
        (
            1,
            "upper.csv",
            csv_text(
                make_rows([4], range(12)), CSV_HEADER.upper().replace(",", ", ")
            ).strip(),
        ),
        (1, "swapped.csv", csv_text(make_rows([5], range(12)), swapped_header)),
        (
            1,
            "short.csv",
            csv_text([row[:3] for row in make_rows([6], range(5))], short_header),
        ),
        (
            2,
            "grown.csv",
            base_csv
            + csv_text(make_rows([1, 2], range(35, 60))).removeprefix(CSV_HEADER),
        ),
        (
            2,
            "rotor.csv",
            csv_text(
                [row + extra_values for row in make_rows([7], range(9))],
                extended_header,
            ),
        ),
        (2, "corrupt.csv", "\n".join([CSV_HEADER, *CORRUPT_LINES, *CORRUPT_LINES[:2]])),
    ]
    return [
        (name, at(24 * (31 + day_offset) + 1), text)
        for day_offset, name, text in file_specs
    ]
