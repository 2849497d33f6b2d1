"""Tests for the daily summary revision history (SCD Type 2) across nightly batches."""

from datetime import date

from gustline.plans import tables
from gustline.plans.revisions import extend_revisions, get_summary_as_of
from tests.builders import INGESTED_SCHEMA, at, frame, reading
from tests.crashes import crash

# In batch order: an initial reading, a duplicate that changes only the wind speed, a second reading,
# and a duplicate of the first with null power, which deduplication keeps because of its wind speed.
NIGHTLY_BATCHES = {
    2: [reading(0, 4.0), reading(0, 5.0)],
    3: [reading(0, 4.0, speed=9.0), reading(1, -999.0)],
    4: [reading(1, 2.0)],
    5: [reading(0, None, speed=8.0), reading(1, 3.0)],
}


def night(day: int) -> date:
    return date(2025, 3, day)


def test_creates_versions_only_for_new_readings_or_changed_power(
    spark, warehouse, both_routes
):
    def collect_versions() -> list[tuple]:
        return sorted(
            warehouse.read(tables.REVISIONS)
            .drop("turbine_id", "reading_date")
            .collect()
        )

    rows = [
        (*row, at(24 * day - 22), "a.csv")
        for day, batch in NIGHTLY_BATCHES.items()
        for row in batch
    ]
    warehouse.overwrite(tables.BRONZE, frame(spark, rows, INGESTED_SCHEMA))
    extend_revisions(spark, warehouse.namespace, night(3))
    assert collect_versions() == [(1, night(2), None, 1, 4.0, 4.0, 4.0)]

    with crash("replace", tables.REVISIONS):
        extend_revisions(spark, warehouse.namespace)
    for end_date in (None, night(2)):
        extend_revisions(spark, warehouse.namespace, end_date)
        assert collect_versions() == [
            (1, night(2), night(4), 1, 4.0, 4.0, 4.0),
            (2, night(4), night(5), 2, 2.0, 4.0, 3.0),
            (3, night(5), None, 1, 2.0, 2.0, 2.0),
        ]
    (as_of_row,) = get_summary_as_of(
        warehouse.read(tables.REVISIONS), night(4)
    ).collect()
    assert as_of_row.version_no == 2
