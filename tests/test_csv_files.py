"""Tests for landing and reading CSV files. The corrupted lines are synthetic."""

import pytest

from gustline.operators.files import check_files
from gustline.plans import intake, tables
from gustline.sources.csv_files import read_csv, read_file_texts, with_lineage
from gustline.sources.dataset import Dataset
from gustline.sources.landing import land_files
from tests.builders import (
    FILES_SCHEMA,
    CSV_HEADER,
    at,
    collect_column,
    csv_text,
    frame,
    make_hourly_readings,
    reading,
    write_csv,
)
from tests.comparison import assert_same_rows
from tests.crashes import list_data_files


def delivery(spark, name: str, text: str):
    return frame(spark, [(name, at(0), text)], FILES_SCHEMA)


def test_reads_multiple_files_and_preserves_duplicates(spark, tmp_path):
    rows = make_hourly_readings([0.1, None, 14.999]) + [reading(None, turbine=2**40)]
    for name in ("a.csv", "b.csv", "left out.csv"):
        write_csv(tmp_path, name, rows)
    loaded_df = read_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
    assert_same_rows(loaded_df, frame(spark, rows * 2))


def test_malformed_fields_become_null_without_affecting_other_fields(spark, tmp_path):
    lines = [
        (at(0), 1, "fast", 180, "0f"),
        (at(1), 1),
        ("2025-03-01T02:00:00", 1, 10, 180, 3),
        (at(3), 1, 10, 180, 3, *[""] * 25_000),
    ]
    write_csv(tmp_path, "a.csv", lines, header="names,do,not,matter")
    expected = [reading(0, None, speed=None), (at(1), 1), reading(None), reading(3)]
    assert_same_rows(read_csv(spark, str(tmp_path)), frame(spark, expected))


@pytest.mark.parametrize(
    ("options", "header", "line"),
    [
        ({"mode": "FAILFAST"}, CSV_HEADER, (at(0), 1)),
        (
            {"enforceSchema": "false"},
            ",".join(reversed(CSV_HEADER.split(","))),
            reading(0),
        ),
    ],
)
def test_strict_reader_options_raise_on_malformed_file(
    spark, tmp_path, options, header, line
):
    write_csv(tmp_path, "sound.csv", [reading(0)])
    assert len(read_csv(spark, str(tmp_path), **options).collect()) == 1
    write_csv(tmp_path, "faulty.csv", [line], header)
    with pytest.raises(Exception, match="faulty.csv"):
        read_csv(spark, str(tmp_path), **options).collect()


def test_land_files_preserves_names_and_contents(spark, odd_dataset, tmp_path):
    files_df = Dataset(spark, odd_dataset).table("landing_files")
    landing_dir = str(tmp_path / "reçu 100%")
    assert (
        land_files(files_df, landing_dir)
        == land_files(files_df, landing_dir)
        == files_df.count()
    )
    landed_df = read_file_texts(spark, landing_dir)
    assert_same_rows(landed_df.drop("landed_at"), files_df.drop("landed_at"))

    source_files_df = (
        with_lineage(read_csv(spark, landing_dir)).select("source_file").distinct()
    )
    files_with_data_df = (
        check_files(files_df).where("data_lines > 0").select("file_name")
    )
    assert_same_rows(source_files_df.toDF("file_name"), files_with_data_df)


def test_strict_load_routes_each_data_line_to_well_formed_or_rejected(spark, warehouse):
    text = "\n" + csv_text(
        [reading(0, -999.0), (at(1), "WT-1", 1, 1, 1), reading(2, None)]
    )
    intake.load_files_strict(spark, warehouse.namespace, delivery(spark, "a.csv", text))
    assert collect_column(warehouse.read(tables.WELL_FORMED), "power_output") == [
        -999.0,
        None,
    ]
    rejected_rows = warehouse.read(tables.REJECTED).collect()
    assert rejected_rows == [("a.csv", 4, "bad_id", "2025-03-01 01:00:00,WT-1,1,1,1")]


def test_schema_evolution_adds_column_without_rewriting_data_files(spark, warehouse):
    old_file_df = delivery(spark, "old.csv", csv_text([reading(0)]))
    new_file_df = delivery(
        spark, "new.csv", csv_text([(11.5, *reading(1))], f" Rotor_RPM ,{CSV_HEADER}")
    )
    intake.append_by_header(spark, warehouse.namespace, old_file_df, batch_id=0)
    initial_files = list_data_files(warehouse, tables.EXTENDED)
    for _ in range(2):
        intake.append_by_header(spark, warehouse.namespace, new_file_df, batch_id=1)

    assert collect_column(warehouse.read(tables.EXTENDED), "rotor_rpm") == [None, 11.5]
    assert initial_files < list_data_files(warehouse, tables.EXTENDED)


@pytest.mark.parametrize(
    ("max_extra_columns", "counts"),
    [
        (None, {tables.EXTENDED: 2, "added_columns": 1100}),
        (10, {tables.EXTENDED: 1, tables.SET_ASIDE: 1}),
    ],
)
def test_wide_header_does_not_block_other_files(
    spark, warehouse, max_extra_columns, counts
):
    wide_csv = csv_text(
        [reading(1)], ",".join([CSV_HEADER, *(f"c{n}" for n in range(1100))])
    )
    files_df = delivery(spark, "sound.csv", csv_text([reading(0)])).union(
        delivery(spark, "w", wide_csv)
    )
    report = intake.append_by_header(
        spark, warehouse.namespace, files_df, 0, max_extra_columns
    )
    assert report == counts
