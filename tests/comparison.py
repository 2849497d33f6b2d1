"""Helpers for running DuckDB queries and comparing results regardless of row order."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.queries.sql_steps import READINGS
from gustline.sources.dataset import SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            # Avoid a view: Parquet statistics ignore NaN and would mislead the query planner.
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def query_turbine_series(value: str, data_dir: str) -> dict[int, list]:
    """Return the non-null values of a SQL expression per turbine, ordered by reading time."""
    statement = f"""SELECT turbine_id, list({value} ORDER BY reading_time) FROM {READINGS}
        WHERE {value} IS NOT NULL GROUP BY ALL ORDER BY turbine_id"""
    return dict(zip(*run_sql(statement, data_dir).to_pydict().values()))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, allowing for float summation error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    if not ordered:
        actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        matches = _compare_cells(actual[name], expected[name])
        if not matches.all():
            index = int(np.argmin(matches))
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, first "
                f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _compare_cells(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    actual_nulls = actual.is_null().to_numpy()
    expected_nulls = expected.is_null().to_numpy()
    left = actual.to_numpy()
    right = expected.to_numpy()
    if pa.types.is_floating(actual.type):
        equal = np.isclose(left, right, rtol=1e-9, atol=1e-9, equal_nan=True)
    else:
        equal = left == right
    return (actual_nulls == expected_nulls) & (actual_nulls | equal)
