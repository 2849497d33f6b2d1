"""Fault injection helpers for testing job reruns after a failure."""

import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from gustline.sources.warehouse import Warehouse

CRASH_MESSAGE = "stopped for the test"


@contextmanager
def crash(method: str, table: str, after: bool = False) -> Iterator[None]:
    """Patch a warehouse method to fail before or after writing ``table``, and assert it raises."""
    original_write = getattr(Warehouse, method)

    def failing_write(warehouse, name, *args, **kwargs):
        if name != table:
            return original_write(warehouse, name, *args, **kwargs)
        if after:
            original_write(warehouse, name, *args, **kwargs)
        raise OSError(CRASH_MESSAGE)

    with mock.patch.object(Warehouse, method, failing_write), pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        yield


def list_data_files(warehouse: Warehouse, table: str, partition: str = "") -> set[Path]:
    """Return a table's Parquet files. Every write generates new file names."""
    return set(Path(urlparse(warehouse.path(table)).path, partition).rglob("*.parquet"))


def backdate_file(path: Path) -> None:
    """Backdate a file by a year to simulate a backlog file copied with its timestamps preserved."""
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(path, (one_year_ago, one_year_ago))


def clear_catalog(warehouse: Warehouse) -> None:
    """Drop catalog entries but keep the files, simulating a session restart without a metastore."""
    for table in warehouse.spark.catalog.listTables(warehouse.namespace):
        warehouse.spark.sql(f"DROP TABLE IF EXISTS {warehouse.name(table.name)}")
