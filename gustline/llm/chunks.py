"""Apply NumPy functions to a text column in chunks that fit in executor memory."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.llm.arrays import slices_by_weight
from gustline.shipping import ship_library

CHUNK_BYTES = 2 * 2**20
CHUNK_ROWS = 1024

Columns = Mapping[str, np.ndarray | pa.Array | list]


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replace invalid UTF-8 and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def columns_except(df: DataFrame, excluded: list[str]) -> list[Column]:
    return [quoted_col(name) for name in df.columns if name.lower() not in excluded]


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return slices_by_weight(pc.binary_length(texts).to_numpy(), chunk_bytes, CHUNK_ROWS)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark keeps idle workers of every kind for reuse, and their allocators would otherwise retain
    their peak memory allocation.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_text_results(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func``, which returns one row per text.

    Only the text column is serialized to Python, and no shuffle is needed.
    """
    ship_library(df.sparkSession)
    result_schema = ddl_to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts):
                yield to_record_batch(
                    func(texts[chunk]), result_schema
                ).to_struct_array()
            release_memory()

    # Wrap the UDF in a generator so the optimizer cannot duplicate it into a filter on its results.
    results = F.inline(F.array(process_texts(sanitize_text(column))))
    return df.select(*columns_except(df, result_schema.names), results)


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Map each partition to any number of rows, in chunks sized by the non-null ``column``."""
    ship_library(df.sparkSession)
    result_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch[column])
        )
        for columns in func(chunks):
            yield to_record_batch(columns, result_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)
