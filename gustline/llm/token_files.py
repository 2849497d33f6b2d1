"""Store a corpus as a single token ID stream in patched frame-of-reference (PFOR) blocks.

Documents are ordered by ascending ID. The stream is partitioned into *shards*, one per file, and
each shard is split into *segments* of whole documents. A corpus is a directory with two tables:

- ``segments``: the encoded ``blocks`` (see :mod:`gustline.llm.pfor`), the ``block_starts`` index,
  and the ID and length of each document;
- ``shards``: the start offset of each shard in the stream. It is written last, so its presence
  marks the corpus as complete.

Parquet is used only as an uncompressed container. It lets Spark commit the files safely on any
storage, and lets readers skip to the segments they need.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.errors import UsageError
from gustline.llm import pfor
from gustline.llm.arrays import to_binary_array, lengths_to_offsets, slices_by_weight
from gustline.llm.chunks import Columns, doc_id, map_chunks, sanitize_text
from gustline.llm.tokenizer import DocumentEncoder
from gustline.sources.scratch import lookup_table

SEGMENT_TOKENS = 2**17

_SEGMENT_SCHEMA = """shard int, start_in_shard long, n_tokens long, doc_ids array<long>,
    doc_lengths array<long>, block_starts array<long>, blocks binary"""
_SHARD_SCHEMA = "shard int, shard_start long"

# Segment rows are large, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    percentile: float = pfor.DEFAULT_PERCENTILE,
) -> None:
    """Tokenize every document and write the token IDs to the new directory ``path``.

    Null or empty text is stored as just the end token ID. Null document IDs sort first. Duplicate
    rows are kept, and rows with the same ID are ordered by a hash of their text. An empty input
    produces an empty corpus. Each partition of the range shuffle becomes one shard.
    """
    if not 0 < percentile <= 100:
        raise UsageError("The percentile must be above 0 and at most 100")
    # Range partitioning samples its input, so sort before encoding to avoid tokenizing twice.
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = docs.select(doc_id(), sanitize_text()).repartitionByRange(*sort_keys)
    sorted_docs = sorted_docs.sortWithinPartitions(*sort_keys).withColumn(
        "shard", F.spark_partition_id()
    )
    segments = map_chunks(
        sorted_docs, partial(_encode_shard, encoder, percentile), _SEGMENT_SCHEMA
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")

    stored_segments = docs.sparkSession.read.schema(_SEGMENT_SCHEMA).parquet(
        f"{path}/segments"
    )
    shard_sizes = stored_segments.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_chunks(_read_segments(spark, path), _decode_documents, schema, "blocks")


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as slices of ``ids``, each with its ``start`` offset.

    Only the blocks that overlap the range are decoded.
    """
    overlap_start = F.greatest("start", F.lit(start))
    overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    overlapping_segments = _read_segments(spark, path).where(
        overlap_start < overlap_end
    )
    decode = partial(_decode_range, start, stop)
    return map_chunks(overlapping_segments, decode, "start long, ids binary", "blocks")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    shards = lookup_table(spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"))
    segments = (
        spark.read.schema(_SEGMENT_SCHEMA)
        .parquet(f"{path}/segments")
        .join(shards, "shard")
    )
    return segments.withColumn("start", F.col("shard_start") + F.col("start_in_shard"))


def _encode_shard(
    encoder: DocumentEncoder, percentile: float, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    tokens_written = 0
    for chunk in chunks:
        ids, lengths = encoder.encode(chunk["text"])
        offsets = lengths_to_offsets(lengths)
        for doc_slice in slices_by_weight(lengths, SEGMENT_TOKENS):
            segment = ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            blocks, block_starts = pfor.encode(segment, percentile)
            yield {
                "shard": chunk["shard"][:1],
                "start_in_shard": [tokens_written],
                "n_tokens": [len(segment)],
                "doc_ids": [chunk["doc_id"][doc_slice].to_pylist()],
                "doc_lengths": [lengths[doc_slice]],
                "block_starts": [block_starts],
                "blocks": [blocks.tobytes()],
            }
            tokens_written += len(segment)


def _decode_documents(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in chunks:
        for segment in chunk.to_pylist():
            offsets = lengths_to_offsets(segment["doc_lengths"])
            yield {
                "doc_id": segment["doc_ids"],
                "start": segment["start"] + offsets[:-1],
                "n_tokens": segment["doc_lengths"],
                "ids": to_binary_array(
                    _decode_segment_slice(segment, 0, segment["n_tokens"]), offsets
                ),
            }


def _decode_range(
    start: int, stop: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in chunks:
        for segment in chunk.to_pylist():
            slice_start = max(start - segment["start"], 0)
            ids = _decode_segment_slice(
                segment, slice_start, min(stop - segment["start"], segment["n_tokens"])
            )
            yield {"start": [segment["start"] + slice_start], "ids": [ids.tobytes()]}


def _decode_segment_slice(segment: dict, start: int, stop: int) -> np.ndarray:
    block_starts = segment["block_starts"][
        start // pfor.BLOCK_SIZE : (stop - 1) // pfor.BLOCK_SIZE + 1
    ]
    ids = pfor.decode(
        np.frombuffer(segment["blocks"], np.uint8), np.array(block_starts)
    )
    return ids[start % pfor.BLOCK_SIZE :][: stop - start]
