"""Deduplicate passages across documents using level-wise window doubling.

A word window (n-gram) can occur in another document only if both of its halves do. Short windows
are therefore counted first, and only adjacent pairs of shared windows are extended to twice the
length. This repeats until no candidates remain or the target length is reached. Any longer shared
passage is covered by windows of that length.

The texts are never shuffled. They are materialized once in *blocks* of a few megabytes. At each
level:

1. Each block sends the fingerprints of its distinct candidates, batched into one *request* per
   hash bucket. A block sends each fingerprint once, however frequent the window is.
2. Each bucket returns a *response* to every request, with one bit per fingerprint in request order.

Intermediate levels use 32-bit fingerprints, since a collision only retains an extra candidate. The
last level uses 64 bits, and an independent hash selects the bucket. The bucket count scales with
the corpus, so the collision probability per window stays below 1e-11 at any size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.errors import UsageError
from gustline.llm.arrays import (
    to_binary_array,
    window_coverage_mask,
    to_byte_buffers,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_runs,
)
from gustline.llm.chunks import doc_id, quoted_col, release_memory
from gustline.llm.words import Words, window_hashes
from gustline.shipping import ship_library
from gustline.sources.scratch import materialize_with_metrics, materialize_by

WINDOW_WORDS = 13
MIN_BLOCK_BYTES = 4 * 2**20
MAX_BLOCK_BYTES = 64 * 2**20
# Buckets store only fingerprints, so one bucket can hold the windows of several blocks of text.
BLOCKS_PER_BUCKET = 4

_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)
_REQUEST_SCHEMA = "block long, bucket long, payload binary, owners binary, hits long"
_RESPONSE_SCHEMA = "block long, bucket long, payload binary, hits long"

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64


@dataclass(frozen=True)
class _Level:
    length: int
    is_last: bool
    n_buckets: int

    @property
    def fingerprint_type(self) -> str:
        return "<u8" if self.is_last else "<u4"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    initial_length: int = 4,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every word inside a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, and windows are matched
    against the original input. All rows and columns are preserved. Removed words and their trailing
    whitespace are deleted from ``text``, and these columns are added: ``n_words`` (before removal),
    ``n_removed``, and ``removed_spans`` (half-open ranges of word indices).

    Null texts stay null. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Repeats within a single document are kept.

    Neither ``initial_length`` nor ``block_bytes`` affects the result. Doubling starts at four words
    because nearly all shorter windows are shared. A task needs about 30 times ``block_bytes`` of
    memory. Blocks default to 4 MB and grow up to 64 MB for terabyte-scale corpora, so that each
    request still batches many fingerprints.
    """
    if min(window_words, initial_length, 1 if block_bytes is None else block_bytes) < 1:
        raise UsageError(
            "The window, the first length and the block size must be positive"
        )
    ship_library(docs.sparkSession)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    column_aliases = {
        name: "text" if name.lower() == "text" else f"column_{index}"
        for index, name in enumerate(docs.columns)
        if name.lower() not in result_schema.names
    }
    blocks, n_buckets = _store_in_blocks(docs, column_aliases, block_bytes)

    level = None
    responses = docs.sparkSession.createDataFrame([], _RESPONSE_SCHEMA).limit(0)
    for length in window_lengths(initial_length, window_words):
        previous = level
        level = _Level(length, length == window_words, n_buckets)
        responses = _next_answers(blocks, responses, previous, level)
        responses, metrics = materialize_with_metrics(
            responses, survivors=F.sum("hits")
        )
        if not metrics["survivors"]:
            break

    schema = StructType([*blocks.schema, *result_schema])
    deduped_df = _apply_per_block(
        blocks,
        responses,
        partial(_remove_repeated_spans, level, to_arrow_schema(schema)),
        schema,
    )
    original_columns = [
        F.col(alias).alias(name) for name, alias in column_aliases.items()
    ]
    return deduped_df.select(*original_columns, *result_schema.names)


def window_lengths(initial_length: int, window_words: int) -> Iterator[int]:
    """Yield the window length for each level.

    At the last level, a window's halves overlap unless its length is exactly twice the previous one.
    """
    while initial_length < window_words:
        yield initial_length
        initial_length *= 2
    yield window_words


def _store_in_blocks(
    docs: DataFrame, column_aliases: dict[str, str], block_bytes: int | None
) -> tuple[DataFrame, int]:
    """Materialize the rows with ``block`` and ``place`` columns; return them and the bucket count."""
    row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES
    total_bytes = docs.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    block_bytes = block_bytes or min(
        max(10 * math.isqrt(total_bytes), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        math.ceil(total_bytes / (BLOCKS_PER_BUCKET * block_bytes)), 2 * n_partitions
    )

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + lengths_to_offsets(batch["bytes"].to_numpy())
            yield batch.append_column(
                "block", pa.array(first_block_id + offsets[:-1] // block_bytes)
            )
            bytes_seen = offsets[-1]

    rows = docs.select(
        *(
            quoted_col(name).alias(alias)
            for name, alias in column_aliases.items()
            if alias != "text"
        ),
        doc_id(),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
        row_bytes.alias("bytes"),
    )
    rows = rows.mapInArrow(
        assign_block_ids, StructType([*rows.schema]).add("block", "long")
    )
    blocks = materialize_by(
        rows.withColumn("place", F.monotonically_increasing_id()), "block"
    )
    return blocks, n_buckets


def _next_answers(
    blocks: DataFrame, answers: DataFrame, previous: _Level | None, level: _Level
) -> DataFrame:
    def process_bucket(requests: pa.Table) -> pa.Table:
        responses = _build_responses(level, requests)
        release_memory()
        return responses

    texts_df = blocks.select("block", "place", "doc_id", "text")
    requests_df = _apply_per_block(
        texts_df, answers, partial(_build_requests, previous, level), _REQUEST_SCHEMA
    )
    return requests_df.groupBy("bucket").applyInArrow(process_bucket, _RESPONSE_SCHEMA)


def _apply_per_block(
    blocks: DataFrame,
    answers: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup rows and responses by block and apply ``func`` to each group."""

    def process_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        result = func(rows, responses)
        release_memory()
        return result

    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


class _Block:
    """The rows of one block, sorted so that their order is the same at every level."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("place")
        self.words = Words.of(self.rows["text"])
        self.ids = self.rows["doc_id"].fill_null(0).to_numpy()

    def all_windows(self, length: int) -> np.ndarray:
        starts = self.words.window_starts(length)
        return starts[
            self.rows["doc_id"].is_valid().to_numpy()[self.words.rows[starts]]
        ]

    def survivors(self, level: _Level, answers: pa.Table) -> np.ndarray:
        """Return the start indices of windows that also occur in another document.

        At the last level, that document must have a smaller id.
        """
        payloads = answers.sort_by("bucket")["payload"]
        bitmap, responses = payloads[:1], payloads[1:]
        candidates = _Candidates(
            self, np.flatnonzero(np.unpackbits(to_byte_buffers(bitmap)[0])), level
        )
        in_other_block = np.empty(len(candidates.order), bool)
        in_other_block[candidates.order] = _unpack_flags(
            responses, candidates.message_sizes
        )
        return candidates.starts[
            candidates.within_block | in_other_block[candidates.group]
        ]


class _Candidates:
    """A block's candidate windows, grouped by fingerprint, with the groups in request order."""

    def __init__(self, block: _Block, starts: np.ndarray, level: _Level):
        hashes = block.words.hashes
        doc_ids = block.ids[block.words.rows[starts]]
        self.starts = starts
        self.group, fingerprints = pd.factorize(
            window_hashes(hashes, level.length)[starts]
        )
        self.fingerprints = fingerprints.astype(level.fingerprint_type)
        self.first_owners = _min_by_group(doc_ids, self.group, len(fingerprints))

        self.within_block = doc_ids > self.first_owners[self.group]
        if not level.is_last:
            is_shared = np.zeros(len(fingerprints), bool)
            is_shared[self.group[self.within_block]] = True
            self.within_block = is_shared[self.group]

        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))
        buckets = np.empty(len(fingerprints), np.min_scalar_type(level.n_buckets))
        hash_sums = prefix_sums[starts + level.length] - prefix_sums[starts]
        buckets[self.group] = mix64(hash_sums) % level.n_buckets
        self.order = np.argsort(buckets, kind="stable")
        bucket_starts, self.message_sizes = find_runs(buckets[self.order])
        self.message_buckets = buckets[self.order[bucket_starts]].astype(np.int64)


def _build_requests(
    previous: _Level | None, level: _Level, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    """Build a block's per-bucket requests, plus a bitmap row recording its candidate windows.

    The bitmap row uses a negative bucket id unique to the block and is returned with the responses.
    """
    block = _Block(rows)
    block_id = rows["block"][0].as_py()
    if previous:
        half_starts = block.survivors(previous, answers)
        second_half_starts = half_starts + level.length - previous.length
        starts = half_starts[np.isin(second_half_starts, half_starts, kind="table")]
        starts = starts[
            block.words.rows[starts] == block.words.rows[starts + level.length - 1]
        ]
    else:
        starts = block.all_windows(level.length)

    candidates = _Candidates(block, starts, level)
    offsets = lengths_to_offsets(candidates.message_sizes)
    min_doc_ids = to_binary_array(
        candidates.first_owners[candidates.order], offsets * level.is_last
    )
    requests = {
        "block": np.full(len(candidates.message_buckets), block_id),
        "bucket": candidates.message_buckets,
        "payload": to_binary_array(candidates.fingerprints[candidates.order], offsets),
        "owners": min_doc_ids,
        "hits": np.zeros_like(candidates.message_buckets),
    }
    bitmap_row = {
        "block": [block_id],
        "bucket": [-1 - block_id],
        "payload": [
            np.packbits(window_coverage_mask(starts, 1, len(block.words))).tobytes()
        ],
        "owners": [b""],
        "hits": [int(candidates.within_block.sum())],
    }
    return pa.concat_tables([pa.table(bitmap_row), pa.table(requests)])


def _build_responses(level: _Level, requests: pa.Table) -> pa.Table:
    """Flag each requested window that also occurs in another block.

    At the last level, the other occurrence must have a smaller document id.
    """
    if requests["bucket"][0].as_py() < 0:
        return requests.drop_columns("owners")
    data, byte_offsets = to_byte_buffers(requests["payload"])
    fingerprints = data.view(level.fingerprint_type)
    group_ids, unique_fingerprints = pd.factorize(fingerprints)
    if level.is_last:
        doc_ids = to_byte_buffers(requests["owners"])[0].view(np.int64)
        flags = (
            doc_ids
            > _min_by_group(doc_ids, group_ids, len(unique_fingerprints))[group_ids]
        )
    else:
        flags = np.bincount(group_ids)[group_ids] > 1
    offsets = byte_offsets // fingerprints.itemsize
    responses = requests.select(["block", "bucket"])
    responses = responses.append_column("payload", _pack_flags(flags, np.diff(offsets)))
    return responses.append_column("hits", pa.array(row_sums(flags, offsets)))


def _remove_repeated_spans(
    level: _Level, schema: pa.Schema, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _Block(rows)
    words, rows = block.words, block.rows
    is_removed = window_coverage_mask(
        block.survivors(level, answers), level.length, len(words)
    )
    starts, lengths = find_runs(2 * words.rows + is_removed)
    starts, ends = starts[is_removed[starts]], (starts + lengths)[is_removed[starts]]
    span_rows = words.rows[starts]

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.text_offsets[span_rows + 1],
    )
    remaining_bytes = np.delete(
        words.data, concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    offset_shifts = lengths_to_offsets(
        np.bincount(span_rows, byte_ends - byte_starts, len(rows))
    )
    texts = to_binary_array(remaining_bytes, words.text_offsets - offset_shifts).view(
        pa.string()
    )
    texts = pc.if_else(rows["text"].is_valid(), texts, None)

    bounds = [starts - words.offsets[span_rows], ends - words.offsets[span_rows]]
    spans = to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), span_rows, len(rows)
    )
    return (
        rows.set_column(rows.column_names.index("text"), "text", texts)
        .append_column("n_words", pa.array(words.counts))
        .append_column("n_removed", pa.array(row_sums(is_removed, words.offsets)))
        .append_column("removed_spans", spans)
        # Passthrough timestamp columns arrive in the session time zone but must be returned in UTC.
        .cast(schema)
    )


def _min_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    min_values = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _pack_flags(flags: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Bit-pack the flags, padding each response to a byte boundary."""
    offsets = lengths_to_offsets((sizes + 7) // 8)
    bits = np.zeros(8 * offsets[-1], bool)
    bits[concat_ranges(8 * offsets[:-1], sizes)] = flags
    return to_binary_array(np.packbits(bits), offsets)


def _unpack_flags(payloads: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    data, offsets = to_byte_buffers(payloads)
    return np.unpackbits(data)[concat_ranges(8 * offsets[:-1], sizes)]
