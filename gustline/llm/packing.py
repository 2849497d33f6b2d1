"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

The packing plan depends only on the histogram of piece lengths, which has at most ``capacity``
entries regardless of corpus size. The plan is therefore computed once for the whole corpus, and
each piece is assigned a position by its rank among pieces of the same length. No capacity is wasted
at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.errors import UsageError
from gustline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from gustline.llm.chunks import (
    Columns,
    columns_except,
    doc_id,
    map_chunks,
    quoted_col,
    sanitize_text,
)
from gustline.llm.tokenizer import DocumentEncoder
from gustline.sources.scratch import lookup_table, materialize

SEQUENCE_CAPACITY = 2048

_PLAN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each document, splitting it into ``capacity``-token pieces only if it is longer.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length``, and its token ``ids`` as little-endian uint32 values. A null or empty text produces
    one piece containing the end token. Null or duplicate document ids get no special handling.
    """
    if capacity < 1:
        raise UsageError("The capacity must be at least 1")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(
        docs.select(doc_id(), sanitize_text()),
        partial(_encode_and_split, encoder, capacity),
        schema,
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Bin-pack pieces by ``length``, adding a ``sequence_id`` and an ``offset`` to each row.

    Sequences are numbered from 0, filled contiguously and at most ``capacity`` long. Every row,
    including duplicates, gets a unique position, and empty input produces empty output. Raises
    :class:`UsageError` if a length is null or outside the range 1 to ``capacity``.
    """
    pieces = pieces.select(columns_except(pieces, ["sequence_id", "offset"]))
    hashable_cols = [
        quoted_col(name) for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    materialized_df = materialize(
        pieces.select(
            F.struct("*").alias("piece"),
            F.col("length").cast("long").alias("length"),
            F.xxhash64(*hashable_cols).alias("order"),
        ),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise UsageError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    plan = np.array(list(_generate_plan_rows(histogram, capacity)), np.int64).reshape(
        -1, len(_PLAN_COLUMNS)
    )
    plan = pieces.sparkSession.createDataFrame(pa.table(list(plan.T), _PLAN_COLUMNS))
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        # The plan is safe to broadcast: its size depends on the capacity, not the number of pieces.
        _rank_within_length(materialized_df)
        .join(F.broadcast(plan), "length")
        .where((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "piece.*",
            F.expr("first_sequence + (rank - first_rank) div copies").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + relative_rank % F.col("copies") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``doc_ids``, ``lengths`` and ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def minimum_slack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each bin pattern (piece counts by length) and its bin count until all pieces are packed.

    Each bin takes the longest remaining piece, which must be packed anyway, plus the combination
    of other pieces that minimizes slack. The pattern stays the same while enough of its pieces
    remain, so they are removed in bulk.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        max_length = next(iter(remaining))
        pattern = solve_subset_sum(
            remaining | {max_length: remaining[max_length] - 1}, capacity - max_length
        )
        pattern[max_length] += 1
        n_bins = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= n_bins * copies
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_bins


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Uses a bitset in which bit ``n`` is set if sum ``n`` is reachable. Lengths listed earlier in
    ``length_counts`` are preferred, which reserves short pieces for gaps that only they can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        if length > capacity:
            continue
        steps.append((length, reachable))
        # Binary splitting: groups of 1, 2, 4, ... copies can represent any number of copies.
        copies = min(count, capacity // length)
        group_size = 1
        while copies > 0:
            reachable |= (reachable << min(group_size, copies) * length) & capacity_mask
            copies = copies - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _generate_plan_rows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one row per length in each bin pattern, mapping a rank range to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_bins in minimum_slack_bins(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            end_rank = next_rank[length] + copies * n_bins
            yield length, next_rank[length], end_rank, copies, sequence_id, offset
            next_rank[length] = end_rank
            offset += copies * length
        sequence_id += n_bins


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank pieces from 0 within each length, salting to spread skewed lengths across tasks."""
    n_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = pieces.withColumn("salt", F.pmod("order", F.lit(n_salts)))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_groups_df = salted_df.groupBy("length", "salt").count()
    salt_groups_df = lookup_table(
        salt_groups_df.select("length", "salt", rank_offset.alias("before"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("order")) - 1
    )
    ranked_df = salted_df.withColumn("within", local_rank).join(
        salt_groups_df, ["length", "salt"]
    )
    return ranked_df.select(
        "piece", "length", (F.col("before") + F.col("within")).alias("rank")
    )


def _encode_and_split(
    encoder: DocumentEncoder, capacity: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in chunks:
        token_ids, doc_lengths = encoder.encode(chunk["text"])
        n_pieces = -(-doc_lengths // capacity)
        row_indices = parent_indices(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * capacity, capacity
        )
        yield {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }
