"""Test that bin packing minimizes slack and assigns each piece a unique position."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.errors import UsageError
from gustline.llm import packing
from gustline.llm.queries import load_word_encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_matches_brute_force(lengths, capacity):
    selected = packing.solve_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)
    assert selected <= Counter(lengths)


def test_packs_best_fit_decreasing_counterexample_into_two_bins():
    bins = packing.minimum_slack_bins(Counter([5, 4, 3, 3, 3, 2]), 10)
    assert list(bins) == [(Counter([5, 3, 2]), 1), (Counter([4, 3, 3]), 1)]


def test_bin_count_is_near_lower_bound_for_billions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**10 // length) for length in range(1, 2049)}
    bins = list(packing.minimum_slack_bins(histogram, 2048))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        sum(sum(pattern.elements()) * repeats for pattern, repeats in bins)
        == total_tokens
    )
    assert sum(repeats for _, repeats in bins) < 1.001 * math.ceil(total_tokens / 2048)


def test_edge_case_rows_are_split_and_packed_without_gaps(spark, no_broadcasts):
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(n % 20, 3 * (n % 20))) for n in range(90)
    ]
    capacity = 128
    docs = with_conflicting_columns(documents(spark, rows))
    packed = packing.pack_pieces(
        packing.split_into_pieces(docs, load_word_encoder(0), capacity), capacity
    )
    pieces = packed.orderBy("sequence_id", "offset").collect()

    assert Counter((p.doc_id, p.piece, p.start, p.ids) for p in pieces) == Counter(
        (doc_id, start // capacity, start, ids[4 * start : 4 * (start + capacity)])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids((text for _, text in rows), 0)
        )
        for start in range(0, len(ids) // 4, capacity)
    )
    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for seq in sequences:
        *offsets, end = accumulate((piece.length for piece in seq), initial=0)
        assert [piece.offset for piece in seq] == offsets and end <= capacity
    assert len(sequences) <= sum(piece.length for piece in pieces) / capacity + 4

    assembled = packing.assemble_sequences(packed).orderBy("sequence_id").collect()
    assert [row.ids for row in assembled] == [
        b"".join(p.ids for p in seq) for seq in sequences
    ]


def test_assigns_unique_positions_to_duplicates_and_overwrites_existing_offsets(spark):
    pieces = spark.range(6).select(
        F.lit(5).alias("length"), F.lit("old").alias("Offset")
    )
    packed = packing.pack_pieces(pieces, 10)
    assert sorted(packed.collect()) == [(5, n // 2, n % 2 * 5) for n in range(6)]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(UsageError, match="1 pieces"):
        packing.pack_pieces(
            spark.range(1).select(F.lit(length).cast("int").alias("length")), 10
        )


def test_empty_input_yields_no_sequences(spark):
    pieces = packing.split_into_pieces(documents(spark, []), load_word_encoder(0))
    assert packing.pack_pieces(pieces).isEmpty()
