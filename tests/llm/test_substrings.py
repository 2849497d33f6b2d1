"""Test prefix-doubling substring deduplication against a brute-force comparison of all windows."""

import random
from collections import Counter
from unittest import mock

import pytest

from gustline.llm import substrings
from gustline.llm.substrings import remove_repeated_passages, window_lengths
from gustline.session import scoped_settings
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
    words,
)


def reference_substring_dedup(rows: list[tuple], length: int) -> Counter:
    def get_windows(tokens: list[str]) -> list[tuple]:
        return [tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]

    first_doc_ids, results = {}, Counter()
    for doc_id, text in sorted(row for row in rows if None not in row):
        for window in get_windows(split(text)):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        tokens, removed_positions = split(text), set()
        for i, window in enumerate(get_windows(tokens)):
            if doc_id is not None and first_doc_ids[window] < doc_id:
                removed_positions.update(range(i, i + length))
        remaining_tokens = [
            token for i, token in enumerate(tokens) if i not in removed_positions
        ]
        results[doc_id, len(tokens), len(removed_positions), *remaining_tokens] += 1
    return results


def collect_results(df) -> Counter:
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, *split(r.text)) for r in df.collect()
    )


def test_window_lengths_double_up_to_target():
    assert list(window_lengths(4, 13)) == [4, 8, 13]
    assert list(window_lengths(1, 16)) == [1, 2, 4, 8, 16]
    assert list(window_lengths(4, 3)) == [3]


@pytest.mark.parametrize(
    ("length", "first_length", "block_bytes"), [(13, 4, 900), (6, 1, 10**6)]
)
def test_matches_reference_on_two_word_vocabulary(
    spark, length, first_length, block_bytes
):
    rng = random.Random(length)
    rows = [
        (rng.randrange(50), " ".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(70)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), length, first_length, block_bytes
    )
    assert collect_results(result) == reference_substring_dedup(rows, length)


def test_matches_reference_on_edge_case_rows_and_frequent_passage(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (950, generate_text(901, 60)),
        (None, generate_text(904, 70)),
        (951, generate_text(906, 9000)),
    ]
    rows += [
        (n, f"{generate_text(n, 30)}\n{generate_text(500, 60) * (n % 3 == 0)}")
        for n in range(90)
    ]
    rows.append((952, "again " * 13))
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "map(1, now()) AS seen"
    )
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        result = remove_repeated_passages(docs, block_bytes=20_000)
        assert collect_results(result) == reference_substring_dedup(rows, 13)
    assert (
        result.where("text IS NULL AND block = 'mine' AND `a.b c` = 'mine'").count()
        == 2
    )


def test_removes_only_matches_of_at_least_13_words_and_preserves_whitespace(spark):
    shared_words = words(1, 13)
    prefix = " ".join(shared_words[:12])
    passage = " ".join(shared_words)
    rows = [
        (1, passage),
        (2, f"{prefix} other"),
        (3, f"Top  line\n{passage}\nlast\tline\n"),
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert [
        (row.text, row.removed_spans) for row in result.orderBy("doc_id").collect()
    ] == [
        (passage, []),
        (f"{prefix} other", []),
        ("Top  line\nlast\tline\n", [(2, 15)]),
    ]
    # Only the window match results are shuffled.
    assert (
        "Bucketed: true" in get_query_plan(result)
        and get_query_plan(result).count("Exchange ") == 1
    )


@pytest.mark.parametrize("rows", [[], [(n, f"{n} " * 20) for n in range(5)]])
def test_doubling_stops_early_when_no_candidates_remain(spark, rows):
    with mock.patch.object(
        substrings, "_next_answers", wraps=substrings._next_answers
    ) as step_spy:
        result = remove_repeated_passages(documents(spark, rows))
    assert collect_results(result) == reference_substring_dedup(rows, 13)
    assert step_spy.call_count == 1
