"""Test retrieval against brute-force BM25 and leak verification on synthetic benchmark items."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from gustline.llm import bm25
from gustline.llm.decontamination import (
    LeakDetectionConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_items,
)
from gustline.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

QUESTION = (
    "Which river flows through the old town of Velmar before it meets the northern sea?"
)
ANSWER = "The Ostrel, which rises in the hills of Kandar."
LONG_ITEM = words(1, 300)
SHORT_ITEM = words(2, 40)
BENCHMARK = [
    (1, f"{QUESTION} {ANSWER}"),
    (2, " ".join(LONG_ITEM)),
    (3, " ".join(SHORT_ITEM)),
    (3, " ".join(SHORT_ITEM)),
    (None, generate_text(4, 30)),
    (5, None),
    (6, "one"),
    (7, f"{' '.join(words(7, 12))}? {generate_text(8, 200)}"),
    *((n, generate_text(n, 30)) for n in range(10, 40)),
]


@pytest.fixture
def items(spark):
    return split_items(
        documents(spark, BENCHMARK).withColumnRenamed("doc_id", "item_id")
    )


@pytest.mark.parametrize("threshold", [0.05, 0.35, 0.7, 0.999])
def test_block_max_wand_matches_brute_force_scoring(threshold, monkeypatch):
    monkeypatch.setattr(bm25, "_CURSORS_PER_PASS", 2000)
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.4, rng.integers(1, 25)) % 90 for _ in range(70)]
    queries = [rng.zipf(1.4, rng.integers(1, 60)) % 99 for _ in range(50)] + entries[
        ::7
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    lengths = np.array([len(entry) for entry in entries])

    def score(query, entry) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / lengths.mean())
        return sum(
            math.log(1 + (70.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
            if term in query
        )

    index = bm25.Bm25Index(np.concatenate(entries), lengths)
    term_ids = index.term_numbers(np.concatenate(queries))
    query_ids = np.repeat(np.arange(len(queries)), [len(query) for query in queries])
    matches = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    actual = {
        (q, e): norm_score for arrays in matches for q, e, norm_score in zip(*arrays)
    }
    assert actual == pytest.approx(
        {
            (q, e): norm_score
            for q, query in enumerate(queries)
            for e, entry in enumerate(entries)
            if (norm_score := score(set(query), entry) / score(set(entry), entry))
            >= threshold
        }
    )


@pytest.mark.parametrize(
    "test", [LeakDetectionConfig(), LeakDetectionConfig(shard_bytes=4000)]
)
def test_detects_leaks_at_any_offset_without_false_positives(spark, items, test):
    reworded = [word if i % 10 else "changed" for i, word in enumerate(SHORT_ITEM)]
    rows = {
        0: f"{generate_text(100, 5000)}\n“{QUESTION.upper()}”\n{ANSWER}",
        1: f"{QUESTION} Nobody knows. {generate_text(101, 50)}",
        2: f"{generate_text(102, 50)} {ANSWER}",
        3: " ".join(LONG_ITEM[40:240]),
        4: " ".join(reworded),
        5: " ".join(random.Random(0).sample(SHORT_ITEM, 40)),
        6: " ".join(SHORT_ITEM[:10] + words(103, 200)),
        7: generate_text(4, 30),
        8: " ".join(words(104, 30) + words(7, 12)),
        9: " ".join(words(105, 80) + LONG_ITEM[88:152] + words(106, 80)),
        10: " ".join(LONG_ITEM[88:151]),
    }
    rows |= {
        n: " ".join(words(n, n - 200) + SHORT_ITEM + words(n + 500, 90))
        for n in range(200, 330)
    }
    leaks = (
        find_leaks(documents(spark, rows.items()), items, test)
        .orderBy("doc_id")
        .collect()
    )

    expected = [(0, 1), (1, 1), (3, 2), (4, 3), (7, None), (8, 7), (9, 2)]
    expected += [(n, 3) for n in range(200, 330)]
    assert [(leak.doc_id, leak.item_id) for leak in leaks] == expected
    assert [(leak.question_overlap, leak.answer_overlap) for leak in leaks[:2]] == [
        (1, 1),
        (1, 0),
    ]


@pytest.mark.parametrize(
    "test", [LeakDetectionConfig(), LeakDetectionConfig(shard_bytes=4000)]
)
def test_rows_with_null_or_duplicate_ids_are_checked_independently(
    spark, items, no_broadcasts, test
):
    single_leak_rows = [(doc_id, " ".join(SHORT_ITEM)) for doc_id in (None, 904, 904)]
    multi_leak_rows = [
        (None, " ".join(generate_text(n, 30) for n in range(10, 40)))
    ] * 2
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + single_leak_rows + multi_leak_rows)
    )
    clean_docs = drop_contaminated(docs, items, test)
    assert clean_docs.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in clean_docs.collect()) == Counter(
        EDGE_CASE_ROWS
    )
    flag_counts = Counter(
        (row.contaminated, row.n_items)
        for row in flag_contaminated(docs, items, test).collect()
    )
    assert flag_counts == {(False, 0): len(EDGE_CASE_ROWS), (True, 1): 3, (True, 30): 2}


@pytest.mark.parametrize("operator", [find_leaks, flag_contaminated, drop_contaminated])
def test_plan_has_one_scan_one_udf_and_no_shuffle(spark, items, operator):
    result = operator(materialize(documents(spark, [(1, QUESTION)])), items)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_empty_tables_have_no_leaks(spark, items):
    assert flag_contaminated(documents(spark, []), items).isEmpty()
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), items.limit(0)
    ).count() == len(EDGE_CASE_ROWS)
