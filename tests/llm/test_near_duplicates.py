"""Test that MinHash estimates weighted Jaccard without bias and clusters match brute force."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gustline.llm import near_duplicates
from gustline.llm.bag_minhash import Bags
from gustline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from gustline.session import scoped_settings
from gustline.sources.scratch import BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    split,
    with_conflicting_columns,
    words,
)


def bag(text: str | None, size: int = 5) -> Counter:
    tokens = split((text or "").lower())
    return Counter(
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
    )


def jaccard_similarity(first: Counter, second: Counter) -> float:
    return (first & second).total() / (first | second).total()


def apply_random_edits(base_words: list[str], seed: int, n_edits: int) -> str:
    rng = random.Random(seed)
    tokens = list(base_words)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def reference_clusters(rows: list[tuple]) -> dict[int, int]:
    bags, clusters = {doc_id: bag(text) for doc_id, text in rows}, {
        n: n for n, _ in rows
    }
    for first, second in combinations(bags, 2):
        low, high = sorted((clusters[first], clusters[second]))
        if low != high and jaccard_similarity(bags[first], bags[second]) >= 0.8:
            clusters = {
                n: low if label == high else label for n, label in clusters.items()
            }
    return clusters


@pytest.mark.parametrize(
    "texts",
    [
        ["a " * 10, "a " * 7],
        ["a " * 1000 + "b", "a " * 300 + "b " * 300],
        ["a b b c c c d", "a a a b c c c e"],
        [" ".join(words(1, 900)), " ".join(words(1, 600) * 2)],
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(texts):
    bags = Bags.of(pa.array(texts), 1)
    first, second = bags.signatures(4096)
    expected = jaccard_similarity(*(bag(text, 1) for text in texts))
    assert (first == second).mean() == pytest.approx(expected, abs=0.025)

    first_set, second_set = map(set, np.split(bags.occurrences(), bags.sizes[:1]))
    assert len(first_set & second_set) / len(first_set | second_set) == expected


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([text or "" for _, text in EDGE_CASE_ROWS])
    unbatched = [
        Bags.of(texts[i : i + 1], 5).signatures(64)[0] for i in range(len(texts))
    ]
    assert (Bags.of(texts, 5).signatures(64) == unbatched).all()


def test_clusters_near_threshold_match_brute_force(spark, no_broadcasts):
    source_words = words(50, 200)
    template = words(51, 70)
    texts = [apply_random_edits(words(n % 4, 100), n, n % 5) for n in range(140)]
    texts += [" ".join(source_words[i : i + 100]) for i in range(0, 100, 8)]
    texts += [" ".join(template + words(n, n - 99)) for n in range(100, 130)]
    texts += [" ".join(words(60, count)) for count in (54, 44, 35)]
    texts += ["a b c d e " * 10, "a b c d e " * 30]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    actual = cluster_near_duplicates(documents(spark, rows)).collect()

    expected = reference_clusters(rows)
    sizes = Counter(expected.values())
    assert sorted(actual) == [
        (n, label, sizes[label], n != label) for n, label in expected.items()
    ]


def test_large_cluster_needs_few_comparisons_per_document(spark):
    base_words, pair_counts = words(1, 200), []
    texts = [" ".join([*base_words, f"copy{n}"]) for n in range(600)]
    texts += [" ".join(base_words + words(n, 80)) for n in range(100, 300)]
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.select("node", "other").distinct().count())
        return original_verify(pairs, *args)

    with mock.patch.object(near_duplicates, "_verified", count_and_verify):
        clusters = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert Counter(row.class_size for row in clusters.collect()) == {600: 600, 1: 200}
    assert sum(pair_counts) < 3 * len(texts)


def test_skewed_cluster_spans_multiple_partitions_after_shuffle(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FLOOD_COPIES", 100)
    pairs = [(n, f"pair {n // 2}") for n in range(40)]
    docs = documents(
        spark, [*pairs, (100, "flood"), *((n, "flood") for n in range(100, 700))]
    )
    single_cluster_broadcast_limits = {
        BROADCAST_BYTES_SETTING: "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, single_cluster_broadcast_limits):
        clusters = (
            cluster_near_duplicates(docs)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
        deduplicated = drop_near_duplicates(docs).collect()
    assert Counter(row.class_size for row in clusters) == {2: 40, 601: 601}
    assert len({row.task for row in clusters if row.class_id == 100}) > 1
    assert sorted(deduplicated) == [*pairs[::2], (100, "flood")]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    rows = [*EDGE_CASE_ROWS, (907, " ONE\n"), (None, "one"), (908, "one two")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [None, -7, 902, 903, 904, 904, 905, 906, 908, 2**62]
    assert Counter((row.doc_id, row.row) for row in deduplicated.collect()) == Counter(
        (doc_id, "mine") for doc_id in expected
    )


def test_clustering_preserves_null_ids_and_duplicate_rows(spark):
    rows = [(None, "a"), (None, "b"), (4, "b"), (5, "c"), (5, "c"), (6, None), (7, "")]
    actual = Counter(
        map(tuple, cluster_near_duplicates(documents(spark, rows)).collect())
    )
    assert actual == {
        (None, None, 1, False): 1,
        (None, 4, 2, True): 1,
        (4, 4, 2, False): 1,
        (5, 5, 2, False): 2,
        (6, 6, 2, False): 1,
        (7, 6, 2, True): 1,
    }


def test_empty_input_yields_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
