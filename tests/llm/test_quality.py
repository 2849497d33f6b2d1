"""Test base quality metrics, Viterbi decoding and CRF training. Low-quality texts are synthetic."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from gustline.llm.crf import TrainingSequence, LinearChainCrf, _Objective
from gustline.llm.quality import assess_quality, fit_line_model, filter_by_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_label_table,
    generate_text,
    split,
    with_conflicting_columns,
    words,
)

METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


@pytest.fixture(scope="module")
def bundled_model(spark):
    return fit_line_model(documents(spark, []), make_label_table(spark, "quality", []))


def reference_metrics(text: str | None) -> list:
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return [
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    ]


def path_score(
    model: LinearChainCrf, features: np.ndarray, labels: tuple[int, ...]
) -> float:
    return features @ model.weights @ labels + sum(
        map(model.transitions.item, pairwise(labels))
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 1, 8, 5]
    for _ in range(20):
        model = LinearChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
        sequences = [rng.normal(size=(length, 3)) for length in lengths]
        best_paths = [
            max(
                product((0, 1), repeat=len(seq)),
                key=lambda path: path_score(model, seq, path),
            )
            for seq in sequences
        ]
        decoded = model.decode(np.concatenate(sequences), np.cumsum([0, *lengths]))
        assert decoded.tolist() == [label for path in best_paths for label in path]


def test_objective_matches_exact_likelihood_and_numerical_gradient():
    rng = np.random.default_rng(1)
    sequences = [
        TrainingSequence(rng.normal(size=(n, 2)), rng.integers(2, size=n))
        for n in (1, 4, 6)
    ]
    objective = _Objective(sequences)
    parameters = rng.normal(size=6)
    model = LinearChainCrf(parameters[:2], parameters[2:].reshape(2, 2))
    losses = []
    for seq in sequences:
        paths = product((0, 1), repeat=len(seq.labels))
        log_partition = np.logaddexp.reduce(
            [path_score(model, seq.features, path) for path in paths]
        )
        losses.append(
            log_partition - path_score(model, seq.features, tuple(seq.labels))
        )

    loss, gradient = objective(parameters)
    assert loss == pytest.approx(np.mean(losses), abs=1e-3)
    finite_diffs = [
        (objective(parameters + step)[0] - loss) / 1e-6 for step in 1e-6 * np.eye(6)
    ]
    assert gradient == pytest.approx(finite_diffs, abs=1e-4)


def test_metrics_match_reference_on_edge_case_rows(spark, bundled_model):
    texts = ["a b\na b\na b \n\n \n \na b\r\n#|<a>", "a a a a", "a b\nc x a b c"]
    unique_words = [f"w{n}" for n in range(50)]
    texts += [" ".join(unique_words[:n]) for n in (49, 50)]
    texts += [" ".join(unique_words[:25] + ["x"] * n) for n in (25, 26)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    docs = with_conflicting_columns(documents(spark, rows))
    assessed = assess_quality(docs, bundled_model).collect()
    assert len(assessed) == len(rows)
    for row in assessed:
        assert [row[name] for name in METRIC_COLUMNS] == reference_metrics(row.text)
        assert not (row.base_failed and row.kept)


def test_filters_by_content_ratio_and_preserves_columns(spark, bundled_model):
    menu = " | ".join(words(1, 20))
    footer = "© 2020 All rights reserved"
    article = f"{menu}\n\n{generate_text(2, 30)}\nWhat came next\n{generate_text(3, 30)}\n{footer}"
    mostly_menu = f"{menu}\n{' | '.join(words(4, 20))}\n{generate_text(5, 30)}"
    docs = with_conflicting_columns(documents(spark, [(1, article), (2, mostly_menu)]))
    assessed = assess_quality(docs, bundled_model).orderBy("doc_id").collect()
    assert [(row.boilerplate_lines, row.base_failed) for row in assessed] == [
        ([0, 5], False),
        ([0, 1], False),
    ]
    assert (
        filter_by_quality(docs, bundled_model).collect()
        == docs.where("doc_id = 1").collect()
    )


def test_learns_new_low_quality_pattern_from_document_labels(spark):
    def make_text(seed: int) -> str:
        low_quality_text = (
            " ".join(word * 6 for word in words(seed, 60)).capitalize() + "."
        )
        return generate_text(seed, 90) if seed % 3 else low_quality_text

    docs = documents(spark, [*EDGE_CASE_ROWS, *((n, make_text(n)) for n in range(120))])
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (None, 0),
        (900, 1),
        (904, None),
    ]
    filtered_docs = filter_by_quality(
        docs, fit_line_model(docs, make_label_table(spark, "quality", labels))
    )
    held_out_ids = {
        row.doc_id for row in filtered_docs.where("doc_id BETWEEN 60 AND 119").collect()
    }
    assert held_out_ids == {n for n in range(60, 120) if n % 3}


def test_empty_input_yields_empty_output(spark, bundled_model):
    assert assess_quality(documents(spark, []), bundled_model).isEmpty()
