"""Tests for toxicity fuzzy matching, context handling and training, using synthetic insults."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gustline.llm.levenshtein import LexiconTrie
from gustline.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_label_table,
    with_conflicting_columns,
    words,
)

MODEL = ToxicityModel(("dimwit", "clown", "oaf"), ordinary_words=("crown",))
SPELLINGS = st.text("abé", max_size=6)


def edit_distance(word: str, term: str) -> int:
    row = list(range(len(term) + 1))
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j] + (word_char != term_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@given(
    st.dictionaries(SPELLINGS.filter(bool), st.integers(0, 3)),
    st.lists(SPELLINGS | st.text()),
)
def test_trie_matches_exactly_the_pairs_within_max_edit_distance(
    max_edits_by_term, candidates
):
    matches = LexiconTrie(max_edits_by_term).matches(pa.array(candidates, pa.string()))
    assert sorted(zip(*matches)) == [
        (word_index, term_index, distance)
        for word_index, word in enumerate(candidates)
        for term_index, (term, max_edits) in enumerate(max_edits_by_term.items())
        if (distance := edit_distance(word, term)) <= max_edits
    ]


def test_flags_misspellings_and_downweights_quotations(spark):
    cases = {
        "You DIMWIT!!!": (1, 1, 0),
        "you are a d!mwit": (1, 1, 0),
        "what a dimmwitt, what a cl0wn": (1, 2, 0),
        'The sign read "you are a dimwit" in red.': (0, 1, 1),
        "Auf dem Schild stand „dimwit“.": (0, 1, 1),
        "> you oaf\nPlease be polite.": (0, 1, 1),
        "The word dimwit is a century old.": (0, 1, 0),
        "You wear the crown by the oak.": (0, 0, 0),
    }
    scored = score_toxicity(documents(spark, enumerate(cases)), MODEL).collect()
    assert {
        row.text: (row.predicted, row.n_hits, row.n_quoted) for row in scored
    } == cases
    assert [row.terms for row in scored if row.doc_id == 2] == [["dimwit", "clown"]]


def test_context_does_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark, enumerate(['you said "', "oaf", '" you said', "oaf"]), partitions=1
    )
    assert [
        row.abuse for row in score_toxicity(docs_df, MODEL).collect() if row.n_hits
    ] == [1, 1]


def test_learned_lexicon_detects_unseen_misspellings_and_ignores_duplicates(spark):
    def make_text(seed: int, insults: list[str]) -> str:
        rng = random.Random(seed)
        doc_words = words(seed, 80)
        for insult in rng.sample(insults, min(len(insults), 3)):
            doc_words.insert(rng.randrange(80), insult)
        return " ".join(doc_words)

    insults = ["zqwarg", "wyxtch", "jhqzzy"]
    misspelled = ["zqw4rg", "wyxtchh", "jhqzy"]
    train_rows = [(n, make_text(n, insults if n < 30 else [])) for n in range(300)]
    train_rows += [(n, f"{make_text(0, insults)} bystander") for n in range(300, 360)]
    labels = [(n, int(not 30 <= n < 300)) for n, _ in train_rows] + [
        (None, 1),
        (904, None),
        (40, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, train_rows + EDGE_CASE_ROWS))
    model = fit_toxicity_model(docs_df, make_label_table(spark, "toxic", labels * 2))
    assert sorted(model.terms) == sorted(insults)

    test_rows = [
        (n, make_text(n, [insults, misspelled, []][n % 3])) for n in range(1000, 1060)
    ]
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, test_rows + EDGE_CASE_ROWS)), model
    )
    scored = scored.select("doc_id", "score", "predicted").collect()
    assert {row.doc_id for row in scored if row.predicted} == {
        n for n, _ in test_rows if n % 3 < 2
    }
    assert len(scored) == len(test_rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )


@pytest.mark.parametrize(
    "labels", [[], [(902, 0), (904, 0)], [(902, 1), (904, 0), (905, 0)]]
)
def test_model_flags_nothing_with_insufficient_labels(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = fit_toxicity_model(docs_df, make_label_table(spark, "toxic", labels))
    assert score_toxicity(docs_df, model).where("predicted = 1").isEmpty()


def test_fit_and_score_handle_empty_input(spark):
    docs_df = documents(spark, [])
    assert score_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_label_table(spark, "toxic", []))
    ).isEmpty()
