"""Test n-gram profiles and distances against a pure Python reference on synthetic languages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gustline.errors import UsageError
from gustline.llm.language import fit_language_profiles, identify_language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGE_SYLLABLES = [
    SYLLABLES,
    "sch ei ung ä ber ge an".split(),
    "ду ма ни ко ст".split(),
]
SIZE, TEXT_NGRAMS = 120, 40


def profile(texts: list[str], size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def make_labelled_documents(spark, rows):
    lang = F.when(
        F.col("doc_id") < 30, F.concat(F.lit("l"), (F.col("doc_id") % 3).cast("string"))
    )
    return documents(spark, rows).withColumn("lang", lang)


def test_classifies_unseen_text_by_minimum_out_of_place_distance(spark):
    rows = [
        (n, generate_text(n, 8 + 3 * n, LANGUAGE_SYLLABLES[n % 3])) for n in range(45)
    ]
    docs = make_labelled_documents(spark, rows)
    predictions = identify_language(
        docs, fit_language_profiles(docs, SIZE), TEXT_NGRAMS
    )
    profiles = [profile([text for _, text in rows[n:30:3]], SIZE) for n in range(3)]
    for row in predictions.where("lang IS NULL").collect():
        lang_profile, doc_profile = profiles[row.doc_id % 3], profile(
            [row.text], TEXT_NGRAMS
        )
        distance = sum(
            abs(lang_profile.index(g) - rank) if g in lang_profile else SIZE
            for rank, g in enumerate(doc_profile)
        )
        assert row.lang_pred == f"l{row.doc_id % 3}"
        assert row.score == pytest.approx(1 - distance / (len(doc_profile) * SIZE))


def test_ties_resolve_to_first_language_and_text_without_letters_is_undetermined(spark):
    train_docs = make_labelled_documents(
        spark,
        [(1, generate_text(1, 50)), (2, generate_text(1, 50)), (0, None), (3, "42")],
    )
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 7 = 19 😀")])
    )
    predictions = identify_language(docs, fit_language_profiles(train_docs)).collect()
    assert Counter(row.lang_pred for row in predictions) == {
        "und": 5,
        "l1": len(EDGE_CASE_ROWS) - 4,
    }
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(make_labelled_documents(spark, []))
    assert identify_language(documents(spark, [(1, "word")]), profiles).first()[2:] == (
        "und",
        0,
    )
    assert identify_language(documents(spark, []), profiles).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(UsageError, match="3 languages"):
        fit_language_profiles(
            make_labelled_documents(spark, enumerate("abc")), max_languages=2
        )
