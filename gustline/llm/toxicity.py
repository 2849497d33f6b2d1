"""Score toxicity using fuzzy lexicon matching and context-based weighting.

A *hit* is a word within a small edit distance of a term (see :mod:`gustline.llm.levenshtein`),
unless it is an allowlisted ordinary word, such as "crown" for the term "clown". Each edit reduces
the hit's weight. Context then adjusts it: enclosing quotation marks and nearby reporting words
lower the weight, and nearby second-person words raise it. A logistic regression model converts the
total weight and its density into a probability.
"""

import math
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import GOLDEN_RATIO_64, to_list_array, lengths_to_offsets
from gustline.llm.chunks import Columns, map_chunks, with_text_results
from gustline.llm.levenshtein import MAX_MATCH_LENGTH, LexiconTrie
from gustline.llm.training import sample_labelled_documents
from gustline.llm.words import WHITE_SPACE, Words, distinct
from gustline.sources.scratch import (
    lookup_table,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

CONTEXT_WORDS = 5
EDIT_FACTOR = 0.6
QUOTED_FACTOR = 0.1
REPORTED_FACTOR = 0.4
ADDRESSED_FACTOR = 1.5

# English, German, French and Spanish cue words for reported speech and for direct address.
REPORTING_WORDS = (
    """said says wrote writes called quote quoted word words term slur insult means
    sagte schrieb nannte zitat wort begriff dit écrit citation mot terme insulte
    dijo escribió llamó palabra término insulto""".split()
)
SECOND_PERSON_WORDS = (
    "you your you're yourself dich dein bist tu toi vous eres tú usted".split()
)

# Symbols that may replace a letter, as in "id!ot", are kept within a word but trimmed at its ends.
_SEPARATORS = WHITE_SPACE + b".,;:?()[]{}<>/|=_-"
_TRIM_CHARS = string.punctuation + "“”„‘’«»…—–¡¿"
_QUOTATION_PATTERN = re.compile(
    r'(?<!\w)"[^"\n]{1,400}"|(?:“|„).{1,400}?(?:”|“)|«.{1,400}?»|^>.*'.encode(),
    re.MULTILINE,
)

# Minimum ratio of a term's frequency in toxic documents to its frequency in clean ones.
_MIN_RATE_RATIO = 30
_STEM_LENGTHS = (5, 7)


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance, which is lower for short terms to limit false positives."""
    return 0 if len(term) < 4 else 1 if len(term) < 6 else 2


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms and allowlisted near matches (all lowercase), and logistic regression weights.

    The default weights suit a handwritten lexicon: a single unadjusted hit makes a sentence toxic,
    but not a long article.
    """

    terms: tuple[str, ...]
    ordinary_words: tuple[str, ...] = ()
    weights: tuple[float, float, float] = (-4.0, 2.0, 20.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5, else 0) and diagnostic columns.

    The diagnostics are ``n_words``, ``n_hits``, ``n_quoted`` (quoted hits), ``abuse`` (total hit
    weight) and the distinct matched ``terms``. Ties in edit distance go to the first term.
    Null or empty text scores the same as any text without hits. Each row is scored independently,
    using only its full text.
    """
    schema = """score double, predicted int, n_words long, n_hits long, n_quoted long,
        abuse double, terms array<string>"""
    return with_text_results(
        docs, partial(_score_chunk, model, _build_trie(model.terms)), schema
    )


@scratch_scope()
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    max_terms: int = 1000,
    max_ordinary_words: int = 20_000,
) -> ToxicityModel:
    """Fit the lexicon and weights on at most ``max_documents`` documents with a ``toxic`` label.

    A word becomes a term if it is significantly associated with toxic documents, either alone or
    pooled with words of the same stem. In toxic documents only distinct contexts are counted, so
    duplicate documents do not inflate a word's count. Unless both classes are present, the lexicon
    is empty and every text gets the same score, which is below 0.5 if there are no toxic
    examples.
    """
    sample = materialize(
        sample_labelled_documents(docs, labels, "toxic", max_documents), "sample"
    )
    model = _fit_lexicon(sample, max_terms, max_ordinary_words)
    train_data = (
        score_toxicity(sample, model).groupBy("abuse", "n_words", "label").count()
    )
    train_data = (
        train_data.toArrow().to_pandas().sort_values(["abuse", "n_words", "label"])
    )
    features = _features(
        train_data["abuse"].to_numpy(), train_data["n_words"].to_numpy()
    )
    weights = _fit_logistic(
        features, train_data["label"].to_numpy(), train_data["count"].to_numpy()
    )
    return replace(model, weights=tuple(weights.tolist()))


def _fit_lexicon(
    sample: DataFrame, max_terms: int, max_ordinary_words: int
) -> ToxicityModel:
    word_usage = map_chunks(
        sample, _collect_word_usage, "word string, context long, clean long"
    )
    word_counts = word_usage.groupBy("word").agg(
        F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
    )
    word_counts, totals = materialize_with_metrics(
        word_counts, toxic=F.sum("toxic"), clean=F.sum("clean"), words=F.count("*")
    )
    if not (totals["toxic"] and totals["clean"]):
        return ToxicityModel(())

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    meets_rate_ratio = (
        toxic_count / totals["toxic"] >= _MIN_RATE_RATIO * clean_count / totals["clean"]
    )
    llr = _log_likelihood_ratio(totals["toxic"] / (totals["toxic"] + totals["clean"]))
    # Correct for multiple comparisons: by Zipf's law, about words / n**2 words occur n times.
    is_significant = meets_rate_ratio & (
        llr >= math.log(4 * totals["words"]) - 2 * F.log(toxic_count + clean_count)
    )

    # Use fixed-length prefixes and the full word as stems.
    word = F.col("word")
    stems = F.array_distinct(
        F.array(*(F.rpad(word, n, " ") for n in (*_STEM_LENGTHS, MAX_MATCH_LENGTH)))
    )
    stemmed = word_counts.withColumn("stem", F.explode(stems))
    stem_counts = stemmed.groupBy("stem").agg(
        F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean")
    )
    candidates = stemmed.where(
        meets_rate_ratio & (F.length(word) <= MAX_MATCH_LENGTH - 2)
    )
    selected = candidates.join(
        lookup_table(stem_counts.where(is_significant)), "stem", "left_semi"
    )
    selected = selected.drop("stem").distinct().orderBy(llr.desc(), word)
    terms = tuple(row.word for row in selected.take(max_terms))

    # Near matches seen only once remain hits, as a proxy for unseen words when fitting the weights.
    common_words = word_counts.where((clean_count > 1) & ~meets_rate_ratio)
    allowlist = common_words.mapInArrow(
        partial(_filter_fuzzy_matches, _build_trie(terms)), common_words.schema
    )
    allowlist = allowlist.orderBy(clean_count.desc(), word).take(max_ordinary_words)
    return ToxicityModel(terms, tuple(row.word for row in allowlist))


def _log_likelihood_ratio(toxic_share: float) -> Column:
    """Return the log-likelihood ratio of a word's class counts against a random split."""
    total_count = F.col("toxic") + F.col("clean")
    return sum(
        F.zeroifnull(F.col(label) * F.log(F.col(label) / (total_count * share)))
        for label, share in (("toxic", toxic_share), ("clean", 1 - toxic_share))
    )


def _build_trie(terms: Iterable[str]) -> LexiconTrie:
    return LexiconTrie({term: max_edit_distance(term) for term in terms})


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Return the lowercased words, their vocabulary indices and the vocabulary of trimmed words."""
    words = Words.of(pc.utf8_lower(texts), _SEPARATORS)
    word_indices, unique_words = distinct(words.strings())
    trimmed_indices, vocabulary = distinct(pc.utf8_trim(unique_words, _TRIM_CHARS))
    return words, trimmed_indices[word_indices], vocabulary


def _collect_word_usage(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield word counts for clean texts, and a hash of both adjacent words per toxic occurrence."""
    for chunk in chunks:
        words, vocab_indices, vocabulary = _tokenize(chunk["text"])
        lengths = pc.utf8_length(vocabulary).to_numpy()
        has_valid_length = ((lengths > 0) & (lengths <= MAX_MATCH_LENGTH))[
            vocab_indices
        ]
        is_toxic = chunk["label"].to_numpy()[words.rows] == 1

        clean_counts = np.bincount(vocab_indices[has_valid_length & ~is_toxic])
        clean_indices = np.flatnonzero(clean_counts)
        yield {
            "word": vocabulary.take(clean_indices),
            "context": pa.nulls(len(clean_indices)),
            "clean": clean_counts[clean_indices],
        }
        toxic_positions = np.flatnonzero(has_valid_length & is_toxic)
        # Insert a zero sentinel after each text so contexts never cross document boundaries.
        padded_hashes = np.insert(words.hashes, words.offsets[1:], 0)
        padded_positions = toxic_positions + words.rows[toxic_positions]
        contexts = (
            padded_hashes[padded_positions - 1] * GOLDEN_RATIO_64
            + padded_hashes[padded_positions + 1]
        ).view(np.int64)
        yield {
            "word": vocabulary.take(vocab_indices[toxic_positions]),
            "context": contexts,
            "clean": 0 * toxic_positions,
        }


def _filter_fuzzy_matches(
    trie: LexiconTrie, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(trie.matches(batch["word"])[0]))


def _score_chunk(model: ToxicityModel, trie: LexiconTrie, texts: pa.Array) -> Columns:
    words, vocab_indices, vocabulary = _tokenize(texts)
    n_terms = max(len(trie.terms), 1)
    no_match = np.iinfo(np.int64).max
    matched_indices, term_indices, distances = trie.matches(vocabulary)
    best_matches = np.full(len(vocabulary), no_match)
    np.minimum.at(best_matches, matched_indices, distances * n_terms + term_indices)
    best_matches[_is_in(vocabulary, model.ordinary_words)] = no_match

    hits = np.flatnonzero((best_matches < no_match)[vocab_indices])
    distances, term_indices = np.divmod(best_matches[vocab_indices[hits]], n_terms)
    hit_rows = words.rows[hits]
    context_starts = np.maximum(hits - CONTEXT_WORDS, words.offsets[hit_rows])
    context_ends = np.minimum(hits + CONTEXT_WORDS + 1, words.offsets[hit_rows + 1])

    def context_contains(cue_words: list[str]) -> np.ndarray:
        prefix_sums = lengths_to_offsets(_is_in(vocabulary, cue_words)[vocab_indices])
        return prefix_sums[context_ends] > prefix_sums[context_starts]

    is_quoted = _quoted_word_mask(words, np.unique(hit_rows))[hits]
    hit_weights = EDIT_FACTOR**distances * np.where(
        context_contains(REPORTING_WORDS), REPORTED_FACTOR, 1
    )
    hit_weights *= np.select(
        [is_quoted, context_contains(SECOND_PERSON_WORDS)],
        [QUOTED_FACTOR, ADDRESSED_FACTOR],
        1,
    )
    abuse = np.bincount(hit_rows, hit_weights, len(texts))
    score = _sigmoid(_features(abuse, words.counts) @ model.weights)
    term_rows, term_indices = np.divmod(
        np.unique(hit_rows * n_terms + term_indices), n_terms
    )
    return {
        "score": score,
        "predicted": (score >= 0.5).astype(np.int32),
        "n_words": words.counts,
        "n_hits": np.bincount(hit_rows, minlength=len(texts)),
        "n_quoted": np.bincount(hit_rows[is_quoted], minlength=len(texts)),
        "abuse": abuse,
        "terms": to_list_array(
            pa.array(trie.terms, pa.string()).take(term_indices), term_rows, len(texts)
        ),
    }


def _is_in(vocabulary: pa.Array, members: Iterable[str]) -> np.ndarray:
    return np.asarray(pc.is_in(vocabulary, pa.array(members, pa.string())))


def _quoted_word_mask(words: Words, rows: np.ndarray) -> np.ndarray:
    """Return a mask of words in quotation marks or ">" block quotes, checking only ``rows``."""
    is_quoted = np.zeros(len(words), bool)
    for row in rows:
        text_start, text_end = words.text_offsets[row : row + 2]
        for quotation in _QUOTATION_PATTERN.finditer(
            words.data[text_start:text_end].data
        ):
            quote_start, quote_end = np.searchsorted(
                words.starts, text_start + np.array(quotation.span())
            )
            is_quoted[quote_start:quote_end] = True
    return is_quoted


def _features(abuse: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the features: intercept, log abuse weight and density (smoothed for short texts)."""
    return np.column_stack(
        (np.ones(len(abuse)), np.log1p(abuse), np.sqrt(abuse / (n_words + 20)))
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with Newton's method.

    Weak L2 regularization towards the default weights stabilizes the fit when data is scarce.
    """
    prior = np.array(ToxicityModel.weights)
    l2_strength = np.array([0.1, 0.1, 0.001])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + l2_strength @ (weights - prior) ** 2 / 2

    weights = prior
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + l2_strength * (
            weights - prior
        )
        hessian = (features.T * counts * probs * (1 - probs)) @ features + np.diag(
            l2_strength
        )
        step = np.linalg.solve(hessian, gradient)
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(next_weights) > loss(weights) - 1e-9:
            return weights
        weights = next_weights
