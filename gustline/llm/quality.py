"""Quality filtering: keep documents that are mostly content rather than boilerplate.

Two base rules reject very short or highly repetitive texts. A conditional random field (CRF) then
labels each line as content or boilerplate using its features and the neighbouring labels, so a
heading between paragraphs is content while the same words in a menu are not. Documents are filtered
on the fraction of their words that are in content lines.

Words are split on ASCII whitespace, and lines on line feeds. Blank lines are skipped.
"""

import string
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    window_coverage_mask,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from gustline.llm.chunks import Columns, with_text_results
from gustline.llm.crf import TrainingSequence, LinearChainCrf, fit_crf
from gustline.llm.examples import load_labelled_examples
from gustline.llm.training import sample_labelled_documents
from gustline.llm.words import Words, byte_membership_mask, distinct, window_hashes
from gustline.sources.scratch import scratch_scope

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
REPEAT_WORDS = 3
SYMBOLS = b"#*$%&|<>"

# Phrases commonly found in website boilerplate.
BOILERPLATE_PATTERN = (
    "©|all rights reserved|copyright|licen[sc]e|cookie|privacy policy|terms of|subscribe|newsletter"
    "|sign in|sign up|log in|click here|read more|share this|follow us|advertisement|sponsored"
)

_SENTENCE_ENDS = b".?!\"')"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_RUN_LINES = 8
# Fraction of the training weight given to hand-labelled lines. The rest goes to weakly labelled
# lines, which inherit their document's label.
_EXAMPLE_SHARE = 0.25

_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<long>"""


def assess_quality(
    docs: DataFrame, model: LinearChainCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Add quality metrics and a pass/fail flag, computed over each document's full text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: fewer than 50 words, or more than half of them repeated;
    - ``boilerplate_lines``: zero-based line numbers, counting blank lines;
    - ``content_share``: the fraction of words in content lines;
    - ``kept``: the base rules pass and the content share is at least ``min_content_share``.

    Null or empty texts get zero metrics and are rejected. Each row's result depends only on its text.
    """
    return with_text_results(
        docs, partial(_assess_chunk, model, min_content_share), _RESULT_SCHEMA
    )


def filter_by_quality(
    docs: DataFrame, model: LinearChainCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all input columns unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("row"), "text")
    return (
        assess_quality(wrapped_df, model, min_content_share)
        .where("kept")
        .select("row.*")
    )


@scratch_scope()
def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 2000
) -> LinearChainCrf:
    """Train the CRF on the bundled hand-labelled lines and on documents with a ``quality`` label.

    Up to ``max_documents`` documents each contribute a sequence of at most eight lines, which
    inherit the document's label. Sequences are concatenated in pairs so that the training data
    includes label transitions. If no documents are labelled, only the bundled lines are used.
    """
    sample_df = sample_labelled_documents(docs, labels, "quality", max_documents)
    excerpts = with_text_results(
        sample_df, _extract_middle_line_features, "run array<array<double>>"
    )
    excerpts = (
        excerpts.where(F.size("run") > 0)
        .select(F.xxhash64("doc_id"), "run", "label")
        .collect()
    )
    sequences = [
        TrainingSequence(np.array(features), np.full(len(features), label))
        for _, features, label in sorted(excerpts)
    ]
    paired_sequences = [
        TrainingSequence(
            np.vstack([seq.features for seq in pair]),
            np.hstack([seq.labels for seq in pair]),
        )
        for pair in (sequences[i : i + 2] for i in range(0, len(sequences), 2))
    ]
    return fit_crf(
        [
            replace(sequence, weight=group_weight / len(group))
            for group, group_weight in (
                (load_example_sequences(), _EXAMPLE_SHARE),
                (paired_sequences, 1 - _EXAMPLE_SHARE),
            )
            for sequence in group
        ]
    )


def load_example_sequences() -> list[TrainingSequence]:
    """Load the bundled hand-labelled texts as training sequences."""
    sequences = []
    for example in load_labelled_examples("lines.txt"):
        labels, lines = zip(*example)
        sequences.append(
            TrainingSequence(
                _LineStats(pa.array(["\n".join(lines)])).features(), np.array(labels)
            )
        )
    return sequences


class _LineStats:
    """Statistics for each non-blank line in a chunk of texts."""

    def __init__(self, texts: pa.Array):
        self._words = words = Words.of(texts)
        lines = Words.of(texts, b"\n")
        n_words = np.diff(
            np.searchsorted(words.starts, lines.starts), append=len(words)
        )
        non_blank = np.flatnonzero(n_words)
        self._starts = lines.starts[non_blank]
        self._strings = lines.strings().take(non_blank)
        self.rows = lines.rows[non_blank]
        self.n_words = n_words[non_blank]
        self.offsets = lengths_to_offsets(np.bincount(self.rows, minlength=len(texts)))
        self._word_offsets = lengths_to_offsets(self.n_words)

        word_bytes = row_sums(words.ends - words.starts, self._word_offsets)
        self.word_chars = word_bytes - self._count(_UTF8_CONTINUATIONS)
        self.n_symbols = self._count(SYMBOLS)
        line_codes, _ = distinct(self._strings)
        self.is_duplicate = pd.Index(line_codes * len(texts) + self.rows).duplicated()

        starts = words.window_starts(REPEAT_WORDS)
        ngram_hashes = window_hashes(words.hashes, REPEAT_WORDS)[starts]
        is_repeated = pd.Index(
            ngram_hashes ^ mix64(words.rows[starts].astype(np.uint64))
        ).duplicated(False)
        repeated_word_mask = window_coverage_mask(
            starts[is_repeated], REPEAT_WORDS, len(words)
        )
        self.n_repeat_words = row_sums(repeated_word_mask, self._word_offsets)

    def features(self) -> np.ndarray:
        """Return one feature vector per line.

        Features are scaled to roughly [0, 1] and apply to any alphabetic language.
        """
        last_bytes = self._words.data[self._words.ends[self._word_offsets[1:] - 1] - 1]
        symbol_ratio = self.n_symbols / self.word_chars
        columns = (
            np.ones(len(self.rows)),
            np.log(np.minimum(self.n_words, 50)) / 4,
            np.minimum(self.word_chars / self.n_words, 20) / 10,
            self._count(string.ascii_uppercase.encode()) / self.word_chars,
            self._count(string.digits.encode()) / self.word_chars,
            np.minimum(5 * symbol_ratio, 1),
            np.minimum(self._count(b"!") / self.n_words, 1),
            self.n_repeat_words / self.n_words,
            self.is_duplicate,
            byte_membership_mask(last_bytes, _SENTENCE_ENDS),
            np.asarray(
                pc.match_substring_regex(
                    self._strings, BOILERPLATE_PATTERN, ignore_case=True
                )
            ),
        )
        return np.column_stack(columns)

    def numbers(self) -> np.ndarray:
        """Return each line's zero-based line number within its text, counting blank lines."""
        newline_positions = np.flatnonzero(self._words.data == ord("\n"))
        newlines_before_text = np.searchsorted(
            newline_positions, self._words.text_offsets
        )
        return (
            np.searchsorted(newline_positions, self._starts)
            - newlines_before_text[self.rows]
        )

    def _count(self, byte_set: bytes) -> np.ndarray:
        positions = np.flatnonzero(byte_membership_mask(self._words.data, byte_set))
        return np.diff(np.searchsorted(positions, self._starts), append=len(positions))


def _assess_chunk(
    model: LinearChainCrf, min_content_share: float, texts: pa.Array
) -> Columns:
    lines = _LineStats(texts)
    sum_per_text = partial(row_sums, offsets=lines.offsets)
    is_content = model.decode(lines.features(), lines.offsets)
    n_words = sum_per_text(lines.n_words)
    n_repeat_words = sum_per_text(lines.n_repeat_words)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    content_share = sum_per_text(lines.n_words * is_content) / np.maximum(n_words, 1)
    boilerplate_lines = lines.numbers()[~is_content]
    return {
        "n_words": n_words,
        "word_chars": sum_per_text(lines.word_chars),
        "n_symbols": sum_per_text(lines.n_symbols),
        "n_dup_lines": sum_per_text(lines.is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_lines": to_list_array(
            boilerplate_lines, lines.rows[~is_content], len(texts)
        ),
    }


def _extract_middle_line_features(texts: pa.Array) -> Columns:
    lines = _LineStats(texts)
    n_lines = np.diff(lines.offsets)
    n_selected = np.minimum(n_lines, _RUN_LINES)
    line_indices = concat_ranges(
        lines.offsets[:-1] + (n_lines - n_selected) // 2, n_selected
    )
    features = pa.array(lines.features()[line_indices].tolist(), pa.list_(pa.float64()))
    return {"run": to_list_array(features, lines.rows[line_indices], len(texts))}
