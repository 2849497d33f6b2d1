"""Test word splitting and hashing against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from gustline.llm.arrays import slices_by_weight
from gustline.llm.words import Words, window_hashes
from tests.llm.corpus import split

TEXTS = st.lists(st.none() | st.text("ab\x00é😀 \n\x0b\x1c ", max_size=40), max_size=6)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    assert words.strings().to_pylist() == [
        word for text in texts for word in split(text)
    ]
    assert words.counts.tolist() == [len(split(text)) for text in texts]


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    word_strings = words.strings().to_pylist()
    hashes = words.hashes.tolist()
    assert (
        len(set(word_strings))
        == len(set(hashes))
        == len(set(zip(word_strings, hashes)))
    )


@given(st.text("ab", max_size=80), st.integers(1, 14))
def test_window_hashes_match_iff_windows_are_equal(letters, window_size):
    hashes = window_hashes(
        Words.of(pa.array([" ".join(letters)])).hashes, window_size
    ).tolist()
    windows = [
        letters[i : i + window_size] for i in range(len(letters) - window_size + 1)
    ]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_slices_respect_weight_and_row_limits_and_isolate_oversized_rows():
    slices = slices_by_weight(np.array([3, 3, 50, 0, 0, 0, 0]), limit=6, max_rows=3)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
