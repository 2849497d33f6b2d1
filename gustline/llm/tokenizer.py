"""Encode texts as token IDs using a ``tokenizers`` file."""

import json
import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gustline.errors import UsageError
from gustline.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from gustline.llm.words import Words, distinct

ID_DTYPE = np.dtype("<u4")

# Normalization and pre-tokenization steps of word-level BPE tokenizers. They drop all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# For a plain word, those steps only lowercase the letters and split off trailing punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿА-я"
_SIGNS = "!-&(-/:;=?@"
_PLAIN_WORD_PATTERN = re.compile(f"^(?P<letters>[{_LETTERS}]*)(?P<signs>[{_SIGNS}]*)$")
# The byte-level pre-tokenizer maps unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTE_MAP = dict(zip([*range(33), *range(127, 161), 173], count(256)))

# Limit each worker's word cache to about 40 MB. These affect speed only, never the token IDs.
_REMEMBERED_WORDS = 800_000
_MAX_CACHED_WORD_LENGTH = 24


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise UsageError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes whole texts without special tokens, and appends ``end_id`` to each.

    The tokenizer definition is stored on the instance, so only the driver needs the file.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "DocumentEncoder":
        return cls(Path(path).read_text("utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        ids, counts = _get_cached_tokenizer(self.definition).encode(texts)
        return np.insert(ids, lengths_to_offsets(counts)[1:], self.end_id), counts + 1


class _TextTokenizer:
    """Generic wrapper that applies any tokenizer to whole texts."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        packed_rows = [self._packed_ids(text) for text in texts.to_pylist()]
        ids, offsets = _unpack_ids(pa.array(packed_rows, pa.large_binary()))
        return ids, np.diff(offsets)

    def _packed_ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return _pack_ids(encoding.ids)


class _WordTokenizer(_TextTokenizer):
    """Word-level tokenizer that encodes each distinct word once and concatenates the token IDs.

    Preprocessing dominates the library's run time, so plain words are passed directly to the model.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._model = self._tokenizer.model
        # Cache words in Arrow arrays, which use a quarter of the memory of a dict.
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        word_indices, unique_words = distinct(words.strings())
        letters, punctuation = pc.extract_regex(
            unique_words, _PLAIN_WORD_PATTERN.pattern
        ).flatten()
        word_parts = [
            pc.coalesce(pc.utf8_lower(letters), unique_words),
            punctuation.fill_null(""),
        ]
        part_indices, unique_parts = distinct(
            pa.concat_arrays(word_parts).cast(pa.large_string())
        )
        # Interleave the indices so that the two parts of each word are adjacent.
        ids, offsets = _unpack_ids(
            self._recall(unique_parts).take(part_indices.reshape(2, -1).T.ravel())
        )
        starts = offsets[::2][word_indices]
        counts = np.diff(offsets[::2])[word_indices]
        return ids[concat_ranges(starts, counts)], row_sums(counts, words.offsets)

    def _recall(self, parts: pa.Array) -> pa.Array:
        """Return the packed token IDs of distinct word parts, encoding any cache misses.

        The cache never evicts, since frequent parts tend to appear before it fills up.
        """
        match_indices = pc.index_in(self._known, parts)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(parts)), hit_indices)
        uncached_parts = parts.take(miss_indices)
        new_ids = pa.array(
            list(map(self._learn, uncached_parts.to_pylist())), pa.large_binary()
        )
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if len(self._known) < _REMEMBERED_WORDS:
            is_cacheable = pc.less_equal(
                pc.utf8_length(uncached_parts), _MAX_CACHED_WORD_LENGTH
            )
            self._known = pa.concat_arrays(
                [self._known, uncached_parts.filter(is_cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_cacheable)]
            )
        return ids.take(np.argsort(np.concatenate((hit_indices, miss_indices))))

    def _learn(self, part: str) -> bytes:
        if not _PLAIN_WORD_PATTERN.fullmatch(part):
            return self._packed_ids(part)
        byte_level_text = (
            part
            if part.isascii()
            else part.encode().decode("latin-1").translate(_UNPRINTABLE_BYTE_MAP)
        )
        return _pack_ids([token.id for token in self._model.tokenize(byte_level_text)])


@lru_cache(maxsize=1)
def _get_cached_tokenizer(definition: str) -> _TextTokenizer:
    """Return the tokenizer for ``definition``, cached on each worker for reuse across tasks."""
    config = json.loads(definition)
    non_plain_pattern = re.compile(rf"\S*[^\s{_LETTERS}{_SIGNS}]\S*")
    is_word_level = (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and all(
            non_plain_pattern.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    )
    return (_WordTokenizer if is_word_level else _TextTokenizer)(definition)


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _unpack_ids(packed_rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = to_byte_buffers(packed_rows)
    return (
        data.view(np.uint32).astype(ID_DTYPE, copy=False),
        byte_offsets // ID_DTYPE.itemsize,
    )
