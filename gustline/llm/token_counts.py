"""Compute token counts for a unigram tokenizer without materializing the tokens.

A unigram tokenizer segments text into the pieces with the highest total score. The forward score of
a prefix does not depend on what follows it, so the distinct pre-tokens of many texts are inserted
into a trie and a score and token count are computed once per node. A text's count is the sum of the
counts at the terminal nodes of its pre-tokens.

Text is split into pre-tokens between any two characters that are never adjacent in a vocabulary
piece. No token can cross such a boundary, so the counts exactly match segmenting the whole text.
"""

import math
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gustline.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
)
from gustline.llm.chunks import Columns, with_text_results
from gustline.llm.words import code_points, distinct

SPACE_MARKER = "▁"
# Unknown characters score this much below the lowest-scoring piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

_NUM_CODE_POINTS = 0x110000
_UTF8_BOUNDARIES = (0, 0x80, 0x800, 0x10000)
# Longer pre-tokens share almost no trie nodes, so a plain loop processes them faster.
_TRIE_DEPTH = 128


def read_piece_scores(path: str) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model and their log probabilities.

    BPE models store ranks instead. These are converted to probabilities using Zipf's law so that the
    pieces can serve as a unigram vocabulary. The resulting counts only approximate the BPE counts.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(ids) + 1)]
    return dict(zip(model.id_to_piece(ids), scores))


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Add ``n_tokens`` and ``n_pretokens``, computed over each document's full text.

    As in SentencePiece, a leading space is added and spaces become ``▁``. Out-of-vocabulary
    characters fall back to one token per UTF-8 byte. Ties go to the segmentation with fewer tokens.
    Null or empty texts have no tokens. Each row's result depends only on its text.
    """
    schema = "n_tokens long, n_pretokens long"
    return with_text_results(docs, _UnigramTokenCounter(piece_scores).count, schema)


class _UnigramTokenCounter:
    """Count the tokens in the minimum-cost (Viterbi) segmentation of each text.

    A *cost* is a complex number whose real part is the negated score and whose imaginary part is the
    token count. NumPy orders complex numbers lexicographically, so a single minimum selects the best
    score and breaks ties by token count.
    """

    def __init__(self, piece_scores: Mapping[str, float]):
        self._costs = {
            piece: complex(-score, 1) for piece, score in piece_scores.items() if piece
        }
        self._unknown = UNKNOWN_PENALTY - min(piece_scores.values(), default=0)

        # Build the vocabulary trie. State 0 is the root, and edge n leads to state n + 1.
        states, edges = {"": 0}, []
        for piece in self._costs:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in states:
                    edges.append(
                        states[piece[: end - 1]] * _NUM_CODE_POINTS
                        + ord(piece[end - 1])
                    )
                    states[piece[:end]] = len(edges)
        self._edges = pd.Index(edges, dtype=np.int64)
        self._state_costs = np.array(
            [self._costs.get(prefix, np.inf) for prefix in states], complex
        )

        bigrams = {
            bigram for piece in self._costs for bigram in pairwise(map(ord, piece))
        }
        self._letters, char_indices = np.unique(
            np.array([*bigrams], np.int64), return_inverse=True
        )
        self._joins = np.zeros((len(self._letters) + 1,) * 2, bool)
        self._joins[tuple(char_indices.reshape(-1, 2).T + 1)] = True

    @cached_property
    def _letter_numbers(self) -> np.ndarray:
        char_ids = np.zeros(_NUM_CODE_POINTS, np.int32)
        char_ids[self._letters] = np.arange(1, len(self._letters) + 1)
        return char_ids

    def count(self, texts: pa.Array) -> Columns:
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        )
        char_codes, lengths = code_points(prefixed_texts)
        char_codes = np.where(
            char_codes == ord(" "), np.uint32(ord(SPACE_MARKER)), char_codes
        )
        char_ids = self._letter_numbers[char_codes]
        text_offsets = lengths_to_offsets(lengths)
        is_boundary = np.ones(len(char_codes) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(
            char_ids[:-1] * len(self._joins) + char_ids[1:]
        )
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        pretoken_ids, pretokens = distinct(to_binary_array(char_codes, boundaries))
        data, byte_offsets = to_byte_buffers(pretokens)
        counts = self._terminal_counts(data.view(np.uint32), byte_offsets // 4)
        offsets = np.searchsorted(boundaries, text_offsets)
        return {
            "n_tokens": row_sums(counts[pretoken_ids], offsets),
            "n_pretokens": np.diff(offsets),
        }

    def _terminal_counts(
        self, char_codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Build the pre-token trie breadth-first and return the token count of each pre-token.

        Each node tracks its best cost and its *open matches*: the vocabulary trie states reached by
        its suffixes, each paired with the best cost of the prefix before that suffix.
        """
        lengths = np.diff(offsets)
        counts = np.zeros(len(lengths), np.int64)
        for i in np.flatnonzero(lengths > _TRIE_DEPTH):
            counts[i] = self._count_alone(char_codes[offsets[i] : offsets[i + 1]])

        active_ids = np.flatnonzero(lengths <= _TRIE_DEPTH)
        depth = 0
        node = np.zeros(len(active_ids), np.int64)
        best_costs = np.zeros(1, complex)
        n_open = np.ones(1, np.int64)
        open_states = np.zeros(1, np.int64)
        open_costs = best_costs
        while len(active_ids):
            node, edges = pd.factorize(
                node * _NUM_CODE_POINTS + char_codes[offsets[active_ids] + depth]
            )
            parent, edge_chars = np.divmod(edges, _NUM_CODE_POINTS)
            n_candidates = n_open[parent]
            candidates = concat_ranges(lengths_to_offsets(n_open)[parent], n_candidates)
            child = parent_indices(n_candidates)
            states = (
                self._edges.get_indexer(
                    open_states[candidates] * _NUM_CODE_POINTS + edge_chars[child]
                )
                + 1
            )
            prefix_costs = open_costs[candidates]
            total_costs = prefix_costs + self._state_costs[states]
            best_match_costs = np.minimum.reduceat(
                total_costs, lengths_to_offsets(n_candidates)[:-1]
            )
            best_costs = np.minimum(
                best_match_costs, best_costs[parent] + self._unknown_costs(edge_chars)
            )

            is_matched = states > 0
            n_matched = np.bincount(child[is_matched], minlength=len(edges))
            n_open = n_matched + 1
            match_offsets = lengths_to_offsets(n_matched)[:-1]
            open_states = np.insert(states[is_matched], match_offsets, 0)
            open_costs = np.insert(prefix_costs[is_matched], match_offsets, best_costs)

            depth += 1
            is_terminal = lengths[active_ids] == depth
            counts[active_ids[is_terminal]] = best_costs[node[is_terminal]].imag
            active_ids = active_ids[~is_terminal]
            node = node[~is_terminal]
        return counts

    def _count_alone(self, char_codes: np.ndarray) -> int:
        text = "".join(map(chr, char_codes.tolist()))
        max_piece_len = max(map(len, self._costs))
        recent_costs = [0j]
        for end, unknown_cost in enumerate(self._unknown_costs(char_codes).tolist(), 1):
            candidates = [recent_costs[0] + unknown_cost]
            for length, prefix_cost in enumerate(recent_costs, 1):
                if cost := self._costs.get(text[end - length : end]):
                    candidates.append(prefix_cost + cost)
            recent_costs = [
                min(candidates, key=lambda cost: (cost.real, cost.imag)),
                *recent_costs[: max_piece_len - 1],
            ]
        return int(recent_costs[0].imag)

    def _unknown_costs(self, char_codes: np.ndarray) -> np.ndarray:
        return self._unknown + 1j * np.searchsorted(
            _UTF8_BOUNDARIES, char_codes, "right"
        )
