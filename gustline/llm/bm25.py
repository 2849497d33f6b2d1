"""A BM25 inverted index with batched block-max WAND search.

Posting lists are split into blocks by entry range, and each block stores its maximum score (Ding
and Suel, 2011; Dimopoulos et al., 2013). A query skips every range whose block maxima cannot reach
the threshold. In the remaining ranges, WAND advances its cursors from pivot to pivot and scores
only entries that could reach it. These steps are vectorized across queries.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from gustline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    slices_by_weight,
)

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8

_CURSORS_PER_PASS = 2**20
_NO_PIVOT = np.iinfo(np.int64).max
# Sums of upper bounds are compared with this tolerance, so that rounding never prunes a match.
_SCORE_TOLERANCE = 1e-7

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class Bm25Index:
    """An inverted index whose BM25 scores are normalized by each entry's score against itself."""

    def __init__(self, term_hashes: np.ndarray, entry_lengths: np.ndarray):
        """Index one or more non-empty entries from their concatenated term hashes and lengths."""
        self.n_entries = len(entry_lengths)
        self._n_ranges = -(-self.n_entries // BLOCK_ENTRIES)
        terms, vocabulary = pd.factorize(term_hashes)
        self._vocabulary = pd.Index(vocabulary)
        postings = terms * self.n_entries + parent_indices(entry_lengths)
        self._postings, term_freq = np.unique(postings, return_counts=True)
        term, self._entries = np.divmod(self._postings, self.n_entries)

        doc_freq = np.bincount(term)[term]
        idf = np.log1p((self.n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = (
            K1 * (1 - B + B * entry_lengths / entry_lengths.mean())[self._entries]
        )
        scores = idf * term_freq * (K1 + 1) / (term_freq + length_norm)
        self._scores = scores / np.bincount(self._entries, scores)[self._entries]

        block_starts, block_sizes = find_runs(
            term * self._n_ranges + self._entries // BLOCK_ENTRIES
        )
        self._block_offsets = lengths_to_offsets(block_sizes)
        self._block_maxima = np.maximum.reduceat(self._scores, block_starts)
        self._block_ranges = self._entries[block_starts] // BLOCK_ENTRIES
        self._term_offsets = lengths_to_offsets(np.bincount(term[block_starts]))

    def term_numbers(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return the id of each term, or -1 for out-of-vocabulary terms."""
        return self._vocabulary.get_indexer(term_hashes)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Matches]:
        """Yield arrays of query, entry and score, for all scores of at least ``threshold`` (> 0).

        ``queries`` and ``terms`` pair query ids with known term ids. Duplicate pairs are ignored.
        """
        pairs = np.sort(queries * len(self._vocabulary) + terms)
        queries, terms = np.divmod(pairs[find_runs(pairs)[0]], len(self._vocabulary))
        query_starts, n_terms = find_runs(queries)
        n_blocks = self._term_offsets[terms + 1] - self._term_offsets[terms]
        offsets = lengths_to_offsets(n_terms)
        query_costs = np.add.reduceat(n_blocks, query_starts) + self._n_ranges
        for batch in slices_by_weight(query_costs, _CURSORS_PER_PASS):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            blocks = concat_ranges(
                self._term_offsets[terms[term_slice]], n_blocks[term_slice]
            )
            # A lane is a (query, entry range) pair.
            lanes = np.repeat(
                parent_indices(n_terms[batch]) * self._n_ranges, n_blocks[term_slice]
            )
            lanes += self._block_ranges[blocks]
            active = (
                np.bincount(lanes, self._block_maxima[blocks])
                >= threshold - _SCORE_TOLERANCE
            )[lanes]
            for lane, entry, score in self._wand(
                lanes[active], blocks[active], threshold
            ):
                yield queries[query_starts[batch]][lane // self._n_ranges], entry, score

    def _wand(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Matches]:
        """Run WAND in every lane, with one cursor per block and the block maxima as bounds."""
        cursors = self._block_offsets[blocks]
        while len(cursors):
            order = np.argsort(
                lanes * BLOCK_ENTRIES + self._entries[cursors] % BLOCK_ENTRIES
            )
            lanes = lanes[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = self._entries[cursors]
            bounds = self._block_maxima[blocks]
            lane_starts, lane_sizes = find_runs(lanes)
            cumulative_bounds = np.cumsum(bounds)
            cumulative_bounds -= np.repeat(
                (cumulative_bounds - bounds)[lane_starts], lane_sizes
            )
            candidates = np.where(
                cumulative_bounds >= threshold - _SCORE_TOLERANCE, entries, _NO_PIVOT
            )
            pivots = np.minimum.reduceat(candidates, lane_starts)

            # If no cursor is behind the pivot, score it and advance past it. Otherwise, advance the
            # lagging cursors to the pivot.
            aligned = entries[lane_starts] == pivots
            score_mask = np.repeat(np.where(aligned, pivots, -1), lane_sizes) == entries
            scores = np.add.reduceat(self._scores[cursors] * score_mask, lane_starts)
            is_match = scores >= threshold
            yield lanes[lane_starts[is_match]], pivots[is_match], scores[is_match]

            targets = np.repeat(pivots + aligned, lane_sizes)
            active = self._entries[self._block_offsets[blocks + 1] - 1] >= targets
            lanes = lanes[active]
            blocks = blocks[active]
            cursors = cursors[active]
            lag = targets[active] - entries[active]
            is_lagging = lag > 0
            target_postings = self._postings[cursors[is_lagging]] + lag[is_lagging]
            cursors[is_lagging] = np.searchsorted(self._postings, target_postings)
