"""BagMinHash (Ertl, 2018) signatures for multisets of word shingles.

Two signatures match in a slot with probability equal to the weighted Jaccard similarity of their
bags: the sum of the minimum counts divided by the sum of the maximum counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.llm.arrays import (
    GOLDEN_RATIO_64,
    bit_lengths,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from gustline.llm.chunks import CHUNK_ROWS
from gustline.llm.words import Words, window_hashes

# Pack the row index and shingle hash into a 64-bit key, so one sort counts shingles for all texts.
_ROW_BITS = (CHUNK_ROWS - 1).bit_length()
_SHINGLE_BITS = 64 - _ROW_BITS
_MAX_POINTS_PER_STEP = 64


@dataclass(frozen=True)
class Bags:
    """The distinct shingles and their counts for each text in a chunk."""

    sizes: np.ndarray
    rows: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Bags":
        """Build bags of lowercase word shingles. Short or empty texts are padded to one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        padded_counts = np.maximum(words.counts, shingle_words)
        offsets = lengths_to_offsets(padded_counts)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes
        sizes = padded_counts - shingle_words + 1
        hashes = window_hashes(padded, shingle_words)[
            concat_ranges(offsets[:-1], sizes)
        ]

        keys = np.sort(
            parent_indices(sizes).astype(np.uint64) << _SHINGLE_BITS
            | hashes >> _ROW_BITS
        )
        run_starts, weights = find_runs(keys)
        rows, shingles = np.divmod(keys[run_starts], 2**_SHINGLE_BITS)
        return cls(sizes, rows.astype(np.int64), shingles, weights)

    def occurrences(self) -> np.ndarray:
        """Return a hash for each (shingle, occurrence index) pair, ordered by text.

        The number of hashes two bags share is the size of their multiset intersection.
        """
        occurrence_idx = concat_ranges(0, self.weights).astype(np.uint64)
        return (
            np.repeat(self.shingles, self.weights) + occurrence_idx * GOLDEN_RATIO_64
        ).view(np.int64)

    def signatures(self, n_slots: int) -> np.ndarray:
        """Compute a signature of ``n_slots`` values for each text.

        Weights are discretised into the levels 1, 2, 3, ... Each level of a shingle has a Poisson
        process of rate 1, whose points are assigned to random slots. A slot keeps the earliest
        point among the levels within the text's weights.

        Levels are grouped into the tiers 1, 2, 3-4, 5-8, ..., each simulated as one process with
        the summed rate, and a point's level is chosen by random bisection. The cost per shingle is
        therefore logarithmic in its weight. Points are generated in time order, and a process
        stops once it passes the maximum value in its text's signature.
        """
        n_tiers = bit_lengths(self.weights - 1) + 1
        shingle_idx = parent_indices(n_tiers)
        tier = concat_ranges(0, n_tiers).astype(np.uint64)
        levels_below = (1 << tier) >> 1
        tier_size = np.maximum(levels_below, 1)
        residual_weight = self.weights[shingle_idx].astype(np.uint64) - levels_below
        row = self.rows[shingle_idx]
        seed = mix64(tier << _SHINGLE_BITS | self.shingles[shingle_idx])

        min_times = np.full((len(self.sizes), n_slots), np.inf)
        last_time, n_drawn = np.zeros(len(seed)), 0
        while len(seed):
            # Use the same step sizes for every text so that arrival times round identically.
            step = min(max(n_drawn // 2, 1), _MAX_POINTS_PER_STEP)
            bits = mix64(
                seed
                + GOLDEN_RATIO_64
                * np.arange(n_drawn, n_drawn + step, dtype=np.uint64)[:, None]
            )
            intervals = -np.log(((bits >> 32) + 0.5) / 2**32) / tier_size
            times = last_time + np.cumsum(intervals, axis=0)
            slots = row * n_slots + ((bits & 0xFFFFFFFF) * n_slots >> 32).view(np.int64)
            accepted = mix64(bits) & (tier_size - 1) < residual_weight
            np.minimum.at(min_times.ravel(), slots[accepted], times[accepted])

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[row])
            row = row[active]
            seed = seed[active]
            last_time = times[-1, active]
            tier_size = tier_size[active]
            residual_weight = residual_weight[active]
            n_drawn = n_drawn + step
        # Round to single precision because the last digit of a logarithm varies across processors.
        return min_times.astype(np.float32).view(np.uint32)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band with its index."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for slot in range(bands.shape[2]):
        keys = mix64(keys * GOLDEN_RATIO_64 + bands[:, :, slot])
    return keys.view(np.int64)
