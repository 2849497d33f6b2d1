"""Fuzzy matching of words against a lexicon by edit distance.

Each word has a Levenshtein automaton that accepts strings within a maximum edit distance. All
automata traverse the lexicon trie together. A word is pruned from a branch as soon as its automaton
has no active states, and terms with a common prefix share the computation for that prefix.

Each automaton is stored as one bitset per edit count (Wu and Manber, 1992): bit ``i`` of bitset
``e`` is set if the word's first ``i`` characters are within ``e`` edits of the current trie prefix.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gustline.errors import UsageError
from gustline.llm.arrays import parent_indices, concat_ranges
from gustline.llm.words import code_points

# Maximum word length whose automaton states fit in a 32-bit bitset.
MAX_MATCH_LENGTH = 31

_MASKS_PER_PASS = 2**22


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    most_edits: int = 0
    term: int | None = None


class LexiconTrie:
    """A trie of terms, each with a maximum edit distance (insertions, deletions, substitutions)."""

    def __init__(self, max_edits_by_term: Mapping[str, int]):
        self.terms = list(max_edits_by_term)
        self._tolerances = list(max_edits_by_term.values())
        self._longest = max(
            (len(term) + edits for term, edits in max_edits_by_term.items()), default=0
        )
        if self._longest > MAX_MATCH_LENGTH:
            raise UsageError(
                f"A term and its edits must not exceed {MAX_MATCH_LENGTH} characters"
            )
        self._alphabet = pd.Index(
            sorted(set(map(ord, "".join(max_edits_by_term)))), dtype=np.uint32
        )
        self._root = _Node(most_edits=max(self._tolerances, default=0))
        for term_index, (term, edits) in enumerate(max_edits_by_term.items()):
            node = self._root
            for character in term:
                node = node.children.setdefault(
                    self._alphabet.get_loc(ord(character)), _Node()
                )
                node.most_edits = max(node.most_edits, edits)
            node.term = term_index

    def matches(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word indices, term indices and distances for pairs within the term's edit limit."""
        eligible_indices = np.flatnonzero(
            pc.utf8_length(words).to_numpy() <= self._longest
        )
        batch_size = _MASKS_PER_PASS // (len(self._alphabet) + 1)
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(eligible_indices), batch_size):
            batch_indices = eligible_indices[start : start + batch_size]
            for word_indices, term_index, distances in self._walk(
                words.take(batch_indices)
            ):
                results.append(
                    np.stack(
                        (
                            batch_indices[word_indices],
                            np.full(len(word_indices), term_index),
                            distances,
                        )
                    )
                )
        return tuple(np.concatenate(results, axis=1))

    def _walk(self, words: pa.Array) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        codepoints, lengths = code_points(words)
        # Position bitmasks per character and word. The last row holds characters not in any term.
        masks = np.zeros((len(self._alphabet) + 1, len(words)), np.uint32)
        flat_indices = self._alphabet.get_indexer(codepoints) * len(
            words
        ) + parent_indices(lengths)
        np.add.at(
            masks.ravel(),
            flat_indices,
            np.uint32(1) << concat_ranges(0, lengths).astype(np.uint32),
        )
        accept_masks = np.uint32(1) << lengths.astype(np.uint32)

        edits = np.arange(self._root.most_edits + 1, dtype=np.uint32)
        initial_states = np.repeat(
            (np.uint32(2) << edits)[:, None] - 1, len(words), axis=1
        )
        stack = [
            (edge, np.arange(len(words)), initial_states)
            for edge in self._root.children.items()
        ]
        while stack:
            (char_id, node), active_words, prev_states = stack.pop()
            states = (
                prev_states[: node.most_edits + 1] & masks[char_id].take(active_words)
            ) << 1
            for n_edits in range(node.most_edits):
                states[n_edits + 1] |= (
                    prev_states[n_edits] | (prev_states[n_edits] | states[n_edits]) << 1
                )
            if not states[-1].all():
                active_indices = np.flatnonzero(states[-1])
                active_words, states = active_words[active_indices], states.take(
                    active_indices, axis=1
                )
            if node.term is not None:
                is_match = (
                    states[: self._tolerances[node.term] + 1]
                    & accept_masks[active_words]
                    > 0
                )
                yield active_words[is_match[-1]], node.term, is_match[
                    :, is_match[-1]
                ].argmax(axis=0)
            if len(active_words):
                stack += [
                    (edge, active_words, states) for edge in node.children.items()
                ]
