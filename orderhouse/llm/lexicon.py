"""Fuzzy lookup of misspelled words by intersecting Levenshtein automata with a term trie.

A word's automaton has one state per combination of characters consumed and edits used. It is stored
as one bit mask per edit count (Wu and Manber, 1992) and advanced along the trie, pruning branches
with no active states. All words in a batch traverse the trie together, breadth-first.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from orderhouse.llm.batches import concat_ranges

MAX_EDITS = 2
# A word's automaton states must fit in a 64-bit mask.
MAX_TERM_LENGTH = 60
_WORD_BATCH_SIZE = 4096


class TermTrie:
    """Prefix tree of distinct terms, each at most ``MAX_TERM_LENGTH`` characters long."""

    def __init__(self, terms: Sequence[str]) -> None:
        # Sorting by length, then alphabetically, makes each node's children contiguous.
        prefixes = {term[:stop] for term in terms for stop in range(1, len(term) + 1)}
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = [-1, *(node_ids[prefix[:-1]] for prefix in prefixes[1:])]
        self._children = np.searchsorted(parents, np.arange(len(prefixes) + 1))
        self._letters = np.array(
            [0, *(ord(prefix[-1]) for prefix in prefixes[1:])], np.uint32
        )
        self._terms = np.full(len(prefixes), -1)
        self._terms[[node_ids[term] for term in terms]] = range(len(terms))
        self.longest_match = len(prefixes[-1]) + MAX_EDITS

    def closest(
        self, words: np.ndarray, allowed_edits: np.ndarray, fixed_letters: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of the closest term for each word.

        The index is -1 if no term is within the word's ``allowed_edits``. Ties go to the earlier
        term. The first ``fixed_letters`` characters must match exactly. Words may be at most
        ``longest_match`` characters long.
        """
        best_matches = np.full(len(words), (MAX_EDITS + 1) << 32)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            self._descend(
                words[batch].astype(str),
                allowed_edits[batch],
                fixed_letters,
                best_matches[batch],
            )
        distances, term_ids = np.divmod(best_matches, 1 << 32)
        return np.where(distances <= allowed_edits, term_ids, -1), distances

    def _descend(
        self,
        words: np.ndarray,
        allowed_edits: np.ndarray,
        fixed_letters: int,
        best_matches: np.ndarray,
    ) -> None:
        code_points = words.view(np.uint32).reshape(len(words), -1)
        position_bits = 2 << np.arange(code_points.shape[1])
        accept_masks = 1 << np.char.str_len(words)
        word_ids = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        states = np.ones((MAX_EDITS + 1, len(words)), np.int64)
        depth = 0
        while len(word_ids):
            if depth >= fixed_letters:
                for edits in range(1, MAX_EDITS + 1):
                    states[edits] |= states[edits - 1] << 1
            states &= 2 * accept_masks[word_ids] - 1
            terminals = np.flatnonzero(self._terms[nodes] >= 0)
            distances = (
                states[:, terminals] & accept_masks[word_ids[terminals]] == 0
            ).sum(axis=0)
            np.minimum.at(
                best_matches,
                word_ids[terminals],
                distances << 32 | self._terms[nodes[terminals]],
            )

            is_active = states[allowed_edits[word_ids], np.arange(len(word_ids))] != 0
            child_counts = np.diff(self._children)[nodes] * is_active
            word_ids = np.repeat(word_ids, child_counts)
            prev_states = np.repeat(states, child_counts, axis=1)
            nodes = concat_ranges(self._children[nodes], child_counts)
            # A state advances when the word matches the trie character. For one extra edit it can
            # also advance on a mismatch (substitution) or stay (insertion); deletion is handled above.
            states = (prev_states << 1) & (
                (code_points[word_ids] == self._letters[nodes, None]) @ position_bits
            )
            if depth >= fixed_letters:
                states[1:] |= prev_states[:-1] | prev_states[:-1] << 1
            depth += 1
