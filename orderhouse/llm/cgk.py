"""Edit-distance similarity search using CGK embeddings, bit sampling and exact verification.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence.
Each step emits the current symbol and advances if a random bit for that step and symbol is set.
Two walks with the same random bits resynchronise soon after an edit, so a small edit distance maps
to a small Hamming distance, which can be indexed with bit-sampling LSH (Zhang and Zhang, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from orderhouse.llm.batches import concat_ranges

_TABLES_PER_WALK = 8
_SAMPLED_STEPS = 3
_RECALL_TRIALS = 400
_MAX_WALKS = 1024
# Windows are embedded in chunks of about this many symbols.
_CHUNK_SYMBOLS = 1 << 20


class RandomWalks:
    """CGK random walks over windows of ``size`` symbols, each producing several LSH keys."""

    def __init__(self, size: int, num_walks: int, rng: np.random.Generator) -> None:
        self.size, self.count = size, num_walks
        # A walk advances every other step on average. Sample one step from each third of the first
        # 1.5 * size steps, during which the walk rarely runs past the window into the padding.
        segment_length = max(size // 2, 1)
        shape = (_SAMPLED_STEPS, num_walks, _TABLES_PER_WALK)
        segment_starts = segment_length * np.arange(_SAMPLED_STEPS)[:, None, None]
        self._steps = segment_starts + rng.integers(segment_length, size=shape)
        self._coins = (
            _random_bits(rng, (_SAMPLED_STEPS * segment_length, num_walks, 1)) | 1
        )
        self._bits = _random_bits(rng, (*shape, 1))
        self._factors = _random_bits(rng, (*shape, 1)) | 1
        self.chunk = max(_CHUNK_SYMBOLS // self._coins.size, 1)

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the LSH keys of the windows at ``starts``, with one row per hash table."""
        windows = np.zeros((len(starts), self.size + 1), np.uint64)
        windows[:, :-1] = symbols.take(
            starts[:, None] + np.arange(self.size), mode="clip"
        )
        # The padding symbol is 0, which never advances the walk.
        positions = np.tile(np.arange(len(starts)) * (self.size + 1), (self.count, 1))
        embedded = np.empty((len(self._coins), *positions.shape), np.uint64)
        for step_symbols, multipliers in zip(embedded, self._coins):
            windows.take(positions, out=step_symbols, mode="clip")
            positions += (step_symbols * multipliers).view(np.int64) < 0
        sampled = embedded[self._steps, np.arange(self.count)[:, None]] & self._bits
        return (sampled * self._factors).sum(axis=0).reshape(-1, len(starts))

    def keys_of(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Return the LSH keys of the first window of each sequence."""
        symbols = np.concatenate([sequence[: self.size] for sequence in sequences])
        starts = np.arange(len(sequences)) * self.size
        chunks = np.split(starts, range(self.chunk, len(starts), self.chunk))
        return np.hstack([self.keys(symbols, chunk) for chunk in chunks])


class CgkIndex:
    """LSH index over sequences of similar length, with enough hash tables to reach a target recall.

    Recall is estimated on the indexed sequences, each with the maximum number of random edits that
    ``edit_rate`` allows. Closer matches have higher recall, and exact matches are always found.
    """

    def __init__(
        self, sequences: Sequence[np.ndarray], edit_rate: float, target_recall: float
    ) -> None:
        window_size = min(map(len, sequences))
        rng = np.random.default_rng(window_size)
        originals = [
            sequences[i] for i in rng.integers(len(sequences), size=_RECALL_TRIALS)
        ]
        edited = [
            _apply_random_edits(sequence, edit_rate, rng) for sequence in originals
        ]
        num_walks = 8
        while True:
            self._walks = RandomWalks(window_size, num_walks, rng)
            collisions = self._walks.keys_of(originals) == self._walks.keys_of(edited)
            self.recall = collisions.any(axis=0).mean()
            if self.recall >= target_recall:
                break
            if (num_walks := num_walks * 3 // 2) > _MAX_WALKS:
                raise ValueError(
                    f"At this edit rate, recall does not get past {self.recall:.3f}"
                )
        keys = self._walks.keys_of(sequences).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._sequences = (order % len(sequences)).astype(np.int32)
        # Most query keys have no match; a bitmap of key prefixes rejects them without a search.
        self._shift = 60 - len(keys).bit_length()
        self._is_used = np.zeros(1 << (64 - self._shift), bool)
        self._is_used[self._keys >> self._shift] = True

    def candidates(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sequence id, window start) pairs that collide in any hash table."""
        pairs = [np.empty(0, np.int64)]
        for offset in range(0, len(starts), self._walks.chunk):
            chunk = starts[offset : offset + self._walks.chunk]
            keys = self._walks.keys(symbols, chunk).ravel()
            hits = np.flatnonzero(self._is_used[(keys >> self._shift).view(np.int64)])
            bucket_starts = np.searchsorted(self._keys, keys[hits], "left")
            counts = np.searchsorted(self._keys, keys[hits], "right") - bucket_starts
            seq_ids = self._sequences[concat_ranges(bucket_starts, counts)].astype(
                np.int64
            )
            pairs.append(
                np.unique(seq_ids << 32 | np.repeat(chunk[hits % len(chunk)], counts))
            )
        return np.divmod(np.concatenate(pairs), 1 << 32)


def max_allowed_edits(length: int, edit_rate: float) -> int:
    return int(length * edit_rate + 1e-9)


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the passage of ``text`` closest to ``pattern``.

    Ties go to the first passage. Uses Myers' bit-parallel algorithm, with one bit of an integer per
    pattern symbol. ``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical and
    horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for stop, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vn
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask
        hp, hn = (vn | ~(d0 | vp)) & full_mask, vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
        if distance < best[0]:
            best = (distance, stop)
    return best


def _random_bits(rng: np.random.Generator, shape: tuple[int, ...] | int) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64)


def _apply_random_edits(
    sequence: np.ndarray, edit_rate: float, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, then pad with random symbols."""
    num_edits = max_allowed_edits(len(sequence), edit_rate)
    symbols = sequence.tolist()
    random_symbols = _random_bits(rng, 2 * num_edits).tolist()
    for position in sorted(
        rng.choice(len(symbols), num_edits, replace=False), reverse=True
    ):
        num_deleted, num_inserted = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        symbols[position : position + num_deleted] = [
            random_symbols.pop()
        ] * num_inserted
    return np.array(symbols + random_symbols, np.uint64)
