"""T-occurrence search over the inverted lists of one tile (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from orderhouse.llm.words import lookup_sorted

# The paper's coefficient for the cost of a probe relative to merging a list.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Map each term to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, terms: np.ndarray, set_ids: np.ndarray, set_count: int) -> None:
        self._set_count = set_count
        self._keys = np.sort(terms * set_count + set_ids)
        self._holders = memoryview(self._keys % set_count)

    def search(
        self, terms: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlaps of sets in ``id_range`` matching at least ``min_overlap`` terms.

        Uses DivideSkip. A match must appear in at least ``min_overlap - L`` posting lists outside
        the ``L`` longest, so only those are merged. The long lists are then probed per candidate.
        """
        base_keys = terms * self._set_count
        starts = np.searchsorted(self._keys, base_keys + id_range.start)
        stops = np.searchsorted(self._keys, base_keys + id_range.stop)
        longest_first = np.argsort(starts - stops, kind="stable")
        max_len = max((stops - starts).max(), 1)
        num_long = min(
            int(min_overlap / (_PROBE_COST * math.log2(max_len) + 1)), min_overlap - 1
        )
        long_lists = longest_first[:num_long]
        short_lists = longest_first[num_long:]

        spans = zip(starts[short_lists].tolist(), stops[short_lists].tolist())
        merged = list(merge_skip(self._holders, spans, min_overlap - num_long))
        candidates, overlaps = np.array(merged, np.int64).reshape(-1, 2).T
        overlaps += (
            lookup_sorted(self._keys, base_keys[long_lists, None] + candidates) >= 0
        ).sum(axis=0)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]


def merge_skip(
    values: Sequence[int], spans: Iterable[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for each value in at least ``min_count`` sorted ``spans`` of ``values``.

    If the smallest value on the heap occurs too few times, no value below the heap's
    ``min_count``-th smallest can qualify, so the preceding lists skip to it by binary search.
    """
    heap = [(values[start], start, stop) for start, stop in spans if start < stop]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        smallest = heap[0][0]
        popped = []
        while heap and heap[0][0] == smallest:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield smallest, len(popped)
            target = smallest + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, start, stop in popped:
            if (start := bisect_left(values, target, start, stop)) < stop:
                heapq.heappush(heap, (values[start], start, stop))
