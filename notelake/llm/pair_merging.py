"""Vectorised byte-pair encoding (BPE) merges over many short sequences in one ragged array."""

from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

from notelake.llm.texts import sizes_to_offsets

NO_MERGE = np.iinfo(np.int32).max
# Length limit for the vectorised path. Each merge takes a step, so long sequences stall the batch.
LOCKSTEP_SYMBOLS = 512


@dataclass(frozen=True)
class MergeTable:
    """Lookup table from a symbol pair to its merge rank (lowest first) and merged symbol."""

    pairs: pd.Index
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int, int]]) -> "MergeTable":
        """Build a table from (left symbol, right symbol, rank, result) tuples."""
        left, right, ranks, results = np.array(merges, np.int64).reshape(-1, 4).T
        return cls(
            pd.Index(left << 32 | right),
            np.append(ranks, NO_MERGE),
            np.append(results, -1),
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in `ranks` and `results`, or -1 (the sentinel) if absent."""
        return self.pairs.get_indexer(left << 32 | right)


def _merge_in_lockstep(
    symbols: np.ndarray, sizes: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Return merged lengths, applying each unfinished sequence's lowest-ranked merge per step."""
    counts = sizes.copy()
    active = np.arange(len(sizes))
    merges = table.find(symbols, np.roll(symbols, -1))
    merges[np.cumsum(sizes) - 1] = -1
    while len(active):
        offsets = sizes_to_offsets(sizes)
        priorities = table.ranks[merges] << 32 | np.arange(len(symbols))
        best = np.minimum.reduceat(priorities, offsets[:-1])
        can_merge = best >> 32 < NO_MERGE
        pos = best[can_merge] & 0xFFFFFFFF
        symbols[pos] = table.results[merges[pos]]
        merges[pos] = -1
        with_next = pos[pos + 2 < offsets[1:][can_merge]]
        with_prev = pos[pos > offsets[:-1][can_merge]]
        merges[with_next] = table.find(symbols[with_next], symbols[with_next + 2])
        merges[with_prev - 1] = table.find(symbols[with_prev - 1], symbols[with_prev])
        keep_mask = np.repeat(can_merge, sizes)
        keep_mask[pos + 1] = False
        symbols = symbols[keep_mask]
        merges = merges[keep_mask]
        active = active[can_merge]
        sizes = sizes[can_merge] - 1
        counts[active] = sizes
    return counts


def _merge_by_heap(sequence: np.ndarray, table: MergeTable) -> int:
    """Return the merged length of one long sequence in O(n log n), using the same merge order."""
    symbols, end = sequence.tolist(), len(sequence)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 1))
    merges = [*table.find(sequence[:-1], sequence[1:]).tolist(), -1]
    heap = [
        (table.ranks.item(merge), pos, merge)
        for pos, merge in enumerate(merges)
        if merge >= 0
    ]
    heapify(heap)
    count = end
    while heap:
        _, pos, merge = heappop(heap)
        if merges[pos] != merge:
            continue
        symbols[pos], merges[pos], merges[next_pos[pos]] = (
            table.results.item(merge),
            -1,
            -1,
        )
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        count -= 1
        for left in (prev_pos[pos], pos):
            if left >= 0 and next_pos[left] < end:
                pair = symbols[left] << 32 | symbols[next_pos[left]]
                merges[left] = table.pairs.get_loc(pair) if pair in table.pairs else -1
                if merges[left] >= 0:
                    heappush(heap, (table.ranks.item(merges[left]), left, merges[left]))
    return count


def count_symbols_after_merges(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Count the symbols left in each non-empty sequence after applying all possible merges.

    The lowest-ranked pair is merged first, with ties broken by leftmost position.
    """
    counts = np.diff(offsets)
    is_short = counts <= LOCKSTEP_SYMBOLS
    short_symbols = symbols[np.repeat(is_short, counts)]
    counts[is_short] = _merge_in_lockstep(short_symbols, counts[is_short], table)
    for index in np.flatnonzero(~is_short):
        counts[index] = _merge_by_heap(
            symbols[offsets[index] : offsets[index + 1]], table
        )
    return counts
