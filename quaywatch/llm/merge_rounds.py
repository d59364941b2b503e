"""Vectorised byte-pair encoding (BPE) merges, applied to many words in rounds over flat arrays."""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

from quaywatch.llm.ragged import lengths_to_offsets

# Each round merges one pair per word, which is quadratic in word length. Longer words use a heap.
MAX_BATCH_MERGE_LENGTH = 128

# Marks a symbol that was merged into the one on its left.
MERGED_SENTINEL = -1

_NO_PAIR = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules mapping symbol pairs to a rank and result. Ties merge leftmost first."""

    def __init__(self, merges: Sequence[tuple[int, int, int, int]]):
        """Build the table from (left, right, rank, result) tuples."""
        left, right, rank, result = np.array(merges, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        # Unknown pairs get index -1, which selects the appended _NO_PAIR rank.
        self._rank = np.append(rank, _NO_PAIR)
        self._result = result
        self._by_pair = {merge[:2]: merge[2:] for merge in merges}

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all merges within each word, storing each result at its first symbol's position."""
        merged = np.full(len(symbols), MERGED_SENTINEL)
        is_long = lengths > MAX_BATCH_MERGE_LENGTH
        offsets = lengths_to_offsets(lengths)
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            merged[start:end] = self._merge_by_heap(symbols[start:end].tolist())

        positions = np.flatnonzero(np.repeat(~is_long, lengths))
        symbols = symbols[positions].astype(np.int64)
        lengths = lengths[~is_long]
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            pair_indices = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            pair_indices[offsets[1:] - 1] = -1
            # Pack (rank, position) into one key, so a word's minimum is its leftmost best pair.
            keys = self._rank[pair_indices] << 32 | np.arange(len(symbols))
            min_keys = np.minimum.reduceat(keys, offsets[:-1])
            has_merge = min_keys >> 32 != _NO_PAIR
            left_indices = min_keys[has_merge] & 0xFFFFFFFF
            symbols[left_indices] = self._result[pair_indices[left_indices]]

            active = np.repeat(has_merge, lengths)
            finished = np.flatnonzero(~active)
            merged[positions[finished]] = symbols[finished]
            active[left_indices + 1] = False
            symbols = symbols[active]
            positions = positions[active]
            lengths = lengths[has_merge] - 1
        return merged

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply the same merges as `merge` to one long word in O(n log n) time."""
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))

        def find_merge(left: int) -> tuple[int, int, int] | None:
            if left < 0 or next_index[left] == end:
                return None
            rule = self._by_pair.get((symbols[left], symbols[next_index[left]]))
            return rule and (rule[0], left, rule[1])

        heap = list(filter(None, map(find_merge, range(end))))
        heapify(heap)
        while heap:
            _, left, result = entry = heappop(heap)
            if entry != find_merge(left):
                continue
            right = next_index[left]
            symbols[left], symbols[right] = result, MERGED_SENTINEL
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for candidate in filter(
                None, (find_merge(prev_index[left]), find_merge(left))
            ):
                heappush(heap, candidate)
        return symbols
