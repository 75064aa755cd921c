"""A priority queue for small integer ranks, backed by a hierarchical bitmap instead of a heap."""

from __future__ import annotations

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """A bucket queue of positions, with one bucket per rank, popped lowest rank first.

    The lowest bitmap level has one bit per rank, and each higher level has one bit per 64-bit word
    of the level below. Three find-first-set operations therefore find the lowest of 262,144 ranks,
    regardless of how many positions are queued.
    """

    def __init__(self, size: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        """Add positions to the bucket for `rank`."""
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank] = [positions]
        for level in self._levels:
            rank, bit = divmod(rank, _WORD_BITS)
            level[rank] |= 1 << bit

    def push_each(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping negative ranks."""
        valid_idx = (ranks >= 0).nonzero()[0]
        if not len(valid_idx):
            return
        order = valid_idx[ranks[valid_idx].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            self.push(rank, positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest rank and return it with its positions in ascending order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
        return rank, np.sort(np.concatenate(self._buckets.pop(rank)))
