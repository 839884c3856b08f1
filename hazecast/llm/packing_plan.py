"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

The input has one count per possible length, so the cost depends on the sequence capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``sequences`` sequences, each containing ``lengths[n]`` pieces of length n."""

    lengths: Counter[int]
    sequences: int


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack ``counts[n]`` pieces of each length n >= 1. The last index is the capacity.

    Each pattern starts with the longest remaining piece and is completed by up to three pieces that exactly fill the
    remaining space. It is repeated until one of its lengths runs out. Lengths with no exact fill fall back to
    best-fit decreasing.
    """
    inventory, patterns = _PieceInventory(counts), []
    residuals = np.zeros_like(inventory.counts)
    while longest := inventory.longest(inventory.capacity):
        if lengths := inventory.exact_fill(longest):
            num_sequences = min(
                int(inventory.counts[length]) // copies
                for length, copies in lengths.items()
            )
            patterns.append(PackingPattern(lengths, num_sequences))
            for length, copies in lengths.items():
                inventory.consume(length, copies * num_sequences)
        else:
            residuals[longest] = inventory.counts[longest]
            inventory.consume(longest, residuals[longest])
    return patterns + best_fit_decreasing(residuals)


class _PieceInventory:
    """Unassigned piece counts, with lookup tables of how many single lengths, pairs and triples add up to each sum."""

    def __init__(self, counts: np.ndarray):
        self.counts = np.array(counts, np.int64)
        self.capacity = len(counts) - 1
        self.singles = (self.counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.singles, self.singles)[: len(counts)]
        self.triples = np.convolve(self.pairs, self.singles)[: len(counts)]

    def consume(self, length: int, num_pieces: int) -> None:
        """Remove pieces. Once a length is exhausted, drop every combination that uses it from the lookup tables."""
        self.counts[length] -= num_pieces
        if self.counts[length]:
            return
        self.singles[length] = 0
        self.pairs[length:] -= 2 * self.singles[:-length]
        self.pairs[2 * length : 2 * length + 1] -= 1
        self.triples[length:] -= 3 * self.pairs[:-length]
        self.triples[2 * length :] -= 3 * self.singles[: -2 * length]
        self.triples[3 * length : 3 * length + 1] -= 1

    def longest(self, max_length: int, counts: np.ndarray | None = None) -> int:
        lengths = np.flatnonzero(
            (self.counts if counts is None else counts)[: max_length + 1] > 0
        )
        return int(lengths[-1]) if len(lengths) else 0

    def exact_fill(self, first_length: int) -> Counter[int] | None:
        """Return available lengths that fill a sequence exactly, or None if no combination is found.

        If up to three pieces cannot fill the remaining space, pieces are added greedily to reduce it first.
        """
        available = self.counts.copy()
        selected = Counter()
        gap = self.capacity
        length, copies = first_length, 1
        while True:
            selected[length] += copies
            available[length] -= copies
            gap -= length * copies
            if (complement := self._complement(gap, available)) is not None:
                return selected + Counter(complement)
            length = self.longest(gap // 3, available)
            if not length:
                return None
            copies = min(int(available[length]), max(1, gap // length - 3))

    def _complement(self, gap: int, available: np.ndarray) -> tuple[int, ...] | None:
        """Find the fewest, most evenly sized lengths that sum to ``gap``, saving short pieces for small gaps."""
        if not gap:
            return ()
        if available[gap]:
            return (gap,)
        if pair := self._pair(gap, available):
            return pair
        if self.triples[gap]:
            shortest = np.arange(gap // 3, 0, -1)
            for length in shortest[
                (available[shortest] > 0) & (self.pairs[gap - shortest] > 0)
            ].tolist():
                available[length] -= 1
                pair = self._pair(gap - length, available)
                available[length] += 1
                if pair:
                    return (*pair, length)
        return None

    def _pair(self, gap: int, available: np.ndarray) -> tuple[int, int] | None:
        if not self.pairs[gap]:
            return None
        shorter = np.arange(gap // 2, 0, -1)
        matches = shorter[
            (available[gap - shorter] > 0) & (available[shorter] > (2 * shorter == gap))
        ]
        return (gap - int(matches[0]), int(matches[0])) if len(matches) else None


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign pieces, longest first, to the fullest sequence they fit in. Identical sequences are updated in bulk."""
    capacity, get_gap = len(counts) - 1, itemgetter(0)
    bins: list[tuple[int, PackingPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_idx = bisect_left(bins, length, key=get_gap)
            gap, pattern = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, PackingPattern(Counter(), remaining))
            )
            copies = min(gap // length, remaining)
            extended = PackingPattern(
                pattern.lengths + Counter({length: copies}),
                min(pattern.sequences, remaining // copies),
            )
            insort(bins, (gap - copies * length, extended), key=get_gap)
            if pattern.lengths and pattern.sequences > extended.sequences:
                insort(
                    bins,
                    (
                        gap,
                        PackingPattern(
                            pattern.lengths, pattern.sequences - extended.sequences
                        ),
                    ),
                    key=get_gap,
                )
            remaining -= copies * extended.sequences
    return [pattern for _, pattern in bins]
