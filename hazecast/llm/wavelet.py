"""A wavelet matrix ("The wavelet matrix", Information Systems 47, 2015) over the token IDs of one shard."""

from functools import cached_property

import numpy as np

from hazecast.operators.tasks import register_module_by_value


class WaveletMatrix:
    """Stores one bit per token per bit plane and supports access, rank and select queries without full decoding.

    Token IDs are mapped to symbols by descending frequency (``alphabet`` is the inverse mapping), so a shard uses
    only as many planes as it needs, and the high-order planes are mostly zeros and compress well. Plane 0 holds the
    most significant bit of each symbol. Each later plane holds the next bit, after a stable partition of the tokens
    by the previous bit, zeros first.
    """

    def __init__(self, size: int, alphabet: np.ndarray, planes: bytes):
        self.size = size
        self.alphabet = np.asarray(alphabet, "<u4")
        self.planes = np.frombuffer(planes, "<u8").reshape(-1, size // 64 + 1)

    @classmethod
    def of(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols = id_to_symbol.take(token_ids)
        planes = np.zeros(
            (max(1, (len(alphabet) - 1).bit_length()), (len(token_ids) // 64 + 1) * 8),
            np.uint8,
        )
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            is_set = (symbols & (1 << shift)) != 0
            plane[: (len(token_ids) + 7) // 8] = np.packbits(is_set, bitorder="little")
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        return cls(len(token_ids), alphabet, planes.tobytes())

    def tokens(self) -> np.ndarray:
        """Decode all token IDs in their original order, processing the planes from last to first."""
        symbols = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(self.planes[::-1]):
            is_set = np.unpackbits(
                plane.view(np.uint8), count=self.size, bitorder="little"
            ).view(bool)
            num_zeros = self.size - np.count_nonzero(is_set)
            reordered = np.empty_like(symbols)
            reordered[np.flatnonzero(~is_set)] = symbols[:num_zeros]
            reordered[np.flatnonzero(is_set)] = symbols[num_zeros:] | (1 << shift)
            symbols = reordered
        return self.alphabet.take(symbols)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token IDs at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (
                (plane[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
            ).astype(np.int64)
            symbols = 2 * symbols + bits
            positions = self._descend(level, positions, bits)
        return self.alphabet[symbols]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in the range ``[start, end)``."""
        span_start, span_end = self._span(
            self._bits(token_id), start, self.size if end is None else end
        )
        return int(span_end - span_start)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        bits = self._bits(token_id)
        positions = np.arange(*self._span(bits, 0, self.size))
        for level, bit in reversed(list(enumerate(bits))):
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def _bits(self, token_id: int) -> list[int]:
        """Return the token's bit in each plane, or an empty list if the token is not in the shard."""
        matches = np.flatnonzero(self.alphabet == token_id).tolist()
        return [
            symbol >> shift & 1
            for symbol in matches
            for shift in reversed(range(len(self.planes)))
        ]

    def _span(self, bits: list[int], start: int, end: int) -> np.ndarray:
        span = np.array([start, end if bits else start])
        for level, bit in enumerate(bits):
            span = self._descend(level, span, bit)
        return span

    @cached_property
    def _ones_before(self) -> np.ndarray:
        """Rank directory: each plane's set-bit count before every 64-bit word, then its total. Not persisted."""
        return np.pad(
            np.bitwise_count(self.planes).cumsum(axis=1, dtype=np.int64),
            ((0, 0), (1, 0)),
        )

    def _zeros(self, level: int) -> int:
        return self.size - self._ones_before[level, -1]

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[level, positions >> 6] + np.bitwise_count(
            self.planes[level, positions >> 6] & mask
        )

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        num_ones = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + num_ones, positions - num_ones)

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank in ``ranks``."""
        ones_before = self._ones_before[level, :-1]
        word_ranks = (
            ones_before if bit else 64 * np.arange(len(ones_before)) - ones_before
        )
        positions = 64 * (np.searchsorted(word_ranks, ranks, "right") - 1)
        for step in (32, 16, 8, 4, 2, 1):
            num_ones = self._rank(level, positions + step)
            positions += step * (
                (num_ones if bit else positions + step - num_ones) <= ranks
            )
        return positions


register_module_by_value(__name__)
