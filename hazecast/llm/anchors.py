"""Split texts into short overlapping segments so that identical windows fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-width substrings, which depends only on the window's
content. Adjacent windows usually share an anchor and are grouped into one segment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hazecast.llm.batches import flatten_string_bytes
from hazecast.operators.tasks import register_module_by_value

# Number of windows hashed per chunk, sized so that the hashes fit in the CPU cache.
_CHUNK_SIZE = 1 << 15

# The anchor never changes in periodic text, so start a new segment after roughly this many windows.
_PERIODIC_WINDOWS = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays of each segment's source row, byte offset in that text, window count and anchor.

    ``weight`` counts the occurrences of the anchor in the segment. A duplicated window implies two occurrences, so
    if an anchor's weights sum to 1, all of its windows are unique.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    weight: np.ndarray

    def where(self, mask: np.ndarray) -> "Segments":
        return Segments(*(field[mask] for field in self))


def segment_by_anchors(texts: pa.Array, length: int, width: int) -> Segments:
    """Return segments that cover each ``length``-byte window exactly once, using ``width``-byte anchors."""
    symbols, offsets = flatten_string_bytes(texts)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for base in range(0, len(symbols) - length + 1, _CHUNK_SIZE):
        hashes = _substring_hashes(
            symbols[base : base + _CHUNK_SIZE + length - 1], width
        )
        minima = _sliding_minimum(hashes, length - width + 1)
        is_new_anchor = np.append(
            True,
            (minima[1:] != minima[:-1]) | (minima[:-1] == hashes[: len(minima) - 1]),
        )
        is_new_anchor[
            offsets[slice(*np.searchsorted(offsets, [base, base + len(minima)]))] - base
        ] = True
        positions = np.flatnonzero(is_new_anchor)
        starts.append(positions + base)
        anchors.append(minima[positions])
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    row = np.searchsorted(offsets, start, "right") - 1
    is_segment_start = np.ones(len(start), bool)
    is_segment_start[1:] = (
        (anchor[1:] != anchor[:-1])
        | (np.diff(row) > 0)
        | (np.diff(start // _PERIODIC_WINDOWS) > 0)
    )
    weight = np.diff(np.flatnonzero(is_segment_start), append=len(is_segment_start))
    row = row[is_segment_start]
    start = start[is_segment_start]
    anchor = anchor[is_segment_start]
    windows = np.minimum(
        np.diff(start, append=len(symbols)), offsets[row + 1] - length + 1 - start
    )
    return Segments(row, start - offsets[row], windows, anchor, weight).where(
        windows > 0
    )


def _substring_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width``-byte substring by repeatedly combining the hashes of two shorter substrings."""
    span = 8 if width >= 8 else 1
    hashes = np.ndarray(
        len(symbols) - span + 1, f"<u{span}", symbols, strides=1
    ).astype(np.uint64)
    while span < width:
        step = min(span, width - span)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    return (hashes * _HASH_MULTIPLIER).view(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


register_module_by_value(__name__)
