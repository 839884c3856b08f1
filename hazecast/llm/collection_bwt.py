"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of many short strings.

This is the construction of Bauer, Cox and Rosone (2013) with the LCP extension of Cox, Garofalo, Rosone and Sciortino
(2016). Columns are processed from last to first, and each pass inserts one more suffix of every string in sorted
order. Suffixes are never compared: the position and LCP values of a new suffix are derived from the partial transform.
Between passes, partial results are spilled to a file that is only read and written sequentially.
"""

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from hazecast.llm.batches import lengths_to_offsets, flatten_string_bytes
from hazecast.operators.tasks import register_module_by_value


class Collection:
    """Strings of at least ``length`` bytes whose suffixes are sorted together. LCP values are capped at ``length``.

    ``bwt`` holds the symbol preceding each sorted suffix. ``lcp`` holds each suffix's common prefix length with its
    predecessor, plus a trailing zero. Every string has its own empty suffix, so prefixes never cross string boundaries.
    """

    def __init__(self, strings: pa.Array, length: int):
        self.length, self.size = length, 0
        self._symbols, offsets = flatten_string_bytes(strings)
        self._window_bounds = lengths_to_offsets(np.diff(offsets) - length + 1)
        self._longest_first = np.argsort(-np.diff(offsets), kind="stable")
        self._starts, self._lengths = (
            offsets[self._longest_first],
            np.diff(offsets)[self._longest_first],
        )
        self._newest = np.empty(0, np.intp)
        self.columns = int(self._lengths[0])

    def insert(
        self, column: int, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``bwt`` and ``lcp`` with the suffixes at ``column`` added. They must hold all shorter suffixes."""
        num_extended = len(self._newest)
        num_active = np.count_nonzero(self._lengths >= column)
        self.size += num_active
        new_ranks = np.arange(num_active)
        is_old = np.ones(self.size, bool)
        new_bwt = np.empty(self.size, np.uint8)
        new_lcp = np.zeros(self.size + 1, lcp.dtype)
        if num_extended:
            # Empty suffixes sort first. The others are ordered by their first symbol, then by their tail.
            tail_ranks = np.argsort(bwt, kind="stable")
            is_latest = np.zeros(len(bwt), bool)
            string_ids = np.empty(len(bwt), np.int32)
            is_latest[self._newest], string_ids[self._newest] = (
                True,
                new_ranks[:num_extended],
            )
            indices = np.flatnonzero(is_latest.take(tail_ranks))[::-1]
            new_ranks[string_ids[tail_ranks[indices]]] = num_active + indices
            is_old[new_ranks] = False
            new_bwt[is_old], new_lcp[:-1][is_old] = bwt, lcp[:-1]
            new_lcp[num_active + indices], new_lcp[num_active + indices + 1] = (
                self._shared(bwt, lcp, tail_ranks, indices)
            )
        new_bwt[new_ranks] = (
            self._symbols[self._starts[:num_active] + column - 1] if column else 0
        )
        self._newest = new_ranks
        return new_bwt, new_lcp

    def _shared(
        self,
        bwt: np.ndarray,
        lcp: np.ndarray,
        tail_ranks: np.ndarray,
        indices: np.ndarray,
    ) -> list[np.ndarray]:
        """Return each new suffix's LCP with its predecessor and successor: 1 + the tails' LCP if first symbols match."""
        neighbors = tail_ranks.take(indices[:, None] + np.arange(-1, 2), mode="clip")
        same_symbol = bwt.take(neighbors) == bwt.take(neighbors[:, 1:2])
        neighbors = np.where(same_symbol, neighbors, neighbors[:, 1:2])
        prefix_lengths = (
            np.minimum(np.minimum.reduceat(lcp, neighbors.ravel() + 1), self.length - 1)
            + 1
        )
        return [
            prefix_lengths[side::3] * (neighbors[:, side] < neighbors[:, side + 1])
            for side in (0, 1)
        ]

    def window_classes(self, bwt: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return a flat array of class IDs, one per window, from the final arrays. Identical windows share an ID.

        Suffixes that start with the same window are adjacent. The inverse transform maps each suffix of a string
        to the next shorter one, which recovers the required part of the suffix array.
        """
        proper_suffixes = np.delete(np.arange(len(bwt)), self._newest)
        tail_ranks = proper_suffixes[np.argsort(bwt[proper_suffixes], kind="stable")]
        class_by_rank = np.cumsum(lcp < self.length, dtype=np.int32)
        classes = np.empty(self._window_bounds[-1], np.int32)
        starts = self._window_bounds[self._longest_first]
        ranks = self._newest
        for offset in range(self.columns - self.length + 1):
            ranks = ranks[: np.count_nonzero(self._lengths >= self.length + offset)]
            classes[starts[: len(ranks)] + offset] = class_by_rank[ranks]
            ranks = tail_ranks[ranks - len(self._newest)]
        return classes


def build_transforms(
    collections: Sequence[Collection], scratch_dir: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the final ``bwt`` and ``lcp`` of each collection, keeping only one collection's arrays in memory.

    All collections share one spill file per pass. The files are written to a new subdirectory of ``scratch_dir``,
    a path or URI that PyArrow can write to, and are deleted after they are read.
    """
    fs, base_dir = FileSystem.from_uri(scratch_dir.replace("s3a://", "s3://", 1))
    spill_dir = f"{base_dir}/transforms-{uuid.uuid4().hex}"
    fs.create_dir(spill_dir)
    last_column = max(collection.columns for collection in collections)
    try:
        fs.open_output_stream(f"{spill_dir}/{last_column + 1}").close()
        for column in range(last_column, -1, -1):
            input_path, output_path = (
                f"{spill_dir}/{column + 1}",
                f"{spill_dir}/{column}",
            )
            with fs.open_input_stream(input_path) as source, fs.open_output_stream(
                output_path
            ) as sink:
                for collection in collections:
                    if collection.columns >= column:
                        sink.writelines(
                            collection.insert(column, *_read(source, collection))
                        )
            fs.delete_file(input_path)
        with fs.open_input_stream(f"{spill_dir}/0") as source:
            yield from (_read(source, collection) for collection in collections)
    finally:
        fs.delete_dir(spill_dir)


def _read(
    source: pa.NativeFile, collection: Collection
) -> tuple[np.ndarray, np.ndarray]:
    arrays = np.empty(collection.size, np.uint8), np.zeros(
        collection.size + 1, np.min_scalar_type(collection.length)
    )
    for array in arrays if collection.size else ():
        if source.readinto(array) != array.nbytes:
            raise OSError("the file of a partial transform ends early")
    return arrays


register_module_by_value(__name__)
