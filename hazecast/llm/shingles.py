"""Word shingles as sorted 64-bit hashes, and their MinHash signatures."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hazecast.llm.batches import split_words
from hazecast.operators.tasks import register_module_by_value

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of hash products compared per chunk, small enough to fit in the CPU cache.
_RANKED = 1 << 17


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct hashed shingles of ``width`` words, after ASCII lowercasing.

    A shorter text yields a single shingle, or none if it has no words.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = word_hashes.take(words.indices.to_numpy())
    shingle_hashes = _hash_shingles(word_hashes, width)
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            yield _hash_shingles(word_hashes[start:end], max(1, end - start))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    shingle_hashes = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
    for offset in range(width):
        shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
        shingle_hashes *= _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> np.uint64(29)
    return shingle_hashes


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each defining one MinHash permutation."""
    return (
        np.random.default_rng(seed).integers(1 << 32, size=(count, 1), dtype=np.uint32)
        | 1
    )


def compute_minhash_signature(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the minimum shingle under each permutation.

    The probability that two sets match at a given position equals their Jaccard similarity.
    """
    keys = (shingles >> np.uint64(32)).astype(np.uint32) | 1
    chunk_size = max(1, _RANKED // len(shingles))
    min_idx = [
        (multipliers[i : i + chunk_size] * keys).argmin(axis=1)
        for i in range(0, len(multipliers), chunk_size)
    ]
    return shingles[np.concatenate(min_idx)]


register_module_by_value(__name__)
