"""Sets of word shingles and their MinHash signatures, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aulario.llm import arrays

# Texts are taken in chunks whose shingles fit a processor's cache.
CHUNK_BYTES = 2**19


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles, with A to Z in lower case.

    A text with fewer than ``width`` words is one shingle, and one without words has none.
    """
    words = arrays.tokenize_whitespace(pc.ascii_lower(texts))
    sizes = np.diff(words.offsets)
    offsets = arrays.sizes_to_offsets(np.maximum(sizes, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], sizes)] = words.hashes()
    shingles = arrays.window_hashes(padded, width)
    ends = np.where(sizes > 0, offsets[1:] - width + 1, offsets[:-1])
    return [
        _sorted_unique(shingles[start:end])
        for start, end in zip(offsets.tolist(), ends.tolist())
    ]


def compute_minhash_signatures(
    sets: list[np.ndarray], size: int, seed: int
) -> np.ndarray:
    """Each set's least element under ``size`` permutations, a row for each. Empty sets get 0."""
    sizes = np.array([len(elements) for elements in sets])
    elements = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = arrays.sizes_to_offsets(sizes)[:-1][sizes > 0]
    odd_factors = (
        np.random.default_rng(seed).integers(2**32, size=size, dtype=np.uint32) | 1
    )
    least = np.zeros((size, len(sets)), np.uint64)
    least[:, sizes > 0] = [
        np.minimum.reduceat(elements * factor, starts) for factor in odd_factors
    ]
    return least


def are_similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets have a Jaccard similarity of at least ``percent``."""
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return shared > 0 and 100 * shared >= percent * (len(left) + len(right) - shared)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[arrays.changes(values)]
