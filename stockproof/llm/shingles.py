"""Word shingling and MinHash signatures for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockproof.llm.batches import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    expand_counts,
    flatten,
    is_whitespace,
    find_marked_runs,
    mix64,
    hash_spans,
)


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per shingle of ``shingle_size`` lowercased words, and the bounds of each text's hashes.

    Words are split on ASCII whitespace. A shorter or empty text yields a single shingle containing all its words.
    """
    data, bounds = flatten(pc.utf8_lower(texts))
    starts, ends = find_marked_runs(~is_whitespace(data), bounds)
    word_counts = np.diff(np.searchsorted(starts, bounds))
    padded_bounds = sizes_to_bounds(np.maximum(word_counts, shingle_size))
    word_hashes = np.zeros(padded_bounds[-1], np.uint64)
    text_idx, positions = expand_counts(word_counts)
    word_hashes[padded_bounds[text_idx] + positions] = hash_spans(data, starts, ends)

    rolling_hashes = word_hashes
    for offset in range(1, shingle_size):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[offset:]
    shingle_counts = np.diff(padded_bounds) - shingle_size + 1
    text_idx, positions = expand_counts(shingle_counts)
    return mix64(rolling_hashes[padded_bounds[text_idx] + positions]), sizes_to_bounds(
        shingle_counts
    )


def min_hashes(shingles: np.ndarray, bounds: np.ndarray, num_hashes: int) -> np.ndarray:
    """Return a MinHash signature of ``num_hashes`` 16-bit values per text.

    Two signatures match at a given position with probability equal to the texts' Jaccard similarity.
    """
    keys = (shingles >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minimums = np.column_stack(
        [
            np.minimum.reduceat(keys * multiplier, bounds[:-1])
            for multiplier in multipliers
        ]
    )
    return (minimums ^ (minimums >> 16)).astype(np.uint16)
