"""Suffix array construction by bucket-pointer refinement, for a single task's partition of a corpus.

See Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007.
"""

import numpy as np

from stockproof.llm.batches import sliding_uint64, run_start_mask

GRAM_BYTES = 8

# Buckets are refined in batches of about this many suffixes. Each batch reuses the pointers refined by earlier ones.
WAVE_SUFFIXES = 1 << 14


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes. The input is zero-padded.

    Suffixes are first bucketed by their leading q-gram, and each has a pointer to the first slot of its bucket. Each
    bucket is then sorted by the pointers of the suffixes one q-gram ahead, its sub-buckets by those two q-grams
    ahead, and so on. Pointers are updated in place, so a sort key often covers far more than one q-gram.
    """
    size = len(data)
    grams = sliding_uint64(data).byteswap()
    suffixes = np.argsort(grams)
    pointers = np.full(size + depth, -1)

    def split_buckets(slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Start a new bucket at each key change, and return the slots of buckets with more than one suffix."""
        is_bucket_start = run_start_mask(sorted_keys)
        pointers[suffixes[slots]] = np.maximum.accumulate(slots * is_bucket_start)
        return slots[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    def refine_buckets(slots: np.ndarray, offset: int) -> None:
        if len(slots) and offset < depth:
            members = suffixes[slots]
            keys = pointers[members] * (size + 1) + pointers[members + offset]
            order = np.argsort(keys)
            suffixes[slots] = members[order]
            refine_buckets(split_buckets(slots, keys[order]), offset + GRAM_BYTES)

    unsorted = split_buckets(np.arange(size), grams[suffixes])
    batch_starts = np.flatnonzero(
        run_start_mask(pointers[suffixes[unsorted]] // WAVE_SUFFIXES)
    )
    for batch in np.split(unsorted, batch_starts[1:]):
        refine_buckets(batch, GRAM_BYTES)
    return suffixes


def prefix_changes(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Flag each suffix whose first ``length`` bytes differ from the previous one's. Requires ``length >= 8``."""
    grams = sliding_uint64(data)
    match_idx = np.arange(1, len(suffixes))
    for offset in (*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES):
        match_idx = match_idx[
            grams[suffixes[match_idx] + offset]
            == grams[suffixes[match_idx - 1] + offset]
        ]
    is_new_prefix = np.ones(len(suffixes), bool)
    is_new_prefix[match_idx] = False
    return is_new_prefix
