"""Context-triggered piecewise hashing (fuzzy hashing): short fingerprints that stay similar when a text is edited.

A rolling hash of the last seven bytes sets the chunk boundaries, so an edit only affects nearby boundaries. Each
chunk contributes one signature character. See Kornblum, "Identifying almost identical files using context triggered
piecewise hashing", 2006. The hash functions are custom, so the fingerprints are not compatible with other tools.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stockproof.llm.batches import (
    SLICE_BYTES,
    sliding_uint64,
    flatten,
    mix64,
    apply_text_udf,
    hash_spans,
    unflatten,
)

WINDOW_BYTES = 7
MIN_PIECES, USUAL_PIECES, MAX_PIECES = 16, 64, 128
BASE64_ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8
)

# Block sizes are 2**level bytes. A position ends a chunk at every level up to its hash's trailing zero count.
MIN_LEVEL = 2
_NUM_LEVELS = 66


def fingerprint(text: Column | str) -> Column:
    """Fingerprint all UTF-8 bytes of a text as ``block size:signature:signature at twice the block size``.

    The block size is the smallest at which a text of that length is expected to have at most ``USUAL_PIECES`` chunks.
    It is lowered if there are too few, and raised if there are over ``MAX_PIECES``, so signatures are never
    truncated. Identical texts have identical fingerprints. A null or empty text yields ``4::``.
    """
    return apply_text_udf(_compute_fingerprints, "string", text)


def fingerprint_similarity(
    left: Column | str, right: Column | str, min_common_run: int = 3
) -> Column:
    """Score the similarity of two fingerprints from 0 to 1, or return null if either is null.

    The score is one minus the edit distance (insertions and deletions) of two signatures over their total length,
    maximized over the block sizes the fingerprints share. Identical fingerprints score 1. Those without a common
    block size, or without ``min_common_run`` consecutive chunks in common, score 0.
    """

    @arrow_udf("double")
    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [
                None if None in pair else _compute_similarity(*pair, min_common_run)
                for pair in pairs
            ],
            pa.float64(),
        )

    return compare(left, right)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    data, bounds = flatten(texts)
    starts, levels = _find_trigger_points(data)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds))
    )
    in_bounds = starts + WINDOW_BYTES < bounds[1:][text_indices]
    starts, text_indices, levels = (
        starts[in_bounds],
        text_indices[in_bounds],
        levels[in_bounds],
    )

    level_counts = np.bincount(
        text_indices * _NUM_LEVELS + levels, minlength=len(texts) * _NUM_LEVELS
    ).reshape(-1, _NUM_LEVELS)
    cut_counts = np.cumsum(level_counts[:, ::-1], axis=1)[:, ::-1]
    target_levels = np.ceil(
        np.log2(np.maximum(np.diff(bounds) / USUAL_PIECES, 1))
    ).astype(int)
    max_levels = np.argmax(cut_counts < MIN_PIECES, axis=1) - 1
    min_levels = np.argmax(cut_counts < MAX_PIECES, axis=1)
    block_levels = np.maximum(
        np.minimum(target_levels, max_levels), np.maximum(min_levels, MIN_LEVEL)
    )
    relative_levels = levels - block_levels[text_indices]
    fine, coarse = (
        _build_signatures(
            data, bounds, starts[relative_levels >= offset] + WINDOW_BYTES
        )
        for offset in (0, 1)
    )
    return pa.array(
        [
            f"{1 << level}:{sig1}:{sig2}"
            for level, sig1, sig2 in zip(block_levels.tolist(), fine, coarse)
        ]
    )


def _find_trigger_points(
    data: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and levels of the windows that can end a chunk.

    Only ``slice_bytes`` hashes are held in memory at a time.
    """
    starts, levels = [], []
    for offset in range(0, len(data) + 1, slice_bytes):
        windows = sliding_uint64(data[offset : offset + slice_bytes + WINDOW_BYTES])[
            :slice_bytes
        ]
        rolling_hashes = mix64(windows << 8 * (8 - WINDOW_BYTES) | 1)
        positions = np.flatnonzero(rolling_hashes & (2**MIN_LEVEL - 1) == 0)
        hashes = rolling_hashes[positions]
        starts.append(offset + positions)
        levels.append(np.bitwise_count(~hashes & (hashes - 1)))
    return np.concatenate(starts), np.concatenate(levels)


def _build_signatures(
    data: np.ndarray, bounds: np.ndarray, cut_points: np.ndarray
) -> list[str]:
    chunk_bounds = np.union1d(bounds, cut_points)
    chars = BASE64_ALPHABET[
        hash_spans(data, chunk_bounds[:-1], chunk_bounds[1:]) % len(BASE64_ALPHABET)
    ]
    return (
        unflatten(chars, np.searchsorted(chunk_bounds, bounds))
        .cast(pa.string())
        .to_pylist()
    )


def _compute_similarity(left: str, right: str, min_common_run: int) -> float:
    if left == right:
        return 1.0
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    scores = [
        1
        - edit_distance(left_sigs[size], right_sigs[size])
        / (len(left_sigs[size]) + len(right_sigs[size]))
        for size in left_sigs.keys() & right_sigs.keys()
        if _has_common_substring(left_sigs[size], right_sigs[size], min_common_run)
    ]
    return max(scores, default=0.0)


def _parse_fingerprint(serialized: str) -> dict[int, str]:
    block_size, fine, coarse = serialized.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _has_common_substring(left: str, right: str, length: int) -> bool:
    return any(
        left[start : start + length] in right for start in range(len(left) - length + 1)
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion distance between two strings with the bit-parallel method of Hyyrö (2004)."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()
