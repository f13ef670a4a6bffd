"""Vectorized text processing within a task, using size-bounded slices of Arrow arrays as flat NumPy buffers."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Intermediate arrays can be tens of times larger than the input slice.
SLICE_BYTES = 1 << 18

# Added to each row's size to cap the number of rows per slice when texts are very short.
_ROW_OVERHEAD_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and malformed UTF-8 with the replacement character."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Compute one result per text in an Arrow UDF. ``func`` receives non-empty slices of whole, non-null texts."""

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slice_by_bytes(batch))

    return process_batches(sanitize_text(text))


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole string or binary values, each exceeding ``limit`` bytes by at most one value."""
    for start, stop in chunk_ranges(
        pc.binary_length(values).to_numpy() + _ROW_OVERHEAD_BYTES, limit
    ):
        yield values[start:stop]


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive items whose sizes sum to approximately ``limit``."""
    chunk_starts = np.flatnonzero(
        run_start_mask(sizes_to_bounds(sizes + 1)[:-1] // limit)
    )
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets, where value ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a list array from flat values, using ``bounds`` as the offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand item ``i`` into ``counts[i]`` entries and return each entry's item index and 0-based index in the item."""
    item_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        item_indices,
        np.arange(len(item_indices)) - sizes_to_bounds(counts)[item_indices],
    )


def find_marked_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values in ``mask``, splitting runs at ``bounds``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]`` that depends only on the span's bytes."""
    sizes = ends - starts
    chunk_counts = (sizes + 7) >> 3
    span_indices, chunk_indices = expand_counts(chunk_counts)
    byte_offsets = starts[span_indices] + (chunk_indices << 3)
    excess_bits = (np.maximum(byte_offsets + 8 - ends[span_indices], 0) << 3).astype(
        np.uint64
    )
    chunk_hashes = mix64(
        (sliding_uint64(data)[byte_offsets] << excess_bits)
        + (chunk_indices + 1).astype(np.uint64) * GOLDEN_RATIO_64
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chunk_hashes)])
    return mix64(
        np.diff(prefix_sums[sizes_to_bounds(chunk_counts)]) + sizes.astype(np.uint64)
    )
