"""Exact substring deduplication across documents, using a sharded suffix array.

A *window* is a substring of ``length`` bytes, and its *anchor* is its minimizer: the minimum hash of its n-grams.
Equal windows have equal anchors, so suffixes can be partitioned into *shards* by anchor and each shard sorted
independently. Adjacent windows usually share an anchor, and are shuffled together as one *piece* of text.

Documents are hash-partitioned into *blocks*, which exchange messages with the shards in two rounds:

1. Blocks count their anchors, and shards return those that occur more than once. All other windows are unique.
2. Blocks send the pieces for those anchors. Shards sort the suffixes and return the duplicate spans.

Hashes are used only for partitioning. Duplicates are confirmed by comparing bytes.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from stockproof.llm.batches import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    sizes_to_bounds,
    sliding_uint64,
    expand_counts,
    flatten,
    to_list_array,
    find_marked_runs,
    mix64,
    run_start_mask,
    hash_spans,
    chunk_ranges,
    to_struct_array,
    unflatten,
)
from stockproof.llm.suffix_array import GRAM_BYTES, prefix_changes, build_suffix_array

BLOCK_BYTES = 4 << 20
HOT_ANCHOR_THRESHOLD = 1 << 14

_SENTINEL_ID = np.iinfo(np.int64).max

# A message is one row sent between a block and a shard. Entries are stored as parallel arrays, and text is compressed.
_COUNTS_SCHEMA = "receiver int, sender int, tag array<int>, pieces array<int>"
_SHARED_SCHEMA = "receiver int, sender int, tag array<int>, is_hot array<boolean>"
_SPANS_SCHEMA = "receiver int, sender int, start array<int>, size array<int>"
_PIECES_SCHEMA = f"{_SPANS_SCHEMA}, is_sent array<boolean>, tag array<int>, doc_id array<long>, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_pieces: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Matches are found in the original input and may overlap, but never cross a document boundary. Returns one row
    per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` UTF-8 byte spans (end exclusive) and the ``kept``
    bytes, which may contain partial characters if a span boundary falls inside one.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and null ids sort
    last. Columns other than ``doc_id`` and ``text`` are ignored.

    Args:
        block_bytes: Approximate amount of text a task loads at a time. Larger documents are not split.
        hot_pieces: Skew threshold. An anchor with at least this many pieces has its windows spread over all shards.
    """
    if length < GRAM_BYTES:
        raise ValueError(f"length must be at least {GRAM_BYTES}")
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), content.alias("content")
    )
    total_bytes = texts.agg(F.sum(F.length("content") + length)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    search = _DuplicateSearch(length, num_blocks, hot_pieces)

    # All three consumers of the blocks reuse the same shuffle output.
    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "content"), lit(num_blocks)).cast("int")
    )
    blocks = blocks.groupBy(col("block"))
    counts = blocks.applyInArrow(
        lambda rows: search.count_anchors(rows), _COUNTS_SCHEMA
    ).groupBy("receiver")
    shared = counts.applyInArrow(
        lambda msgs: search.find_shared_anchors(msgs), _SHARED_SCHEMA
    ).groupBy("receiver")
    pieces = blocks.cogroup(shared).applyInArrow(
        lambda rows, msgs: search.cut_pieces(rows, msgs), _PIECES_SCHEMA
    )
    spans = pieces.groupBy("receiver").applyInArrow(
        lambda msgs: search.find_repeats(msgs), _SPANS_SCHEMA
    )
    return blocks.cogroup(spans.groupBy("receiver")).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


class _Block:
    """A block's documents, concatenated in a deterministic order so that offsets are stable across reads."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("content", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.data, self.bounds = flatten(rows["content"].combine_chunks())

    def doc_id_at(self, offsets: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(_SENTINEL_ID).to_numpy()[
            np.searchsorted(self.bounds, offsets, "right") - 1
        ]

    def bytes_at(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for lo, hi in chunk_ranges(sizes, SLICE_BYTES):
            span_idx, offsets = expand_counts(sizes[lo:hi])
            chunks.append(
                unflatten(
                    self.data[starts[lo:hi][span_idx] + offsets],
                    sizes_to_bounds(sizes[lo:hi]),
                )
            )
        return pa.concat_arrays(chunks)


@dataclass(frozen=True)
class _DuplicateSearch:
    """Per-block and per-shard stages of the search. An *address* is a shard id followed by a 32-bit tag."""

    length: int
    shards: int
    hot_pieces: int

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        addresses, counts = np.unique(self._pieces(block)[0], return_counts=True)
        return _pack_messages(
            block.number,
            addresses >> 32,
            tag=addresses.astype(np.int32),
            pieces=counts.astype(np.int32),
        )

    def find_shared_anchors(self, messages: pa.Table) -> pa.Table:
        counts = _unpack_messages(messages)
        tags = counts["tag"].to_numpy()
        anchor_idx = np.unique(tags, return_inverse=True)[1]
        totals = np.bincount(anchor_idx, counts["pieces"].to_numpy())[anchor_idx]
        is_shared = totals > 1
        shard = messages["receiver"][0].as_py()
        blocks = counts["sender"].to_numpy()
        return _pack_messages(
            shard,
            blocks[is_shared],
            tag=tags[is_shared],
            is_hot=totals[is_shared] >= self.hot_pieces,
        )

    def cut_pieces(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit the pieces of shared anchors. Duplicates of an earlier document in the block are sent as spans only."""
        block = _Block(rows)
        addresses, starts, sizes = self._shared_pieces(
            block, _unpack_messages(messages)
        )
        pieces = block.bytes_at(starts, sizes)
        doc_ids = block.doc_id_at(starts)
        codes = pieces.dictionary_encode().indices.to_numpy()
        is_first = doc_ids == _min_per_group(codes, doc_ids)[codes]
        outgoing = _pack_messages(
            block.number,
            np.where(is_first, addresses >> 32, block.number),
            start=starts.astype(np.int32),
            size=sizes.astype(np.int32),
            is_sent=is_first,
            tag=addresses.astype(np.int32) * is_first,
            doc_id=doc_ids * is_first,
            text=pc.if_else(is_first, pieces, b""),
        )
        return outgoing.drop_columns("text").append_column(
            "text", _compress_pieces(outgoing["text"].chunk(0))
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Find a shard's duplicate spans by sorting its suffixes in batches of a few thousand anchors."""
        entries = _unpack_messages(messages.drop_columns("text"))
        spans = [
            entries.select(["sender", "start", "size"]).filter(
                pc.invert(entries["is_sent"])
            )
        ]
        sent = entries.filter(entries["is_sent"])
        text = np.frombuffer(
            b"".join(map(zstandard.decompress, messages["text"].to_pylist())), np.uint8
        )
        pieces = sent.append_column(
            "piece", unflatten(text, sizes_to_bounds(sent["size"].to_numpy()))
        ).sort_by("tag")
        anchor_bounds = np.append(
            np.flatnonzero(run_start_mask(pieces["tag"].to_numpy())), len(pieces)
        )
        for lo, hi in chunk_ranges(np.diff(anchor_bounds), SLICE_BYTES // self.length):
            spans.append(
                self._repeated_spans(pieces[anchor_bounds[lo] : anchor_bounds[hi]])
            )
        blocks, starts, sizes = (
            column.to_numpy() for column in pa.concat_tables(spans).columns
        )
        return _pack_messages(
            messages["receiver"][0].as_py(), blocks, start=starts, size=sizes
        )

    def _repeated_spans(self, pieces: pa.Table) -> pa.Table:
        """Return spans that also occur under a smaller ``doc_id``. Equal windows are adjacent in the suffix array."""
        encoded = pieces["piece"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        doc_ids = pieces["doc_id"].to_numpy()
        data, bounds = flatten(encoded.dictionary)
        code_at = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))

        suffixes = build_suffix_array(data, self.length)
        suffixes = suffixes[suffixes + self.length <= bounds[1:][code_at[suffixes]]]
        run_idx = np.cumsum(prefix_changes(data, suffixes, self.length)) - 1
        min_doc_ids = np.empty(len(data), np.int64)
        min_doc_ids[suffixes] = _min_per_group(
            run_idx, _min_per_group(codes, doc_ids)[code_at[suffixes]]
        )[run_idx]

        num_windows = pieces["size"].to_numpy() - self.length + 1
        piece_idx, offsets = expand_counts(num_windows)
        lo, hi = find_marked_runs(
            min_doc_ids[bounds[codes[piece_idx]] + offsets] < doc_ids[piece_idx],
            sizes_to_bounds(num_windows),
        )
        return pa.table(
            {
                "sender": pieces["sender"].take(piece_idx[lo]),
                "start": (
                    pieces["start"].to_numpy()[piece_idx[lo]] + offsets[lo]
                ).astype(np.int32),
                "size": (hi - lo + self.length - 1).astype(np.int32),
            }
        )

    def _shared_pieces(
        self, block: _Block, shared: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the addresses, starts and sizes of pieces with a shared anchor.

        To avoid skew, each window of a hot anchor becomes its own piece, addressed by a hash of all its bytes.
        """
        addresses, starts, num_windows = self._pieces(block)
        shared_addresses = shared["sender"].to_numpy().astype(np.int64) << 32 | shared[
            "tag"
        ].to_numpy().view(np.uint32)
        is_hot = shared["is_hot"].to_numpy()
        cold, hot = (
            np.asarray(pc.is_in(addresses, pa.array(shared_addresses[mask])))
            for mask in (~is_hot, is_hot)
        )
        piece_idx, offsets = expand_counts(num_windows[hot])
        hot_starts = starts[hot][piece_idx] + offsets
        hot_addresses = [
            self._address(hash_spans(block.data, chunk, chunk + self.length))
            for chunk in np.array_split(
                hot_starts, len(hot_starts) * self.length // SLICE_BYTES + 1
            )
        ]
        sizes = (
            np.concatenate([num_windows[cold], np.ones_like(hot_starts)])
            + self.length
            - 1
        )
        return (
            np.concatenate([addresses[cold], *hot_addresses]),
            np.concatenate([starts[cold], hot_starts]),
            sizes,
        )

    def _pieces(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split a block into pieces of at most ``length`` windows. Return their addresses, starts and window counts."""
        chunks = []
        for slice_start in range(0, len(block.data) + 1, SLICE_BYTES):
            # Slices overlap by length - 1 bytes, so each window is fully contained in exactly one slice.
            bounds = np.unique(
                np.clip(
                    block.bounds,
                    slice_start,
                    slice_start + SLICE_BYTES + self.length - 1,
                )
            )
            anchors = _compute_anchors(
                block.data[bounds[0] : bounds[-1]], bounds - bounds[0], self.length
            )
            run_starts = np.flatnonzero(run_start_mask(anchors))
            num_windows = np.diff(run_starts, append=len(anchors)) * (
                anchors[run_starts] != 0
            )
            run_idx, piece_idx = expand_counts(-(-num_windows // self.length))
            offsets = piece_idx * self.length
            starts = run_starts[run_idx] + offsets
            chunks.append(
                (
                    self._address(anchors[starts]),
                    bounds[0] + starts,
                    np.minimum(num_windows[run_idx] - offsets, self.length),
                )
            )
        return tuple(map(np.concatenate, zip(*chunks)))

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % np.uint64(self.shards << 32)).astype(np.int64)


def _compute_anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor of the window at each offset, or 0 if no window fits. N-grams are about half a window long."""
    words = (
        sliding_uint64(np.concatenate([data, np.zeros(length - 1, np.uint8)]))
        * GOLDEN_RATIO_64
    )
    words ^= words >> 32
    gram_bytes = max(length // 16, 1) * 8
    hashes = words
    for offset in range(8, gram_bytes, 8):
        hashes = hashes[:-8] * GOLDEN_RATIO_64 + words[offset:]
    num_covered = 1
    num_grams = length - gram_bytes + 1
    while num_covered < num_grams:
        step = min(num_covered, num_grams - num_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered += step
    anchors = hashes[: len(data)] | 1
    doc_idx, tail_offsets = expand_counts(np.minimum(np.diff(bounds), length - 1))
    anchors[bounds[1:][doc_idx] - 1 - tail_offsets] = 0
    return anchors


def _remove_spans(rows: pa.Table, messages: pa.Table) -> pa.Table:
    block = _Block(rows)
    spans = _unpack_messages(messages)
    span_ends = np.zeros(len(block.data), np.int32)
    span_ends[spans["start"].to_numpy()] = (
        spans["start"].to_numpy() + spans["size"].to_numpy()
    )
    is_removed = np.maximum.accumulate(span_ends, out=span_ends) > np.arange(
        len(span_ends), dtype=np.int32
    )

    starts, ends = find_marked_runs(is_removed, block.bounds)
    span_bounds = np.searchsorted(starts, block.bounds)
    doc_starts = np.repeat(block.bounds[:-1], np.diff(span_bounds))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds),
            "removed": to_list_array(
                to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
                span_bounds,
            ),
            "kept": unflatten(
                block.data[~is_removed],
                block.bounds - sizes_to_bounds(ends - starts)[span_bounds],
            ),
        }
    )


def _min_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group. Group ids are zero-based."""
    minimums = np.full(groups.max(initial=0) + 1, _SENTINEL_ID)
    np.minimum.at(minimums, groups, values)
    return minimums


def _pack_messages(
    sender: int, receivers: np.ndarray, **entries: np.ndarray | pa.Array
) -> pa.Table:
    """Pack entries into one row per receiver to reduce per-row shuffle overhead."""
    order = np.argsort(receivers, kind="stable")
    starts = np.flatnonzero(run_start_mask(receivers[order]))
    bounds = np.append(starts, len(order))
    headers = {
        "receiver": receivers[order[starts]].astype(np.int32),
        "sender": np.full(len(starts), sender, np.int32),
    }
    return pa.table(
        headers
        | {
            name: to_list_array(values.take(order), bounds)
            for name, values in entries.items()
        }
    )


def _compress_pieces(piece_lists: pa.Array) -> pa.Array:
    """Compress each list of pieces into one Zstandard frame, far smaller than with shuffle compression alone."""
    data, bounds = flatten(piece_lists.values)
    compressor = zstandard.ZstdCompressor(level=1)
    list_bounds = bounds[piece_lists.offsets.to_numpy()]
    return pa.array(
        [compressor.compress(data[start:end]) for start, end in pairwise(list_bounds)],
        pa.binary(),
    )


def _unpack_messages(messages: pa.Table) -> pa.Table:
    """Unpack messages into one row per entry, with its ``sender``."""
    packed = messages.drop_columns(["receiver", "sender"])
    senders = np.repeat(
        messages["sender"].to_numpy(), pc.list_value_length(packed[0]).to_numpy()
    )
    return pa.table(
        {"sender": senders}
        | {name: pc.list_flatten(packed[name]) for name in packed.column_names}
    )
