"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

The library operates on characters, so its vocabulary maps each byte to a printable character. Decoding inverts that
mapping and concatenates the bytes before decoding them as UTF-8, because a character may span multiple tokens.
"""

import base64
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from stockproof.llm.batches import (
    SLICE_BYTES,
    sizes_to_bounds,
    flatten,
    is_whitespace,
    to_list_array,
    slice_by_bytes,
    chunk_ranges,
    to_struct_array,
    unflatten,
    sanitize_text,
)

# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Target size of the slice of words passed to each tokenizer call.
_TOKENIZER_CALL_BYTES = 1 << 16

# The first two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_WHITESPACE_PREFIXES = (0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380)


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return [
        chr(0x100 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def tokenizer_from_ranks(path: str | Path) -> Tokenizer:
    """Build a tokenizer from a ``.tiktoken`` file with one Base64-encoded token and its rank per line.

    The format has no merge list: adjacent tokens merge if their concatenation is in the vocabulary, lowest rank first.
    """
    byte_to_char = bytes_to_unicode()
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    ranks = {
        "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(ranks, key=ranks.get)
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class ByteBpe:
    """Column functions for a ``.tiktoken`` vocabulary, which is loaded on the driver and broadcast.

    Special token strings are encoded as ordinary text. Inputs are never truncated.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | Path) -> None:
        tokenizer = tokenizer_from_ranks(ranks_path)
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())
        self._token_bytes = spark.sparkContext.broadcast(_token_bytes(tokenizer))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text returns an empty array."""
        return self._encoded(text, "array<int>", lambda ids, token_bytes: ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Return a text's token ``ids`` and the bytes ``decoded`` from them, computed in a single Python worker.

        With ``packed``, the ids use the token file format: little-endian unsigned 32-bit integers.
        """

        def with_decoded(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
            decoded = pa.concat_arrays(list(_decode([ids], token_bytes)))
            if packed:
                ids = unflatten(
                    ids.values.to_numpy().astype("<u4").view(np.uint8),
                    4 * ids.offsets.to_numpy(),
                )
            return to_struct_array(ids=ids, decoded=decoded)

        return self._encoded(
            text,
            f"ids {'binary' if packed else 'array<int>'}, decoded binary",
            with_decoded,
        )

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array is treated as empty; null or unknown ids decode to U+FFFD."""
        token_bytes = self._token_bytes

        @arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _decode(batches, token_bytes.value)

        return decode_ids(ids)

    def decode(self, ids: Column | str) -> Column:
        """Return :meth:`decode_bytes` as a string, replacing incomplete UTF-8 sequences with U+FFFD."""
        return make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def offsets(self, ids: Column | str) -> Column:
        """Return each token's ``start`` and exclusive ``end`` offset in the original text, in code points.

        If a character spans multiple tokens, each token's range covers the whole character.
        """
        token_bytes = self._token_bytes

        @arrow_udf("array<struct<start: long, end: long>>")
        def compute_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for data, token_bounds, row_bounds in _lookup_token_bytes(
                batches, token_bytes.value
            ):
                char_offsets = sizes_to_bounds(data & 0xC0 != 0x80)
                row_starts = np.repeat(
                    char_offsets[token_bounds[row_bounds[:-1]]], np.diff(row_bounds)
                )
                starts = np.maximum(
                    char_offsets[token_bounds[:-1] + 1] - 1 - row_starts, 0
                )
                yield to_list_array(
                    to_struct_array(
                        start=starts, end=char_offsets[token_bounds[1:]] - row_starts
                    ),
                    row_bounds,
                )

        return compute_offsets(ids)

    def _encoded(
        self, text: Column | str, result_type: str, postprocess: Callable[..., pa.Array]
    ) -> Column:
        tokenizer_json = self._definition
        token_bytes = self._token_bytes

        @arrow_udf(result_type)
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = Tokenizer.from_str(tokenizer_json.value)
            token_sizes = np.diff(flatten(token_bytes.value)[1])
            for batch in batches:
                yield from (
                    postprocess(ids, token_bytes.value)
                    for ids in _encode(tokenizer, token_sizes, batch)
                )

        return encode_texts(sanitize_text(text))


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build the id-to-bytes lookup table from the inverse byte mapping, with a final entry for unknown ids."""
    char_to_byte = {
        character: byte for byte, character in enumerate(bytes_to_unicode())
    }
    bytes_by_rank = {
        rank: bytes(map(char_to_byte.get, token))
        for token, rank in tokenizer.get_vocab().items()
    }
    return pa.array(
        [
            bytes_by_rank.get(rank) or "\N{REPLACEMENT CHARACTER}".encode()
            for rank in range(max(bytes_by_rank) + 2)
        ]
    )


def _encode(
    tokenizer: Tokenizer, token_sizes: np.ndarray, batch: pa.Array
) -> Iterator[pa.Array]:
    """Encode each unique word in the batch once, then concatenate the words' token ids for each text."""
    unique_words, word_indices, text_bounds = _deduplicate_words(batch)
    # Dictionary encoding allocates several times the batch size, which Arrow's memory pool would otherwise retain.
    pa.default_memory_pool().release_unused()
    encoded_chunks = (
        _encode_words(tokenizer, token_sizes, words)
        for words in slice_by_bytes(unique_words, _TOKENIZER_CALL_BYTES)
    )
    ids_by_word = pa.chunked_array(
        list(encoded_chunks), pa.list_(pa.int32())
    ).combine_chunks()
    word_offset = 0
    for bounds in text_bounds:
        slice_ids = ids_by_word.take(
            word_indices.slice(word_offset, bounds[-1]).combine_chunks()
        )
        yield to_list_array(slice_ids.values, slice_ids.offsets.to_numpy()[bounds])
        word_offset += bounds[-1]


def _deduplicate_words(
    batch: pa.Array,
) -> tuple[pa.Array, pa.ChunkedArray, list[np.ndarray]]:
    """Return the unique words, the dictionary index of each word in the batch, and the text bounds per slice."""
    parts = [_split_words(texts) for texts in slice_by_bytes(batch)]
    dict_chunks = (
        pa.chunked_array([words for words, _ in parts], pa.string())
        .dictionary_encode()
        .chunks
    )
    unique_words = (
        dict_chunks[-1].dictionary if dict_chunks else pa.array([], pa.string())
    )
    return (
        unique_words,
        pa.chunked_array([chunk.indices for chunk in dict_chunks], pa.int32()),
        [bounds for _, bounds in parts],
    )


def _encode_words(
    tokenizer: Tokenizer, token_sizes: np.ndarray, words: pa.Array
) -> pa.Array:
    """Return each word's token ids from a single tokenizer call, recovering word boundaries from the token sizes."""
    (encoding,) = tokenizer.encode_batch_fast(
        [words.to_pylist()], is_pretokenized=True, add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.int32)
    return to_list_array(
        ids, np.searchsorted(sizes_to_bounds(token_sizes[ids]), flatten(words)[1])
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where the raw bytes guarantee the start of a ``SPLIT_PATTERN`` match, in any script.

    Splits before the last whitespace byte preceding a visible character, and also after that byte unless it is a space.
    Also splits before a space that follows a visible ASCII character, and between an ASCII letter and non-letter ASCII.
    """
    data, bounds = flatten(texts)
    is_space = data == 0x20
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_visible = _is_non_whitespace_start(data)
    is_last_whitespace = is_whitespace(data) & np.roll(is_visible, -1)
    is_whitespace_split = (
        is_last_whitespace
        | np.roll(is_last_whitespace & ~is_space, 1)
        | is_space & np.roll(is_visible, 1)
    )
    is_split = np.append(
        is_whitespace_split | np.roll(is_letter, 1) & ~is_letter & (data < 0x80), True
    )
    is_split[bounds[1:] - 1] = False
    is_split[bounds] = True
    word_bounds = np.flatnonzero(is_split)
    return unflatten(data, word_bounds).view(pa.string()), np.searchsorted(
        word_bounds, bounds
    )


def _is_non_whitespace_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte of each character that is guaranteed not to be whitespace."""
    is_visible = (data > 0x20) & (data < 0x7F)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    is_visible[lead_offsets] = ~np.isin(
        data[lead_offsets].astype(np.uint16) << 8 | data[lead_offsets + 1],
        _UNICODE_WHITESPACE_PREFIXES,
    )
    return is_visible


def _decode(batches: Iterable[pa.Array], token_bytes: pa.Array) -> Iterator[pa.Array]:
    for data, token_bounds, row_bounds in _lookup_token_bytes(batches, token_bytes):
        yield unflatten(data, token_bounds[row_bounds])


def _lookup_token_bytes(
    batches: Iterable[pa.Array], token_bytes: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the concatenated bytes, per-token byte offsets and per-row token offsets for each slice of id lists."""
    unknown_id = len(token_bytes) - 1
    for batch in batches:
        counts = pc.list_value_length(batch).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(counts, SLICE_BYTES):
            ids = batch[start:stop].flatten().fill_null(unknown_id).to_numpy()
            data, token_bounds = flatten(
                token_bytes.take(
                    np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
                )
            )
            yield data, token_bounds, sizes_to_bounds(counts[start:stop])
