"""Locate the members of a ZIP file from its central directory, using a few range reads.

Record layouts follow sections 4.3 and 4.5.3 of the ZIP file format specification (APPNOTE.TXT).
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# The signature of each record type, and the struct format of the fields that are used.
_END = b"PK\x05\x06", "<12xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_END = b"PK\x06\x06", "<40xQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"

_ZIP64_EXTRA = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 1 << 18


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a feature that prevents range reads."""


class Member(NamedTuple):
    """A ZIP member with its compression ``method``, data ``offset`` in the file and compressed ``size`` in bytes."""

    name: str
    method: int
    offset: int
    size: int


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield each member's metadata, reading only the central directory and local headers."""
    size, offset = _locate_directory(file)
    directory, pos = file.read_at(size, offset), 0
    while pos < size:
        entry = _fields(_CENTRAL_HEADER, directory, pos)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_pos = pos + _record_size(_CENTRAL_HEADER)
        extra_pos = name_pos + name_size
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            directory[extra_pos : extra_pos + extra_size],
            uncompressed_size,
            compressed_size,
            header_offset,
        )
        header_size = _record_size(_LOCAL_HEADER) + sum(
            _read_record(_LOCAL_HEADER, file, header_offset)
        )
        yield Member(name, method, header_offset + header_size, compressed_size)
        pos = extra_pos + extra_size + comment_size


def iter_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member's content in chunks, decompressing it if it is deflated."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} is packed by the unknown method {member.method}"
        )
    starts = range(0, member.size, _READ_BYTES)
    chunks = (
        file.read_at(min(_READ_BYTES, member.size - start), member.offset + start)
        for start in starts
    )
    return (
        chunks
        if member.method == STORED
        else decompress_chunks(chunks, -zlib.MAX_WBITS)
    )


def decompress_chunks(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated deflate streams. ``window_bits`` tells ``zlib`` which framing to expect."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(window_bits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ArchiveError("a compressed member is cut short")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the end record whose comment ends exactly at EOF."""
    tail_size = min(
        file.size(),
        _record_size(_ZIP64_LOCATOR) + _record_size(_END) + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    for pos in range(tail_size - _record_size(_END), -1, -1):
        if tail.startswith(_END[0], pos):
            size, offset, comment_size = _fields(_END, tail, pos)
            if pos + _record_size(_END) + comment_size == tail_size:
                locator_pos = pos - _record_size(_ZIP64_LOCATOR)
                if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
                    return _read_record(
                        _ZIP64_END, file, *_fields(_ZIP64_LOCATOR, tail, locator_pos)
                    )
                return size, offset
    raise ArchiveError("there is no ZIP directory")


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace each 32-bit overflow sentinel with the next value from the ZIP64 extra field."""
    if _ZIP64_SENTINEL not in values:
        return list(values)
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    raise ArchiveError("a ZIP64 field is missing")


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _read_record(
    record_spec: tuple[bytes, str], file: pa.NativeFile, offset: int
) -> tuple[int, ...]:
    return _fields(record_spec, file.read_at(_record_size(record_spec), offset), 0)


def _fields(
    record_spec: tuple[bytes, str], data: bytes, offset: int
) -> tuple[int, ...]:
    signature, struct_format = record_spec
    if not data.startswith(signature, offset) or len(data) < offset + _record_size(
        record_spec
    ):
        raise ArchiveError(f"a ZIP record {signature!r} is missing or cut short")
    return struct.unpack_from(struct_format, data, offset)
