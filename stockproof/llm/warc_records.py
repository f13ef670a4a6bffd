"""Serialization of WARC 1.1 records (ISO 28500). Each record is compressed separately to allow byte-range reads."""

import hashlib
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

from stockproof.llm.zip_directory import ArchiveError

GZIP_WBITS = 16 + zlib.MAX_WBITS
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_SIGNATURE = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_COMPRESSION_LEVEL = 3


class Record(NamedTuple):
    """A WARC record. ``payload`` is the content without HTTP headers, or ``None`` for a revisit record."""

    record_id: str | None
    record_type: str | None
    url: str | None
    captured_at: str | None
    page_id: str | None
    refers_to_record: str | None
    payload: bytes | None


def record_id(page_id: object, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"urn:page:{page_id}:{digest}").urn


def target_uri(url: str | None, page_id: object) -> str:
    """Percent-encode the URL for use in a header, falling back to a page URN if the URL is missing."""
    return quote(url or f"urn:page:{page_id}", _URL_PUNCTUATION)


def pack_record(record: Record, digest: str, payload_size: int) -> bytes:
    """Serialize and gzip a response or revisit record for an HTML payload with the given SHA-256 digest and size."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_size}"
    block = http_header.encode() + _BLANK_LINE + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": record.captured_at,
        "WARC-Target-URI": record.url,
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": record.refers_to_record and REVISIT_PROFILE,
        "WARC-Refers-To": record.refers_to_record and f"<{record.refers_to_record}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        GZIP_WBITS,
    )


def unpack_record(packed: bytes) -> Record:
    """Parse one optionally gzipped record, validating its length and its SHA-256 payload digest if present."""
    content = (
        zlib.decompress(packed, GZIP_WBITS)
        if packed.startswith(_GZIP_SIGNATURE)
        else packed
    )
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip().strip("<>")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError("an index entry does not point at a whole WARC record")

    payload = body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    algorithm, _, digest = fields.get("warc-payload-digest", "").lower().partition(":")
    if fields.get("warc-type") == "revisit":
        payload = None
    elif (
        algorithm == "sha256"
        and len(digest) == 64
        and digest != hashlib.sha256(payload).hexdigest()
    ):
        raise ArchiveError("a payload does not match its digest")
    field_names = ("record-id", "type", "target-uri", "date", "page-id", "refers-to")
    return Record(*(fields.get(f"warc-{name}") for name in field_names), payload)
