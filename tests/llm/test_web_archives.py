"""Test WACZ round trips, ``zipfile`` compatibility and errors on corrupt archives. All pages are synthetic."""

import gzip
import hashlib
import io
import json
import random
import zipfile
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest

from stockproof.llm import queries
from stockproof.llm.warc_records import Record, pack_record, unpack_record
from stockproof.llm.web_archives import (
    find_packages,
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from stockproof.llm.zip_directory import ArchiveError, list_members, iter_member_chunks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_nulls_last,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows


def build_zip(members: dict[str, tuple[bytes, int]], zip64: bool = False) -> bytes:
    buffer = io.BytesIO()
    with mock.patch.object(zipfile, "ZIP64_LIMIT", 3 if zip64 else zipfile.ZIP64_LIMIT):
        with zipfile.ZipFile(buffer, "w") as package:
            package.comment = (
                b"PK\x05\x06 looks like an end record but is only a comment"
            )
            for name, (content, method) in members.items():
                package.writestr(name, content, method)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def pages() -> list[dict]:
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "e" * 99,
        "\r\n\r\nWARC/1.1\r\n\r\n" * 20,
        random_text(random.Random(1), 90_000),
    ]
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: revisit",
        "https://żółć.example.org/?q=<1>",
    ]
    page_rows = [
        {"page_id": 50 - n, "url": urls[n % 4], "html": body}
        for n, body in enumerate(bodies * 3)
    ]
    return [
        *page_rows,
        page_rows[-1],
        {"html": "é" * 50},
        {"html": "only under a null id" * 9},
    ]


def test_round_trip_preserves_pages_and_deduplicates_large_payloads(
    spark, folder_of, pages
):
    def build_expected_row(page: dict) -> tuple:
        payload = (page["html"] or "").encode()
        original_id = min(
            {other.get("page_id") for other in pages if other["html"] == page["html"]}
            - {None},
            default=None,
        )
        record_fields = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id != page.get("page_id")
            else ("response", None)
        )
        return (
            page.get("page_id"),
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    assert rows(
        queries.archived_pages(spark, folder_of(pages=pages))
    ) == sort_nulls_last(map(build_expected_row, pages))
    assert rows(queries.archived_pages(spark, folder_of())) == []


def test_written_packages_are_valid_zip_files_and_preserve_payloads(
    spark, folder_of, pages, tmp_path
):
    folder = tmp_path / "odd [name] 100%"
    pages_df = with_conflicting_columns(
        queries.read_table(spark, folder_of(pages=pages), "pages"),
        "payload",
        "digest",
        "original",
    )
    packages_df = write_packages(pages_df, str(folder), package_records=16)
    written = [(path.removeprefix("file:"), count) for path, count in rows(packages_df)]
    assert len(written) > 2 and sum(count for _, count in written) == len(pages)
    assert {Path(path) for path, _ in written} == set(folder.iterdir())
    for path, count in written:
        with zipfile.ZipFile(path) as package:
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"\r\nWARC-Type: "
                )
                == count
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:"
                    + hashlib.sha256(package.read(resource["path"])).hexdigest()
                )

    records_df = read_records(
        read_index(find_packages(spark, str(folder))), split_bytes=200_000
    )
    restored_df = resolve_revisits(records_df, "payload").selectExpr(
        "cast(page_id AS long)", "payload"
    )
    assert rows(restored_df) == sort_nulls_last(
        (page.get("page_id"), (page["html"] or "").encode()) for page in pages
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_via_central_directory(zip64):
    members = {
        "a": (b"", 0),
        "dir/żółć.warc": (b"stored" * 99, 0),
        "b": (random.Random(2).randbytes(600_000), 8),
    }
    content = build_zip(members, zip64)
    file = pa.BufferReader(content)
    assert (b"PK\x06\x06" in content) == zip64
    assert {
        member.name: (b"".join(iter_member_chunks(file, member)), member.method)
        for member in list_members(file)
    } == members


def test_reads_only_requested_byte_ranges_of_third_party_zip64_package(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: <urn:wanted>\r\nContent-Length: 5"
    record = header + b"\r\n\r\nhello\r\n\r\n"
    # The bytes around the record are corrupted on purpose: they must never be parsed.
    entries = [("urn:broken", 0, 100), ("urn:wanted", 100, len(record))]
    index_rows = [
        {"url": url, "filename": "x.warc", "offset": str(offset), "length": size}
        for url, offset, size in entries
    ]
    lines = [f"key 2024 {json.dumps(row)}\n" for row in index_rows]
    index = b"".join(gzip.compress(line.encode()) for line in ["!meta 0 {}\n", *lines])
    members = {
        "indexes/index.cdx.gz": (index, 0),
        "archive/x.warc": (b"?" * 100 + record + b"?" * 100, 0),
    }
    (tmp_path / "other.wacz").write_bytes(build_zip(members, zip64=True))

    index_df = read_index(find_packages(spark, str(tmp_path)))
    records_df = read_records(index_df.filter("url = 'urn:wanted'"))
    assert rows(records_df, "record_type", "url", "payload") == [
        ("resource", "urn:wanted", b"hello")
    ]
    with pytest.raises(
        Exception,
        match="other.wacz: an index entry does not point at a whole WARC record",
    ):
        read_records(index_df).collect()


def test_corrupt_data_raises_archive_error():
    with pytest.raises(ArchiveError, match="no ZIP directory"):
        list(list_members(pa.BufferReader(build_zip({"a": (b"text", 0)})[:-60])))
    with pytest.raises(ArchiveError, match="digest"):
        unpack_record(
            pack_record(
                Record("id", "response", "urn:a", "2024", "1", None, b"text"),
                "0" * 64,
                4,
            )
        )
