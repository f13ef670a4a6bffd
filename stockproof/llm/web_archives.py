"""Read and write WACZ-style web archives: ZIP files with stored WARC members and CDXJ indexes into them.

Packages are read without extraction. The first pass converts each package's central directory and indexes into byte
ranges, Spark distributes them across tasks, and the second pass fetches them. A large package is therefore read in
parallel, and filtering the index avoids reading unneeded records. Tasks open files through Arrow, so a path must be
a URI or mount that all executors can access.
"""

import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, sha2, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from stockproof.llm.warc_records import (
    GZIP_WBITS,
    Record,
    pack_record,
    record_id,
    target_uri,
    unpack_record,
)
from stockproof.llm.zip_directory import (
    STORED,
    ArchiveError,
    Member,
    decompress_chunks,
    list_members,
    iter_member_chunks,
)
from stockproof.operators.joins import join_group_summary
from stockproof.sources.files import literal, resolve_hadoop_path
from stockproof.workspace import materialize

MIN_REVISIT_BYTES = 100
PACKAGE_RECORDS = 50_000
SPLIT_BYTES = 8 << 20

_WARC_NAME = "data.warc.gz"
_WARC_PATH = f"archive/{_WARC_NAME}"
_INDEX_PATH = "indexes/index.cdxj"
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 1024
_READ_AHEAD_BYTES = 1 << 18

_PACKAGES_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
_INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {name: pa.binary() if name == "payload" else pa.string() for name in Record._fields}
)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_records: int = PACKAGE_RECORDS,
) -> DataFrame:
    """Write one WARC record per page and return each package's ``path`` and ``records`` count.

    ``pages`` must have ``page_id``, ``url`` and ``html``; other columns are ignored. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a response and the rest as revisits.
    Null html is treated as empty, null ids sort last, and all rows tied for the lowest id become responses.

    Empty input produces no packages. Each package is written atomically, and a retried task overwrites its own output.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    payloads = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    payloads = payloads.withColumns(
        {"digest": sha2("payload", 256), "size": F.length("payload")}
    )
    duplicate_groups = (
        payloads.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    revisit_target = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    records = join_group_summary(
        payloads, materialize(duplicate_groups), "digest"
    ).select(
        "page_id",
        "url",
        "digest",
        "size",
        revisit_target,
        when(revisit_target.isNull(), col("payload")),
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    file_system, hadoop_path = resolve_hadoop_path(pages.sparkSession, output_dir)
    path_prefix = (
        f"{file_system.makeQualified(hadoop_path).toString()}/{uuid.uuid4().hex}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        row_counter = count()
        for package_index, package_rows in groupby(
            _rows(batches), lambda _: next(row_counter) // package_records
        ):
            path = f"{path_prefix}-{partition_id:06}-{package_index:04}.wacz"
            yield pa.record_batch(
                [[path], [_write_package(path, package_rows, warc_date)]],
                _PACKAGES_SCHEMA,
            )

    # Sort deterministically so that every task attempt writes the same pages to the same package.
    sorted_records = records.sortWithinPartitions("page_id", "digest", "url")
    return materialize(
        sorted_records.mapInArrow(write_partition, from_arrow_schema(_PACKAGES_SCHEMA))
    )


def find_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.wacz`` and ``.zip`` file in a directory."""
    options = {"pathGlobFilter": "*.{wacz,zip}", "recursiveFileLookup": True}
    return spark.read.load(literal(input_dir), "binaryFile", **options).select("path")


def read_index(packages: DataFrame) -> DataFrame:
    """Return the package ``path``, ``url`` and byte range (``offset``, ``length``) of every indexed record.

    Offsets are relative to the package file. Indexes may be stored, deflated or gzipped. If a package is corrupt, or
    its WARC members are deflated or have no index, the job fails and reports its path. Nothing is silently skipped.
    """

    def read_entries(paths: Iterable[tuple[str]]) -> Iterator[tuple]:
        for (path,) in paths:
            with _opened(path) as file:
                yield from ((path, *entry) for entry in _iter_index_entries(file))

    num_partitions = packages.sparkSession.sparkContext.defaultParallelism
    paths_df = packages.select("path").repartition(num_partitions)
    return paths_df.mapInArrow(
        lambda batches: _to_record_batches(read_entries(_rows(batches)), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Fetch the records referenced by rows of :func:`read_index`, using the :class:`Record` schema."""
    ranges = materialize(index.select("path", "offset", "length"))
    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0

    def fetch_records(rows: Iterable[tuple[str, int, int]]) -> Iterator[Record]:
        for path, file_ranges in groupby(rows, itemgetter(0)):
            with _opened(path) as file:
                buffer_start, buffer = 0, b""
                for _, offset, length in file_ranges:
                    if offset + length > buffer_start + len(buffer):
                        buffer_start, buffer = offset, file.read_at(
                            max(length, _READ_AHEAD_BYTES), offset
                        )
                    yield unpack_record(
                        buffer[offset - buffer_start : offset - buffer_start + length]
                    )

    # Set the partition count explicitly: AQE only sees the range rows, which are far smaller than the records.
    splits = ranges.repartitionByRange(total_bytes // split_bytes + 1, "path", "offset")
    sorted_ranges = splits.sortWithinPartitions("path", "offset")
    return sorted_ranges.mapInArrow(
        lambda batches: _to_record_batches(
            fetch_records(_rows(batches)), _RECORDS_SCHEMA
        ),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add that response's page id as ``refers_to``.

    These columns are null if the response is not in ``records``. The input is scanned twice.
    """
    original = struct("page_id", *columns)
    responses = records.where(col("record_type") == "response").dropna(
        subset="record_id"
    )
    responses = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        first(original).alias("original")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    resolved_cols = {name: col("original")[name] for name in columns} | {
        "refers_to": col("original.page_id")
    }
    revisits = (
        join_group_summary(records.where(is_revisit), responses, "refers_to_record")
        .withColumns(resolved_cols)
        .drop("original")
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _write_package(path: str, pages: Iterable[tuple], warc_date: str) -> int:
    file_system, target_path = _resolve_path(path)
    temp_path = posixpath.join(
        posixpath.dirname(target_path), f".{uuid.uuid4().hex}.draft"
    )
    file_system.create_dir(posixpath.dirname(target_path))
    timestamp = "".join(filter(str.isdigit, warc_date))
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with file_system.open_output_stream(
        temp_path, None, _BATCH_BYTES
    ) as stream, zipfile.ZipFile(stream, "w") as package:
        with package.open(_WARC_PATH, "w", force_zip64=True) as member:
            for page_id, url, digest, size, original_id, payload in pages:
                uri, warc_id = target_uri(url, page_id), record_id(page_id, digest)
                record_type, refers_to = (
                    ("response", None)
                    if original_id is None
                    else ("revisit", record_id(original_id, digest))
                )
                packed = pack_record(
                    Record(
                        warc_id,
                        record_type,
                        uri,
                        warc_date,
                        page_id,
                        refers_to,
                        payload,
                    ),
                    digest,
                    size,
                )
                entry = {
                    "url": uri,
                    "filename": _WARC_NAME,
                    "offset": offset,
                    "length": len(packed),
                }
                index_lines.append(
                    f"{_surt_key(uri)} {timestamp} {json.dumps(entry)}\n"
                )
                checksum.update(packed)
                offset += member.write(packed)
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX_PATH, index, zipfile.ZIP_DEFLATED)
        contents = [
            (_WARC_PATH, checksum, offset),
            (_INDEX_PATH, hashlib.sha256(index), len(index)),
        ]
        resources = [
            {
                "name": posixpath.basename(name),
                "path": name,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
            for name, digest, size in contents
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    file_system.move(temp_path, target_path)
    return len(index_lines)


def _surt_key(uri: str) -> str:
    """Return the SURT key that sorts index lines by site: ``com,example)/page`` for ``http://example.com/page``."""
    host, _, url_path = uri.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{url_path}"


def _iter_index_entries(file: pa.NativeFile) -> Iterator[tuple[str | None, int, int]]:
    members = list(list_members(file))
    archives = {
        posixpath.basename(member.name): member
        for member in members
        if member.name.endswith((".warc", ".warc.gz"))
    }
    indexes = [
        member
        for member in members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if archives and not indexes:
        raise ArchiveError("there is no index")
    for line in chain.from_iterable(_iter_lines(file, index) for index in indexes):
        if line.strip() and not line.startswith(b"!"):
            entry = json.loads(line.split(b" ", 2)[-1])
            archive = archives.get(posixpath.basename(entry["filename"]))
            offset = int(entry["offset"])
            length = int(entry["length"])
            if (
                archive is None
                or archive.method != STORED
                or offset + length > archive.size
            ):
                raise ArchiveError(
                    f"no stored member {entry['filename']} holds bytes {offset} to {offset + length}"
                )
            yield entry.get("url"), archive.offset + offset, length


def _iter_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    chunks = iter_member_chunks(file, member)
    partial_line = b""
    for chunk in (
        decompress_chunks(chunks, GZIP_WBITS) if member.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path. Spark leaves local paths unescaped, so they are not parsed as URIs."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def _opened(path: str) -> Iterator[pa.NativeFile]:
    file_system, resolved_path = _resolve_path(path)
    with file_system.open_input_file(resolved_path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise ArchiveError(f"{path}: {error}") from error


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _BATCH_ROWS).columns
                )
            )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffer_size >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)
