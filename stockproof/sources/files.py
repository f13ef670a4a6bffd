"""Utilities for paths, directory listings and small control files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that Spark reads ``path`` literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def fingerprint(spark: SparkSession, tables: Iterable[DataFrame]) -> int | None:
    """Hash the input file metadata of ``tables`` to detect added, removed or rewritten files. No content is read."""
    paths = sorted(
        {literal(unquote(path)) for table in tables for path in table.inputFiles()}
    )
    listing = spark.read.format("binaryFile").load(paths)
    return listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
        0
    ]


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is an unfiltered file scan, with at most column pruning applied."""
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() == "Project" and plan.outputSet().subsetOf(
        plan.child().outputSet()
    ):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and bool(df.inputFiles())


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def archive_file(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file to ``folder`` under a unique name. Do nothing if the file does not exist."""
    file_system, source = resolve_hadoop_path(spark, path)
    _, target = resolve_hadoop_path(
        spark, f"{folder}/{uuid.uuid4().hex[:12]}-{source.getName()}"
    )
    if not file_system.exists(source):
        return
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(source, target)
    ):
        raise OSError(f"{path} could not be moved to {folder}")


def create_whole(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if it already exists."""
    file_system, target = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        raise FileExistsError(f"{path} was written by another run in the meantime")
