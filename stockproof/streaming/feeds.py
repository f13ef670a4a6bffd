"""Parquet file streaming sources that use the ledger's fixed schemas."""

import math

from pyspark.sql import DataFrame, SparkSession

from stockproof.sources.files import estimate_size_bytes, fingerprint, literal
from stockproof.sources.ledger import read_table, table_path
from stockproof.sources.schemas import SCHEMAS
from stockproof.sources.store import VERSIONS, Store

MAX_FILES_PER_BATCH = 10_000
CHUNK_BYTES = 16 << 20


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the rows of ``table_name`` as its files arrive in ``folder``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    store: Store,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a source table as a stream of about ``num_batches`` micro-batches, or more if it is very large.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into the job's own
    store, so that a restarted job reads the same files.
    """
    df = read_table(spark, source, table_name)
    source_store = Store(spark, source)
    folder = (
        source_store.folders(table_name)[0]
        if table_name in source_store.names
        else table_path(source, table_name)
    )
    feed_name = f"feeds/{table_name}"
    file_count = len(df.inputFiles())
    if feed_name in store.names or file_count < max(num_batches, 2):
        file_count = max(num_batches, math.ceil(estimate_size_bytes(df) / CHUNK_BYTES))
        folder = _write_feed_chunks(df, file_count, store, feed_name)
    return read_file_stream(
        spark,
        folder,
        table_name,
        min(math.ceil(file_count / num_batches), MAX_FILES_PER_BATCH),
    )


def _write_feed_chunks(
    df: DataFrame, num_partitions: int, store: Store, feed_name: str
) -> str:
    """Stage a table and return its path glob. A changed table is redelivered in full; every job deduplicates rows."""
    source_fingerprint = fingerprint(store.spark, [df])
    if (
        feed_name not in store.names
        or store.properties[feed_name] != source_fingerprint
    ):
        with store.transaction():
            store.append(feed_name, df.repartition(num_partitions))
            store.properties[feed_name] = source_fingerprint
    return f"{literal(store.root)}/{feed_name}/{VERSIONS}/*"
