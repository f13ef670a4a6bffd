"""Base class and helpers for streaming jobs that apply each micro-batch to their tables exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockproof.operators.changes import VERSION_COLUMN
from stockproof.sources.keyed import KeyedTable
from stockproof.sources.store import Store


class StreamJob(ABC):
    """A streaming query that maintains tables in its own store.

    Each batch's writes are committed atomically with its batch ID. When Spark replays a batch after a restart,
    the ID shows whether it has already been applied.
    """

    def __init__(self, store: Store) -> None:
        self.store = store

    def initialize(self) -> None:
        """Write any initial state tables. Runs once before the first batch, inside a transaction."""

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Runs inside a transaction."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        if "last_batch_id" not in self.store.properties:
            with self.store.transaction():
                self.initialize()
                self.store.properties["last_batch_id"] = -1
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._apply_once)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.properties["last_batch_id"]:
            # Force evaluation: Spark's own state only advances if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with self.store.transaction():
            self.apply(batch, batch_id)
            self.store.properties["last_batch_id"] = batch_id


def read_committed(table: KeyedTable) -> DataFrame:
    """Read the committed snapshot of a job's table, excluding writes from an in-progress batch."""
    return (
        KeyedTable(table.store.reopened(), table.name, table.keys)
        .read()
        .drop(VERSION_COLUMN)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch-sized DataFrame for reuse within the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
