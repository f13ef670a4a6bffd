"""A replica of the movements table, kept in sync through change data capture (CDC)."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockproof.operators.changes import (
    VERSION_COLUMN,
    to_row_versions,
    get_latest_versions,
)
from stockproof.sources.keyed import KeyedTable, with_version
from stockproof.sources.schemas import SCHEMAS
from stockproof.sources.store import Store

COLUMNS = SCHEMAS["movements"].names


class MovementReplica:
    """A replica of the ``movements`` table, backed by a store.

    The highest ``change_id`` per movement wins, so merges are idempotent and batches may arrive out of order.
    An interrupted merge is safe to retry.
    """

    def __init__(self, store: Store) -> None:
        self.store = store
        self.table = KeyedTable(store, "movements", ["movement_id"])

    def start_from(self, movements: DataFrame) -> "MovementReplica":
        """Load the initial snapshot, unless the table already exists."""
        if not self.table.exists:
            with self.store.transaction():
                self.table.load(movements)
        return self

    def merge(self, changes: DataFrame) -> None:
        """Atomically apply a batch of inserts, updates and deletes."""
        with self.store.transaction():
            self.table.merge(
                get_latest_versions(to_row_versions(changes, *COLUMNS), self.table.keys)
            )

    def catch_up(self, change_log: DataFrame, num_batches: int) -> None:
        """Merge a backlog in batches by ``change_id`` range, committing each batch separately."""
        for batch in _split_into_batches(change_log, num_batches):
            self.merge(batch)

    def remove(self, movements: DataFrame) -> None:
        """Soft-delete rows returned by :meth:`read`, within the caller's transaction. A later change restores them."""
        self.table.merge(
            with_version(movements, col("last_change_id"), deleted=True).drop(
                "last_change_id"
            )
        )

    def read(self) -> DataFrame:
        """Return the non-deleted movements, each with its ``last_change_id``."""
        return self.table.read().select(
            *COLUMNS, col(VERSION_COLUMN).alias("last_change_id")
        )


def _split_into_batches(change_log: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    min_id, max_id = change_log.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return
    stride = (max_id - min_id) // num_batches + 1
    for start in range(min_id, max_id + 1, stride):
        yield change_log.filter(
            col("change_id").between(start, min(start + stride - 1, max_id))
        )
