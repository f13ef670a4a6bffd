"""A merge-on-read table that supports upserts and deletes without a full rewrite for each batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright

from stockproof.operators.changes import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    get_latest_versions,
)
from stockproof.operators.joins import filter_by_ids
from stockproof.operators.narrowing import select_ids
from stockproof.sources.files import estimate_size_bytes
from stockproof.sources.store import ALL_LAYERS, Store

MAX_LAYERS = 16

# Compaction rewrites the base layer once the change layers reach this fraction of its size.
REWRITE_SHARE = 0.25

# A block is a range of 2**12 ids. Block numbers wrap around, which bounds the size of a lookup's IN list.
BLOCK_BITS = 12
BLOCK_NUMBERS = 1 << 18

# Rows are sorted by key in small row groups, so Parquet dictionary filtering can skip row groups by block.
ROW_GROUP_ROWS = 8192

_BLOCK_COLUMN = "key_block"
_BASE, _CHANGES = slice(0, 1), slice(1, None)


def with_version(
    rows: DataFrame, version: Column | int | None, deleted: Column | bool = False
) -> DataFrame:
    """Add the version and delete flag columns required for a merge."""
    return rows.withColumns(
        {VERSION_COLUMN: lit(version).cast("long"), DELETED_COLUMN: lit(deleted)}
    )


class KeyedTable:
    """A table with non-null ``keys`` where the highest version per key wins, regardless of merge order.

    Batches are appended and deduplicated on read. Deletes are kept as tombstones, so a late-arriving older change
    cannot restore a deleted row. Lookups require an integer first key and read only the matching blocks.
    Write methods must be called inside a store transaction.
    """

    def __init__(self, store: Store, name: str, keys: Sequence[str]) -> None:
        self.store = store
        self.name = name
        self.keys = list(keys)

    @property
    def exists(self) -> bool:
        """Whether anything has been loaded or merged yet."""
        return self.name in self.store.names

    def load(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows. Any later change supersedes them.

        Lookups only need each block to be contiguous. A global sort would compute ``rows`` twice, once for sampling.
        """
        partitioned = with_version(rows, None).repartition(self._block())
        return self._write(partitioned.sortWithinPartitions(*self.keys), keep_layers=0)

    def merge(self, versions: DataFrame) -> DataFrame:
        """Append a batch containing at most one version per key and return the written rows."""
        if self.exists and len(self.store.folders(self.name)) >= MAX_LAYERS:
            self._compact()
        num_layers = len(self.store.folders(self.name)) if self.exists else 0
        return self._write(
            versions.sortWithinPartitions(*self.keys), keep_layers=num_layers
        )

    def read(self) -> DataFrame:
        """Return the current, non-deleted rows with their version. Only changed keys are deduplicated."""
        df = self._layers(_BASE)
        if len(self.store.folders(self.name)) > 1:
            changes = self._layers(_CHANGES)
            candidates = df.join(changes, self.keys, "left_semi").unionByName(changes)
            df = df.join(changes, self.keys, "left_anti").unionByName(
                get_latest_versions(candidates, self.keys)
            )
        return df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)

    def versions_of(self, wanted: DataFrame, layers: slice = ALL_LAYERS) -> DataFrame:
        """Return all stored versions, including tombstones, whose first key is in ``wanted``."""
        blocks = (
            select_ids(wanted, self.keys[0]).select(self._block()).distinct().collect()
        )
        block_filter = (
            f"{_BLOCK_COLUMN} IN ({', '.join(str(block) for (block,) in blocks)})"
            if blocks
            else "false"
        )
        candidates = (
            self.store.read(self.name, layers=layers)
            .filter(block_filter)
            .drop(_BLOCK_COLUMN)
        )
        return filter_by_ids(candidates, self.keys[0], wanted)

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the current, non-deleted rows whose first key is in ``wanted``."""
        return (
            get_latest_versions(self.versions_of(wanted), self.keys)
            .filter(~col(DELETED_COLUMN))
            .drop(VERSION_COLUMN, DELETED_COLUMN)
        )

    def _compact(self) -> None:
        base = self._layers(_BASE)
        changes = self._layers(_CHANGES)
        keep_base = estimate_size_bytes(changes) < REWRITE_SHARE * estimate_size_bytes(
            base
        )
        compacted = get_latest_versions(
            changes if keep_base else base.unionByName(changes), self.keys
        )
        self._write(compacted.orderBy(*self.keys), keep_layers=1 if keep_base else 0)

    def _block(self) -> Column:
        return pmod(shiftright(self.keys[0], BLOCK_BITS), lit(BLOCK_NUMBERS)).cast(
            "int"
        )

    def _layers(self, layers: slice) -> DataFrame:
        return self.store.read(self.name, layers=layers).drop(_BLOCK_COLUMN)

    def _write(self, rows: DataFrame, keep_layers: int) -> DataFrame:
        options = {"parquet.block.row.count.limit": ROW_GROUP_ROWS}
        stored = self.store.replace(
            self.name,
            rows.withColumn(_BLOCK_COLUMN, self._block()),
            keep_layers,
            options=options,
        )
        return stored.drop(_BLOCK_COLUMN)
