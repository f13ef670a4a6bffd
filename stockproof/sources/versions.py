"""Row version history (SCD Type 2) built from nightly snapshots, with point-in-time restore.

Each snapshot adds one layer containing only its diff. Each entry opens a version (``is_present``), closes the
version whose ``valid_from`` equals ``ends``, or does both. Unchanged rows are never rewritten.

Most unchanged rows also avoid a shuffle: a snapshot is first compared with the history using a 64-bit checksum per
block of adjacent ids, and only rows in mismatched blocks are compared column by column.
"""

from collections.abc import Mapping
from datetime import date
from itertools import pairwise
from statistics import median_low

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, IntegralType, StructType

from stockproof.functions.numeric import zero_if_null
from stockproof.operators.joins import union_all
from stockproof.operators.narrowing import prefilter_by_ids, split_by_prefilter
from stockproof.session import run_concurrently
from stockproof.sources.schemas import DAY, MONEY_COLUMNS
from stockproof.sources.store import ALL_LAYERS, Store

_VALIDITY = ("valid_from", "valid_to", "ended_by")

# Larger blocks need fewer checksums, but each change pulls more unchanged rows into the comparison.
_ROWS_PER_BLOCK = 8
_GAP_SAMPLE_SIZE = 4096
_MAX_BLOCK_WIDTH = 2**62


class VersionHistory:
    """Row version history, kept in a dedicated store, for tables whose first column is a unique id."""

    def __init__(self, store: Store) -> None:
        self.store = store

    @property
    def nights(self) -> list[date]:
        """The snapshot dates merged so far, in ascending order."""
        return [
            date.fromisoformat(iso_date)
            for iso_date in self.store.properties.get("nights", [])
        ]

    def merge(self, night: date, snapshots: Mapping[str, DataFrame]) -> None:
        """Merge a nightly snapshot of every table. The latest date can be rerun, but earlier dates are rejected."""
        prior_dates = [day for day in self.nights if day < night]
        if self.nights and night < self.nights[-1]:
            raise ValueError(
                f"the history has moved on to {self.nights[-1]} and cannot take the night of {night}"
            )
        if self.nights and sorted(snapshots) != self.store.names:
            raise ValueError(f"every night needs the tables {self.store.names}")
        with self.store.transaction():
            diffs = run_concurrently(
                self.store.spark,
                lambda name: self._differences(
                    name, snapshots[name], night, len(prior_dates)
                ),
                snapshots,
            )
            self.store.replace_all(
                dict(zip(snapshots, diffs)), keep_layers=len(prior_dates)
            )
            self.store.properties["nights"] = [
                day.isoformat() for day in [*prior_dates, night]
            ]

    def versions(self, name: str, layers: slice = ALL_LAYERS) -> DataFrame:
        """Return one row per version with ``valid_from``, exclusive ``valid_to`` and ``ended_by`` (edit or delete)."""
        return _versions(self.store.read(name, layers=layers))

    def restore(self, name: str, night: date) -> DataFrame:
        """Return a table as of the given snapshot date. Later layers are not read."""
        num_layers = sum(day <= night for day in self.nights)
        if not num_layers:
            raise LookupError(f"the history holds no night up to {night}")
        return _get_current_versions(
            self.store.read(name, layers=slice(num_layers))
        ).drop("valid_from")

    def overview(self) -> DataFrame:
        """Return the union of all tables' row versions, each with its quantity and value."""
        return union_all(self._outline(name) for name in self.store.names)

    def _outline(self, name: str) -> DataFrame:
        versions = self.versions(name)
        summary = versions.select(
            lit(name), versions.columns[0], *_VALIDITY, "qty", MONEY_COLUMNS[name]
        )
        return summary.toDF("table_name", "row_id", *_VALIDITY, "qty", "value")

    def _differences(
        self, name: str, snapshot: DataFrame, night: date, num_layers: int
    ) -> DataFrame:
        key, *value_cols = snapshot.columns
        if num_layers:
            entries = self.store.read(name, layers=slice(num_layers))
            current, snapshot = _filter_to_changed_blocks(
                entries, snapshot, self._block_of(name, entries)
            )
        else:
            current = snapshot.limit(0).withColumn("valid_from", lit(None).cast(DAY))
        old = current.select(
            key, struct(*value_cols).alias("old"), col("valid_from").alias("ends")
        )
        changed = old.join(
            snapshot.select(key, struct(*value_cols).alias("new")), key, "full"
        ).filter("NOT old <=> new")
        return changed.select(
            key,
            "new.*",
            lit(night).alias("valid_from"),
            col("new").isNotNull().alias("is_present"),
            "ends",
        )

    def _block_of(self, name: str, entries: DataFrame) -> Column:
        """Map each id to a block. Ids are sparse, so block width scales with the median gap; it only affects performance.

        Estimating the gap scans all ids, so it is cached in the store properties once the sample is large enough.
        """
        key = entries.columns[0]
        gap_property = f"id_gaps/{name}"
        if not isinstance(entries.schema[0].dataType, IntegralType):
            return when(col(key).isNotNull(), xxhash64(key))
        gap = self.store.properties.get(gap_property)
        if gap is None:
            ids = [
                row[0]
                for row in entries.select(key)
                .dropna()
                .orderBy(key)
                .take(_GAP_SAMPLE_SIZE)
            ]
            gap = median_low(
                [
                    next_id - prev_id
                    for prev_id, next_id in pairwise(ids)
                    if next_id > prev_id
                ]
                or [1]
            )
            if len(ids) == _GAP_SAMPLE_SIZE:
                self.store.properties[gap_property] = gap
        return call_function(
            "div",
            col(key).cast("long"),
            lit(min(gap * _ROWS_PER_BLOCK, _MAX_BLOCK_WIDTH)),
        )


def _versions(entries: DataFrame) -> DataFrame:
    key = entries.columns[0]
    ended_by = when(col("is_present"), "edit").otherwise("delete")
    # Unlike dropna, this predicate is pushed down to the scan, which then skips the initial full snapshot.
    end_dates = (
        entries.filter("ends IS NOT NULL")
        .select(key, "ends", "valid_from", ended_by)
        .toDF(key, *_VALIDITY)
    )
    candidates, unchanged = split_by_prefilter(
        entries.filter("is_present").drop("is_present", "ends"), key, end_dates
    )
    joined = candidates.join(end_dates, [key, "valid_from"], "left").select(
        *candidates.columns, "valid_to", "ended_by"
    )
    return union_all([joined, unchanged])


def _get_current_versions(entries: DataFrame) -> DataFrame:
    return (
        _versions(entries).filter(col("valid_to").isNull()).drop("valid_to", "ended_by")
    )


def _filter_to_changed_blocks(
    entries: DataFrame, snapshot: DataFrame, block: Column
) -> tuple[DataFrame, DataFrame]:
    """Filter the current versions and the snapshot to blocks whose checksums differ. Null ids always count as changed."""
    key = snapshot.columns[0]
    digest = _digest(snapshot.schema).alias("_digest")
    current_digests = _get_current_versions(
        entries.select(key, digest, "valid_from", "is_present", "ends")
    )

    def to_checksum_terms(df: DataFrame, sign: int) -> DataFrame:
        # Split the hash into 32-bit halves to avoid overflow when summing.
        halves = shiftrightunsigned("_digest", 32), col("_digest").bitwiseAND(
            0xFFFFFFFF
        )
        return df.select(block, *(sign * half for half in halves)).toDF(
            "block", "high", "low"
        )

    terms = union_all(
        [
            to_checksum_terms(current_digests, -1),
            to_checksum_terms(snapshot.select(key, digest), 1),
        ]
    )
    diffs = terms.groupBy("block").agg(
        F.sum("high").alias("high"), F.sum("low").alias("low")
    )
    changed_blocks = diffs.filter("high != 0 OR low != 0 OR block IS NULL").select(
        zero_if_null("block").alias("_block")
    )

    def prefilter_by_block(df: DataFrame) -> DataFrame:
        return prefilter_by_ids(
            df.withColumn("_block", zero_if_null(block)), "_block", changed_blocks
        ).drop("_block")

    # The latest entry per id supersedes all earlier ones. The downstream diff join reuses this window's shuffle.
    latest = F.max("valid_from").over(Window.partitionBy(key))
    current = (
        prefilter_by_block(entries)
        .withColumn("_latest", latest)
        .filter("is_present AND valid_from = _latest")
    )
    return current.drop("_latest", "is_present", "ends"), prefilter_by_block(snapshot)


def _digest(schema: StructType) -> Column:
    """Hash the whole row. Spark's hash skips nulls and flattens nested values, so null flags and JSON are included."""
    nested_json = [
        to_json(field.name)
        for field in schema
        if not isinstance(field.dataType, AtomicType)
    ]
    return xxhash64(*map(isnull, schema.names), *schema.names, *nested_json)
