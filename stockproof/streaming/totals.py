"""Aggregates maintained incrementally as source rows are updated, moved between groups or deleted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, when
from pyspark.sql.types import DecimalType

from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    difference,
    zero_if_null,
    rounded_equal,
)
from stockproof.operators.changes import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    to_row_versions,
    get_latest_versions,
    sortable_version_struct,
)
from stockproof.operators.joins import union_all
from stockproof.sources.keyed import KeyedTable, with_version
from stockproof.sources.ledger import Ledger
from stockproof.sources.schemas import ID
from stockproof.sources.store import Store
from stockproof.streaming.job import StreamJob, cached, read_committed


class LiveTotals:
    """Maintains the count of non-deleted rows and the sum of each measure column per ``group_key``.

    Two tables are stored: per-row contributions and group totals. Each batch retracts the old contributions
    of the rows it changes and adds their new ones, so a group's unchanged rows are never rescanned.
    """

    def __init__(
        self, store: Store, name: str, row_keys: Sequence[str], group_key: str
    ) -> None:
        self._rows = KeyedTable(store, f"{name}_contributions", row_keys)
        self.table = KeyedTable(store, name, [group_key])
        self._group = group_key

    def load(self, rows: DataFrame) -> DataFrame:
        """Load the initial ``rows`` and return all totals. Rows with a null group key need no retraction and are skipped."""
        contributions = self._rows.load(rows.filter(col(self._group).isNotNull()))
        return self.table.load(self._summed(self._signed(contributions, lit(1))))

    def update(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Merge row versions and return the affected totals, with a ``row_count`` of 0 for emptied groups."""
        incoming = self._rows.merge(get_latest_versions(versions, self._rows.keys))
        existing = self._rows.versions_of(incoming, layers=slice(-1))

        version = sortable_version_struct(incoming.columns, self._rows.keys)
        before_and_after = create_map(
            lit(-1), F.max(when(col("was_known"), version)), lit(1), F.max(version)
        )
        row_changes = (
            union_all([incoming, existing.withColumn("was_known", lit(True))])
            .groupBy(*self._rows.keys)
            .agg(before_and_after.alias("states"))
            .select(explode("states").alias("sign", "state"))
            .select("sign", "state.*")
            .filter(~col(DELETED_COLUMN))
        )
        with cached(self._summed(self._signed(row_changes, col("sign")))) as deltas:
            totals = self._summed(self.table.lookup(deltas).unionByName(deltas))
            return self.table.merge(
                with_version(totals, batch_id, deleted=col("row_count") == 0)
            )

    def _signed(self, rows: DataFrame, sign: Column) -> DataFrame:
        non_measure_cols = (
            *self._rows.keys,
            self._group,
            VERSION_COLUMN,
            DELETED_COLUMN,
            "sign",
        )
        measures = [
            (zero_if_null(name) * sign).alias(name)
            for name in rows.columns
            if name not in non_measure_cols
        ]
        return rows.dropna(subset=self._group).select(
            self._group, sign.alias("row_count"), *measures
        )

    def _summed(self, rows: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(field.name)
            .cast(TOTAL_TYPE if isinstance(field.dataType, DecimalType) else ID)
            .alias(field.name)
            for field in rows.drop(self._group).schema
        ]
        return rows.groupBy(self._group).agg(*sum_exprs)


class LotBalances(StreamJob):
    """Maintains each lot's stock, value and reserved quantity from the ledger's movements and their change stream."""

    def __init__(self, store: Store, ledger: Ledger, cfg: AuditConfig) -> None:
        super().__init__(store)
        self._ledger = ledger
        is_stock = rules.is_stock(cfg)
        is_reservation = rules.is_reservation(cfg)
        self._contribution = [
            col("movement_id"),
            when(is_stock | is_reservation, col("lot_id")).alias("lot_id"),
            is_stock.cast("int").alias("movement_count"),
            when(is_stock, col("qty")).alias("stock_qty"),
            when(is_stock, col("amount")).alias("stock_value"),
            when(is_reservation, col("qty")).alias("reserved_qty"),
        ]
        self._balances = LiveTotals(store, "balances", ["movement_id"], "lot_id")

    def initialize(self) -> None:
        self._balances.load(self._ledger.movements.select(*self._contribution))

    def prepare(self, movement_changes: DataFrame) -> DataFrame:
        return to_row_versions(movement_changes, *self._contribution)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._balances.update(batch, batch_id)

    def result(self) -> DataFrame:
        return read_committed(self._balances.table).drop("row_count")


class LineReconciliation(StreamJob):
    """Tracks currently unbalanced lines from the ledger and the line and movement change streams.

    A line and its movements all contribute to one set of totals, so it does not matter which stream is ahead.
    A finding is cleared as soon as its line balances or is deleted.
    """

    def __init__(self, store: Store, ledger: Ledger, cfg: AuditConfig) -> None:
        super().__init__(store)
        self._ledger, self._cfg = ledger, cfg
        self._of_line = [
            col("line_id").alias("row_id"),
            lit("line").alias("source"),
            col("line_id"),
            (rules.must_balance(cfg) & col("net_value").isNotNull())
            .cast("int")
            .alias("tested_lines"),
            col("net_value"),
        ]
        self._of_movement = [
            col("movement_id").alias("row_id"),
            lit("movement").alias("source"),
            when(rules.is_stock(cfg), col("owner_id")).alias("line_id"),
            col("amount").isNotNull().cast("int").alias("amounts"),
            col("amount").alias("moved_amount"),
        ]
        self._totals = LiveTotals(store, "line_totals", ["row_id", "source"], "line_id")
        self._findings = KeyedTable(store, "open_findings", ["line_id"])

    def initialize(self) -> None:
        lines = self._ledger.doc_lines
        movements = self._ledger.movements
        totals = self._totals.load(
            union_all(
                [lines.select(*self._of_line), movements.select(*self._of_movement)]
            )
        )
        self._findings.load(self._judged(totals).filter(~col(DELETED_COLUMN)))

    def prepare(
        self, line_changes: DataFrame, movement_changes: DataFrame
    ) -> DataFrame:
        return union_all(
            [
                to_row_versions(line_changes, *self._of_line),
                to_row_versions(movement_changes, *self._of_movement),
            ]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        checked_lines = self._judged(self._totals.update(batch, batch_id))
        self._findings.merge(
            with_version(checked_lines, batch_id, deleted=col(DELETED_COLUMN))
        )

    def result(self) -> DataFrame:
        return read_committed(self._findings)

    def _judged(self, totals: DataFrame) -> DataFrame:
        scale = self._cfg.money_scale
        is_eligible = (col("tested_lines") > 0) & (col("amounts") > 0)
        is_unbalanced = is_eligible & ~rounded_equal("moved_amount", "net_value", scale)
        return totals.select(
            "line_id",
            col("net_value").cast(AMOUNT_TYPE),
            "moved_amount",
            difference("moved_amount", "net_value", scale).alias("difference"),
            (~is_unbalanced).alias(DELETED_COLUMN),
        )
