"""Monitor edits to movements older than the lookback window, which the nightly price check no longer covers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when, window

from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.dates import utc_date
from stockproof.functions.numeric import total
from stockproof.operators.changes import is_delete
from stockproof.sources.keyed import KeyedTable, with_version
from stockproof.sources.store import Store
from stockproof.streaming.job import StreamJob

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"
WINDOWS_TABLE = "windows"
ADDITIVE_COLUMNS = ("change_count", "old_changes", "old_deletes", "old_amount")


def old_edit_windows(changes: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Count all changes per sliding window and summarize those to movements older than the lookback period.

    ``changes`` must already be deduplicated.
    """
    is_old = datediff(utc_date("changed_at"), "movement_date") > cfg.days_back
    windows = changes.groupBy(window("changed_at", WINDOW_LENGTH, WINDOW_SLIDE)).agg(
        count("*").alias("change_count"),
        count_if(is_old).alias("old_changes"),
        count_if(is_old & is_delete()).alias("old_deletes"),
        total(when(is_old, F.abs("amount"))).alias("old_amount"),
        F.min(when(is_old, col("movement_date"))).alias("oldest_date"),
    )
    return windows.select(
        col("window.start").alias("window_start"), *ADDITIVE_COLUMNS, "oldest_date"
    )


class OldMovementEdits(StreamJob):
    """Maintains :func:`old_edit_windows` over stock movement changes, with no limit on late arrivals.

    Each batch is deduplicated against earlier changes and added to the stored windows, of which there are 96 a day.
    """

    def __init__(self, store: Store, cfg: AuditConfig) -> None:
        super().__init__(store)
        self._cfg = cfg
        self._seen = KeyedTable(store, "seen_changes", ["change_id"])

    def prepare(self, movement_changes: DataFrame) -> DataFrame:
        stock_changes = movement_changes.filter(rules.is_stock(self._cfg))
        return stock_changes.select(
            "change_id", "changed_at", "op", "movement_date", "amount"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_changes = batch.distinct()
        if self._seen.exists:
            new_changes = new_changes.join(
                self._seen.versions_of(batch), "change_id", "left_anti"
            )
        windows = old_edit_windows(
            self._seen.merge(with_version(new_changes, batch_id)), self._cfg
        )
        if WINDOWS_TABLE in self.store.names:
            windows = (
                windows.unionByName(self.store.read(WINDOWS_TABLE))
                .groupBy("window_start")
                .agg(
                    *(F.sum(name).alias(name) for name in ADDITIVE_COLUMNS),
                    F.min("oldest_date").alias("oldest_date")
                )
            )
        self.store.replace(WINDOWS_TABLE, windows)

    def result(self) -> DataFrame:
        return self.store.reopened().read(WINDOWS_TABLE)
