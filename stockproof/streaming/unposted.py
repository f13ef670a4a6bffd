"""Alerts for newly inserted lines with no stock movement within the grace period."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.dates import to_micros, time_bucket
from stockproof.operators.changes import is_insert
from stockproof.operators.joins import join_group_summary, union_all
from stockproof.sources.keyed import KeyedTable, with_version
from stockproof.sources.store import Store
from stockproof.streaming.job import StreamJob, read_committed

ALERT_COLUMNS = ["change_id", "line_id", "doc_id", "changed_at"]


class UnpostedLines(StreamJob):
    """Flags line inserts that require a stock movement but have none inserted within ``grace_period`` before or after.

    A watermarked join would drop postings that arrive behind the watermark and leave false alerts. Postings
    are stored in a table instead, so an arbitrarily late one still retracts its alert.
    """

    def __init__(
        self,
        store: Store,
        cfg: AuditConfig,
        grace_period: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(store)
        self._cfg, self._patience = cfg, grace_period
        self._postings = KeyedTable(store, "postings", ["line_id", "change_id"])
        self._alerts = KeyedTable(store, "alerts", ["line_id", "change_id"])

    def prepare(
        self, line_changes: DataFrame, movement_changes: DataFrame
    ) -> DataFrame:
        entries = line_changes.select(
            *ALERT_COLUMNS,
            (is_insert() & rules.requires_stock_movement(self._cfg)).alias("is_entry")
        )
        postings = movement_changes.select(
            "change_id",
            col("owner_id").alias("line_id"),
            "changed_at",
            (
                is_insert() & rules.is_stock(self._cfg) & col("owner_id").isNotNull()
            ).alias("is_posting"),
        )
        return union_all([entries, postings])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_postings = (
            batch.filter("is_posting")
            .select("line_id", "change_id", "changed_at")
            .distinct()
        )
        new_postings = self._postings.merge(with_version(new_postings, batch_id))
        entries = batch.filter("is_entry").select(*ALERT_COLUMNS)
        if self._alerts.exists:
            entries = entries.unionByName(self._alerts.lookup(new_postings))
        postings = self._postings.versions_of(
            batch.filter(col("is_entry") | col("is_posting")).select("line_id")
        )
        checked_entries = self._with_posted_flag(entries, postings)
        self._alerts.merge(
            with_version(checked_entries, batch_id, deleted=col("is_posted")).drop(
                "is_posted"
            )
        )

        max_event_micros = greatest(
            unix_micros(F.max("changed_at")),
            lit(self.store.properties.get("clock_micros")),
        )
        self.store.properties["clock_micros"] = batch.agg(max_event_micros).first()[0]

    def result(self) -> DataFrame:
        """Return all unposted lines, including those still in the grace period. The result is final once the logs end."""
        return read_committed(self._alerts).select(*ALERT_COLUMNS)

    def overdue(self) -> DataFrame:
        """Return unposted lines whose grace period has expired in event time. Alert on these while the streams run."""
        max_event_time = timestamp_micros(
            lit(self.store.reopened().properties["clock_micros"]).cast("long")
        )
        return self.result().filter(col("changed_at") + self._patience < max_event_time)

    def _with_posted_flag(self, entries: DataFrame, postings: DataFrame) -> DataFrame:
        """Add ``is_posted`` using each line's first and last posting per time bucket, avoiding a pairwise range join.

        Buckets are as long as the grace period, so a matching posting is in the entry's bucket or an adjacent one.
        """
        event_micros = unix_micros("changed_at")
        grace_micros = to_micros(self._patience)
        bucket = time_bucket(event_micros, self._patience)
        posting_ranges = postings.groupBy("line_id", bucket.alias("slot")).agg(
            F.min(event_micros).alias("first"), F.max(event_micros).alias("last")
        )
        probes = entries.withColumn(
            "slot", explode(array(bucket - 1, bucket, bucket + 1))
        )
        in_range = (col("last") >= event_micros - grace_micros) & (
            col("first") <= event_micros + grace_micros
        )
        joined = join_group_summary(probes, posting_ranges, ["line_id", "slot"])
        return joined.groupBy(*ALERT_COLUMNS).agg(
            (count_if(in_range) > 0).alias("is_posted")
        )
