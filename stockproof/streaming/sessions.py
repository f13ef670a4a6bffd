"""Sessionization of document edits."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    timestamp_micros,
    unix_micros,
    when,
)

from stockproof.functions.dates import to_micros, time_bucket
from stockproof.operators.changes import is_delete, is_insert
from stockproof.operators.joins import join_group_summary, union_all
from stockproof.sources.keyed import KeyedTable, with_version
from stockproof.sources.store import Store
from stockproof.streaming.job import StreamJob, cached, read_committed


class EditSessions(StreamJob):
    """Groups each document's line changes into sessions, with at most ``session_gap`` between consecutive changes.

    ``reinserted`` flags sessions that delete and reinsert a line, a pattern suspected of causing faults.
    Changes are stored in a table, and each batch recomputes only the sessions that its changes may affect.
    An arbitrarily late change can therefore still merge two sessions, which a watermark would prevent.
    """

    def __init__(
        self, store: Store, session_gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(store)
        self._pause = session_gap
        self._edits = KeyedTable(store, "edits", ["doc_id", "change_id"])
        self._sessions = KeyedTable(store, "sessions", ["doc_id", "session_start"])

    def prepare(self, line_changes: DataFrame) -> DataFrame:
        event_micros = unix_micros("changed_at").alias("moment")
        return line_changes.dropna(subset="doc_id").select(
            "doc_id", "change_id", "line_id", "op", event_micros
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_edits = self._edits.merge(with_version(batch.distinct(), batch_id))
        if not self._sessions.exists:
            self._sessions.merge(
                with_version(edit_sessions(new_edits, self._pause), batch_id)
            )
            return
        with cached(self._within_reach(new_edits)) as stale_sessions, cached(
            self._to_regroup(new_edits, stale_sessions)
        ) as edits:
            sessions = edit_sessions(edits, self._pause).join(
                stale_sessions.drop("session_end"), self._sessions.keys, "full"
            )
            self._sessions.merge(
                with_version(sessions, batch_id, deleted=col("change_count").isNull())
            )

    def result(self) -> DataFrame:
        return read_committed(self._sessions)

    def _within_reach(self, new_edits: DataFrame) -> DataFrame:
        """Return the stored sessions that new edits to the same document may extend or merge."""
        gap_micros = to_micros(self._pause)
        start = unix_micros("session_start")
        end = unix_micros("session_end")
        return (
            join_group_summary(
                self._sessions.lookup(new_edits), _edit_time_ranges(new_edits), "doc_id"
            )
            .filter(
                (end >= col("first") - gap_micros) & (start <= col("last") + gap_micros)
            )
            .select("doc_id", "session_start", "session_end")
        )

    def _to_regroup(self, new_edits: DataFrame, stale_sessions: DataFrame) -> DataFrame:
        """Return the deduplicated union of the new edits and the edits in stale sessions."""
        session_bounds = explode(
            array(unix_micros("session_start"), unix_micros("session_end"))
        )
        time_ranges = _edit_time_ranges(
            union_all(
                [
                    new_edits,
                    stale_sessions.select("doc_id", session_bounds.alias("moment")),
                ]
            )
        )
        return (
            join_group_summary(
                self._edits.versions_of(new_edits), time_ranges, "doc_id"
            )
            .filter(col("moment").between(col("first"), col("last")))
            .select("doc_id", "change_id", "line_id", "op", "moment")
            .distinct()
        )


def _edit_time_ranges(edits: DataFrame) -> DataFrame:
    return edits.groupBy("doc_id").agg(
        F.min("moment").alias("first"), F.max("moment").alias("last")
    )


def edit_sessions(edits: DataFrame, session_gap: timedelta) -> DataFrame:
    """Sessionize deduplicated edits, whose ``moment`` column holds the event time in microseconds.

    A document's edits within one time bucket of length ``session_gap`` always share a session. The window that
    finds session boundaries therefore runs over buckets, which bounds its rows per day even for a hot document.
    """
    bucketed_edits = edits.withColumn("slot", time_bucket(col("moment"), session_gap))
    doc_window = Window.partitionBy("doc_id").orderBy("slot")
    is_same_session = col("opens") - lag("closes").over(doc_window) <= to_micros(
        session_gap
    )
    session_starts = (
        bucketed_edits.groupBy("doc_id", "slot")
        .agg(F.min("moment").alias("opens"), F.max("moment").alias("closes"))
        .withColumn("new_start", when(~is_same_session.eqNullSafe(True), col("opens")))
        .select(
            "doc_id",
            "slot",
            timestamp_micros(F.max("new_start").over(doc_window)).alias(
                "session_start"
            ),
        )
    )
    change_id = col("change_id")
    line_stats = (
        join_group_summary(bucketed_edits, session_starts, ["doc_id", "slot"])
        .groupBy("doc_id", "session_start", "line_id")
        .agg(
            F.max("moment").alias("closes"),
            count("*").alias("changes"),
            count_if(is_delete()).alias("deletes"),
            (
                F.max(when(is_insert(), change_id))
                > F.min(when(is_delete(), change_id))
            ).alias("reinserted"),
        )
    )
    return line_stats.groupBy("doc_id", "session_start").agg(
        timestamp_micros(F.max("closes")).alias("session_end"),
        F.sum("changes").alias("change_count"),
        count("*").alias("line_count"),
        F.sum("deletes").alias("delete_count"),
        (count_if("reinserted") > 0).alias("reinserted"),
    )
