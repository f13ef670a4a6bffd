"""Run the streaming jobs over a source folder's stored logs until all input is processed.

A second call with the same ``output`` resumes from the previous checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from stockproof.config import AuditConfig
from stockproof.defaults import DEFAULTS
from stockproof.sources.ledger import read_ledger
from stockproof.sources.store import Store
from stockproof.streaming.feeds import replay_as_stream
from stockproof.streaming.job import StreamJob
from stockproof.streaming.movement_audit import MovementAudit
from stockproof.streaming.old_edits import OldMovementEdits
from stockproof.streaming.sessions import EditSessions
from stockproof.streaming.totals import LineReconciliation, LotBalances
from stockproof.streaming.unposted import UnpostedLines


def stream_movement_audit(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run the price and reservation checks on incoming movements."""
    return _run_on_replay(
        MovementAudit(Store(spark, output), read_ledger(spark, source), cfg),
        source,
        "movements",
    )


def stream_lot_balances(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update each lot's quantity and value from the movement change log."""
    return _run_on_replay(
        LotBalances(Store(spark, output), read_ledger(spark, source), cfg),
        source,
        "movement_changes",
    )


def stream_line_reconciliation(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Track unbalanced lines from the line and movement change logs."""
    job = LineReconciliation(Store(spark, output), read_ledger(spark, source), cfg)
    return _run_on_replay(job, source, "line_changes", "movement_changes")


def stream_unposted_lines(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Find new lines with no stock movement within ten minutes."""
    return _run_on_replay(
        UnpostedLines(Store(spark, output), cfg),
        source,
        "line_changes",
        "movement_changes",
    )


def stream_edit_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sessionize each document's edits, flagging sessions that delete and reinsert a line."""
    return _run_on_replay(EditSessions(Store(spark, output)), source, "line_changes")


def stream_old_movement_edits(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Aggregate edits to movements older than the lookback period over one-hour sliding windows."""
    return _run_on_replay(
        OldMovementEdits(Store(spark, output), cfg), source, "movement_changes"
    )


def _run_on_replay(job: StreamJob, source: str, *table_names: str) -> DataFrame:
    return job.catch_up(
        *(
            replay_as_stream(job.store.spark, source, name, job.store)
            for name in table_names
        )
    )
