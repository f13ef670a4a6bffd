"""Tests for streaming jobs with late data, duplicate events, failures and restarts."""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

from stockproof import Store
from stockproof.defaults import DEFAULTS
from stockproof.streaming import queries
from stockproof.streaming.feeds import read_file_stream
from stockproof.streaming.job import StreamJob
from stockproof.streaming.movement_audit import MovementAudit
from stockproof.streaming.old_edits import OldMovementEdits
from stockproof.streaming.sessions import EditSessions
from stockproof.streaming.totals import LineReconciliation, LotBalances
from stockproof.streaming.unposted import UnpostedLines
from tests.edge_ledger import EDGE_TABLES
from tests.support import (
    Rows,
    rows,
    count_scanned_rows,
    stopping_before_publication,
    values,
    write_rows,
)


def at(minutes: float) -> datetime:
    return datetime(2024, 2, 1, 12, tzinfo=UTC) + timedelta(minutes=minutes)


def change(change_id: int, op: str, minutes: float = 0, **columns) -> dict:
    defaults = {
        "movement_id": change_id,
        "movement_type": 37,
        "line_type": 0,
        "flags": 0,
        "qty": 1,
    }
    return (
        {"change_id": change_id, "op": op, "changed_at": at(minutes)}
        | defaults
        | columns
    )


class StreamJobHarness:
    """Writes input files for a streaming job and restarts it from its checkpoint for each delivery."""

    def __init__(
        self,
        spark,
        base_dir: Path,
        job_factory: Callable[[Store], StreamJob],
        *tables: str,
    ) -> None:
        self._spark = spark
        self._folder = base_dir
        self._make_job = job_factory
        self._tables = tables
        self._file_numbers = count()
        for name in tables:
            (base_dir / name).mkdir()

    def job(self) -> StreamJob:
        return self._make_job(Store(self._spark, str(self._folder / "store")))

    def deliver(self, **tables: Rows) -> list[tuple]:
        for name, records in tables.items():
            write_rows(
                self._folder / name / f"{next(self._file_numbers)}.parquet",
                name,
                records,
            )
        return rows(
            self.job().catch_up(
                *(
                    read_file_stream(self._spark, str(self._folder / name), name)
                    for name in self._tables
                )
            )
        )

    def forget_last_batch(self) -> None:
        """Simulate a crash after the last batch was published but before Spark committed it to the checkpoint."""
        last_commit = max(
            (self._folder / "store" / "_checkpoint" / "commits").glob("[0-9]*")
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_movement_audit_reports_findings_exactly_once(spark, edge, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, lambda store: MovementAudit(store, edge, DEFAULTS), "movements"
    )
    assert [
        row[0] for row in harness.deliver(movements=EDGE_TABLES["movements"][:8])
    ] == [100, 107]
    with stopping_before_publication():
        harness.deliver(movements=EDGE_TABLES["movements"][7:])
    assert values(harness.job().result(), "movement_id") == [100, 107]
    assert [row[:2] for row in harness.deliver()] == [
        (100, 2),
        (107, 2),
        (110, 2),
        (201, 5),
        (202, 5),
        (203, 5),
    ]


def test_lot_balances_retract_old_values_and_are_idempotent_on_replay(
    spark, ledger_of, tmp_path
):
    receipts = [
        change(1, "", lot_id=10, qty=5, amount=50),
        change(2, "", lot_id=20, qty=2, amount=20),
    ]
    ledger = ledger_of(movements=receipts)
    harness = StreamJobHarness(
        spark,
        tmp_path,
        lambda store: LotBalances(store, ledger, DEFAULTS),
        "movement_changes",
    )
    lot_update = change(8, "update", movement_id=2, lot_id=10, qty=3)
    assert harness.deliver(
        movement_changes=[lot_update, change(9, "delete", movement_id=3)]
    ) == [(10, 2, 8, 50, 0)]

    harness.forget_last_batch()
    stale_changes = [
        change(5, "insert", movement_id=3, lot_id=30),
        change(6, "delete", movement_id=2),
        lot_update,
    ]
    reservation = change(7, "update", movement_id=1, movement_type=26, lot_id=20, qty=4)
    assert harness.deliver(movement_changes=[*stale_changes, reservation]) == [
        (10, 1, 3, 0, 0),
        (20, 0, 0, 0, 4),
    ]


def test_line_reconciliation_adds_and_clears_findings(spark, ledger_of, tmp_path):
    ledger = ledger_of(
        doc_lines=[
            {"line_id": line_id, "line_type": 0, "net_value": 10}
            for line_id in (1, 2, 3)
        ],
        movements=[
            change(line_id, "", owner_id=line_id, amount=amount)
            for line_id, amount in ((1, 10), (2, 11), (3, 12))
        ],
    )
    change_tables = ("line_changes", "movement_changes")
    harness = StreamJobHarness(
        spark,
        tmp_path,
        lambda store: LineReconciliation(store, ledger, DEFAULTS),
        *change_tables,
    )
    updates = [
        change(5, "update", movement_id=1, owner_id=1, amount=7),
        change(6, "update", movement_id=3, owner_id=3),
    ]
    assert harness.deliver(movement_changes=updates) == [(1, 10, 7, -3), (2, 10, 11, 1)]
    with stopping_before_publication():
        harness.deliver(
            line_changes=[
                change(7, "update", line_id=1, net_value=7),
                change(8, "delete", line_id=2),
            ]
        )
    assert harness.deliver() == []


def test_initial_totals_scan_each_table_once_and_exclude_reservations(spark, ledger_of):
    num_rows = 1000
    stock_movements = [
        change(line_id, "", owner_id=line_id, amount=11) for line_id in range(num_rows)
    ]
    reservations = [
        change(num_rows + line_id, "", movement_type=26, owner_id=line_id)
        for line_id in range(num_rows)
    ]
    lines = [
        {"line_id": line_id, "line_type": 0, "net_value": 10}
        for line_id in range(num_rows)
    ]
    job = LineReconciliation(
        Store(spark),
        ledger_of(doc_lines=lines, movements=stock_movements + reservations),
        DEFAULTS,
    )
    ledger_rows = 3 * num_rows
    contribution_rows = 2 * num_rows
    totals_rows = num_rows
    with job.store.transaction():
        assert (
            count_scanned_rows(spark, job.initialize)
            <= ledger_rows + contribution_rows + totals_rows
        )
    assert job.result().count() == num_rows


def test_line_reconciliation_handles_null_owners_and_duplicate_ids(
    spark, ledger_of, tmp_path
):
    ledger = ledger_of(
        doc_lines=[
            {"line_id": line_id, "line_type": 0, "net_value": 10}
            for line_id in (None, -1, 2, 3, 3)
        ],
        movements=[
            change(1, "", owner_id=None, amount=4),
            change(2, "", movement_type=26, owner_id=-1, amount=5),
            change(3, "", owner_id=None, amount=99),
            change(3, "", owner_id=2, amount=10),
            change(4, "", movement_id=None, owner_id=3, amount=10),
        ],
    )
    change_tables = ("line_changes", "movement_changes")
    harness = StreamJobHarness(
        spark,
        tmp_path,
        lambda store: LineReconciliation(store, ledger, DEFAULTS),
        *change_tables,
    )
    owners = {1: -1, 2: -1, 3: 2}
    updates = [
        change(
            10 + movement_id,
            "update",
            movement_id=movement_id,
            owner_id=line_id,
            amount=6,
        )
        for movement_id, line_id in owners.items()
    ]
    assert harness.deliver(movement_changes=updates) == [
        (-1, 10, 12, 2),
        (2, 10, 6, -4),
        (3, 20, 10, -10),
    ]


def test_unposted_line_alert_fires_after_timeout_and_is_retracted_by_late_posting(
    spark, tmp_path
):
    harness = StreamJobHarness(
        spark,
        tmp_path,
        lambda store: UnpostedLines(store, DEFAULTS),
        "line_changes",
        "movement_changes",
    )
    line_inserts = [
        change(line_id, "insert", minutes, line_id=line_id)
        for line_id, minutes in ((1, 0), (2, 0), (3, 0), (4, 9000))
    ]
    postings = [
        change(11, "insert", -10, owner_id=1),
        change(12, "insert", 10.0001, owner_id=2),
    ]
    assert [
        row[0]
        for row in harness.deliver(line_changes=line_inserts, movement_changes=postings)
    ] == [2, 3, 4]
    assert values(harness.job().overdue(), "line_id") == [2, 3]

    late_postings = [change(13, "insert", 10, owner_id=3)]
    assert [
        row[0]
        for row in harness.deliver(
            line_changes=line_inserts[:2], movement_changes=late_postings
        )
    ] == [2, 4]


def test_late_change_merges_only_adjacent_sessions(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, EditSessions, "line_changes")
    events = [(1, "delete", 0), (3, "insert", 60), (4, "update", 91)]
    edits = [change(*event, doc_id=7, line_id=1) for event in events]
    assert [row[1] for row in harness.deliver(line_changes=edits)] == [
        at(0),
        at(60),
        at(91),
    ]
    assert harness.deliver(
        line_changes=[change(2, "update", 30, doc_id=7, line_id=2), edits[0]]
    ) == [
        (7, at(0), at(60), 3, 2, 1, True),
        (7, at(91), at(91), 1, 1, 0, False),
    ]


def test_windows_count_late_and_duplicate_changes_once(spark, tmp_path):
    harness = StreamJobHarness(
        spark,
        tmp_path,
        lambda store: OldMovementEdits(store, DEFAULTS),
        "movement_changes",
    )
    old_movement_delete = change(
        1, "delete", 0, movement_date=date(2024, 1, 28), amount=-5
    )
    harness.deliver(movement_changes=[old_movement_delete, change(9, "update", 60_000)])
    harness.forget_last_batch()
    windows = harness.deliver(
        movement_changes=[
            old_movement_delete,
            change(2, "update", 14, movement_date=date(2024, 1, 29)),
        ]
    )
    assert windows[:4] == [
        (at(start), 2, 1, 1, 5, date(2024, 1, 28)) for start in (-45, -30, -15, 0)
    ]
    assert len(windows) == 8


def test_multi_file_table_streams_in_place_and_resumes(spark, tmp_path):
    changelog_dir = tmp_path / "movement_changes.parquet"
    output_dir = str(tmp_path / "output")

    def append_and_count(*change_ids: int) -> int:
        for change_id in change_ids:
            write_rows(
                changelog_dir / f"{change_id}.parquet",
                "movement_changes",
                [change(change_id, "insert")],
            )
        return values(
            queries.stream_old_movement_edits(spark, str(tmp_path), output=output_dir),
            "change_count",
        )[0]

    assert [append_and_count(1, 2, 3), append_and_count(4)] == [3, 4]
    assert not Path(output_dir, "feeds").exists()


def test_single_file_with_new_rows_is_replayed_without_double_counting(spark, tmp_path):
    def overwrite_and_count(num_rows: int) -> int:
        changes = [change(change_id, "insert") for change_id in range(num_rows)]
        write_rows(tmp_path / "movement_changes.parquet", "movement_changes", changes)
        windows_df = queries.stream_old_movement_edits(
            spark, str(tmp_path), output=str(tmp_path / "output")
        )
        return values(windows_df, "change_count")[0]

    assert [overwrite_and_count(3), overwrite_and_count(5)] == [3, 5]
    assert Store(spark, str(tmp_path / "output")).properties["last_batch_id"] == 5


def test_running_job_counts_arbitrarily_late_changes(spark, tmp_path):
    (tmp_path / "log").mkdir()
    job = OldMovementEdits(Store(spark), DEFAULTS)
    query = job.start(
        read_file_stream(spark, str(tmp_path / "log"), "movement_changes"),
        every="100 milliseconds",
    )
    try:
        for change_id, hours in enumerate([48, 48, 30, 0]):
            write_rows(
                tmp_path / "draft.parquet",
                "movement_changes",
                [change(change_id, "update", 60 * hours)],
            )
            (tmp_path / "draft.parquet").rename(
                tmp_path / "log" / f"{change_id}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "change_count") == [1] * 8 + [2] * 4
