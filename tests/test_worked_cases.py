"""Query tests on small ledgers with hand-calculated expected results, independent of the SQL reference queries."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from stockproof.catalog import discover_queries
from tests.support import rows, write_tables

QUERIES = discover_queries()
BASE_TIMESTAMP = datetime(2024, 2, 1, tzinfo=UTC)


def january(day: int | None) -> date | None:
    return day and date(2024, 1, day)


def table(columns: str, *records: tuple, **defaults) -> list[dict]:
    """Build row dicts from tuples. Unless overridden, rows are stock movements with sequential ids starting at 1."""
    return [
        {"movement_id": movement_id, "movement_type": 37}
        | defaults
        | dict(zip(columns.split(), row, strict=True))
        for movement_id, row in enumerate(records, 1)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **tables: rows(
        QUERIES[query_name](spark, write_tables(tmp_path, tables))
    )


def test_coverage_reports_first_filter_that_excludes_each_row(spark, edge_folder):
    result = rows(QUERIES["check_coverage"](spark, edge_folder))
    assert [
        {outcome: count for check, outcome, count in result if check == check_number}
        for check_number in range(1, 6)
    ] == [
        {"id_floor": 1, "touched": 2, "unknown": 1, "sound": 1, "finding": 3},
        {"type": 4, "date": 6, "small_qty": 2, "no_lot": 1, "sound": 2, "finding": 2},
        {
            "no_document": 1,
            "date": 5,
            "cancelled": 2,
            "kit": 1,
            "zero_line": 2,
            "sound": 4,
            "finding": 4,
        },
        {"id_floor": 4, "type": 1, "no_movements": 9, "sound": 2, "finding": 3},
        {"type": 13, "sound": 1, "finding": 3},
    ]


def test_backfill_reports_price_findings_for_four_days_and_line_findings_until_cutoff(
    answer,
):
    movement_rows = [(37, 6, january(10)), (26, 9, january(29))]
    result = answer(
        "audit_backfill",
        lots=table("lot_id unit_price", (1, 10)),
        movements=table(
            "movement_type owner_id movement_date",
            *movement_rows,
            lot_id=1,
            qty=1,
            amount=50
        ),
        doc_lines=table(
            "line_id line_date line_type net_value", (6, january(10), 0, 10)
        ),
        line_index=table(
            "line_id line_date", (5, january(10)), (6, january(10)), (7, january(12))
        ),
    )
    assert len(result) == 152 * 5
    assert sorted(
        (check, audit_date.day, count, new_count)
        for audit_date, check, count, new_count in result
        if count
    ) == [
        *[(2, day, 1, day == 10) for day in range(10, 14)],
        *[(4, day, 1, day == 10) for day in range(10, 16)],
        (5, 29, 1, 1),
        (5, 30, 1, 0),
    ]


def test_latest_breaking_change_is_reported_for_old_and_new_owner_lines(answer):
    changes = [(1, 3, 6), (2, 3, 5), (3, 3, 8), (4, 3, 9), (6, 4, 1)]
    assert answer(
        "breaking_changes",
        doc_lines=table("line_id net_value", (1, 10), (2, 0), (3, 5), (4, 7)),
        movements=table("owner_id amount", (1, 10), (3, 5)),
        line_changes=table(
            "change_id line_id net_value",
            *changes,
            op="update",
            changed_at=BASE_TIMESTAMP
        ),
        movement_changes=table(
            "change_id owner_id amount",
            (5, 2, 10),
            op="update",
            changed_at=BASE_TIMESTAMP,
        )
        * 2,
    ) == [
        (1, 5, "movement", "update", BASE_TIMESTAMP, -10),
        (2, 5, "movement", "update", BASE_TIMESTAMP, 10),
        (3, 3, "line", "update", BASE_TIMESTAMP, -4),
    ]


def test_edit_sequences_count_broken_and_fixed_lines(answer):
    changes = [
        (2, 1, "insert", 11),
        (1, 1, "delete", 10),
        (3, 2, "delete", 10),
        (4, 2, "insert", 10),
        (5, 3, "update", 10),
    ]
    assert answer(
        "edit_sequence_fault_rates",
        doc_lines=table("line_id net_value", (1, 10), (2, 10), (3, 99)),
        movements=table("owner_id", (1,), (2,), (3,), amount=10),
        line_changes=table(
            "change_id line_id op net_value",
            *changes,
            changes[-1],
            changed_at=BASE_TIMESTAMP
        ),
    ) == [("delete>insert", 2, 2, 1, 0, 0.5), ("update", 1, 0, 0, 1, None)]


def test_price_error_distorts_prior_days_unless_offset_by_earlier_error(answer):
    movement_rows = [
        (1, january(10), 7),
        (1, january(20), 13),
        (2, january(5), 11),
        (3, date(2023, 9, 2), 8),
    ]
    assert answer(
        "stock_report_distortion",
        lots=table("lot_id unit_price", (1, 10)),
        movements=table(
            "product_id movement_date amount", *movement_rows, lot_id=1, qty=1
        ),
    ) == [
        (1, january(10), january(19), 10, january(19), 3),
        (3, date(2023, 8, 31), date(2023, 9, 1), 2, date(2023, 9, 1), -2),
    ]


def test_fault_trait_rules_require_min_support_and_lift(answer):
    # Lines 0 to 4 of 10 are unbalanced: all three for product 7 and two of the seven for product 8.
    lines = [
        (line_id, 7 if line_id < 3 else 8, 2 if line_id < 5 else 1)
        for line_id in range(10)
    ]
    assert answer(
        "fault_trait_rules",
        stock_docs=table("doc_id", (1,)),
        doc_lines=table("line_id product_id net_value", *lines, doc_id=1, line_type=0),
        movements=table("owner_id", *[(line_id,) for line_id in range(10)], amount=1),
    ) == [
        (traits, 3, 3, 2.0)
        for traits in (
            "product=7",
            "product=7&size=short",
            "product=7&size=short&type=0",
            "product=7&type=0",
        )
    ]


def test_backdating_is_measured_from_latest_day_marker_below_line_id(answer):
    # The day markers are line 2 for January 10 and line 5 for January 15.
    day_by_line = {1: 10, 2: 10, 3: 10, 4: 15, 5: 15, 6: 15, 7: 10, 8: 31, 9: None}
    lines = table(
        "line_id line_date net_value",
        *[(line_id, january(day), -line_id) for line_id, day in day_by_line.items()]
    )
    assert answer("backdating_profile", doc_lines=lines) == [
        (0, 6, 21, 6 / 7),
        (5, 1, 7, 1.0),
    ]


def test_negative_stock_periods_use_rounded_daily_balances(answer):
    movement_rows = [
        (2, -5),
        (2, 5),
        (3, "-0.0004"),
        (4, -2),
        (6, -1),
        (7, 0),
        (9, 3),
        (12, "-0.0001"),
    ]
    movements = table(
        "movement_date qty",
        *[(january(day), qty) for day, qty in movement_rows],
        lot_id=1
    )
    assert answer("negative_stock_spells", movements=movements) == [
        (1, january(4), january(9), -3, january(6)),
        (1, january(12), None, Decimal("-0.001"), january(12)),
    ]


def test_stock_is_allocated_to_active_reservations_by_date_nulls_last(answer):
    reservations = [
        (1, 1, None, 2),
        (1, 1, january(5), 4),
        (1, 1, january(3), 3),
        (1, 99, january(1), 9),
        (2, 1, None, 1),
    ]
    assert answer(
        "uncovered_reservations",
        lots=table("lot_id on_hand_qty", (1, 5), (2, -3)),
        reservation_owners=table("owner_id", (1,), (1,)),
        movements=table(
            "lot_id owner_id movement_date qty", *reservations, movement_type=26
        ),
    ) == [(1, 1, 1, 2, 0, 2), (2, 1, 1, 4, 2, 2), (5, 2, 1, 1, 0, 1)]
