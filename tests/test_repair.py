"""Test that repairs leave the ledger consistent and cause no data loss."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from stockproof import Store, read_ledger
from stockproof.defaults import DEFAULTS
from stockproof.operators.joins import union_all
from stockproof.repair.edits import apply_plan, build_deletions, postings, build_updates
from stockproof.repair.plan import minimal_repair_plan
from stockproof.repair.prices import (
    REPAIRED_COLUMNS,
    price_repair_journal,
    repair_prices,
)
from stockproof.repair.reservations import (
    ARCHIVE_TABLE,
    summarize_released_stock,
    release_reservations,
)
from stockproof.sources.replica import MovementReplica
from stockproof.workspace import materialize
from tests.generated_ledgers import generate_messy_ledger, generate_valid_ledger
from tests.support import (
    rows,
    count_shuffled_rows,
    stopping_before_publication,
    values,
    write_tables,
)


def test_released_reservations_are_moved_to_archive(spark, edge, tmp_path):
    def open_replica() -> MovementReplica:
        return MovementReplica(Store(spark, str(tmp_path))).start_from(edge.movements)

    replica = open_replica()
    with stopping_before_publication():
        release_reservations(replica, edge.reservation_owners, DEFAULTS)
    for _ in range(2):
        release_reservations(open_replica(), edge.reservation_owners, DEFAULTS)

    archive = open_replica().store.read(ARCHIVE_TABLE)
    assert values(archive, "movement_id") == [201, 202, 203]
    assert rows(
        open_replica().read().unionByName(archive), *edge.movements.columns
    ) == rows(edge.movements)
    assert rows(summarize_released_stock(open_replica(), DEFAULTS)) == [
        (1, 1, 2, 2, 1, 1),
        (99, 9, 1, 1, 0, 0),
    ]


def test_price_repair_applies_only_journaled_changes_and_is_idempotent(
    spark, ledger_of, tmp_path
):
    ledger = ledger_of(**generate_messy_ledger(seed=2))
    with stopping_before_publication():
        repair_prices(ledger, Store(spark, str(tmp_path)), DEFAULTS)
    store = Store(spark, str(tmp_path))
    assert store.names == []

    journal = {
        (table, row_id): new
        for table, row_id, _, new in rows(repair_prices(ledger, store, DEFAULTS))
    }
    assert {table for table, _ in journal} == REPAIRED_COLUMNS.keys()
    for name, column in REPAIRED_COLUMNS.items():
        col_index = ledger.table(name).columns.index(column)
        expected = [
            (
                *row[:col_index],
                journal.get((name, row[0]), row[col_index]),
                *row[col_index + 1 :],
            )
            for row in rows(ledger.table(name))
        ]
        assert (
            rows(store.read(name)) == expected
            and store.read(name).dtypes[col_index][1] == "decimal(38,6)"
        )
    repaired = ledger.replace(**{name: store.read(name) for name in REPAIRED_COLUMNS})
    assert rows(price_repair_journal(repaired, DEFAULTS)) == []


@pytest.fixture(scope="module")
def oversized(ledger_of):
    issue = {
        "movement_id": 1,
        "movement_type": 37,
        "lot_id": 1,
        "qty": -(10**9),
        "amount": 0,
    }
    return ledger_of(lots=[{"lot_id": 1, "unit_price": 10**9}], movements=[issue])


def test_price_repair_preserves_overflowing_amount_and_is_idempotent(spark, oversized):
    first, second = Store(spark), Store(spark)
    repair_prices(oversized, first, DEFAULTS)
    assert values(first.read("movements"), "amount") == [-(10**18)]

    repaired = oversized.replace(
        **{name: first.read(name) for name in REPAIRED_COLUMNS}
    )
    assert rows(repair_prices(repaired, second, DEFAULTS)) == []
    for name in REPAIRED_COLUMNS:
        assert (second.read(name).dtypes, rows(second.read(name))) == (
            first.read(name).dtypes,
            rows(first.read(name)),
        )


def test_plan_flags_overflowing_value_for_manual_review_without_overwriting(oversized):
    plan = minimal_repair_plan(oversized, DEFAULTS)
    assert rows(plan, "remedy", "action", "new_value", "needs_clerk") == [
        ("reprice_movement", "refer", -(10**18), True)
    ]
    assert values(apply_plan(oversized, plan, DEFAULTS).movements, "amount") == [0]


def test_plan_fixes_each_injected_fault_with_one_edit(ledger_of):
    tables = generate_valid_ledger(seed=4, documents=80)
    movements = tables["movements"]
    stock_movements = [row for row in movements if row["movement_type"] == 37]
    busiest_lot_id = Counter(row["lot_id"] for row in stock_movements).most_common(1)[
        0
    ][0]
    movements_per_line = Counter(row["owner_id"] for row in stock_movements)
    mispriced, duplicated, missing, orphaned, value_mismatch = [
        row
        for row in stock_movements
        if movements_per_line[row["owner_id"]] == 1 and row["lot_id"] != busiest_lot_id
    ][:5]
    lots_by_id = {row["lot_id"]: row for row in tables["lots"]}
    lines_by_id = {row["line_id"]: row for row in tables["doc_lines"]}
    unconsumed_lot = next(
        row for row in tables["lots"] if row["qty"] == row["on_hand_qty"]
    )

    lots_by_id[busiest_lot_id]["unit_price"] *= 10
    unconsumed_lot["initial_value"] += 5
    mispriced["amount"] *= 2
    movements[-1]["owner_id"] = None
    movements.append(duplicated | {"movement_id": 2**60})
    movements.remove(missing)
    lines_by_id[orphaned["owner_id"]]["line_id"] = 2**60
    lines_by_id[value_mismatch["owner_id"]]["net_value"] += 1

    assert rows(
        minimal_repair_plan(ledger_of(**tables), DEFAULTS),
        "remedy",
        "row_id",
        "column_name",
    ) == [
        ("drop_double_posting", 2**60, None),
        ("post_missing_movement", 2**60 + 1, "owner_id"),
        ("release_reservation", movements[-2]["movement_id"], None),
        ("relink_movement", orphaned["movement_id"], "owner_id"),
        ("reprice_lot", busiest_lot_id, "unit_price"),
        ("reprice_movement", mispriced["movement_id"], "amount"),
        ("restate_line", value_mismatch["owner_id"], "net_value"),
        ("restore_lot_value", unconsumed_lot["lot_id"], "initial_value"),
    ]


def test_apply_plan_shuffles_only_edited_rows(cluster_like, tmp_path):
    tables = {
        "doc_lines": [{"line_id": n, "net_value": 1} for n in range(5000)],
        "movements": [{"movement_id": n, "amount": 1} for n in range(5000)],
    }
    ledger = read_ledger(cluster_like, write_tables(tmp_path, tables))
    line = ledger.doc_lines.filter("line_id = 9")
    edits = [
        build_updates(
            ledger.movements.filter("movement_id = 0"), "movements", "amount", lit(2)
        ),
        build_deletions(ledger.movements.filter("movement_id = 1")),
        build_updates(line, "doc_lines", "net_value", lit(3)),
        postings(line.withColumn("movement_id", lit(5000))),
    ]
    repaired = apply_plan(
        ledger, materialize(union_all(edits).withColumn("step", lit(1))), DEFAULTS
    )
    assert count_shuffled_rows(cluster_like, repaired.movements.toArrow) < 50
    assert count_shuffled_rows(cluster_like, repaired.doc_lines.toArrow) < 50
    assert rows(repaired.movements, "movement_id", "amount") == [
        (0, 2),
        *((n, 1) for n in range(2, 5000)),
        (5000, 3),
    ]
    assert rows(repaired.doc_lines, "line_id", "net_value") == [
        (n, 3 if n == 9 else 1) for n in range(5000)
    ]
