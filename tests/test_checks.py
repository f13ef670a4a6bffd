"""Test the five audit checks on a ledger with hand-computed expected results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from stockproof import (
    NIGHTLY_CHECKS,
    AuditConfig,
    Check,
    Ledger,
    SchemaError,
    audit_findings,
    read_ledger,
    worded,
)
from stockproof.audit import checks, cutoffs
from stockproof.audit.history import run_full_history_audit
from stockproof.defaults import DEFAULTS
from stockproof.stock.prices import correction_aware_price_check
from tests.generated_ledgers import generate_valid_ledger
from tests.support import rows, values

EDGE_FINDINGS = [
    *[(1, lot_id, None) for lot_id in (2, 4, 6)],
    *[(2, 107, 101), (2, 107, 102), (2, 107, None), (2, 110, None)],
    *[(3, line_id, None) for line_id in (33, 36, 37, 60)],
    *[(4, line_id, None) for line_id in (21, 32, 41)],
    *[(5, movement_id, None) for movement_id in (201, 202, 203)],
]
KEYS = ("check_no", "entity_id", "note_id")


def test_lot_value_drift_rounds_each_side_and_keeps_unlabelled_lots(edge):
    result_df = checks.lot_value_drift(edge, DEFAULTS)
    expected = [(2, "P-2", "MAIN"), (4, "P-1", "MAIN"), (6, None, None)]
    assert rows(result_df, "lot_id", "product_code", "warehouse_code") == expected


def test_min_lot_id_is_exclusive(edge):
    assert values(
        checks.lot_value_drift(edge, replace(DEFAULTS, min_lot_id=4)), "lot_id"
    ) == [6]


def test_price_check_does_not_flag_boundary_values(edge):
    result_df = checks.issue_price_mismatches(edge, DEFAULTS)
    assert rows(result_df, "movement_id", "movement_price", "lot_price") == [
        (107, 100.5, 100),
        (110, 9.0, 10),
    ]


def test_float_tolerance_is_treated_as_decimal_literal(edge):
    result_df = checks.issue_price_mismatches(
        edge, replace(DEFAULTS, price_tolerance=0.2, qty_band=0.9)
    )
    assert values(result_df, "movement_id") == [107, 110]


def test_corrections_require_full_flag_match_and_support_lot_filter(edge):
    assert rows(checks.get_lot_price_corrections(edge, DEFAULTS)) == [
        (101, 1, "DOC-1", 3, 101),
        (102, 1, "DOC-1", 4, 101),
    ]
    assert (
        rows(
            checks.get_lot_price_corrections(
                edge, DEFAULTS, lots=edge.lots.filter("lot_id <> 1")
            )
        )
        == []
    )


def test_corrections_annotate_mismatches_without_suppressing_them(edge):
    result_df = checks.price_mismatches_with_corrections(edge, DEFAULTS)
    assert rows(result_df, "movement_id", "correction_id") == [
        (107, 101),
        (107, 102),
        (110, None),
    ]


def test_lines_without_movements_skips_cancelled_kit_and_zero_lines(edge):
    result_df = checks.lines_without_movements(edge, DEFAULTS)
    assert rows(result_df, "line_id", "product_code") == [
        (33, "OWN-CODE"),
        (36, "P-1"),
        (37, "P-1"),
        (60, "P-1"),
    ]


def test_value_check_starts_above_cutoff_id(edge):
    result_df = checks.line_value_mismatches(edge, DEFAULTS)
    assert rows(result_df, "line_id", "difference") == [(21, 10), (32, 2), (41, -5)]


def test_dangling_reservations_are_detected_despite_null_owner_row(edge):
    result_df = checks.dangling_reservations(edge, DEFAULTS)
    assert rows(result_df) == [
        (201, "P-1", "LOT-1"),
        (202, None, None),
        (203, "P-1", "LOT-1"),
    ]


@pytest.mark.parametrize(
    ("as_of", "previous_date", "line_id", "movement"),
    [
        (date(2024, 1, 30), date(2024, 1, 25), 20, (104, True)),
        (date(2024, 1, 4), None, 0, (0, False)),
    ],
)
def test_cutoffs_and_fallbacks(edge, as_of, previous_date, line_id, movement):
    cfg = AuditConfig(as_of)
    assert rows(cutoffs.get_previous_activity_date(edge.line_index, cfg.since)) == [
        (previous_date,)
    ]
    assert rows(cutoffs.get_line_id_cutoff(edge.line_index, cfg.since)) == [(line_id,)]
    assert rows(cutoffs.get_movement_id_cutoff(edge, cfg)) == [movement]


def test_findings_do_not_depend_on_row_order_or_lookup_tables(spark, edge, empty):
    shuffled_ledger = Ledger(spark, lambda name: edge.table(name).repartition(3))
    ledger_without_lookups = shuffled_ledger.replace(
        products=empty.products, warehouses=empty.warehouses
    )
    assert rows(audit_findings(edge, DEFAULTS), *KEYS) == EDGE_FINDINGS
    assert (
        rows(audit_findings(ledger_without_lookups, DEFAULTS), *KEYS) == EDGE_FINDINGS
    )


def test_full_history_audit_includes_findings_outside_window(edge):
    finding_keys = set(
        rows(run_full_history_audit(edge, DEFAULTS), "check_no", "entity_id")
    )
    assert finding_keys == {key[:2] for key in EDGE_FINDINGS} | {
        (1, 0),
        (2, 100),
        (3, 12),
        (4, 10),
        (4, 20),
    }


def test_valid_ledger_has_no_findings(ledger_of):
    assert (
        rows(
            run_full_history_audit(
                ledger_of(**generate_valid_ledger(seed=3, documents=100)), DEFAULTS
            )
        )
        == []
    )


def test_movement_types_are_configurable(edge):
    remapped_ledger = edge.replace(
        movements=edge.movements.withColumn("movement_type", col("movement_type") + 100)
    )
    cfg = replace(DEFAULTS, stock_type=137, reservation_type=126)
    assert rows(audit_findings(remapped_ledger, cfg), *KEYS) == EDGE_FINDINGS


def test_custom_check_results_appear_in_findings(edge):
    find_negative_lines = worded(
        lambda ledger, _: ledger.doc_lines.filter("qty < 0"),
        "line_id",
        "Worth\n{net_value:money}",
    )
    result_df = audit_findings(
        edge, DEFAULTS, [Check(9, "negative_lines", find_negative_lines)]
    )
    assert rows(result_df) == [(9, "negative_lines", 32, None, "P-2", "Worth -20.00")]


def test_rejects_duplicate_check_number(edge):
    with pytest.raises(ValueError, match="lines_without_movements has that number"):
        audit_findings(
            edge,
            DEFAULTS,
            [*NIGHTLY_CHECKS, replace(NIGHTLY_CHECKS[0], number=3, name="mine")],
        )


def test_rejects_check_with_invalid_output_schema(edge):
    invalid_check = Check(
        6,
        "mine",
        lambda ledger, _: ledger.products.select(
            lit("x").alias("entity_id"), "product_code"
        ),
    )
    with pytest.raises(SchemaError) as exc_info:
        audit_findings(edge, DEFAULTS, [invalid_check])
    assert exc_info.value.problems == [
        "mine.entity_id is string, not bigint",
        "mine.message is missing",
    ]


@pytest.mark.parametrize(
    "wrong",
    [{"days_back": -1}, {"qty_band": Decimal(-1)}, {"history_start": date(2030, 1, 1)}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        replace(DEFAULTS, **wrong)


def test_cutoff_lookback_expands_on_large_index_after_activity_gap(
    cluster_like, edge_folder
):
    line_index_df = read_ledger(cluster_like, edge_folder).line_index
    assert rows(cutoffs.get_line_id_cutoff(line_index_df, date(2025, 1, 1))) == [(60,)]


def test_effective_price_is_compared_at_full_precision(ledger_of):
    base_movement = {
        "movement_type": 37,
        "lot_id": 1,
        "movement_date": date(2024, 1, 1),
    }
    movements = [
        base_movement | {"movement_id": 1, "qty": 1, "amount": "9.800001"},
        base_movement | {"movement_id": 2, "qty": -1, "amount": "-10.000001"},
        base_movement | {"movement_id": 3, "qty": "-0.999999", "amount": "-9.999991"},
        base_movement
        | {"movement_id": 4, "movement_subtype": 89, "flags": 16, "owner_id": 9},
    ]
    ledger = ledger_of(
        movements=movements,
        lots=[{"lot_id": 1, "unit_price": 20}],
        doc_lines=[{"line_id": 9, "unit_price": 20}],
    )
    verdicts = rows(
        correction_aware_price_check(ledger, DEFAULTS), "movement_id", "verdict"
    )
    assert verdicts == [(1, "explained"), (2, "explained"), (3, "unexplained")]
