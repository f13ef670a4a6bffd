"""Test that nightly audits sharing one ledger scan produce the same findings as independent runs."""

from dataclasses import replace
from datetime import date

import pytest

from stockproof import NIGHTLY_CHECKS, audit_findings
from stockproof.audit.shared import build_shared_checks
from stockproof.defaults import DEFAULTS
from tests.edge_ledger import EDGE_TABLES
from tests.support import rows, count_scanned_rows, values

# The audit windows start on 19, 27 and 29 January.
NIGHTLY_CONFIGS = [
    replace(DEFAULTS, as_of=date(2024, 1, 22)),
    DEFAULTS,
    replace(DEFAULTS, days_back=1),
]


def test_shared_checks_match_independent_runs_and_scan_fewer_rows(spark, ledger_of):
    # The null entry gives the shortest window the lowest cutoff.
    index = [
        {"line_id": 21, "line_date": date(2024, 1, 18)},
        {"line_id": None, "line_date": date(2024, 1, 28)},
        {},
    ]
    extra_rows = {
        "line_index": index,
        "stock_docs": [
            {"doc_id": 1, "doc_date": DEFAULTS.since, "doc_subtype": 1},
            {"doc_id": 99, "doc_subtype": 1},
        ],
        "doc_lines": [
            *EDGE_TABLES["doc_lines"][5:9],
            *({"line_id": line} for line in range(1000, 2000)),
        ],
        "movements": [
            {
                "movement_id": 300,
                "movement_type": 37,
                "lot_id": 1,
                "qty": 1,
                "amount": 1,
            }
        ],
    }
    ledger = ledger_of(
        **{
            name: [*table, *extra_rows.get(name, [])]
            for name, table in EDGE_TABLES.items()
        }
    )
    expected, actual = [], []

    def run_audits(results: list, suite) -> None:
        results.extend(
            rows(audit_findings(ledger, config, suite)) for config in NIGHTLY_CONFIGS
        )

    scanned_independent = count_scanned_rows(
        spark, lambda: run_audits(expected, NIGHTLY_CHECKS)
    )
    scanned_shared = count_scanned_rows(
        spark, lambda: run_audits(actual, build_shared_checks(ledger, NIGHTLY_CONFIGS))
    )
    assert actual == expected
    assert [
        (4, 10) in {(row[0], row[2]) for row in findings} for findings in actual
    ] == [False, False, True]
    assert scanned_shared < scanned_independent / 2


def test_duplicate_movement_id_is_found_in_both_date_windows(ledger_of):
    mispriced = {
        "movement_id": 7,
        "movement_type": 37,
        "lot_id": 1,
        "qty": 1,
        "amount": 1,
    }
    movements = [mispriced | {"movement_date": date(2024, 1, day)} for day in (20, 30)]
    ledger = ledger_of(lots=[{"lot_id": 1, "unit_price": 10}], movements=movements)
    suite = build_shared_checks(ledger, NIGHTLY_CONFIGS)
    assert [
        values(audit_findings(ledger, config, suite), "entity_id")
        for config in NIGHTLY_CONFIGS[::2]
    ] == [[7], [7]]


def test_shared_checks_handle_empty_ledger_and_rescan_different_ledger(empty, edge):
    suite = build_shared_checks(empty, NIGHTLY_CONFIGS)
    assert rows(audit_findings(empty, DEFAULTS, suite)) == []
    assert values(audit_findings(edge, DEFAULTS, suite[:1]), "entity_id") == [2, 4, 6]


def test_shared_checks_reject_configs_with_different_rules(edge):
    with pytest.raises(ValueError, match="may differ only"):
        build_shared_checks(edge, [DEFAULTS, replace(DEFAULTS, min_lot_id=4)])
