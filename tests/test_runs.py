"""Test the state that end-to-end runs persist, including after reruns and restarts."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import char

from stockproof import NIGHTLY_CHECKS, Store, audit_findings
from stockproof.defaults import DEFAULTS
from stockproof.plans.incremental import audit_new_lots, read_lot_findings
from stockproof.plans.queries import findings_register_upsert
from stockproof.plans.register import register_run
from stockproof.workspace import materialize
from tests.support import rows, stopping_before_publication, values

LOTS, _, POSTINGS, _, RESERVATIONS = NIGHTLY_CHECKS
YESTERDAY_CONFIG = replace(DEFAULTS, as_of=date(2024, 1, 29))


@pytest.fixture(scope="module")
def findings(edge):
    return materialize(audit_findings(edge, DEFAULTS))


def test_lot_watermark_advances_atomically_with_stored_findings(
    spark, ledger_of, tmp_path
):
    drifted_lot = {
        "qty": 1,
        "received_qty": 1,
        "on_hand_qty": 1,
        "initial_value": 5,
        "current_value": "4.125",
    }
    days = {0: 1, 1: None, 2: 20, 3: 5, 4: 15, 5: 25}
    lot_rows = [
        drifted_lot | {"lot_id": lot, "lot_date": day and date(2024, 1, day)}
        for lot, day in days.items()
    ]
    lots = ledger_of(lots=lot_rows).lots

    def run_audit(day: int) -> None:
        audit_new_lots(
            lots,
            Store(spark, str(tmp_path)),
            replace(DEFAULTS, as_of=date(2024, 1, day)),
        )

    run_audit(10)
    with stopping_before_publication():
        run_audit(15)
    for day in (16, 16, 12):
        run_audit(day)
    first_run_date = date(2024, 1, 10)
    second_run_date = date(2024, 1, 16)
    drift = Decimal("-0.875")
    assert rows(read_lot_findings(Store(spark, str(tmp_path)))) == [
        *[(lot, first_run_date, 0, drift) for lot in (1, 2, 3)],
        (4, second_run_date, 3, drift),
    ]


def test_register_tracks_finding_status_across_runs(spark, tmp_path):
    def upsert(day: int, **exposures: int) -> list[tuple]:
        data = [
            (1, ord(name), Decimal(exposure)) for name, exposure in exposures.items()
        ]
        findings_df = spark.createDataFrame(
            data, "check_no int, entity_id long, exposure decimal(38,2)"
        )
        register = register_run(
            Store(spark, str(tmp_path)), findings_df, date(2024, 1, day)
        )
        return rows(
            register.select(
                char("entity_id"),
                "status",
                F.day("first_seen"),
                F.day("last_seen"),
                "exposure",
            )
        )

    upsert(1, a=10, b=20)
    after_second_run = [
        ("a", "resolved", 1, 1, 10),
        ("b", "open", 1, 2, 25),
        ("c", "new", 2, 2, 30),
    ]
    assert upsert(2, b=25, c=30) == after_second_run
    assert upsert(2, b=25, c=30) == after_second_run
    assert upsert(3, a=11) == [
        ("a", "open", 1, 3, 11),
        ("b", "resolved", 1, 2, 25),
        ("c", "resolved", 2, 2, 30),
    ]
    with pytest.raises(ValueError, match="has moved on"):
        upsert(2)


def test_register_job_is_idempotent(spark, edge_folder, tmp_path):
    first, second = (
        rows(findings_register_upsert(spark, edge_folder, output=str(tmp_path)))
        for _ in range(2)
    )
    assert first == second and {row[2] for row in first} == {"open"}
