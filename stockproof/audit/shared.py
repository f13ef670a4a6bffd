"""Share one evaluation of the checks across several nightly runs, for example during a backfill.

Checks 1 and 5 have no audit window, so their results are the same for every run. For the others the window only
selects the rows to check, so each run's findings are those of the widest window, filtered to its own.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stockproof.audit.checks import is_price_check_input
from stockproof.audit.cutoffs import get_first_entry_per_day, get_line_id_cutoff
from stockproof.audit.faults import (
    NO_MOVEMENT,
    NO_OWNER,
    UNBALANCED,
    VALUE_DRIFT,
    WRONG_PRICE,
)
from stockproof.audit.findings import NIGHTLY_CHECKS, Check
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.operators.joins import union_all
from stockproof.sources.ledger import Ledger
from stockproof.workspace import materialize


def build_shared_checks(
    ledger: Ledger, run_configs: Sequence[AuditConfig]
) -> list[Check]:
    """Run the nightly checks once for all ``run_configs`` and return a suite that filters the results per run.

    The configs may differ only in run date and lookback. For any other ledger or config, the suite recomputes.
    """
    widest_cfg = min(run_configs, key=lambda cfg: cfg.since)
    if any(
        replace(cfg, as_of=widest_cfg.as_of, days_back=widest_cfg.days_back)
        != widest_cfg
        for cfg in run_configs
    ):
        raise ValueError(
            "nights that share their checks may differ only in as_of and days_back"
        )
    ledger.require()

    daily_index = materialize(get_first_entry_per_day(ledger.line_index))
    cutoffs = {
        cfg: get_line_id_cutoff(daily_index, cfg.since).first()[0]
        for cfg in run_configs
    }
    movements = materialize(
        ledger.movements.filter(
            is_price_check_input(widest_cfg) | rules.is_reservation(widest_cfg)
        )
    )
    check_inputs = {
        VALUE_DRIFT: (ledger, widest_cfg),
        WRONG_PRICE: (ledger.replace(movements=movements), widest_cfg),
        NO_MOVEMENT: (ledger, widest_cfg),
        # Ids are not ordered by date, so the earliest window may not have the lowest cutoff.
        UNBALANCED: (
            ledger.replace(line_index=daily_index),
            min(run_configs, key=cutoffs.get),
        ),
        NO_OWNER: (ledger.replace(movements=movements), widest_cfg),
    }
    if _has_duplicate_ids(movements.filter(is_price_check_input(widest_cfg))):
        # The price check deduplicates by id and the row it keeps depends on the window, so it cannot be shared.
        del check_inputs[WRONG_PRICE]
    shared_findings = materialize(
        union_all(
            check.find(*check_inputs[check.number]).withColumn(
                "check_no", lit(check.number)
            )
            for check in NIGHTLY_CHECKS
            if check.number in check_inputs
        )
    )

    def get_run_findings(
        check: Check, run_ledger: Ledger, cfg: AuditConfig
    ) -> DataFrame:
        if (
            run_ledger is not ledger
            or cfg not in cutoffs
            or check.number not in check_inputs
        ):
            return check.find(run_ledger, cfg)
        return shared_findings.filter(
            (col("check_no") == check.number) & _in_window(check, cfg, cutoffs[cfg])
        )

    return [
        replace(check, find=partial(get_run_findings, check))
        for check in NIGHTLY_CHECKS
    ]


def _in_window(check: Check, cfg: AuditConfig, line_cutoff: int) -> Column:
    return {
        VALUE_DRIFT: lit(True),
        WRONG_PRICE: col("movement_date") >= cfg.since,
        NO_MOVEMENT: col("doc_date") >= cfg.since,
        UNBALANCED: col("entity_id") > line_cutoff,
        NO_OWNER: lit(True),
    }[check.number]


def _has_duplicate_ids(movements: DataFrame) -> bool:
    return not movements.groupBy("movement_id").count().filter("count > 1").isEmpty()
