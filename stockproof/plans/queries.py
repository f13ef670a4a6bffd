"""End-to-end runs over a directory of Parquet tables. Without ``output``, they write to a scratch directory."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockproof.audit.history import run_full_history_audit
from stockproof.config import AuditConfig
from stockproof.defaults import DEFAULTS
from stockproof.plans.incremental import audit_new_lots, read_lot_findings
from stockproof.plans.register import latest_run, register_run
from stockproof.sources.ledger import read_edit_logs, read_ledger, read_table
from stockproof.sources.store import Store


def incremental_lot_audit(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Backfill the audit of unchecked lots, with one run per month end and one on the run date."""
    lots = read_table(spark, source, "lots")
    store = Store(spark, output)
    for run_date in [*_month_ends(cfg.first_day, cfg.as_of), cfg.as_of]:
        audit_new_lots(lots, store, replace(cfg, as_of=run_date))
    return read_lot_findings(store)


def findings_register_upsert(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
    days_later: int = 8,
) -> DataFrame:
    """Upsert the ledger's findings before and after its logged edits, to show which are new or resolved."""
    ledger = read_ledger(spark, source)
    store = Store(spark, output)
    if latest_run(store) is None:
        register_run(store, run_full_history_audit(ledger, cfg), cfg.as_of)
    edited_ledger = ledger.after(read_edit_logs(spark, source))
    return register_run(
        store,
        run_full_history_audit(edited_ledger, cfg),
        cfg.as_of + timedelta(days=days_later),
    )


def _month_ends(start: date, end_exclusive: date) -> list[date]:
    days = (
        start + timedelta(days=offset) for offset in range((end_exclusive - start).days)
    )
    return [day for day in days if (day + timedelta(days=1)).day == 1]
