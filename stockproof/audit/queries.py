"""Query entry points that run the checks and compute their cutoffs on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from stockproof.audit import checks, cutoffs, findings, history
from stockproof.audit.extra_checks import EXTRA_CHECKS
from stockproof.config import AuditConfig
from stockproof.defaults import DEFAULTS
from stockproof.sources.ledger import read_ledger, read_table
from stockproof.sources.store import Store


def lot_value_drift(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Check 1: find unconsumed lots whose value has changed."""
    return checks.lot_value_drift(read_ledger(spark, source), cfg)


def issue_price_mismatches(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Check 2: find recent movements whose unit price differs from the lot price."""
    return checks.issue_price_mismatches(read_ledger(spark, source), cfg)


def lot_price_corrections(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return all price corrections with their documents and new prices."""
    return checks.get_lot_price_corrections(read_ledger(spark, source), cfg)


def price_mismatches_with_corrections(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return check 2 mismatches with the corrections that may explain them."""
    return checks.price_mismatches_with_corrections(read_ledger(spark, source), cfg)


def lines_without_movements(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Check 3: find recent lines with no stock movement."""
    return checks.lines_without_movements(read_ledger(spark, source), cfg)


def line_value_mismatches(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Check 4: find recently entered lines whose value differs from the sum of their movements."""
    return checks.line_value_mismatches(read_ledger(spark, source), cfg)


def dangling_reservations(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Check 5: find reservations without an owner."""
    return checks.dangling_reservations(read_ledger(spark, source), cfg)


def audit_findings(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Run the five checks and return a single findings table without persisting anything."""
    return findings.audit_findings(read_ledger(spark, source), cfg)


def custom_check_audit(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Run the five checks plus the optional checks for cancelled and kit lines with stock movements."""
    return findings.audit_findings(
        read_ledger(spark, source), cfg, findings.NIGHTLY_CHECKS + EXTRA_CHECKS
    )


def full_history_audit(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Audit the full ledger and publish every fault with its monetary exposure to the ``findings`` table."""
    return Store(spark, output).publish(
        "findings", history.run_full_history_audit(read_ledger(spark, source), cfg)
    )


def previous_activity_date(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the latest date with lines before the current audit window."""
    return cutoffs.get_previous_activity_date(
        read_table(spark, source, "line_index"), cfg.since
    )


def line_id_cutoff(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the exclusive lower bound on line ids for the current run's value check."""
    return cutoffs.get_line_id_cutoff(
        read_table(spark, source, "line_index"), cfg.since
    )


def movement_id_cutoff(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Map the current run's line id cutoff to a movement id."""
    return cutoffs.get_movement_id_cutoff(read_ledger(spark, source), cfg)


def line_id_cutoffs(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the previous activity date and line id cutoff for each run date up to ``cfg.as_of``."""
    return cutoffs.get_line_id_cutoffs(read_table(spark, source, "line_index"), cfg)


def movement_id_cutoffs(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Map each run date's line id cutoff to a movement id, and flag whether one was found."""
    return cutoffs.get_movement_id_cutoffs(read_ledger(spark, source), cfg)
