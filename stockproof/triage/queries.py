"""Finding summaries and root cause analysis queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from stockproof.audit.findings import get_finding_keys
from stockproof.audit.history import run_full_history_audit
from stockproof.config import AuditConfig
from stockproof.defaults import DEFAULTS
from stockproof.sources.ledger import read_edit_logs, read_ledger
from stockproof.triage import drilldown, edits, leads, overview


def rows_behind_findings(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the lots, movements, lines and documents related to each nightly finding."""
    ledger = read_ledger(spark, source)
    return drilldown.get_related_rows(get_finding_keys(ledger, cfg), ledger, cfg)


def findings_rollup(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Aggregate all findings by check, month and warehouse."""
    ledger = read_ledger(spark, source)
    return overview.findings_rollup(run_full_history_audit(ledger, cfg), ledger.lots)


def worst_products(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return each month's top ten products by exposure."""
    ledger = read_ledger(spark, source)
    return overview.worst_products(run_full_history_audit(ledger, cfg), ledger.products)


def faulty_lot_dossiers(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return one row per faulty lot with all of its evidence."""
    return overview.faulty_lot_dossiers(read_ledger(spark, source), cfg)


def faulty_lot_evidence(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return one row per drift finding, mispriced movement and correction for each faulty lot."""
    return overview.faulty_lot_evidence(read_ledger(spark, source), cfg)


def repair_cases(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Group related findings into cases that one person can repair as a unit."""
    return overview.repair_cases(
        run_full_history_audit(read_ledger(spark, source), cfg)
    )


def fault_rate_spikes(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Find days when a warehouse had an unusually high mispricing rate."""
    return leads.fault_rate_spikes(read_ledger(spark, source), cfg)


def fault_trait_rules(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Find combinations of line dimension values with a fault rate well above the overall rate."""
    return leads.fault_trait_rules(read_ledger(spark, source), cfg)


def breaking_changes(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the logged change that left each line unbalanced."""
    return edits.breaking_changes(
        read_ledger(spark, source), read_edit_logs(spark, source), cfg
    )


def edit_sequence_fault_rates(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Compute how often each edit sequence unbalances a line."""
    return edits.edit_sequence_fault_rates(
        read_ledger(spark, source), read_edit_logs(spark, source), cfg
    )
