"""Coverage, threshold analysis and estimation queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from stockproof.config import AuditConfig
from stockproof.defaults import DEFAULTS
from stockproof.sources.ledger import read_ledger, read_table
from stockproof.sources.store import Store
from stockproof.tuning import coverage, estimates, thresholds


def check_coverage(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Count the rows tested by each nightly check and the rows exempted by each rule."""
    return coverage.check_coverage(read_ledger(spark, source), cfg)


def cutoff_blind_spots(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return lines selected by either the id cutoff or the date window but not both."""
    return coverage.cutoff_blind_spots(read_ledger(spark, source), cfg)


def audit_backfill(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Count the total and new findings that each past nightly run would have reported."""
    return coverage.audit_backfill(read_ledger(spark, source), cfg)


def backdating_profile(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the distribution of the lag between line dates and estimated entry dates."""
    return thresholds.backdating_profile(read_table(spark, source, "doc_lines"), cfg)


def price_tolerance_sweep(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Evaluate the price check with alternative quantity bands and tolerances."""
    return thresholds.price_tolerance_sweep(read_ledger(spark, source), cfg)


def approx_price_gap_quantiles(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of the gap between movement and lot prices per warehouse."""
    return thresholds.approx_price_gap_quantiles(read_ledger(spark, source), cfg)


def approx_audit_reach(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Store compact daily summaries and use them to estimate how many lots and lines each window covers."""
    summaries = estimates.daily_summaries(read_table(spark, source, "movements"), cfg)
    return estimates.audit_reach(
        Store(spark, output).publish("daily_summaries", summaries), cfg
    )


def approx_orphan_screen(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Store a Bloom filter of all owner ids and use it to find orphaned movements."""
    ledger = read_ledger(spark, source)
    store = Store(spark, output)
    estimates.store_owner_filter(ledger, store, cfg)
    return estimates.screen_for_orphans(ledger.movements, store, cfg)


def sampled_mismatch_rate(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Estimate the monthly rate of unbalanced lines from a 10% sample."""
    return estimates.sampled_mismatch_rate(read_ledger(spark, source), cfg)
