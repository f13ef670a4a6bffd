"""Balance, price and transfer queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from stockproof.config import AuditConfig
from stockproof.defaults import DEFAULTS
from stockproof.sources.ledger import read_ledger, read_table
from stockproof.stock import balances, prices, transfers


def lot_balance_mismatches(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return lots whose stored balance differs from the sum of their movements."""
    return balances.lot_balance_mismatches(read_ledger(spark, source), cfg)


def daily_stock_balances(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the stock balance for each product and day."""
    return balances.daily_stock_balances(read_table(spark, source, "movements"), cfg)


def stock_report_distortion(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the past days on which incorrect prices distort a product's stock report."""
    return balances.stock_report_distortion(read_ledger(spark, source), cfg)


def negative_stock_spells(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the periods in which a lot had a negative stock balance."""
    return balances.negative_stock_spells(read_table(spark, source, "movements"), cfg)


def uncovered_reservations(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return active reservations that their lot's stock cannot cover."""
    return balances.uncovered_reservations(read_ledger(spark, source), cfg)


def lot_price_history(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the price history of each lot."""
    return prices.lot_price_history(read_ledger(spark, source), cfg)


def correction_aware_price_check(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Check price mismatches against the price in effect at booking time."""
    return prices.correction_aware_price_check(read_ledger(spark, source), cfg)


def lot_price_outliers(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return lots whose unit price is an outlier for their product."""
    return prices.lot_price_outliers(read_table(spark, source, "lots"), cfg)


def lot_origins(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Trace each transferred lot back to its original deliveries."""
    return transfers.lot_origins(read_ledger(spark, source), cfg)


def fault_spread(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the lots and stock issues that a faulty lot's incorrect value may have propagated to."""
    return transfers.fault_spread(read_ledger(spark, source), cfg)


def transfer_recosting(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Recompute the prices of transferred lots from their original deliveries."""
    return transfers.transfer_recosting(read_ledger(spark, source), cfg)
