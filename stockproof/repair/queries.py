"""Repairs over a directory of Parquet tables. Without ``output``, copies are written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from stockproof.config import AuditConfig
from stockproof.defaults import DEFAULTS
from stockproof.repair import plan, prices, relink, reservations
from stockproof.sources.ledger import read_ledger
from stockproof.sources.replica import MovementReplica
from stockproof.sources.store import Store


def reservation_release(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Archive orphaned reservations from a replica of the movements, and return the stock released per lot."""
    ledger = read_ledger(spark, source)
    replica = MovementReplica(Store(spark, output)).start_from(ledger.movements)
    reservations.release_reservations(replica, ledger.reservation_owners, cfg)
    return reservations.summarize_released_stock(replica, cfg)


def price_repair(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish copies of the movements, lines and lots with mispriced issues repaired, and return the journal."""
    return prices.repair_prices(read_ledger(spark, source), Store(spark, output), cfg)


def relink_orphan_movements(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the most likely matching line for each group of orphaned movements."""
    return relink.relink_orphan_movements(read_ledger(spark, source), cfg)


def minimal_repair_plan(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return a small set of edits that resolves all findings."""
    return plan.minimal_repair_plan(read_ledger(spark, source), cfg)
