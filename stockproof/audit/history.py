"""Run the five checks over the full ledger, with the foreign keys and monetary exposure needed downstream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stockproof.audit import faults
from stockproof.audit.faults import (
    NO_MOVEMENT,
    NO_OWNER,
    UNBALANCED,
    VALUE_DRIFT,
    WRONG_PRICE,
)
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import zero_if_null, round_to
from stockproof.operators.joins import union_all, with_labels
from stockproof.sources.ledger import Ledger

HISTORY_COLUMNS = (
    "check_no",
    "entity_id",
    "finding_date",
    "product_id",
    "lot_id",
    "doc_id",
    "exposure",
)


def run_full_history_audit(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return every fault with its date, product, lot, document and ``exposure``, applying no date or id cutoff.

    Exposure is the absolute monetary amount affected by the fault.
    """
    ledger.require("lots", "movements", "stock_docs", "doc_lines", "reservation_owners")
    is_unposted = col("check_no") == NO_MOVEMENT
    line_findings = _findings(
        faulty_lines(ledger, cfg),
        col("check_no"),
        entity="line_id",
        day="line_date",
        links=["doc_id"],
        at_stake=when(is_unposted, col("net_value")).otherwise(
            col("moved_amount") - col("net_value")
        ),
        cfg=cfg,
    )
    reservation_findings = _findings(
        faults.find_orphaned_reservations(
            ledger.movements, ledger.reservation_owners, cfg
        ),
        NO_OWNER,
        entity="movement_id",
        day="movement_date",
        links=["lot_id"],
        at_stake=col("amount"),
        cfg=cfg,
    )
    return union_all(
        [lot_findings(ledger, cfg), line_findings, reservation_findings]
    ).select(*HISTORY_COLUMNS)


def lot_findings(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return the :func:`run_full_history_audit` findings that affect lot valuation: checks 1 and 2."""
    ledger.require("lots", "movements", "doc_lines")
    drifted = _findings(
        faults.find_drifted_lots(ledger.lots, cfg),
        VALUE_DRIFT,
        entity="lot_id",
        day="lot_date",
        links=["lot_id"],
        at_stake=col("current_value") - col("initial_value"),
        cfg=cfg,
    )
    mispriced = _findings(
        faults.find_mispriced_movements(
            ledger.movements, ledger.lots, cfg
        ).withColumnRenamed("owner_id", "line_id"),
        WRONG_PRICE,
        entity="movement_id",
        day="movement_date",
        links=["lot_id", "line_id"],
        at_stake=rules.price_error(),
        cfg=cfg,
    )
    mispriced_with_docs = with_labels(
        mispriced, ledger.doc_lines.select("line_id", "doc_id")
    )
    return union_all([drifted, mispriced_with_docs]).select(*HISTORY_COLUMNS)


def failed_line_check_no(cfg: AuditConfig, in_force: Column) -> Column:
    """Return the number of the check a line fails, or null, given its ``line_totals`` and document status."""
    return _failed_check_no(cfg, rules.requires_stock_movement(cfg) & in_force)


def _failed_check_no(cfg: AuditConfig, requires_movement: Column) -> Column:
    is_unposted = col("movement_count").isNull() & requires_movement
    return when(is_unposted, NO_MOVEMENT).when(rules.is_unbalanced(cfg), UNBALANCED)


def faulty_lines(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return lines that fail check 3 or 4, using a single join of lines and movements.

    Documents are looked up only for lines that would fail on a non-cancelled document. Whether a line requires a
    movement is computed before the join, so that rule's input columns are shuffled only if the caller selects them.
    """
    requires_movement = col("_needs_stock")
    candidates = (
        ledger.doc_lines.drop("product_code")
        .withColumn("_needs_stock", rules.requires_stock_movement(cfg))
        .join(
            faults.line_totals(ledger.movements, cfg).drop("moved_qty"),
            "line_id",
            "left",
        )
        .filter(_failed_check_no(cfg, requires_movement).isNotNull())
    )
    enriched = with_labels(
        candidates, ledger.stock_docs.select("doc_id", "doc_date", "doc_subtype")
    )
    check_no = _failed_check_no(cfg, requires_movement & rules.is_not_cancelled(cfg))
    return (
        enriched.withColumn("check_no", check_no)
        .dropna(subset="check_no")
        .drop("_needs_stock")
    )


def _findings(
    df: DataFrame,
    check_no: Column | int,
    entity: str,
    day: str,
    links: list[str],
    at_stake: Column,
    cfg: AuditConfig,
) -> DataFrame:
    return df.select(
        lit(check_no).alias("check_no"),
        col(entity).alias("entity_id"),
        col(day).alias("finding_date"),
        "product_id",
        *links,
        round_to(F.abs(zero_if_null(at_stake)), cfg.money_scale).alias("exposure"),
    )
