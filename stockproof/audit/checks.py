"""Nightly checks: detect each fault type within its audit window and enrich the results with business codes.

Faults are detected, then enriched, and only then joined to their notes. Large tables are filtered to the window
before joining. No check triggers an action, and each uses the same plan regardless of table size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stockproof.audit import faults
from stockproof.audit.cutoffs import get_line_id_cutoff
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import difference, ratio
from stockproof.operators.joins import join_evidence, filter_by_ids, with_labels
from stockproof.operators.narrowing import (
    filter_from_min_id,
    prefilter_by_ids,
    with_shared_shuffle,
)
from stockproof.sources.ledger import Ledger


def lot_value_drift(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Check 1: find lots above ``cfg.min_lot_id`` whose value changed while their quantity did not.

    These lots are easiest to repair before the first stock issue propagates the incorrect value.
    """
    ledger.require("lots", "products", "warehouses")
    return with_labels(
        drifted_above_floor(ledger, cfg), ledger.products, ledger.warehouses
    ).select(
        "lot_id",
        "lot_code",
        "lot_date",
        "product_code",
        "warehouse_code",
        "qty",
        "received_qty",
        "on_hand_qty",
        "initial_value",
        "current_value",
    )


def issue_price_mismatches(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Check 2: find recent stock movements whose unit price differs from the lot's, distorting past stock reports.

    Covers both receipts and issues. Later price corrections are ignored, so they can cause false positives.
    """
    ledger.require("movements", "lots", "doc_lines", "stock_docs", "products")
    doc_lookups = get_line_document_lookups(
        ledger, get_recent_stock_movements(ledger, cfg).select("owner_id")
    )
    return _enrich_mismatches(recent_mismatches(ledger, cfg), doc_lookups, ledger).drop(
        "movement_date"
    )


def get_lot_price_corrections(
    ledger: Ledger, cfg: AuditConfig, lots: DataFrame | None = None
) -> DataFrame:
    """Return price corrections of any date with their document and new price, optionally filtered to ``lots``."""
    ledger.require("movements", "doc_lines", "stock_docs")
    corrections = get_correction_movements(ledger, cfg)
    if lots is not None:
        corrections = filter_by_ids(corrections, "lot_id", lots.select("lot_id"))
    return _enrich_corrections(
        corrections, get_line_document_lookups(ledger, corrections)
    )


def price_mismatches_with_corrections(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Left join each check 2 mismatch to all price corrections for its lot."""
    raw_mismatches, mismatches, corrections = find_mismatches_and_corrections(
        ledger, cfg
    )
    joined = join_evidence(
        mismatches, corrections, ["lot_id"], "movement_id", raw_mismatches
    )
    return joined.select(
        *mismatches.drop("movement_date").columns, *corrections.drop("lot_id").columns
    )


def lines_without_movements(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Check 3: find lines of recent documents with no stock movement, excluding cancelled, kit and zero lines.

    A movement of any date counts as a match, so movements are prefiltered by ``owner_id``, never by date.
    """
    ledger.require("doc_lines", "stock_docs", "movements")
    lines = get_recent_document_lines(ledger, cfg)
    movements = prefilter_by_ids(ledger.movements, "owner_id", lines.select("line_id"))
    unposted = faults.find_unposted_lines(
        lines, _get_recent_documents(ledger, cfg), movements, cfg
    )
    return unposted.select("line_id", "doc_code", "doc_date", "product_code")


def line_value_mismatches(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Check 4: find lines entered after the id cutoff whose value differs from the sum of their movements.

    Spark propagates the cutoff predicate across the join, so it prunes the scans of both tables.
    """
    ledger.require("doc_lines", "line_index", "movements", "stock_docs", "products")
    imbalances = recent_imbalances(ledger, cfg).select(
        "line_id",
        "doc_id",
        "product_id",
        "line_date",
        "net_value",
        difference("moved_amount", "net_value", cfg.money_scale).alias("difference"),
    )
    return with_labels(
        imbalances,
        _get_doc_codes(ledger, _get_lines_after_cutoff(ledger, cfg)),
        ledger.products,
    ).select(
        "line_id", "doc_code", "line_date", "product_code", "net_value", "difference"
    )


def dangling_reservations(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Check 5: find reservations of any age that block stock for an owner that no longer exists."""
    ledger.require("movements", "reservation_owners", "lots", "products")
    orphans = ownerless(ledger, cfg).select("movement_id", "lot_id", "product_id")
    reserved_lots = prefilter_by_ids(
        ledger.lots, "lot_id", ledger.movements.filter(rules.is_reservation(cfg))
    )
    enriched = with_labels(
        orphans, reserved_lots.select("lot_id", "lot_code"), ledger.products
    )
    return enriched.select("movement_id", "product_code", "lot_code")


def drifted_above_floor(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return the lots that fail check 1, before enrichment."""
    return faults.find_drifted_lots(
        ledger.lots.filter(col("lot_id") > cfg.min_lot_id), cfg
    )


def get_recent_stock_movements(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return the stock movements in scope for check 2."""
    return ledger.movements.filter(
        rules.is_stock(cfg) & (col("movement_date") >= cfg.since)
    )


def get_recent_document_lines(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return a superset of the lines in scope for check 3."""
    docs = _get_recent_documents(ledger, cfg)
    return prefilter_by_ids(
        filter_from_min_id(ledger.doc_lines, "doc_id", docs), "doc_id", docs
    )


def recent_imbalances(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return the lines that fail check 4, before enrichment."""
    return faults.find_unbalanced_lines(
        _get_lines_after_cutoff(ledger, cfg), ledger.movements, cfg
    )


def ownerless(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return the orphaned reservations that fail check 5, before enrichment."""
    return faults.find_orphaned_reservations(
        ledger.movements, ledger.reservation_owners, cfg
    )


def recent_mismatches(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return the movements that fail check 2, with ``line_id`` and ``product_id`` not yet resolved to codes."""
    recent_movements = get_recent_stock_movements(ledger, cfg)
    mispriced = faults.find_mispriced_movements(
        recent_movements, prefilter_by_ids(ledger.lots, "lot_id", recent_movements), cfg
    )
    return mispriced.select(
        "movement_id",
        "movement_date",
        "lot_id",
        "lot_code",
        "lot_date",
        "lot_price",
        "product_id",
        col("owner_id").alias("line_id"),
        ratio("amount", "qty").alias("movement_price"),
    )


def get_correction_movements(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return correction movements as ``correction_id``, ``lot_id``, ``line_id`` and ``correction_amount``."""
    return ledger.movements.filter(rules.is_correction(cfg)).select(
        col("movement_id").alias("correction_id"),
        "lot_id",
        col("owner_id").alias("line_id"),
        col("amount").alias("correction_amount"),
    )


def is_price_check_input(cfg: AuditConfig) -> Column:
    """Return a predicate matching the movements that check 2 validates or may cite as corrections."""
    return rules.is_correction(cfg) | rules.is_stock(cfg) & (
        col("movement_date") >= cfg.since
    )


def find_mismatches_and_corrections(
    ledger: Ledger, cfg: AuditConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return check 2's raw mismatches, enriched mismatches and enriched corrections from one scan of movements."""
    ledger.require("movements", "lots", "doc_lines", "stock_docs", "products")
    ledger = ledger.replace(
        movements=with_shared_shuffle(
            ledger.movements.filter(is_price_check_input(cfg))
        )
    )
    doc_lookups = get_line_document_lookups(ledger, ledger.movements.select("owner_id"))
    raw_mismatches = recent_mismatches(ledger, cfg)
    corrections = get_correction_movements(ledger, cfg)
    return (
        raw_mismatches,
        _enrich_mismatches(raw_mismatches, doc_lookups, ledger),
        _enrich_corrections(corrections, doc_lookups),
    )


def get_line_document_lookups(
    ledger: Ledger, line_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the two lookup tables that resolve each given ``line_id`` to its ``unit_price`` and ``doc_code``."""
    lines = prefilter_by_ids(
        ledger.doc_lines.select("line_id", "doc_id", "unit_price"), "line_id", line_ids
    )
    return lines, _get_doc_codes(ledger, lines)


def _get_lines_after_cutoff(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    return ledger.doc_lines.filter(
        col("line_id") > get_line_id_cutoff(ledger.line_index, cfg.since).scalar()
    )


def _get_recent_documents(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    return ledger.stock_docs.filter(col("doc_date") >= cfg.since)


def _get_doc_codes(ledger: Ledger, lines: DataFrame) -> DataFrame:
    return prefilter_by_ids(
        ledger.stock_docs.select("doc_id", "doc_code"), "doc_id", lines
    )


def _enrich_mismatches(
    mismatches: DataFrame, doc_lookups: tuple[DataFrame, DataFrame], ledger: Ledger
) -> DataFrame:
    return with_labels(mismatches, *doc_lookups, ledger.products).select(
        "movement_id",
        "movement_date",
        "lot_id",
        "lot_code",
        "lot_date",
        "doc_code",
        "product_code",
        "movement_price",
        "lot_price",
    )


def _enrich_corrections(
    corrections: DataFrame, doc_lookups: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Add each correction's document code and new price. The price comes from its document line."""
    return with_labels(corrections, *doc_lookups).select(
        "correction_id",
        "lot_id",
        col("doc_code").alias("correction_doc_code"),
        "correction_amount",
        col("unit_price").alias("correction_price"),
    )
