"""Optional checks for lines with unexpected stock movements. They also serve as examples of custom checks."""

from pyspark.sql import DataFrame

from stockproof.audit.faults import line_totals
from stockproof.audit.findings import Check, worded
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.operators.joins import filter_by_ids
from stockproof.sources.ledger import Ledger


def cancelled_with_stock(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return lines of cancelled documents that still have stock movements."""
    cancelled_docs = ledger.stock_docs.filter(~rules.is_not_cancelled(cfg))
    return _filter_lines_with_movements(
        filter_by_ids(ledger.doc_lines, "doc_id", cancelled_docs.select("doc_id")),
        ledger,
        cfg,
    )


def kit_with_stock(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return kit lines that have their own stock movements, which double-count the goods."""
    return _filter_lines_with_movements(
        ledger.doc_lines.filter(rules.is_kit(cfg)), ledger, cfg
    )


def _filter_lines_with_movements(
    lines: DataFrame, ledger: Ledger, cfg: AuditConfig
) -> DataFrame:
    return lines.join(line_totals(ledger.movements, cfg), "line_id", "left_semi")


EXTRA_CHECKS = (
    Check(
        6,
        "cancelled_with_stock",
        worded(
            cancelled_with_stock,
            "line_id",
            "Cancelled line {line_id} for product {product_code} moved stock.",
        ),
    ),
    Check(
        7,
        "kit_with_stock",
        worded(
            kit_with_stock,
            "line_id",
            "Kit line {line_id} for product {product_code} moved stock.",
        ),
    ),
)
