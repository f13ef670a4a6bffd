"""Detection logic for the five fault types, applied to the input rows without date filtering or enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.operators.integrity import (
    aggregate_children,
    find_childless_parents,
    find_orphans,
)
from stockproof.operators.joins import join_group_summary

# Check number for each fault type.
VALUE_DRIFT, WRONG_PRICE, NO_MOVEMENT, UNBALANCED, NO_OWNER = CHECK_NUMBERS = (
    1,
    2,
    3,
    4,
    5,
)


def join_movements_to_lots(
    movements: DataFrame, lots: DataFrame, cfg: AuditConfig
) -> DataFrame:
    """Inner join stock movements to their lots, adding ``lot_price`` and the other lot columns.

    ``product_id`` and ``qty`` come from the movement.
    """
    lot_attributes = lots.drop("product_id", "qty").withColumnRenamed(
        "unit_price", "lot_price"
    )
    return join_group_summary(
        movements.filter(rules.is_stock(cfg)).dropna(subset="lot_id"),
        lot_attributes,
        "lot_id",
        "inner",
    )


def line_totals(movements: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Aggregate ``movement_count``, ``moved_qty`` and ``moved_amount`` per ``line_id``. Sums of no values are null.

    Only stock movements are included, because ``owner_id`` references a different table for other types.
    """
    return aggregate_children(
        movements.filter(rules.is_stock(cfg)),
        "owner_id",
        "line_id",
        movement_count=count("*"),
        moved_qty=F.sum("qty"),
        moved_amount=F.sum("amount"),
    )


def with_correction_flag(
    lots: DataFrame, movements: DataFrame, cfg: AuditConfig
) -> DataFrame:
    """Add ``is_corrected``, which is true if a price correction was ever posted against the lot."""
    corrected_lots = movements.filter(rules.is_correction(cfg)).select(
        "lot_id", lit(True).alias("is_corrected")
    )
    return lots.join(corrected_lots.distinct(), "lot_id", "left").fillna(
        {"is_corrected": False}
    )


def find_drifted_lots(lots: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Return lots whose value changed while their quantity did not."""
    return lots.filter(rules.is_unconsumed(cfg) & rules.value_has_changed(cfg))


def find_mispriced_movements(
    movements: DataFrame, lots: DataFrame, cfg: AuditConfig
) -> DataFrame:
    """Return stock receipts and issues posted at a price that differs from the lot price."""
    return join_movements_to_lots(movements, lots, cfg).filter(rules.is_mispriced(cfg))


def find_unposted_lines(
    lines: DataFrame, docs: DataFrame, movements: DataFrame, cfg: AuditConfig
) -> DataFrame:
    """Return lines of non-cancelled documents that lack a required stock movement, with their header columns."""
    postable_lines = lines.filter(rules.requires_stock_movement(cfg)).join(
        docs.filter(rules.is_not_cancelled(cfg)), "doc_id"
    )
    return find_childless_parents(
        postable_lines, "line_id", movements.filter(rules.is_stock(cfg)), "owner_id"
    )


def find_unbalanced_lines(
    lines: DataFrame, movements: DataFrame, cfg: AuditConfig
) -> DataFrame:
    """Return lines whose value differs from the sum of their movements, with the :func:`line_totals` columns."""
    return lines.join(line_totals(movements, cfg), "line_id").filter(
        rules.is_unbalanced(cfg)
    )


def find_orphaned_reservations(
    movements: DataFrame, owners: DataFrame, cfg: AuditConfig
) -> DataFrame:
    """Return reservations whose ``owner_id`` is null or missing from ``owners``."""
    return find_orphans(
        movements.filter(rules.is_reservation(cfg)), "owner_id", owners, "owner_id"
    )
