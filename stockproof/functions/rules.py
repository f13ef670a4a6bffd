"""The ledger's business rules as column expressions.

All jobs share these rules, which keeps the nightly checks, streaming jobs and repairs consistent.
Predicates use SQL three-valued logic: null inputs can produce a null result, and a filter drops those rows.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockproof.config import AuditConfig
from stockproof.functions.numeric import (
    MULTIPLICATION_TYPE,
    as_column,
    any_outside_band,
    outside_band,
    round_to,
    rounded_equal,
)


def flag_clear(flags_col: str, mask: int) -> Column:
    """True if none of the bits in ``mask`` is set."""
    return col(flags_col).bitwiseAND(mask) == 0


def is_stock(cfg: AuditConfig) -> Column:
    """True if the movement belongs to a document line, so its ``owner_id`` is a line id."""
    return col("movement_type") == cfg.stock_type


def is_reservation(cfg: AuditConfig) -> Column:
    """True if the movement reserves stock, so its ``owner_id`` references a reservation owner."""
    return col("movement_type") == cfg.reservation_type


def is_issue(cfg: AuditConfig) -> Column:
    """True if the movement issues goods from stock."""
    return is_stock(cfg) & (col("qty") < 0)


def is_correction(cfg: AuditConfig) -> Column:
    """True if the movement corrects its lot's price. Flags are matched by exact value, not as a bitmask."""
    has_correction_codes = (col("movement_subtype") == cfg.correction_subtype) & col(
        "flags"
    ).isin(*cfg.correction_flags)
    return is_stock(cfg) & has_correction_codes


def has_significant_qty(cfg: AuditConfig) -> Column:
    """True if the movement's quantity is large enough that rounding its amount does not distort its unit price."""
    return outside_band("qty", cfg.qty_band)


def price_error(price: Column | str = "lot_price") -> Column:
    """Return the movement's amount minus its quantity valued at ``price``."""
    return col("amount").cast(MULTIPLICATION_TYPE) - (
        col("qty") * as_column(price)
    ).cast(MULTIPLICATION_TYPE)


def price_is_off(
    tolerance: Column | Decimal, price: Column | str = "lot_price"
) -> Column:
    """True if the movement's unit price is more than ``tolerance`` from ``price``. Avoids division to stay exact."""
    return F.abs(price_error(price)) > F.abs("qty") * tolerance


def is_mispriced(cfg: AuditConfig, price: str = "lot_price") -> Column:
    """True if the movement fails the price check against ``price``."""
    return has_significant_qty(cfg) & price_is_off(cfg.price_tolerance, price)


def amount_at_lot_price(cfg: AuditConfig) -> Column:
    """Return the movement's expected amount: its quantity times the lot price, rounded."""
    return round_to(col("qty") * col("lot_price"), cfg.money_scale)


def is_unconsumed(cfg: AuditConfig) -> Column:
    """True if the lot was received in full and nothing has been issued from it."""
    return rounded_equal("qty", "received_qty", cfg.qty_scale) & rounded_equal(
        "qty", "on_hand_qty", cfg.qty_scale
    )


def value_has_changed(cfg: AuditConfig) -> Column:
    """True if the lot's current value differs from its initial value."""
    return ~rounded_equal("initial_value", "current_value", cfg.money_scale)


def is_not_cancelled(cfg: AuditConfig) -> Column:
    """True if the document has not been cancelled."""
    return col("doc_subtype") != cfg.cancelled_subtype


def is_kit(cfg: AuditConfig) -> Column:
    """True if the line is a kit, whose components move stock on separate lines."""
    return ~flag_clear("flags", cfg.kit_mask)


def is_non_zero(cfg: AuditConfig) -> Column:
    """True if the line's quantity or unit price is outside its zero tolerance."""
    return any_outside_band({"qty": cfg.zero_qty, "unit_price": cfg.zero_price})


def requires_stock_movement(cfg: AuditConfig) -> Column:
    """True if the line should have at least one stock movement."""
    return ~is_kit(cfg) & is_non_zero(cfg)


def must_balance(cfg: AuditConfig) -> Column:
    """True if the line's type requires its value to equal the total of its movements."""
    return col("line_type") != cfg.exempt_line_type


def is_unbalanced(cfg: AuditConfig) -> Column:
    """True if the line must balance but does not. Requires its movement total in ``moved_amount``."""
    return must_balance(cfg) & ~rounded_equal(
        "moved_amount", "net_value", cfg.money_scale
    )
