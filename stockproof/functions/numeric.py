"""Exact arithmetic on quantities, prices and money.

Values that determine findings are computed as decimals: in floating point, 100.2 - 100 is above 0.2 while
10.2 - 10 is below it, and sums depend on row order. Rounding is half away from zero throughout.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(18, 6)
TOTAL_TYPE = DecimalType(38, 6)

# The widest types for which amount - qty * price keeps all twelve decimal places.
WIDE_PRICE_TYPE = DecimalType(19, 6)
MULTIPLICATION_TYPE = DecimalType(37, 12)

LARGE_DIVISOR_THRESHOLD = Decimal(10_000_000)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Aggregate to an exact sum, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(value)).cast(TOTAL_TYPE)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(when(condition, as_column(value))))


def round_to(value: Column | str, scale: int) -> Column:
    """Round to ``scale`` decimal places and cast to the maximum-precision decimal type of that scale."""
    return F.round(value, scale).cast(DecimalType(38, scale))


def float_to_decimal(value: Column | str, scale: int) -> Column:
    """Convert a float to a rounded decimal via its string representation. NaN and out-of-range values become null."""
    limit = 10.0 ** (AMOUNT_TYPE.precision - AMOUNT_TYPE.scale)
    return when(
        F.abs(value) < limit,
        as_column(value).cast(DecimalType(AMOUNT_TYPE.precision + 1, scale)),
    )


def rounded_equal(left: Column | str, right: Column | str, scale: int) -> Column:
    """Check equality after rounding each side. This is not a tolerance: 100.004 and 100.005 differ at scale 2."""
    # Short-circuit on exact equality, which holds for nearly all pairs and is much cheaper than rounding.
    return (as_column(left) == as_column(right)) | (
        F.round(left, scale) == F.round(right, scale)
    )


def rounded_gap(actual: Column | str, expected: Column | str, scale: int) -> Column:
    """Subtract after rounding each side, so the result is 0 exactly when :func:`rounded_equal` is true."""
    return (F.round(actual, scale) - F.round(expected, scale)).cast(
        DecimalType(38, scale)
    )


def difference(actual: Column | str, expected: Column | str, scale: int) -> Column:
    """Round after subtracting. The result can be 0 even if the inputs round to different values."""
    return round_to(as_column(actual) - as_column(expected), scale)


def outside_band(value: Column | str, threshold: Column | Decimal) -> Column:
    """True if ``value`` is outside ``[-threshold, threshold]``. Unlike ``abs``, allows Parquet predicate pushdown."""
    return ~as_column(value).between(-threshold, threshold)


def any_outside_band(thresholds: Mapping[str, Decimal]) -> Column:
    """True if any column's absolute value exceeds its threshold, even if the other columns are null."""
    return reduce(
        or_, (outside_band(name, threshold) for name, threshold in thresholds.items())
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, e.g. to display a proportion or unit price. Return null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def exact_ratio(amount: Column | str, qty: Column | str) -> Column:
    """Return ``amount / qty`` rounded to six decimal places, or null if ``qty`` is 0.

    Spark first rounds the quotient to twenty places, which for a very large divisor can round a value up to a tie.
    To avoid double rounding, the remainder beyond the seventh decimal place is subtracted first for such divisors.
    """
    amount, qty = as_column(amount), as_column(qty)
    truncated_amount = amount - try_mod(amount, qty * Decimal("0.0000001"))
    direct, corrected = (
        round_to(try_divide(dividend, qty), TOTAL_TYPE.scale)
        for dividend in (amount, truncated_amount)
    )
    return when(outside_band(qty, LARGE_DIVISOR_THRESHOLD), corrected).otherwise(direct)


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving log1p transform, which maps 0 to 0."""
    return signum(value) * log1p(F.abs(value))


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds for a proportion. Both are null if there are no trials."""
    centre = successes + z * z / 2
    margin = z * sqrt(ratio(successes, trials) * (trials - successes) + z * z / 4)
    lower = (centre - margin) / (trials + z * z)
    upper = (centre + margin) / (trials + z * z)
    return when(trials > 0, greatest(lower, lit(0.0))), when(
        trials > 0, least(upper, lit(1.0))
    )
