"""Audit run configuration: scope, ledger codes and tolerances."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

_THRESHOLD_FIELDS = ("qty_band", "price_tolerance", "zero_qty", "zero_price")


@dataclass(frozen=True)
class AuditConfig:
    """Parameters that, together with the input tables, fully determine a run's result.

    Attributes:
        as_of: The run date. It is never read from the clock, so a run spanning midnight uses a single window.
        days_back: Lookback of the nightly checks, in days before ``as_of``. The window has no upper bound.
        min_lot_id: Exclusive lower bound on lot ids for the lot value check.
        history_start: Start date of the daily reports. Defaults to a year before ``as_of``.
        closed_month: Any date in the month covered by the text export. Defaults to the month before ``as_of``.
        label: Name of the audited database, shown in the report's subject.
        force: Write a report even when there are no findings.
    """

    as_of: date
    days_back: int = 3
    min_lot_id: int = 0
    history_start: date | None = None
    closed_month: date | None = None
    label: str | None = None
    force: bool = False

    # Codes that the warehouse system writes into its type and flag columns.
    stock_type: int = 37
    reservation_type: int = 26
    correction_subtype: int = 89
    correction_flags: tuple[int, ...] = (16, 20)
    cancelled_subtype: int = 0
    kit_mask: int = 4096
    exempt_line_type: int = 1

    # Rounding scales for comparisons, and inclusive tolerances within which nothing is reported.
    money_scale: int = 2
    qty_scale: int = 3
    qty_band: Decimal = Decimal("0.9")
    price_tolerance: Decimal = Decimal("0.2")
    zero_qty: Decimal = Decimal("0.0001")
    zero_price: Decimal = Decimal("0.001")

    def __post_init__(self) -> None:
        # A float threshold would turn the exact decimal comparisons into floating-point ones.
        for name in _THRESHOLD_FIELDS:
            object.__setattr__(self, name, Decimal(str(getattr(self, name))))
        object.__setattr__(self, "correction_flags", tuple(self.correction_flags))
        for name in ("days_back", "money_scale", "qty_scale", *_THRESHOLD_FIELDS):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if self.first_day > self.as_of:
            raise ValueError("history_start must not lie after as_of")

    @property
    def since(self) -> date:
        """Start date of the nightly window."""
        return self.as_of - timedelta(days=self.days_back)

    @property
    def first_day(self) -> date:
        """Start date of the daily reports."""
        return self.history_start or self.as_of - timedelta(days=365)

    @property
    def exported_month(self) -> date:
        """A date in the month covered by the text export."""
        return self.closed_month or self.as_of.replace(day=1) - timedelta(days=1)
