"""Lot price history, point-in-time price validation and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from stockproof.audit.faults import find_mispriced_movements
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import TOTAL_TYPE, WIDE_PRICE_TYPE, exact_ratio
from stockproof.functions.text import first_matching_case
from stockproof.operators.joins import (
    join_group_summary,
    filter_by_ids,
    union_all,
    with_labels,
)
from stockproof.operators.narrowing import prefilter_by_ids
from stockproof.operators.ordered import (
    RunningAggregate,
    order_by_date_and_id,
    lower_median,
    position,
    with_running_aggregates,
)
from stockproof.sources.ledger import Ledger
from stockproof.workspace import materialize


def lot_price_history(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return each lot's price history, built from its first receipt and any corrections.

    The lot stores only its latest price. Each version is valid from its movement date until the next version's.
    """
    versions = with_running_aggregates(
        _price_events(ledger, cfg),
        ["lot_id"],
        order_by_date_and_id("movement_date", "movement_id"),
        version=position(),
        valid_to=RunningAggregate(F.min, col("movement_date"), "after"),
    )
    return versions.select(
        "lot_id",
        col("version").cast("int"),
        "movement_id",
        "price",
        "is_correction",
        col("movement_date").alias("valid_from"),
        "valid_to",
    )


def _price_events(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return the movements that set a lot's ``price``."""
    movements = ledger.movements.filter(rules.is_stock(cfg)).dropna(
        subset=["lot_id", "movement_date"]
    )
    is_correction = rules.is_correction(cfg)
    receipts = movements.filter(
        ~is_correction.eqNullSafe(True) & (col("qty") > 0) & col("amount").isNotNull()
    )
    first_receipts = (
        receipts.groupBy("lot_id")
        .agg(
            F.min(struct("movement_date", "movement_id", "qty", "amount")).alias(
                "first"
            )
        )
        .select(
            "lot_id", "first.*", exact_ratio("first.amount", "first.qty").alias("price")
        )
    )
    line_prices = ledger.doc_lines.select(
        col("line_id").alias("owner_id"), col("unit_price").alias("price")
    )
    corrections = movements.filter(is_correction)
    corrections = with_labels(
        corrections, prefilter_by_ids(line_prices, "owner_id", corrections)
    ).dropna(subset="price")
    events = union_all(
        [
            first_receipts.withColumn("is_correction", lit(False)),
            corrections.withColumn("is_correction", lit(True)),
        ]
    )
    return materialize(
        events.select(
            "lot_id", "movement_date", "movement_id", "price", "is_correction"
        )
    )


def classify_price_mismatches(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return price mismatches for all dates, with their own columns plus those of :func:`correction_aware_price_check`.

    The as-of join unions mismatches and price events into one timeline per lot, so each mismatch is paired only
    with its effective price. Affected lots are identified first, so full rows are shuffled only for their movements.
    """
    ledger.require("movements", "lots", "doc_lines")
    lots = ledger.lots.select("lot_id", "unit_price")
    affected_lot_ids = materialize(
        find_mispriced_movements(ledger.movements, lots, cfg).select("lot_id")
    )
    movements, lots = (
        prefilter_by_ids(df, "lot_id", affected_lot_ids)
        for df in (ledger.movements, lots)
    )
    mismatches = materialize(find_mispriced_movements(movements, lots, cfg))
    affected_lot_movements = filter_by_ids(
        ledger.movements, "lot_id", mismatches.select("lot_id")
    )
    events = _price_events(ledger.replace(movements=affected_lot_movements), cfg)

    is_event = ~col("is_mismatch")
    event = when(is_event, struct("movement_date", "movement_id", "price"))
    timeline = with_running_aggregates(
        union_all(
            [
                mismatches.withColumn("is_mismatch", lit(True)),
                events.withColumn("is_mismatch", lit(False)),
            ]
        ),
        ["lot_id"],
        order_by_date_and_id("movement_date", "movement_id", "is_mismatch"),
        events_so_far=RunningAggregate(F.sum, is_event.cast("int")),
        last_event=RunningAggregate(F.max, event),
        next_event=RunningAggregate(F.min, event, "after"),
        corrected_before=RunningAggregate(F.max, col("is_correction")),
        corrected_after=RunningAggregate(F.max, col("is_correction"), "after"),
    )

    effective_price = when(
        col("movement_date").isNotNull(),
        coalesce("last_event.price", "next_event.price"),
    )
    version = when(
        col("price_in_force").isNotNull(), greatest("events_so_far", lit(1)).cast("int")
    )
    verdict = first_matching_case(
        {
            "uncorrected": ~greatest("corrected_before", "corrected_after", lit(False)),
            "explained": ~rules.price_is_off(
                cfg.price_tolerance, col("price_in_force").try_cast(WIDE_PRICE_TYPE)
            ),
        },
        otherwise="unexplained",
    )
    return (
        timeline.filter("is_mismatch")
        .withColumn("price_in_force", effective_price)
        .select(
            *mismatches.columns,
            version.alias("version"),
            "price_in_force",
            verdict.alias("verdict")
        )
    )


def correction_aware_price_check(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Check each price mismatch against its lot's effective price at the time of the movement.

    ``explained`` marks a known false positive: the price was valid at the time, and the lot was corrected later.
    ``unexplained`` (lot has corrections) and ``uncorrected`` (lot has none) mismatches are real errors.
    """
    return classify_price_mismatches(ledger, cfg).select(
        "movement_id", "lot_id", "version", "price_in_force", "verdict"
    )


def lot_price_outliers(
    lots: DataFrame, cfg: AuditConfig, min_peers: int = 5, max_spreads: int = 10
) -> DataFrame:
    """Return lots whose price is an outlier for their product. The price check trusts lot prices and misses these.

    An outlier differs from the product's median by more than both the price tolerance and ``max_spreads``
    median absolute deviations (MAD). Both medians are exact and robust to outliers.
    """
    lot_prices = lots.select("lot_id", "product_id", "unit_price").dropna()
    medians = lower_median(lot_prices, ["product_id"], "unit_price").filter(
        col("size") >= min_peers
    )
    deviation = F.abs(col("unit_price") - col("median_price"))
    with_median = materialize(
        join_group_summary(
            lot_prices,
            medians.select("product_id", col("median").alias("median_price")),
            "product_id",
            "inner",
        )
    )
    product_mads = lower_median(
        with_median.withColumn("distance", deviation), ["product_id"], "distance"
    ).select(
        "product_id",
        col("median").cast(TOTAL_TYPE).alias("spread"),
        col("size").alias("peers"),
    )
    candidates = with_median.filter(deviation > cfg.price_tolerance)
    return join_group_summary(candidates, product_mads, "product_id", "inner").filter(
        deviation > col("spread") * max_spreads
    )
