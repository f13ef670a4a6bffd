"""Stock balances recomputed from movements.

Movements are aggregated by day before window functions run, so each window partition has at most one row per
calendar day, even for high-volume products or lots.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from stockproof.audit.faults import join_movements_to_lots
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    zero_if_null,
    round_to,
    rounded_equal,
    total,
)
from stockproof.operators.joins import join_group_summary
from stockproof.operators.ordered import (
    RunningAggregate,
    order_by_date_and_id,
    with_running_aggregates,
)
from stockproof.sources.ledger import Ledger
from stockproof.workspace import materialize


def lot_balance_mismatches(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return lots whose stored quantity or value differs from the sum of their movements, including unused lots."""
    movement_totals = (
        ledger.movements.filter(rules.is_stock(cfg))
        .groupBy("lot_id")
        .agg(total("qty").alias("moved_qty"), total("amount").alias("moved_value"))
    )
    moved_qty = zero_if_null("moved_qty")
    moved_value = zero_if_null("moved_value")
    return (
        ledger.lots.join(movement_totals, "lot_id", "left")
        .select(
            "lot_id",
            moved_qty.alias("moved_qty"),
            moved_value.alias("moved_value"),
            (col("on_hand_qty") - moved_qty).alias("qty_gap"),
            (col("current_value") - moved_value).alias("value_gap"),
            rounded_equal("on_hand_qty", moved_qty, cfg.qty_scale)
            .eqNullSafe(False)
            .alias("qty_differs"),
            rounded_equal("current_value", moved_value, cfg.money_scale)
            .eqNullSafe(False)
            .alias("value_differs"),
        )
        .filter(col("qty_differs") | col("value_differs"))
    )


def daily_stock_balances(movements: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Return each product's inflow, outflow and closing balance for every day since its first movement.

    Movements before ``cfg.first_day`` contribute only to the opening balance.
    """
    day, qty = col("movement_date"), col("qty")
    in_period = day >= cfg.first_day
    daily_totals = (
        movements.filter(
            rules.is_stock(cfg) & col("product_id").isNotNull() & (day <= cfg.as_of)
        )
        .groupBy("product_id", greatest(day, lit(cfg.first_day)).alias("day"))
        .agg(
            total(when(in_period & (qty > 0), qty)).alias("qty_in"),
            total(when(in_period & (qty < 0), -qty)).alias("qty_out"),
            total(qty).alias("qty"),
            total("amount").alias("amount"),
        )
    )
    running_window = Window.partitionBy("product_id").orderBy("day")
    balances = daily_totals.withColumns(
        {
            "closing_qty": F.sum("qty").over(running_window),
            "closing_value": F.sum("amount").over(running_window),
            "holds_until": coalesce(
                date_sub(lead("day").over(running_window), 1), lit(cfg.as_of)
            ),
        }
    )
    is_movement_day = col("stock_date") == col("day")
    return balances.withColumn(
        "stock_date", explode(sequence("day", "holds_until"))
    ).select(
        "product_id",
        "stock_date",
        *(
            when(is_movement_day, col(flow)).otherwise(0).alias(flow)
            for flow in ("qty_in", "qty_out")
        ),
        "closing_qty",
        "closing_value",
    )


def stock_report_distortion(
    ledger: Ledger, cfg: AuditConfig, tolerance: Decimal = Decimal(1)
) -> DataFrame:
    """Summarize, per product, the days whose stock report error exceeds ``tolerance``, including the worst day.

    A historical report is computed by reversing all later movements. A mispriced movement therefore
    distorts every earlier day, back to the day before ``cfg.first_day``.
    """
    day_before_start = cfg.first_day - timedelta(days=1)
    day_after_end = cfg.as_of + timedelta(days=1)
    daily_errors = (
        join_movements_to_lots(
            ledger.movements.filter(col("movement_date") > day_before_start),
            ledger.lots,
            cfg,
        )
        .withColumn("error", round_to(rules.price_error(), cfg.money_scale))
        .filter(col("product_id").isNotNull() & (col("error") != 0))
        .groupBy("product_id", least("movement_date", lit(day_after_end)).alias("day"))
        .agg(F.sum("error").alias("error"))
    )

    # The cumulative error is constant from one error date through the day before the next.
    reverse_window = Window.partitionBy("product_id").orderBy(desc("day"))
    intervals = daily_errors.select(
        "product_id",
        coalesce(lead("day").over(reverse_window), lit(day_before_start)).alias(
            "first"
        ),
        date_sub("day", 1).alias("last"),
        F.sum("error").over(reverse_window).alias("gap"),
    )
    worst_interval = F.max(struct(F.abs("gap"), "last", "gap"))
    return (
        intervals.filter(F.abs("gap") > tolerance)
        .groupBy("product_id")
        .agg(
            F.min("first").alias("first_distorted"),
            F.max("last").alias("last_distorted"),
            F.sum(datediff("last", "first") + 1).cast("int").alias("distorted_days"),
            worst_interval["last"].alias("worst_day"),
            worst_interval["gap"].alias("worst_gap"),
        )
    )


def negative_stock_spells(movements: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Return periods when a lot had a negative balance, which suggests a missing receipt or an incorrect date."""
    daily_totals = (
        movements.filter(rules.is_stock(cfg))
        .dropna(subset=["lot_id", "movement_date", "qty"])
        .groupBy("lot_id", col("movement_date").alias("day"))
        .agg(F.sum("qty").alias("qty"))
    )
    running_window = Window.partitionBy("lot_id").orderBy("day")
    reverse_window = Window.partitionBy("lot_id").orderBy(desc("day"))
    lowest = F.min(struct("balance", "day"))

    # Gaps and islands: all days in a negative period share the same next date with a non-negative balance.
    return (
        daily_totals.withColumn(
            "balance",
            F.round(F.sum("qty").over(running_window), cfg.qty_scale).cast(TOTAL_TYPE),
        )
        .withColumn(
            "recovered_on",
            F.min(when(col("balance") >= 0, col("day"))).over(reverse_window),
        )
        .filter(col("balance") < 0)
        .groupBy("lot_id", "recovered_on")
        .agg(
            F.min("day").alias("start_date"),
            lowest["balance"].alias("lowest_qty"),
            lowest["day"].alias("lowest_on"),
        )
        .select("lot_id", "start_date", "recovered_on", "lowest_qty", "lowest_on")
    )


def uncovered_reservations(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return reservations with a valid owner that their lot cannot fully cover under FIFO allocation."""
    ledger.require("movements", "reservation_owners", "lots")
    reservations = ledger.movements.filter(rules.is_reservation(cfg) & (col("qty") > 0))
    active = join_group_summary(
        reservations,
        ledger.reservation_owners.dropna().distinct(),
        "owner_id",
        "left_semi",
    )
    lots = ledger.lots.dropna(subset="on_hand_qty").select(
        "lot_id", greatest("on_hand_qty", lit(0)).alias("stock")
    )
    with_stock = materialize(
        active.select("movement_id", "lot_id", "owner_id", "movement_date", "qty").join(
            lots, "lot_id"
        )
    )
    running_totals = with_running_aggregates(
        with_stock,
        ["lot_id"],
        order_by_date_and_id("movement_date", "movement_id"),
        claimed=RunningAggregate(F.sum, col("qty")),
    )
    shortfall = least("qty", col("claimed") - col("stock"))
    return running_totals.filter(col("claimed") > col("stock")).select(
        "movement_id",
        "lot_id",
        "owner_id",
        col("qty").alias("reserved_qty"),
        (col("qty") - shortfall).cast(AMOUNT_TYPE).alias("covered_qty"),
        shortfall.cast(AMOUNT_TYPE).alias("short_qty"),
    )
