"""A small set of edits that leaves the ledger without any finding.

Faults are entangled: one wrong amount fails both the price and the value check, and mending an amount can
unbalance a line that agreed with it. Remedies are therefore tried in tiers, root causes first, and each tier
audits the ledger as the earlier ones left it. The plan is greedy, so it is small but not proven smallest.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, element_at, lit, struct, try_add, when

from stockproof.audit import faults
from stockproof.audit.history import run_full_history_audit
from stockproof.config import AuditConfig
from stockproof.consistency.reconciliation import find_duplicate_movements
from stockproof.functions import rules
from stockproof.functions.numeric import (
    AMOUNT_TYPE,
    exact_ratio,
    zero_if_null,
    rounded_equal,
    total,
)
from stockproof.operators.joins import union_all
from stockproof.operators.narrowing import prefilter_by_ids
from stockproof.operators.ordered import with_row_numbers
from stockproof.repair.edits import apply_plan, build_deletions, postings, build_updates
from stockproof.repair.relink import relink_orphan_movements
from stockproof.session import run_concurrently
from stockproof.sources.ledger import Ledger
from stockproof.stock.balances import lot_balance_mismatches
from stockproof.stock.prices import classify_price_mismatches
from stockproof.workspace import GrowingTable, materialize

Remedy = Callable[[Ledger, AuditConfig], DataFrame]

# The table that holds the entity of checks 1 to 5.
_TABLE_OF_CHECK = ["lots", "movements", "doc_lines", "doc_lines", "movements"]


def reprice_lot(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Give a lot the price that most of its mismatches agree on, where that clears more than it causes.

    A single mismatch is only believed if the lot's initial value bears it out. A lot with a price correction
    keeps its price, as someone set that on purpose.
    """
    lots = faults.with_correction_flag(ledger.lots, ledger.movements, cfg).filter(
        ~col("is_corrected")
    )

    def per_unit(value: str) -> Column:
        return F.round(exact_ratio(value, "qty"), cfg.money_scale).try_cast(AMOUNT_TYPE)

    of_lot = ["lot_id", col("lot_price").alias("unit_price"), "initial_price"]
    favourites = materialize(
        faults.find_mispriced_movements(
            ledger.movements,
            lots.withColumn("initial_price", per_unit("initial_value")),
            cfg,
        )
        .groupBy(
            "lot_id", "lot_price", "initial_price", per_unit("amount").alias("price")
        )
        .count()
        .filter(col("price") > 0)
        .groupBy(*of_lot)
        .agg(F.max(struct("count", "price"))["price"].alias("new_price"))
    )
    cleared = count_if(rules.is_mispriced(cfg)) - count_if(
        rules.is_mispriced(cfg, "new_price")
    )
    worthwhile = (
        faults.join_movements_to_lots(
            prefilter_by_ids(ledger.movements, "lot_id", favourites), favourites, cfg
        )
        .groupBy(*of_lot, "new_price")
        .agg(cleared.alias("cleared"))
        .filter(
            col("cleared")
            >= when(col("new_price") == col("initial_price"), 1).otherwise(2)
        )
    )
    return build_updates(worthwhile, "lots", "unit_price", "new_price")


def relink_movement(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Hand movements whose line is gone to the matching line without movements."""
    partners = materialize(
        relink_orphan_movements(ledger, cfg).select("owner_id", "line_id").dropna()
    )
    strays = prefilter_by_ids(
        ledger.movements.filter(rules.is_stock(cfg)), "owner_id", partners
    ).join(partners, "owner_id")
    return build_updates(strays, "movements", "owner_id", "line_id")


def drop_double_posting(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Delete repeated movements where that balances their line."""
    return build_deletions(
        find_duplicate_movements(ledger, cfg).filter("explains_line")
    )


def release_reservation(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Delete reservations without an owner."""
    return build_deletions(
        faults.find_orphaned_reservations(
            ledger.movements, ledger.reservation_owners, cfg
        )
    )


def restore_lot_value(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Make an untouched lot's two values equal again.

    The current value holds if the movements bear it out, and else the one closer to quantity times price.
    """
    drifted = faults.find_drifted_lots(ledger.lots, cfg)
    stock = prefilter_by_ids(
        ledger.movements.filter(rules.is_stock(cfg)), "lot_id", drifted
    )
    drifted = materialize(
        drifted.join(
            stock.groupBy("lot_id").agg(total("amount").alias("moved")),
            "lot_id",
            "left",
        )
    )
    worth = col("qty") * col("unit_price")
    current_is_closer = F.abs(col("initial_value") - worth) > F.abs(
        col("current_value") - worth
    )
    is_borne_out = rounded_equal(
        "current_value", zero_if_null("moved"), cfg.money_scale
    )
    current_holds = (is_borne_out | current_is_closer).eqNullSafe(True)
    return build_updates(
        drifted.filter(current_holds), "lots", "initial_value", "current_value"
    ).unionByName(
        build_updates(
            drifted.filter(~current_holds), "lots", "current_value", "initial_value"
        )
    )


def reprice_movement(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Book mispriced movements at their lot's price, unless they were right until the lot was corrected."""
    wrong = classify_price_mismatches(ledger, cfg).filter(col("verdict") != "explained")
    return build_updates(wrong, "movements", "amount", rules.amount_at_lot_price(cfg))


def silence_explained_mismatch(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Rebook the mismatches that :func:`reprice_movement` has spared at their lot's later price."""
    explained = faults.find_mispriced_movements(ledger.movements, ledger.lots, cfg)
    return build_updates(
        explained, "movements", "amount", rules.amount_at_lot_price(cfg)
    )


def post_missing_movement(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Give each line that still has no movement one, under a new id."""
    unposted = faults.find_unposted_lines(
        ledger.doc_lines, ledger.stock_docs, ledger.movements, cfg
    )
    last_id = ledger.movements.agg(zero_if_null(F.max("movement_id"))).scalar()
    in_order = with_row_numbers(
        materialize(unposted.select("line_id")), ["line_id"], "offset"
    )
    return postings(in_order.withColumn("movement_id", try_add(last_id, "offset")))


def restate_line(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Set the value of each line that is still unbalanced to that of its movements."""
    unbalanced = faults.find_unbalanced_lines(ledger.doc_lines, ledger.movements, cfg)
    return build_updates(unbalanced, "doc_lines", "net_value", "moved_amount")


def make_rebalance_remedy(off_before: DataFrame) -> Remedy:
    """The remedy that carries edited movements to their lots, given the balance mismatches before any edit."""

    def rebalance_lot(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
        off = materialize(lot_balance_mismatches(ledger, cfg))
        off = off.join(prefilter_by_ids(ledger.lots, "lot_id", off), "lot_id")
        in_qty, in_value = (
            off.filter(flag).join(off_before.filter(flag), "lot_id", "left_anti")
            for flag in ("qty_differs", "value_differs")
        )
        return union_all(
            [
                build_updates(in_qty, "lots", "on_hand_qty", "moved_qty"),
                build_updates(in_value, "lots", "current_value", "moved_value"),
                build_updates(
                    in_value.filter(rules.is_unconsumed(cfg)),
                    "lots",
                    "initial_value",
                    "moved_value",
                ),
            ]
        )

    return rebalance_lot


def minimal_repair_plan(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Edits after which the full-history audit finds nothing, and every lot that balanced still does.

    Each has a ``step`` and ``remedy``; apply them with ``apply_plan``. Real repairs come first and are complete in
    themselves. The edits marked ``is_cosmetic`` only silence the false alarms that price corrections cause, and can
    be left out. ``needs_clerk`` marks new movements, whose lot is unknown, and values too large for their column,
    which are not applied and whose findings stay open.

    Raises ``RuntimeError`` if a pass through all tiers leaves no fewer findings than the one before, as happens
    when the price tolerance is finer than amounts are rounded.
    """
    ledger.require("lots", "movements", "stock_docs", "doc_lines", "reservation_owners")
    consequences = (
        restate_line,
        make_rebalance_remedy(materialize(lot_balance_mismatches(ledger, cfg))),
    )
    repairs = [
        (reprice_lot, relink_movement),
        (
            drop_double_posting,
            release_reservation,
            post_missing_movement,
            restore_lot_value,
        ),
        (reprice_movement,),
        consequences,
    ]
    steps = GrowingTable()
    _add_steps_until_resolved(
        steps, ledger, cfg, repairs, col("check_no") != faults.WRONG_PRICE
    )
    last_real_step = len(steps)
    _add_steps_until_resolved(
        steps, ledger, cfg, [(silence_explained_mismatch,), consequences], lit(True)
    )

    action = col("action")
    first_mention = F.min("step").over(
        Window.partitionBy("table_name", "row_id", "column_name", "action")
    )
    marks = {
        "needs_clerk": action.isin("insert", "refer"),
        "is_cosmetic": col("step") > last_real_step,
    }
    plan = steps.read().withColumn(
        "is_repeat", (action == "refer") & (col("step") > first_mention)
    )
    return plan.filter(~col("is_repeat")).drop("is_repeat").withColumns(marks)


def _add_steps_until_resolved(
    steps: GrowingTable,
    ledger: Ledger,
    cfg: AuditConfig,
    tiers: Sequence[Sequence[Remedy]],
    to_clear: Column,
) -> None:
    """Add a step per tier, in as many passes as it takes to clear these findings or refer them to a clerk."""
    left_before = None

    def state() -> Ledger:
        return apply_plan(ledger, steps.read(), cfg) if steps else ledger

    while True:
        for tier in tiers:
            steps.add(_propose_edits(tier, state(), cfg, len(steps) + 1))
        referred = (
            steps.read().filter(col("action") == "refer").select("table_name", "row_id")
        )
        table = element_at(lit(_TABLE_OF_CHECK), col("check_no"))
        found = (
            run_full_history_audit(state(), cfg)
            .filter(to_clear)
            .select(table, "entity_id")
            .toDF(*referred.columns)
        )
        left = found.join(referred, referred.columns, "left_anti").count()
        if not left:
            return
        if left_before is not None and left >= left_before:
            raise RuntimeError(
                f"{left} findings cannot be cleared under these settings"
            )
        left_before = left


def _propose_edits(
    tier: Sequence[Remedy], ledger: Ledger, cfg: AuditConfig, step: int
) -> DataFrame:
    def edits_of(remedy: Remedy) -> DataFrame:
        return remedy(ledger, cfg).select(
            lit(step).alias("step"), lit(remedy.__name__).alias("remedy"), "*"
        )

    return union_all(run_concurrently(ledger.spark, edits_of, tier))
