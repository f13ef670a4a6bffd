"""Identify the edits that unbalance lines by replaying the edit logs against the ledger.

A line's gap is its total stock movement amount (``moved``) minus its net value (``booked``). No audit
exemptions apply, and missing rows and nulls count as 0, so a deleted line with remaining movements also has a gap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import ratio, rounded_equal, rounded_gap, total
from stockproof.operators.changes import is_delete
from stockproof.operators.joins import filter_by_ids, union_all
from stockproof.operators.ordered import (
    RunningAggregate,
    order_by_id,
    collect_ordered_lists,
    with_running_aggregates,
)
from stockproof.sources.ledger import EditLogs, Ledger
from stockproof.workspace import materialize

BALANCE_SIDES = ("moved", "booked")
CHANGE_COLUMNS = ("change_id", "op", "changed_at")

# Sentinel change id that sorts baseline ledger rows before all logged changes. On a tie, their null op sorts first.
BASELINE_CHANGE_ID = -(2**63)


def breaking_changes(ledger: Ledger, logs: EditLogs, cfg: AuditConfig) -> DataFrame:
    """For each line that ends with a gap, return the last change that took it from balanced to unbalanced.

    A nightly snapshot shows that a line is unbalanced, but only the logs identify the change that caused it.
    """
    deltas = materialize(_balance_deltas(ledger, logs, cfg))
    baseline = filter_by_ids(
        _balance_contributions(ledger.doc_lines, ledger.movements, cfg),
        "line_id",
        deltas,
    )
    opening_balances = materialize(baseline.groupBy("line_id").agg(*_side_totals()))
    balances = with_running_aggregates(
        union_all(
            [deltas, opening_balances.withColumn("change_id", lit(BASELINE_CHANGE_ID))]
        ),
        ["line_id"],
        order_by_id("change_id", "source"),
        moved_after=RunningAggregate(F.sum, col("moved")),
        booked_after=RunningAggregate(F.sum, col("booked")),
    )

    gap = rounded_gap("moved_after", "booked_after", cfg.money_scale)
    was_balanced = rounded_equal(
        *(col(f"{side}_after") - col(side) for side in BALANCE_SIDES), cfg.money_scale
    )
    change = struct("change_id", "source", "op", "changed_at")
    return (
        balances.dropna(subset="op")
        .groupBy("line_id")
        .agg(
            F.max(when(was_balanced & (gap != 0), change)).alias("breaking"),
            max_by(gap, change).alias("final_gap"),
        )
        .filter(col("breaking").isNotNull() & (col("final_gap") != 0))
        .select("line_id", "breaking.*", "final_gap")
    )


def edit_sequence_fault_rates(
    ledger: Ledger, logs: EditLogs, cfg: AuditConfig
) -> DataFrame:
    """For each ``pattern`` of edits to a line, such as ``delete>insert``, how many lines it broke and mended."""
    edited_ids = logs.lines.select("line_id")
    baseline = ledger.replace(
        doc_lines=filter_by_ids(ledger.doc_lines, "line_id", edited_ids),
        movements=filter_by_ids(ledger.movements, "owner_id", edited_ids),
    )
    contributions = union_all(
        _balance_contributions(state.doc_lines, state.movements, cfg).withColumn(
            "is_edited", lit(is_edited)
        )
        for is_edited, state in ((False, baseline), (True, baseline.after(logs)))
    )

    def is_balanced(state_filter: Column) -> Column:
        return rounded_equal(
            *(total(when(state_filter, col(side))) for side in BALANCE_SIDES),
            cfg.money_scale,
        )

    outcomes = contributions.groupBy("line_id").agg(
        is_balanced(~col("is_edited")).alias("was_sound"),
        is_balanced(col("is_edited")).alias("is_sound"),
    )
    edits = logs.lines.select("line_id", "change_id", "op").distinct()
    balanced_before = col("was_sound")
    balanced_after = col("is_sound")
    return (
        collect_ordered_lists(edits, ["line_id"], "change_id", "op", "ops")
        .join(outcomes, "line_id", "left")
        .fillna(True, ["was_sound", "is_sound"])
        .groupBy(array_join("ops", ">").alias("pattern"))
        .agg(
            count("*").alias("line_count"),
            count_if(balanced_before).alias("sound_before"),
            count_if(balanced_before & ~balanced_after).alias("newly_broken"),
            count_if(~balanced_before & balanced_after).alias("repaired"),
        )
        .withColumn("break_rate", ratio("newly_broken", "sound_before"))
    )


def _balance_contributions(
    lines: DataFrame, movements: DataFrame, cfg: AuditConfig, *extra_cols: str
) -> DataFrame:
    """Return each row's contribution to the balance of its ``line_id``, keyed by ``source`` and ``row_id``."""
    line_contributions = lines.select(
        lit("line").alias("source"),
        col("line_id").alias("row_id"),
        "line_id",
        col("net_value").alias("booked"),
        *extra_cols,
    )
    movement_contributions = movements.select(
        lit("movement").alias("source"),
        col("movement_id").alias("row_id"),
        when(rules.is_stock(cfg), col("owner_id")).alias("line_id"),
        col("amount").alias("moved"),
        *extra_cols,
    )
    return union_all([line_contributions, movement_contributions])


def _balance_deltas(ledger: Ledger, logs: EditLogs, cfg: AuditConfig) -> DataFrame:
    """Compute the ``moved`` and ``booked`` deltas per deduplicated change and affected line.

    Each change reverses its row's previous contribution, which may belong to another line, and adds the new one.
    """
    baseline = _balance_contributions(
        filter_by_ids(ledger.doc_lines, "line_id", logs.lines.select("line_id")),
        filter_by_ids(
            ledger.movements, "movement_id", logs.movements.select("movement_id")
        ),
        cfg,
    )
    changes = _balance_contributions(
        logs.lines, logs.movements, cfg, *CHANGE_COLUMNS
    ).distinct()
    versions = materialize(
        union_all([changes, baseline.withColumn("change_id", lit(BASELINE_CHANGE_ID))])
        .withColumn(
            "share",
            when(~is_delete().eqNullSafe(True), struct("line_id", *BALANCE_SIDES)),
        )
        .select("source", "row_id", "share", *CHANGE_COLUMNS)
    )
    previous = RunningAggregate(F.max, struct("change_id", "op", "share"), "before")
    reversal = struct(
        "previous.share.line_id",
        *((-col(f"previous.share.{side}")).alias(side) for side in BALANCE_SIDES),
    )
    return (
        with_running_aggregates(
            versions,
            ["source", "row_id"],
            order_by_id("change_id", "op"),
            previous=previous,
        )
        .dropna(subset="op")
        .select("source", *CHANGE_COLUMNS, inline(array("share", reversal)))
        .dropna(subset="line_id")
        .groupBy("line_id", "source", *CHANGE_COLUMNS)
        .agg(*_side_totals())
    )


def _side_totals() -> list[Column]:
    return [total(side).alias(side) for side in BALANCE_SIDES]
