"""Reconciliation of documents and their lines against stock movements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when, xxhash64

from stockproof.audit.faults import line_totals
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import (
    TOTAL_TYPE,
    difference,
    zero_if_null,
    rounded_equal,
    rounded_gap,
)
from stockproof.functions.text import first_matching_case
from stockproof.operators.joins import join_group_summary, filter_by_ids, with_labels
from stockproof.operators.narrowing import prefilter_by_ids
from stockproof.operators.ordered import (
    RunningAggregate,
    order_by_id,
    position,
    with_running_aggregates,
)
from stockproof.sources.ledger import Ledger
from stockproof.workspace import materialize


def reconcile_lines(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return each line with its stock movement totals and a reconciliation ``status``."""
    value_differs = ~rounded_equal("moved_amount", "net_value", cfg.money_scale)
    qty_differs = ~rounded_equal("moved_qty", "qty", cfg.qty_scale)
    status = first_matching_case(
        {
            "no_movements": col("movement_count").isNull(),
            "exempt": ~rules.must_balance(cfg),
            "unknown": value_differs.isNull() | qty_differs.isNull(),
            "both_differ": value_differs & qty_differs,
            "value_differs": value_differs,
            "qty_differs": qty_differs,
        },
        otherwise="balanced",
    )
    return ledger.doc_lines.join(
        line_totals(ledger.movements, cfg), "line_id", "left"
    ).select(
        "line_id",
        zero_if_null("movement_count").alias("movement_count"),
        col("moved_qty").cast(TOTAL_TYPE),
        col("moved_amount").cast(TOTAL_TYPE),
        difference("moved_amount", "net_value", cfg.money_scale).alias("difference"),
        status.alias("status"),
    )


def reconcile_documents(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return documents with unbalanced lines.

    The ``verdict`` is ``offsetting`` when the line differences net to zero, e.g. when a value was posted to an
    adjacent line, and ``unbalanced`` when the document total is also wrong.
    """
    ledger.require("stock_docs", "doc_lines", "movements")
    line_gap = when(
        rules.must_balance(cfg),
        rounded_gap("moved_amount", "net_value", cfg.money_scale),
    )
    gap = col("gap")
    gap_sort_key = when(gap != 0, struct(-F.abs(gap), "line_id"))
    unbalanced_docs = (
        ledger.doc_lines.join(line_totals(ledger.movements, cfg), "line_id", "left")
        .select("doc_id", "line_id", line_gap.alias("gap"))
        .groupBy("doc_id")
        .agg(
            count("*").alias("line_count"),
            count(gap).alias("tested_lines"),
            count_if(gap != 0).alias("off_lines"),
            F.sum(gap).alias("net_gap"),
            F.sum(F.abs(gap)).alias("gross_gap"),
            F.min(gap_sort_key)["line_id"].alias("worst_line_id"),
        )
        .filter(col("off_lines") > 0)
    )
    verdict = when(col("net_gap") == 0, "offsetting").otherwise("unbalanced")
    return (
        ledger.stock_docs.select("doc_id", "doc_code")
        .join(unbalanced_docs, "doc_id")
        .withColumn("verdict", verdict)
    )


def find_duplicate_movements(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return stock movements that duplicate an earlier one in every column except the id.

    ``explains_line`` is true where the line is unbalanced and would balance without the duplicates.
    Only a hash of each movement is shuffled to find candidate lines; their movements are then compared exactly.
    """
    stock_movements = ledger.movements.filter(rules.is_stock(cfg)).dropna(
        subset="owner_id"
    )
    dedup_cols = [name for name in stock_movements.columns if name != "movement_id"]
    duplicate_hashes = (
        stock_movements.groupBy("owner_id", xxhash64(*dedup_cols))
        .count()
        .filter(col("count") > 1)
    )
    candidates = materialize(
        filter_by_ids(
            stock_movements,
            "owner_id",
            materialize(duplicate_hashes.select("owner_id")),
        )
    )
    ranked = materialize(
        with_running_aggregates(
            candidates,
            dedup_cols,
            order_by_id("movement_id"),
            place=position(),
            original_id=RunningAggregate(F.min, col("movement_id")),
        ).withColumnRenamed("owner_id", "line_id")
    )

    totals = ranked.groupBy("line_id").agg(
        F.sum("amount").alias("with_copies"),
        F.sum(when(col("place") == 1, col("amount"))).alias("without_copies"),
    )
    explains_imbalance = ~rounded_equal(
        "net_value", "with_copies", cfg.money_scale
    ) & rounded_equal("net_value", "without_copies", cfg.money_scale)
    lines = with_labels(
        totals,
        prefilter_by_ids(ledger.doc_lines, "line_id", ranked).select(
            "line_id", "net_value"
        ),
    )
    return join_group_summary(ranked.filter(col("place") > 1), lines, "line_id").select(
        "movement_id",
        "original_id",
        (col("place") - 1).cast("int").alias("copy_no"),
        "line_id",
        "amount",
        explains_imbalance.eqNullSafe(True).alias("explains_line"),
    )
