"""Find segments with unusually high fault rates, as starting points for root cause analysis."""

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    count_if,
    grouping_id,
    lit,
    sqrt,
    unix_date,
    when,
)

from stockproof.audit.faults import line_totals, join_movements_to_lots
from stockproof.audit.history import failed_line_check_no
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import zero_if_null, ratio
from stockproof.operators.joins import join_group_summary
from stockproof.sources.ledger import Ledger
from stockproof.workspace import materialize_with_metrics

# Sorted alphabetically; dimensions appear in this order in rule labels.
PROFILE_DIMENSIONS = ("day", "flags", "product", "size", "subtype", "type")
LONG_DOCUMENT_LINES = 20


def fault_rate_spikes(
    ledger: Ledger,
    cfg: AuditConfig,
    baseline_days: int = 28,
    min_mispriced: int = 3,
    min_z: float = 3.0,
) -> DataFrame:
    """Find days when a warehouse's mispricing rate spikes relative to the preceding ``baseline_days``.

    ``z`` is the z-score of the mispriced count, given the baseline rate with Laplace (add-one) smoothing.
    """
    daily_counts = (
        join_movements_to_lots(
            ledger.movements.filter(rules.has_significant_qty(cfg)), ledger.lots, cfg
        )
        .dropna(subset=["amount", "movement_date", "lot_price", "warehouse_id"])
        .groupBy("warehouse_id", "movement_date")
        .agg(
            count("*").alias("tested"),
            count_if(rules.price_is_off(cfg.price_tolerance)).alias("mispriced"),
        )
    )
    baseline_window = (
        Window.partitionBy("warehouse_id")
        .orderBy(unix_date("movement_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_rate = (col("base_mispriced") + 1) / (col("base_tested") + 2)
    expected = col("tested") * baseline_rate
    return (
        daily_counts.withColumns(
            {
                f"base_{name}": F.sum(name).over(baseline_window)
                for name in ("tested", "mispriced")
            }
        )
        .withColumn(
            "z", (col("mispriced") - expected) / sqrt(expected * (1 - baseline_rate))
        )
        .filter((col("mispriced") >= min_mispriced) & (col("z") > min_z))
    )


def fault_trait_rules(
    ledger: Ledger,
    cfg: AuditConfig,
    max_dimensions: int = 3,
    min_faulty: int = 3,
    min_support: Fraction = Fraction(1, 1000),
    min_lift: int = 2,
) -> DataFrame:
    """Find combinations of dimension values where checks 3 and 4 fail at ``min_lift`` times the overall rate or more.

    A combination must cover at least ``min_faulty`` faulty lines and a ``min_support`` fraction of all faulty lines.
    A value below that threshold cannot be part of a frequent combination, so it is set to null before aggregation.
    """
    metrics = {
        name: zero_if_null(F.sum(name)) for name in ("line_count", "faulty_lines")
    }
    agg_exprs = [aggregate.alias(name) for name, aggregate in metrics.items()]
    profiles, totals = materialize_with_metrics(_line_profiles(ledger, cfg), **metrics)
    min_count = max(min_faulty, math.ceil(min_support * totals["faulty_lines"]))
    string_cols = {dim: col(dim).cast("string") for dim in PROFILE_DIMENSIONS}

    # Each dimension has at most 1 / min_support frequent values, which bounds the data collected to the driver.
    frequent_values = dict(
        profiles.filter(col("faulty_lines") > 0)
        .withColumns(string_cols)
        .unpivot("faulty_lines", list(PROFILE_DIMENSIONS), "trait", "value")
        .groupBy("trait", "value")
        .agg(F.sum("faulty_lines").alias("faulty_lines"))
        .filter(col("faulty_lines") >= min_count)
        .groupBy("trait")
        .agg(collect_list("value"))
        .collect()
    )
    pruned_cols = [
        when(string_cols[dim].isin(frequent_values.get(dim, [])), col(dim)).alias(dim)
        for dim in PROFILE_DIMENSIONS
    ]
    grouping_sets = [
        list(dims)
        for size in range(1, max_dimensions + 1)
        for dims in combinations(PROFILE_DIMENSIONS, size)
    ]
    candidates = (
        profiles.groupBy(*pruned_cols)
        .agg(*agg_exprs)
        .groupingSets(grouping_sets, *PROFILE_DIMENSIONS)
        .agg(
            *agg_exprs,
            (len(PROFILE_DIMENSIONS) - bit_count(grouping_id())).alias("set_size"),
        )
    )

    labels = array_compact(
        array(*(concat(lit(f"{dim}="), dim) for dim in PROFILE_DIMENSIONS))
    )
    observed = col("faulty_lines").cast("decimal(19,0)") * totals["line_count"]
    expected = col("line_count").cast("decimal(19,0)") * totals["faulty_lines"]
    return candidates.filter(
        (col("faulty_lines") >= min_count)
        & (F.size(labels) == col("set_size"))
        & (observed >= expected * min_lift)
    ).select(
        array_join(labels, "&").alias("traits"),
        *metrics,
        ratio(observed, expected).alias("lift"),
    )


def _line_profiles(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Count total and faulty lines grouped by all profile dimensions, excluding lines without a document."""
    docs = ledger.stock_docs.join(ledger.doc_lines.groupBy("doc_id").count(), "doc_id")
    lines_with_totals = ledger.doc_lines.join(
        line_totals(ledger.movements, cfg), "line_id", "left"
    )
    lines = join_group_summary(lines_with_totals, docs, "doc_id", "inner")
    dimensions = {
        "day": col("line_date"),
        "flags": col("flags"),
        "product": col("product_id"),
        "size": when(col("count") > LONG_DOCUMENT_LINES, "long").otherwise("short"),
        "subtype": col("doc_subtype"),
        "type": col("line_type"),
    }
    return lines.groupBy(
        *(dimensions[name].alias(name) for name in PROFILE_DIMENSIONS)
    ).agg(
        count("*").alias("line_count"),
        count(failed_line_check_no(cfg, rules.is_not_cancelled(cfg))).alias(
            "faulty_lines"
        ),
    )
