"""Statistics for tuning the lookback window, quantity band and price tolerance."""

from collections.abc import Callable, Sequence
from decimal import Decimal
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from stockproof.audit.faults import join_movements_to_lots, with_correction_flag
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import (
    AMOUNT_TYPE,
    outside_band,
    ratio,
    round_to,
    sum_where,
    total,
)
from stockproof.functions.steps import step_value
from stockproof.operators.joins import with_null_row
from stockproof.operators.ordered import lower_median
from stockproof.sources.ledger import Ledger

QTY_BANDS = tuple(map(Decimal, ("0", "0.9", "5")))
PRICE_TOLERANCES = tuple(map(Decimal, ("0.01", "0.05", "0.1", "0.2", "0.5", "1", "5")))
QUANTILES_PER_MILLE = (500, 900, 990, 995, 999)


def backdating_profile(lines: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Count lines by backdating lag in days, with the cumulative share covered by each lookback.

    The ledger has no entry timestamp, but ids increase over time. A line's entry date is estimated as the latest
    date whose median line id is less than or equal to the line's id.
    """
    dated_lines = lines.filter(col("line_date") <= cfg.as_of).withColumn(
        "day", unix_date("line_date")
    )

    # Only one median per calendar day is collected to the driver.
    daily_medians = sorted(
        lower_median(dated_lines, ["day"], "line_id").select("median", "day").collect()
    )
    latest_days = accumulate((row.day for row in daily_medians), max)
    entry_day = step_value(
        col("line_id"),
        {row.median: day for row, day in zip(daily_medians, latest_days)},
    )

    per_lag = dated_lines.groupBy(
        greatest(entry_day - col("day"), lit(0)).cast("int").alias("lag_days")
    ).agg(
        count("*").alias("line_count"), total(F.abs("net_value")).alias("gross_value")
    )
    cumulative_count, total_count = (
        F.sum("line_count").over(window)
        for window in (Window.orderBy("lag_days"), Window.partitionBy())
    )
    return per_lag.withColumn("covered_share", cumulative_count / total_count)


def price_tolerance_sweep(
    ledger: Ledger,
    cfg: AuditConfig,
    bands: Sequence[Decimal] = QTY_BANDS,
    tolerances: Sequence[Decimal] = PRICE_TOLERANCES,
) -> DataFrame:
    """Evaluate the price check over the full history for every combination of quantity band and tolerance.

    Each movement is bucketed once by the largest band and tolerance it exceeds. Only the bucket counts
    are then compared against the parameter grid.
    """
    param_grid = [
        struct(
            lit(band).cast(AMOUNT_TYPE).alias("qty_band"),
            lit(tolerance).cast(AMOUNT_TYPE).alias("price_tolerance"),
        )
        for band, tolerance in product(bands, tolerances)
    ]
    is_tested = col("widest_band") >= col("qty_band")
    is_finding = is_tested & (col("widest_tolerance") >= col("price_tolerance"))
    return (
        with_null_row(_count_by_exceeded_thresholds(ledger, cfg, bands, tolerances))
        .select("*", inline(array(*param_grid)))
        .groupBy("qty_band", "price_tolerance")
        .agg(
            sum_where(is_tested, "movements").alias("tested"),
            sum_where(is_finding, "movements").alias("findings"),
            count_distinct(when(is_finding, col("lot_id"))).alias("lot_count"),
            sum_where(is_finding & col("is_corrected"), "movements").alias(
                "on_corrected_lots"
            ),
            sum_where(is_finding, "exposure").alias("exposure"),
        )
    )


def _count_by_exceeded_thresholds(
    ledger: Ledger,
    cfg: AuditConfig,
    bands: Sequence[Decimal],
    tolerances: Sequence[Decimal],
) -> DataFrame:
    """Count movements by the largest band and tolerance they exceed, and also by lot if they exceed a tolerance."""

    def get_max_exceeded(
        thresholds: Sequence[Decimal], exceeds: Callable[[Decimal], Column]
    ) -> Column:
        exceeded = [
            when(exceeds(threshold), threshold)
            for threshold in sorted(thresholds, reverse=True)
        ]
        return when(exceeds(min(thresholds)), coalesce(*exceeded))

    lots = with_correction_flag(ledger.lots, ledger.movements, cfg)
    is_mispriced = col("widest_tolerance").isNotNull()
    return (
        join_movements_to_lots(ledger.movements, lots, cfg)
        .dropna(subset=["qty", "amount", "lot_price"])
        .withColumn(
            "widest_band",
            get_max_exceeded(bands, lambda band: outside_band("qty", band)),
        )
        .withColumn(
            "widest_tolerance", get_max_exceeded(tolerances, rules.price_is_off)
        )
        .groupBy(
            "widest_band",
            "widest_tolerance",
            "is_corrected",
            when(is_mispriced, col("lot_id")).alias("lot_id"),
        )
        .agg(
            count("*").alias("movements"),
            F.sum(
                when(
                    is_mispriced, round_to(F.abs(rules.price_error()), cfg.money_scale)
                )
            ).alias("exposure"),
        )
    )


def approx_price_gap_quantiles(
    ledger: Ledger,
    cfg: AuditConfig,
    per_milles: Sequence[int] = QUANTILES_PER_MILLE,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate per-warehouse quantiles of the gap between movement and lot unit prices, to help tune the tolerance.

    The rank error is at most the group size divided by ``accuracy``. Each task shuffles one small summary
    per warehouse, so large warehouses do not cause skew.
    """
    tested_movements = join_movements_to_lots(
        ledger.movements.filter(rules.has_significant_qty(cfg)), ledger.lots, cfg
    )
    gap = F.abs(ratio(rules.price_error(), "qty"))
    quantiles = percentile_approx(
        gap, [per_mille / 1000 for per_mille in per_milles], accuracy
    )
    quantile_map = map_from_arrays(lit(list(per_milles)), "quantiles")
    return (
        tested_movements.dropna(subset=["amount", "lot_price"])
        .groupBy("warehouse_id")
        .agg(count("*").alias("movement_count"), quantiles.alias("quantiles"))
        .select(
            "warehouse_id",
            "movement_count",
            explode(quantile_map).alias("per_mille", "gap"),
        )
        .select("warehouse_id", "per_mille", "movement_count", "gap")
    )
