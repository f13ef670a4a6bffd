"""Trace goods and valuation errors through transfers between lots.

A transfer is a line that moves stock from source lots to target lots, linking every source to every target.
The graph does not enumerate these pairs: a line with several targets gets an intermediate node, called a pool, so
the number of arcs is at most twice the number of movements.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from stockproof.audit import faults
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import zero_if_null, total
from stockproof.operators.graph import shortest_distances, propagate_means
from stockproof.operators.joins import join_group_summary, union_all, with_labels
from stockproof.operators.narrowing import prefilter_by_ids
from stockproof.sources.ledger import Ledger
from stockproof.workspace import materialize

# When counting a lot's sources, pools with up to this many sources are expanded into (target, source) pairs.
MAX_NARROW_POOL_SIZE = 8


def _lot_node() -> Column:
    return struct(lit(False).alias("is_pool"), col("lot_id").alias("id"))


def _pool_node() -> Column:
    return struct(lit(True).alias("is_pool"), col("owner_id").alias("id"))


def build_transfer_arcs(movements: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Build the transfer graph as arcs ``(node, via, hops, weight)``, weighted by outbound quantity.

    One target lot per transfer is linked directly to the sources, and any others through the pool. A lot that is
    both source and target is preferred as the direct target, so that it is not linked to itself; two such lots
    supply each other and form a cycle either way.
    """
    qty, lot_id = col("qty"), col("lot_id")
    stock_movements = (
        movements.filter(rules.is_stock(cfg) & (qty != 0))
        .select("owner_id", "lot_id", "qty")
        .dropna()
    )
    transfer_lines = (
        stock_movements.groupBy("owner_id")
        .agg(((F.min(qty) < 0) & (F.max(qty) > 0)).alias("two_way"))
        .filter("two_way")
    )
    legs = materialize(
        join_group_summary(stock_movements, transfer_lines, "owner_id", "left_semi")
        .groupBy("owner_id", "lot_id")
        .agg(
            F.sum(when(qty < 0, -qty)).alias("taken"), bool_or(qty > 0).alias("filled")
        )
    )

    is_source = col("taken").isNotNull()
    is_target = col("filled")
    transfers = legs.groupBy("owner_id").agg(
        coalesce(
            F.min(when(is_source & is_target, lot_id)), F.min(when(is_target, lot_id))
        ).alias("direct_id"),
        (count_if(is_target) > 1).alias("has_pool"),
        F.sum("taken").alias("pooled"),
    )
    direct_node = _lot_node().withField("id", col("direct_id"))
    is_not_direct = lot_id != col("direct_id")

    def build_arc(
        condition: Column, node: Column, via: Column, hops: int, weight_col: str
    ) -> Column:
        fields = {
            "node": node,
            "via": via,
            "hops": lit(hops),
            "weight": col(weight_col),
        }
        return when(
            condition, struct(*(value.alias(name) for name, value in fields.items()))
        )

    arcs = array(
        build_arc(is_source & is_not_direct, direct_node, _lot_node(), 1, "taken"),
        build_arc(is_source & col("has_pool"), _pool_node(), _lot_node(), 0, "taken"),
        build_arc(is_target & is_not_direct, _lot_node(), _pool_node(), 1, "pooled"),
    )
    exploded_arcs = (
        join_group_summary(legs, transfers, "owner_id")
        .select(inline(arcs))
        .dropna(subset="node")
    )
    return materialize(
        exploded_arcs.groupBy("node", "via", "hops").agg(
            F.sum("weight").alias("weight")
        )
    )


def lot_origins(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return each transferred lot's original deliveries and the minimum number of transfers from each."""
    arcs = build_transfer_arcs(ledger.movements, cfg)
    endpoints = arcs.select(posexplode(array("via", "node")).alias("is_fed", "node"))
    origins = (
        endpoints.groupBy("node")
        .agg(F.max("is_fed").alias("is_fed"))
        .filter(col("is_fed") == 0)
    )
    paths = (
        shortest_distances(arcs, origins)
        .filter(~col("node.is_pool") & (col("hops") > 0))
        .select(
            col("node.id").alias("lot_id"),
            col("start.id").alias("origin_lot_id"),
            "hops",
        )
    )
    labels = ledger.lots.select("lot_id", "lot_code", "lot_date").toDF(
        "origin_lot_id", "origin_code", "origin_date"
    )
    return with_labels(paths, labels).select(
        *paths.columns, "origin_code", "origin_date"
    )


def fault_spread(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return lots with value drift or an incorrect price and all downstream lots, with stock issue totals for each."""
    fault_dfs = [
        faults.find_drifted_lots(ledger.lots, cfg),
        faults.find_mispriced_movements(ledger.movements, ledger.lots, cfg),
    ]
    seeds = union_all(
        df.select(_lot_node().alias("node")) for df in fault_dfs
    ).distinct()
    reachable_lots = materialize(
        shortest_distances(
            build_transfer_arcs(ledger.movements, cfg), seeds, nearest_only=True
        )
        .filter(~col("node.is_pool"))
        .select(
            col("node.id").alias("lot_id"), "hops", col("start.id").alias("seed_lot_id")
        )
    )
    issue_totals = (
        prefilter_by_ids(
            ledger.movements.filter(rules.is_issue(cfg)), "lot_id", reachable_lots
        )
        .groupBy("lot_id")
        .agg(
            count("*").alias("issue_count"),
            total(F.abs("amount")).alias("issued_value"),
        )
    )
    return reachable_lots.join(issue_totals, "lot_id", "left").withColumns(
        {name: zero_if_null(name) for name in ("issue_count", "issued_value")}
    )


def transfer_recosting(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Recompute each transferred lot's ``cost`` from its deliveries and return it with its ``booked_price``.

    The two differ when a delivery was corrected after its goods were transferred. Lots in or downstream of a
    transfer cycle have a null ``cost`` and ``depth``.
    """
    arcs = build_transfer_arcs(ledger.movements, cfg)
    prices = ledger.lots.select(
        _lot_node().alias("node"), col("unit_price").alias("value")
    )
    recosted = _count_source_lots(arcs).join(
        propagate_means(arcs, prices), "node", "left"
    )
    return with_labels(
        recosted.select(
            col("node.id").alias("lot_id"),
            "source_count",
            "depth",
            col("value").alias("cost"),
        ),
        ledger.lots.select("lot_id", col("unit_price").alias("booked_price")),
    )


def _count_source_lots(arcs: DataFrame) -> DataFrame:
    """Count each lot's distinct immediate source lots, excluding the lot itself.

    Lots supplied by the same set of wide pools form a family, whose sources are counted once: the size of the
    largest pool plus the distinct sources that the other pools add. Each lot's remaining sources are then checked
    against its family's to avoid double counting.
    """
    pool_sources = arcs.filter("node.is_pool").select(
        col("node").alias("pool"), col("via").alias("source")
    )
    lot_arcs = arcs.filter(~col("node.is_pool"))
    pool_targets = lot_arcs.filter("via.is_pool").select(
        "node", col("via").alias("pool")
    )
    pool_targets = materialize(
        join_group_summary(
            pool_targets,
            pool_sources.groupBy("pool").agg(count("*").alias("size")),
            "pool",
        )
    )
    narrow = pool_targets.filter(col("size") <= MAX_NARROW_POOL_SIZE)
    wide = pool_targets.filter(col("size") > MAX_NARROW_POOL_SIZE)

    # Key each family by a 128-bit hash, because a lot's list of pools is unbounded.
    family_key = struct(
        *(F.sum(xxhash64(lit(seed), "pool").cast("decimal(20,0)")) for seed in range(2))
    )
    lot_families = wide.groupBy("node").agg(
        family_key.alias("family"), F.max(struct("size", "pool")).alias("largest")
    )
    lot_families = materialize(lot_families.select("node", "family", "largest.*"))
    families = lot_families.groupBy("family", "pool", "size").agg(
        F.min("node").alias("node")
    )
    smaller_pools = families.join(
        wide.select("node", col("pool").alias("other")), "node"
    ).filter("other != pool")
    smaller_pool_sources = (
        smaller_pools.join(pool_sources.toDF("other", "source"), "other")
        .select("family", "pool", "source")
        .distinct()
    )
    extra_sources = materialize(
        smaller_pool_sources.join(pool_sources, ["pool", "source"], "left_anti").drop(
            "pool"
        )
    )
    family_source_counts = (
        union_all([families, extra_sources.withColumn("size", lit(1))])
        .groupBy("family")
        .agg(F.sum("size").alias("size"))
    )

    direct_sources = lot_arcs.filter(~col("via.is_pool")).select(
        "node", col("via").alias("source")
    )
    self_loops = lot_families.select("node", col("node").alias("source"))
    remaining_sources = union_all(
        [
            direct_sources,
            narrow.join(pool_sources, "pool").select("node", "source"),
            self_loops,
        ]
    ).distinct()
    flagged_sources = (
        join_group_summary(
            remaining_sources,
            join_group_summary(
                lot_families.drop("size"), family_source_counts, "family"
            ),
            "node",
        )
        .join(
            pool_sources.withColumn("in_largest", lit(True)), ["pool", "source"], "left"
        )
        .join(
            extra_sources.withColumn("in_smaller", lit(True)),
            ["family", "source"],
            "left",
        )
    )
    is_self_loop = col("source") == col("node")
    already_counted = coalesce("in_largest", "in_smaller", lit(False))
    source_count = (
        zero_if_null(F.max("size"))
        + count_if(~is_self_loop & ~already_counted)
        - count_if(is_self_loop & already_counted)
    )
    return flagged_sources.groupBy("node").agg(source_count.alias("source_count"))
