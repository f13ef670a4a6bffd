"""Graph algorithms implemented as iterative joins, supporting cycles and arbitrary depth.

A directed graph is an edge table: each edge runs from ``via`` to ``node`` and has length ``hops``. Each
iteration applies pointer jumping, where an edge bypasses a ``via`` that has only one incoming edge left. This
halves chain lengths without increasing the edge count. An iteration materializes only unresolved edges and new
results, and shuffles only the earlier results adjacent to an unresolved edge. Iteration stops at a fixed point.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    struct,
    when,
    xxhash64,
)

from stockproof.operators.joins import join_group_summary, union_all
from stockproof.operators.narrowing import prefilter_by_ids
from stockproof.workspace import GrowingTable, materialize, materialize_with_metrics


def _is_unresolved() -> Column:
    """Return whether the row is an edge still to be traversed, as opposed to a result for its node."""
    return col("via").isNotNull()


def _join_arc_messages(edges: DataFrame, messages: DataFrame) -> DataFrame:
    """Join each edge to the messages from its ``via`` node, exposed as the ``offer`` struct."""
    message = struct(*(name for name in messages.columns if name != "node"))
    return edges.join(
        messages.select(col("node").alias("via"), message.alias("offer")), "via"
    )


def _prefilter_by_endpoints(
    rows: DataFrame, edges: DataFrame, *endpoint_cols: str
) -> DataFrame:
    """Keep rows whose ``node`` appears in any of the edges' ``endpoint_cols``. May include false positives."""
    endpoint_hashes = edges.select(explode(array(*map(xxhash64, endpoint_cols))))
    return prefilter_by_ids(
        rows.withColumn("hash", xxhash64("node")), "hash", endpoint_hashes
    ).drop("hash")


def shortest_distances(
    edges: DataFrame, start_nodes: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Compute the minimum ``hops`` from each ``start`` to every reachable ``node``, including itself.

    Args:
        start_nodes: Distinct values of ``node``.
        nearest_only: Keep only the nearest start for each node, breaking ties by the smallest ``start``.
    """
    keys = ["node", "via"] if nearest_only else ["node", "via", "start"]
    initial_distances = start_nodes.select(
        "node", col("node").alias("start"), lit(0).alias("hops")
    )
    accumulated = GrowingTable()
    frontier = accumulated.add(
        union_all([edges.select("node", "via", "hops"), initial_distances])
    )
    while True:
        pending_edges = frontier.filter(_is_unresolved()).select("node", "via", "hops")
        distances = _prefilter_by_endpoints(
            accumulated.read().filter(~_is_unresolved()), pending_edges, "node", "via"
        ).select("node", "start", "hops")
        has_single_edge = F.count("*") == 1
        shortcuts = pending_edges.groupBy("node").agg(
            when(has_single_edge, F.min("via")).otherwise(col("node")).alias("via"),
            when(has_single_edge, F.min("hops")).otherwise(0).alias("hops"),
        )
        candidates = (
            _join_arc_messages(pending_edges, union_all([distances, shortcuts]))
            .select(
                "node",
                "offer.via",
                "offer.start",
                (col("hops") + col("offer.hops")).alias("hops"),
            )
            .filter(~col("via").eqNullSafe(col("node")))
        )
        shortest = (
            union_all(
                [
                    distances.withColumn("is_new", lit(False)),
                    candidates.withColumn("is_new", lit(True)),
                ]
            )
            .groupBy(*keys)
            .agg(F.min(struct("hops", "start", "is_new")).alias("best"))
            .select("node", "via", "best.*")
        )
        frontier = accumulated.add(shortest.filter("is_new").drop("is_new"))
        pending_count, improved_count = frontier.agg(
            F.count("via"), count_if(~_is_unresolved())
        ).first()
        if not pending_count or not improved_count:
            results = accumulated.read().filter(~_is_unresolved()).groupBy(*keys)
            return results.agg(F.min(struct("hops", "start")).alias("best")).select(
                "node", "best.start", "best.hops"
            )


def propagate_means(edges: DataFrame, root_values: DataFrame) -> DataFrame:
    """Compute each node's ``value`` as the mean of its predecessors, weighted by the positive edge ``weight``.

    Root nodes (no incoming edges) take their value from ``root_values``. A missing value makes all downstream
    means null. ``depth`` is the maximum total hops from a root. Nodes in or downstream of a cycle are omitted.
    """
    total_weights = edges.groupBy("node").agg(
        F.sum("weight").cast("double").alias("inflow")
    )
    edge_terms = join_group_summary(edges, total_weights, "node").select(
        "node", "via", "hops", (col("weight") / col("inflow")).alias("factor")
    )
    # A node's value is a sum of terms: a fraction of another node's value or, if via is null, a constant.
    # Missing values are encoded as NaN because it propagates through sums.
    roots = (
        edges.select(col("via").alias("node"))
        .distinct()
        .join(total_weights, "node", "left_anti")
    )
    constants = roots.join(root_values, "node", "left").select(
        "node",
        lit(0).alias("hops"),
        coalesce(col("value").cast("double"), lit(float("nan"))).alias("factor"),
    )
    terms = union_all([edge_terms, constants])
    summaries = GrowingTable()
    previous_metrics = None
    while True:
        terms, metrics = materialize_with_metrics(terms, open_arcs=F.count("via"))
        unresolved = summaries.add(_summarize_terms(terms)).filter(
            col("open_count") > 0
        )
        resolved = summaries.read().filter(col("open_count") == 0)
        if not metrics["open_arcs"] or metrics == previous_metrics:
            break
        terms = _substitute_terms(terms.filter(_is_unresolved()), unresolved, resolved)
        previous_metrics = metrics
    value = nanvl("constant.factor", lit(None))
    return resolved.select(
        "node", value.alias("value"), col("constant.hops").alias("depth")
    )


def _summarize_terms(terms: DataFrame) -> DataFrame:
    term = struct("via", "hops", "factor")
    return terms.groupBy("node").agg(
        F.count("via").alias("open_count"),
        F.min(when(_is_unresolved(), term)).alias("open_term"),
        F.min(when(~_is_unresolved(), term)).alias("constant"),
    )


def _substitute_terms(
    edge_terms: DataFrame, unresolved: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return the unresolved nodes' terms, inlining each referenced node with at most one unresolved dependency."""
    identity_term = struct(
        col("node").alias("via"), lit(0).alias("hops"), lit(1.0).alias("factor")
    )
    replacements = when(col("open_count") > 1, array(identity_term)).otherwise(
        array("open_term", "constant")
    )
    source_nodes = unresolved.unionByName(
        _prefilter_by_endpoints(resolved, edge_terms, "via")
    )
    messages = source_nodes.select(
        col("node").alias("via"), replacements.alias("offers")
    )
    expanded = (
        join_group_summary(edge_terms, messages, "via", "inner")
        .withColumn("offer", explode("offers"))
        .dropna(subset="offer")
        .select(
            "node",
            "offer.via",
            (col("hops") + col("offer.hops")).alias("hops"),
            (col("factor") * col("offer.factor")).alias("factor"),
        )
    )
    grouped = (
        unresolved.dropna(subset="constant")
        .select("node", "constant.*")
        .unionByName(expanded)
        .groupBy("node", "via")
    )
    return grouped.agg(F.max("hops").alias("hops"), F.sum("factor").alias("factor"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(left, right)`` with a representative node as ``component``.

    Each iteration contracts every node into its lowest-ranked neighbour. The first ranks by node id, which resolves
    stars centred on their smallest node in one step. Later iterations rank by a freshly seeded hash, which shrinks
    any graph by a constant fraction on average (randomised contraction; Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    mappings = []
    for seed in count():
        endpoints = edges.select(
            explode(array("left", "right")).alias("node"), "left", "right"
        )
        ranked = [
            struct(
                xxhash64(lit(seed), endpoint) if seed else lit(0),
                col(endpoint).alias("node"),
            )
            for endpoint in ("left", "right")
        ]
        mapping = materialize(
            endpoints.groupBy("node").agg(
                F.min(least(*ranked))["node"].alias("component")
            )
        )
        mappings.append(mapping)
        contracted = join_group_summary(
            join_group_summary(edges, mapping.toDF("left", "one"), "left"),
            mapping.toDF("right", "other"),
            "right",
        )
        remaining = contracted.filter(col("one") != col("other")).select(
            least("one", "other").alias("left"), greatest("one", "other").alias("right")
        )
        edges = materialize(remaining.distinct())
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = join_group_summary(
            mapping, components.toDF("component", "final"), "component"
        ).select("node", coalesce("final", "component").alias("component"))
    return components
