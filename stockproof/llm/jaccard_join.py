"""Near-duplicate clustering by a self-join on the Jaccard similarity of word shingles.

Exact duplicates are collapsed into one text with a count, and an LSH forest generates each text's candidates. Texts
are grouped with their candidates into *blocks* of bounded size, then replicated to a *tile* (a pair of blocks) for
each block that holds one of their candidates. A tile verifies its texts exactly and returns one row per text, so
pairs are never materialized. Each pair is compared in only one tile, so no link is counted twice.

A very large group of near duplicates would need a tile for every pair of its blocks. To avoid this, each such block
first computes its *centroid*, the shingles found in most of its texts. Texts close enough to the same centroid form a
*core*: they are provably linked to one another, so their links are counted without comparison, even across blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from stockproof.llm.batches import (
    sizes_to_bounds,
    mix64,
    run_start_mask,
    slice_by_bytes,
    sanitize_text,
)
from stockproof.llm.lsh_forest import LshForest, build_probes
from stockproof.llm.shingles import shingle_hashes
from stockproof.operators.graph import connected_components
from stockproof.operators.joins import join_group_summary
from stockproof.workspace import materialize

BLOCK_TEXTS = 512
BLOCK_BYTES = 4 << 20

_POINTER_JUMPS = 2
_SHINGLE_BATCH_SIZE = 2048


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.9995,
    forest: LshForest = LshForest(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. A cluster is a
    connected component, and ``class_id`` is its minimum ``doc_id``. Every link is verified on the full sets, directly
    or through a centroid, with shingles identified by 64-bit hashes. A link exactly at the threshold is found with
    probability at least ``recall``, and the miss rate falls steeply above it. Results are deterministic.

    Null text is treated as empty, and texts without words are duplicates of one another. Duplicate rows are linked.
    ``class_id`` is null only if all ids in the cluster are. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    clusters = _cluster_texts(
        docs, threshold, recall, forest, block_texts, count_links=True
    )
    members = join_group_summary(
        docs.select("doc_id", _digest().alias("digest")), clusters, "digest", "inner"
    )
    return members.select("doc_id", col("keeper.doc_id").alias("class_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.9995,
    forest: LshForest = LshForest(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one full row per cluster from :func:`cluster_near_duplicates`, choosing the minimum id."""
    clusters = _cluster_texts(
        docs, threshold, recall, forest, block_texts, count_links=False
    )
    canonical_keys = clusters.filter(col("digest") == col("keeper.digest")).select(
        "keeper"
    )
    rows = docs.select(
        _row_key(col("doc_id"), _digest()).alias("keeper"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("keeper").orderBy("keeper"))
    return (
        rows.join(canonical_keys, "keeper", "left_semi")
        .withColumn("twin", row_number)
        .filter(col("twin") == 1)
        .select("row.*")
    )


def _digest() -> Column:
    return unhex(sha2(sanitize_text("text"), 256))


def _row_key(doc_id: Column, digest: Column) -> Column:
    """Build a key that distinguishes different texts with the same id and sorts by id, nulls last."""
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), digest.alias("digest")
    )


def _cluster_texts(
    docs: DataFrame,
    threshold: float,
    recall: float,
    forest: LshForest,
    block_texts: int,
    count_links: bool,
) -> DataFrame:
    """Return each distinct text's ``digest``, its cluster's canonical key (``keeper``) and optionally ``n_links``."""
    spare_trees = forest.spare_trees(threshold, recall)
    width = forest.width
    texts = materialize(_deduplicate_texts(docs, forest))
    shared_nodes = materialize(forest.shared_nodes(texts))
    probes = _propagate_homes(materialize(build_probes(shared_nodes, spare_trees)))
    blocked_probes = materialize(
        _assign_blocks(
            materialize(probes.join(texts.drop("signature"), "text_no")), block_texts
        )
    )

    # Join the corpus once, so that both later passes read only the texts that have candidates.
    rows = docs.select(
        _row_key(col("doc_id"), _digest()).alias("identity"),
        sanitize_text("text").alias("text"),
    )
    candidate_texts = materialize(
        rows.join(blocked_probes, "identity").select(
            "text_no", "block", "parts", "copies", "text"
        )
    )
    cores = materialize(
        candidate_texts.filter(col("parts") > 1)
        .groupBy("block")
        .applyInArrow(
            lambda block: _find_core(block, width, threshold, count_links),
            "text_no long, copies long, core long",
        )
    )
    regrouped = blocked_probes.join(cores.drop("copies"), "text_no", "left").withColumn(
        "home", coalesce("core", "home")
    )
    reblocked = _assign_blocks(regrouped.drop("block", "parts"), block_texts)
    searches = materialize(
        reblocked.select("text_no", "copies", "prefixes", "core", "block")
    )

    tile_assignments = searches.join(_tiles(searches, shared_nodes), "text_no")
    tiled_texts = candidate_texts.select("text_no", "text").join(
        tile_assignments, "text_no"
    )
    verified_links = materialize(
        tiled_texts.select(inline("tiles"), "text_no", "block", "copies", "text")
        .groupBy("lower", "upper")
        .applyInArrow(
            lambda tile: _verify_candidates(tile, width, threshold),
            "text_no long, links long, root long",
        )
        .unionByName(_compute_core_links(cores))
    )

    components = connected_components(
        verified_links.select(col("text_no").alias("left"), col("root").alias("right"))
    )
    link_counts = verified_links.groupBy("text_no").agg(F.sum("links").alias("links"))
    keyed_counts = link_counts.join(
        blocked_probes.select("text_no", "identity"), "text_no"
    )
    members = materialize(
        components.toDF("text_no", "class").join(keyed_counts, "text_no")
    )
    canonical_keys = members.groupBy("class").agg(F.min("identity").alias("keeper"))
    clusters = join_group_summary(members, canonical_keys, "class").select(
        "text_no", "keeper", "links"
    )
    result = texts.join(clusters, "text_no", "left").select(
        "identity.digest",
        coalesce("keeper", "identity").alias("keeper"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def _deduplicate_texts(docs: DataFrame, forest: LshForest) -> DataFrame:
    """Collapse exact duplicates. Signatures are shuffled instead of texts, after map-side aggregation."""
    signatures = docs.select(
        "doc_id",
        _digest().alias("digest"),
        octet_length(sanitize_text("text")).alias("bytes"),
        forest.signature("text").alias("signature"),
    )
    deduplicated = signatures.groupBy("digest", "bytes", "signature").agg(
        _row_key(F.min("doc_id"), col("digest")).alias("identity"),
        count("*").alias("copies"),
    )
    return deduplicated.drop("digest").withColumn(
        "text_no", monotonically_increasing_id()
    )


def _propagate_homes(searches: DataFrame) -> DataFrame:
    """Apply pointer jumping to the blocking key (``home``), so a loosely connected group uses fewer, fuller blocks."""
    blocking_keys = searches.select("text_no", "home")
    for _ in range(_POINTER_JUMPS):
        joined = join_group_summary(
            blocking_keys, blocking_keys.toDF("home", "onward"), "home"
        )
        blocking_keys = joined.select(
            "text_no", coalesce("onward", "home").alias("home")
        )
    return searches.drop("home").join(blocking_keys, "text_no")


def _assign_blocks(searches: DataFrame, block_texts: int) -> DataFrame:
    """Assign each text a ``block`` by ``home``, salting large groups into ``parts`` blocks by row count and bytes."""
    num_parts = ceil(greatest(count("*") / block_texts, F.sum("bytes") / BLOCK_BYTES))
    part_counts = searches.groupBy("home").agg(num_parts.alias("parts"))
    block_id = xxhash64("home", pmod(xxhash64("identity"), col("parts")))
    return join_group_summary(searches, part_counts, "home").withColumn(
        "block", block_id
    )


def _tiles(searches: DataFrame, shared_nodes: DataFrame) -> DataFrame:
    """For each ``text_no``, return the ``tiles`` pairing its block with those of its candidates outside its core.

    A *reach* is the set of blocks under a node that belong to one core, or to no core. Most nodes of a group have
    the same reach, so each text joins to the blocks of each distinct reach only once, and skips its own core.
    """
    blocks = searches.select(
        "text_no", col("core").alias("other_core"), col("block").alias("other")
    )
    node_members = shared_nodes.select("text_no", "prefix").join(blocks, "text_no")
    blocks_by_node = materialize(node_members.drop("text_no").distinct())
    node_keys = ["prefix", "other_core"]
    reach_ids = blocks_by_node.groupBy(*node_keys).agg(bit_xor("other").alias("reach"))
    blocks_by_reach = (
        join_group_summary(blocks_by_node, reach_ids, node_keys)
        .select("reach", "other")
        .distinct()
    )

    probes = searches.select(
        "text_no", "core", "block", explode("prefixes").alias("prefix")
    )
    outside_core = coalesce(col("core") != col("other_core"), lit(True))
    matches = (
        join_group_summary(probes, reach_ids, "prefix", "inner")
        .filter(outside_core)
        .select("text_no", "block", "reach")
        .distinct()
    )
    tile = struct(
        least("block", "other").alias("lower"),
        greatest("block", "other").alias("upper"),
    )
    return (
        join_group_summary(matches, blocks_by_reach, "reach", "inner")
        .groupBy("text_no")
        .agg(collect_set(tile).alias("tiles"))
    )


def _compute_core_links(cores: DataFrame) -> DataFrame:
    """Compute the link counts and roots that :func:`_verify_candidates` would return if each core were one tile."""
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("text_no").alias("root")
    )
    return join_group_summary(cores, totals, "core").select(
        "text_no", (col("rows") - col("copies")).alias("links"), "root"
    )


def _find_core(
    block: pa.Table, width: int, threshold: float, count_links: bool
) -> pa.Table:
    """Return the texts in the core around a block's centroid, with a hash of the centroid as the ``core`` id.

    The intersection of two texts is at least the centroid minus their missing shingles, and their union is at most
    the centroid plus their extra shingles. A text is in the core if this lower bound reaches ``threshold`` against
    an equally distant text. When links are not counted, connectivity is enough, so texts connected to a core member
    within the block are included too.
    """
    block = _deduplicate_by_text_no(block)
    hashes, text_indices = _distinct_shingles(block["text"].combine_chunks(), width)
    is_run_start = run_start_mask(hashes)
    shingle_ids = np.cumsum(is_run_start) - 1
    in_centroid = (2 * np.bincount(shingle_ids) > len(block))[shingle_ids]
    centroid = hashes[is_run_start & in_centroid]
    num_shared, num_extra = (
        np.bincount(text_indices[mask], minlength=len(block))
        for mask in (in_centroid, ~in_centroid)
    )
    in_core = (2 * num_shared - len(centroid)) / (
        len(centroid) + 2 * num_extra
    ) >= threshold
    if not count_links and not in_core.all():
        roots = _connected_components(
            _jaccard_matrix(hashes, text_indices) >= threshold
        )
        in_core = np.isin(roots, roots[in_core])
    core_ids = np.full(len(block), mix64(centroid).view(np.int64).sum())
    return pa.table(
        {"text_no": block["text_no"], "copies": block["copies"], "core": core_ids}
    ).filter(in_core)


def _verify_candidates(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """For each linked text in a tile, return its number of linked rows and its component's minimum ``text_no``."""
    tile = _deduplicate_by_text_no(tile)
    text_ids = tile["text_no"].to_numpy()
    adjacency = (
        _jaccard_matrix(*_distinct_shingles(tile["text"].combine_chunks(), width))
        >= threshold
    )
    group_ids = (
        text_ids if tile["lower"][0] == tile["upper"][0] else tile["block"].to_numpy()
    )
    adjacency &= group_ids[:, None] != group_ids
    link_counts = adjacency @ tile["copies"].to_numpy()
    return pa.table(
        {
            "text_no": text_ids,
            "links": link_counts,
            "root": text_ids[_connected_components(adjacency)],
        }
    ).filter(link_counts > 0)


def _deduplicate_by_text_no(rows: pa.Table) -> pa.Table:
    """Deduplicate and sort by ``text_no``. Duplicate input rows make a text appear more than once."""
    return rows.take(np.unique(rows["text_no"].to_numpy(), return_index=True)[1])


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs as two arrays, sorted by hash."""
    hashed_batches = [shingle_hashes(batch, width) for batch in slice_by_bytes(texts)]
    hashes = np.concatenate([hashes for hashes, _ in hashed_batches])
    text_indices = np.repeat(
        np.arange(len(texts)),
        np.concatenate([np.diff(bounds) for _, bounds in hashed_batches]),
    )
    order = np.argsort(hashes, kind="stable")
    distinct = order[
        run_start_mask(hashes[order]) | run_start_mask(text_indices[order])
    ]
    return hashes[distinct], text_indices[distinct]


def _jaccard_matrix(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Compute pairwise Jaccard similarities, counting common shingles as a product of binary incidence matrices."""
    is_run_start = run_start_mask(hashes)
    sizes = np.bincount(text_indices)
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = text_indices[is_shared]
    columns = sizes_to_bounds(is_run_start[is_shared])[1:] - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for batch in np.split(
        np.arange(len(columns)),
        np.flatnonzero(run_start_mask(columns // _SHINGLE_BATCH_SIZE))[1:],
    ):
        incidence = np.zeros((len(sizes), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[rows[batch], columns[batch] % _SHINGLE_BATCH_SIZE] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the minimum node index in its connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots, len(adjacency)).min(axis=1)
        )
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
