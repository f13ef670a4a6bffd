"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each task scores one *tile*: a query block paired with
a candidate block. The score matrix is never shuffled. Each pass sums the per-tile histograms and narrows every
query's score range to the bin containing its k-th score, until the range is a single value. A final pass selects
the scores at or above that threshold.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from stockproof.llm.batches import expand_counts
from stockproof.workspace import materialize, materialize_with_metrics

BIN_BITS = 8
BLOCK_ROWS = 8192

_SCORE_BATCH_SIZE = 1 << 20
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**61


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Self-matches (same id) are
    excluded. Ties are broken by ascending ``vec_id``, and a query with fewer than ``k`` candidates returns them all.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Neither queries nor
    candidates are deduplicated. Raises ``ValueError`` if the vector norms are large enough that a score might
    overflow.
    """
    queries, query_count, query_norm = _materialize_vectors(queries)
    candidates, candidate_count, candidate_norm = _materialize_vectors(candidates)
    score_bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9)) + 1
    if score_bound > _MAX_SCORE:
        raise ValueError("scores may not fit into 64 bits; scale the vectors down")
    dtype = np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else np.int64
    query_blocks = query_count // block_rows + 1
    min_candidate_blocks = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / query_blocks
    )
    candidate_blocks = max(candidate_count // block_rows + 1, min_candidate_blocks)
    tiled_candidates = _group_into_tiles(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )

    def map_tiles(
        searches: DataFrame, func: Callable[..., pa.Table], schema: str, *args: int
    ) -> DataFrame:
        def process_tile(search_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            return pa.concat_tables(
                func(*batch, *args)
                for batch in _iter_score_offsets(search_rows, candidate_rows, dtype)
            )

        tiled_searches = _group_into_tiles(
            searches, "query_block", query_blocks, "candidate_block", candidate_blocks
        )
        return tiled_searches.cogroup(tiled_candidates).applyInArrow(
            process_tile, schema
        )

    # Per-query search state: "low" is a lower bound on the k-th score, and "wanted" is its rank in the current range.
    searches = queries.withColumns(
        {"low": lit(-score_bound).cast("long"), "wanted": lit(k).cast("long")}
    )
    for shift in reversed(range(0, (2 * score_bound).bit_length(), BIN_BITS)):
        histograms = map_tiles(
            searches, _histogram, "row long, bin long, scores long", shift
        )
        searches = materialize(_narrow_searches(searches, histograms, shift))

    matches = map_tiles(
        searches, _select_top_scores, "row long, query_id long, vec_id long, score long"
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _materialize_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Materialize the valid vectors with a unique ``row`` id. Return the DataFrame, row count and maximum norm."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = (
        typed.dropna()
        .filter(forall("vector", isnotnull))
        .withColumn("row", monotonically_increasing_id())
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    materialized, metrics = materialize_with_metrics(
        valid, count=count("*"), norm=F.max(norm)
    )
    return materialized, metrics["count"], metrics["norm"] or 0.0


def _group_into_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_col: str,
    num_other_blocks: int,
) -> GroupedData:
    """Hash rows into blocks, replicate them for each block of the other side, and group by tile."""
    blocked = df.withColumn(
        block_col, pmod(xxhash64("row"), lit(num_blocks)).cast("int")
    )
    replicated = blocked.withColumn(
        other_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
    )
    return replicated.groupBy(col("query_block"), col("candidate_block"))


def _narrow_searches(
    searches: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search to the bin containing its target rank, or to the lowest bin if there are too few scores."""
    window = Window.partitionBy("row").orderBy(desc("bin"))
    bins = histograms.groupBy("row", "bin").agg(F.sum("scores").alias("scores"))
    bins = bins.select(
        "row", "bin", (F.sum("scores").over(window) - col("scores")).alias("above")
    )
    bins_by_search = bins.groupBy("row").agg(
        collect_list(struct("bin", "above")).alias("bins")
    )
    target_bin = array_min(F.filter("bins", lambda x: x["above"] < col("wanted")))
    return searches.join(bins_by_search, "row").select(
        "vec_id",
        "vector",
        "row",
        (col("low") + shiftleft(target_bin["bin"], shift)).alias("low"),
        (col("wanted") - target_bin["above"]).alias("wanted"),
    )


def _iter_score_offsets(
    searches: pa.Table, candidates: pa.Table, dtype: type
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each batch of searches, the sorted candidate ids, and ``heights``: each score's offset from ``low``."""
    candidates = candidates.sort_by("vec_id")
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (searches, candidates)
    )
    ids = candidates["vec_id"].to_numpy()
    matrix = _to_matrix(candidates, dim, dtype).T
    batch_size = _SCORE_BATCH_SIZE // max(len(ids), 1 << BIN_BITS) + 1
    for start in range(0, max(len(searches), 1), batch_size):
        batch = searches[start : start + batch_size]
        heights = (_to_matrix(batch, dim, dtype) @ matrix).astype(np.int64) - batch[
            "low"
        ].to_numpy()[:, None]
        heights[batch["vec_id"].to_numpy()[:, None] == ids] = -1
        yield batch, ids, heights


def _to_matrix(rows: pa.Table, dim: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((len(rows), dim), dtype)
    matrix[expand_counts(pc.list_value_length(rows["vector"]).to_numpy())] = (
        pc.list_flatten(rows["vector"]).to_numpy()
    )
    return matrix


def _histogram(
    searches: pa.Table, ids: np.ndarray, heights: np.ndarray, shift: int
) -> pa.Table:
    """Count scores per bin, pruning bins that already fall below the target rank within this tile."""
    bins = heights >> shift
    search_idx, candidate_idx = np.nonzero(bins >> BIN_BITS == 0)
    flat_idx = search_idx << BIN_BITS | bins[search_idx, candidate_idx]
    counts = np.bincount(flat_idx, minlength=len(searches) << BIN_BITS).reshape(
        -1, 1 << BIN_BITS
    )
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    search_idx, bin_idx = np.nonzero(
        (counts > 0) & (counts_above < searches["wanted"].to_numpy()[:, None])
    )
    return pa.table(
        {
            "row": searches["row"].take(search_idx),
            "bin": bin_idx,
            "scores": counts[search_idx, bin_idx],
        }
    )


def _select_top_scores(
    searches: pa.Table, ids: np.ndarray, heights: np.ndarray
) -> pa.Table:
    """Select all scores above the k-th score, plus up to ``wanted`` ties in ascending id order."""
    is_tie = heights == 0
    is_selected_tie = is_tie & (
        is_tie.cumsum(axis=1) <= searches["wanted"].to_numpy()[:, None]
    )
    search_idx, candidate_idx = np.nonzero((heights > 0) | is_selected_tie)
    return pa.table(
        {
            "row": searches["row"].take(search_idx),
            "query_id": searches["vec_id"].take(search_idx),
            "vec_id": ids[candidate_idx],
            "score": heights[search_idx, candidate_idx]
            + searches["low"].to_numpy()[search_idx],
        }
    )
