"""Test histogram-based top-k selection against a full sort of all scores."""

import math
import random
from operator import mul

import pyarrow as pa
import pytest

from stockproof.llm import queries
from stockproof.llm.top_k import top_k_search
from tests.llm.corpora import with_conflicting_columns
from tests.support import read_rows, rows

Vectors = list[tuple[int | None, list[int] | None]]


def brute_force(query_vectors: Vectors, candidates: Vectors, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_vectors:
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def make_vectors_df(spark, vectors: Vectors):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in vectors], schema
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).coalesce(2), "row", "low", "score"
    )


def test_query_matches_brute_force_and_skips_invalid_vectors(
    spark, data_dir, folder_of
):
    valid_rows = read_rows(data_dir / "sf0.01", "embeddings")
    invalid_vectors = [
        None,
        [9.0, None],
        [math.nan] * 64,
        [math.inf] * 64,
        [-math.inf] * 64,
    ]
    invalid_rows = [
        {"vec_id": 1000 + 100 * i, "embedding": vector}
        for i, vector in enumerate(invalid_vectors)
    ]
    vectors = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in valid_rows
    ]
    result_df = queries.nearest_vectors(
        spark,
        folder_of(embeddings=[*valid_rows, *invalid_rows, {"embedding": [9.0] * 64}]),
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert rows(result_df) == brute_force(
        [row for row in vectors if row[0] % 100 == 0], vectors, 10
    )


def test_handles_ties_duplicates_and_mixed_dimensions_across_tiles(spark):
    rng = random.Random(1)
    candidates = [
        (n, rng.choices(range(-2, 3), k=rng.randint(0, 4)) if n % 3 else [2, 2, 0])
        for n in range(-50, 250)
    ]
    candidates += candidates[:20]
    query_vectors = candidates[::10] + [(999, [0, 0]), (998, [])]
    assert rows(
        top_k_search(
            make_vectors_df(spark, query_vectors),
            make_vectors_df(spark, candidates),
            7,
            30,
        )
    ) == brute_force(query_vectors, candidates, 7)


def test_handles_scores_beyond_double_precision_and_fewer_than_k_candidates(spark):
    vectors = [(1, [2**27, 1]), (2, [2**27, 2]), (3, [2**27, 3]), (4, [-(2**27), 0])]
    assert rows(
        top_k_search(
            make_vectors_df(spark, vectors), make_vectors_df(spark, vectors), 5
        )
    ) == brute_force(vectors, vectors, 5)
    with pytest.raises(ValueError, match="64 bits"):
        top_k_search(
            make_vectors_df(spark, [(1, [2**40])]), make_vectors_df(spark, vectors), 5
        )


@pytest.mark.parametrize("vectors", [[], [(1, [3])]])
def test_returns_no_rows_without_candidates(spark, vectors):
    assert (
        rows(
            top_k_search(
                make_vectors_df(spark, vectors), make_vectors_df(spark, vectors), 3
            )
        )
        == []
    )
