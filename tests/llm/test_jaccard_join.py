"""Test the LSH forest similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stockproof.llm import jaccard_join, queries
from stockproof.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from stockproof.llm.lsh_forest import LshForest, build_probes
from stockproof.llm.shingles import min_hashes, shingle_hashes
from stockproof.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    sort_nulls_last,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows


def shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return frozenset(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force(docs: list[dict]) -> list[tuple]:
    shingle_sets = [shingles(doc["text"]) for doc in docs]
    clusters = [{index} for index in range(len(docs))]
    degrees = [0] * len(docs)
    for left, right in combinations(range(len(docs)), 2):
        smaller, larger = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if 5 * smaller >= 4 * larger and 9 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 4 * (smaller + larger):
            degrees[left] += 1
            degrees[right] += 1
            for index in (merged := clusters[left] | clusters[right]):
                clusters[index] = merged
    doc_ids = [doc["doc_id"] for doc in docs]
    cluster_ids = [
        min({doc_ids[index] for index in members} - {None}, default=None)
        for members in clusters
    ]
    return sort_nulls_last(zip(doc_ids, cluster_ids, degrees))


@pytest.fixture(scope="module")
def corpus() -> list[dict]:
    rng = random.Random(7)
    frequent = random_text(rng, 200)
    long = random_text(rng, 50_000)
    words = random_text(rng, 104).split()
    chain = [random_text(rng, 120)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *[frequent] * 30,
        frequent.upper(),
        long,
        edited(rng, long, 300),
    ]
    texts += [edited(rng, frequent, rng.randint(1, 5)) for _ in range(70)]
    texts += [" ".join(words[:count]) for count in (104, 84, 83)] + [
        f"{long[:200_000]} {random_text(rng, 20_000)}"
    ]
    rng.shuffle(texts)
    edge_cases = [
        (None, frequent),
        (None, random_text(rng, 9)),
        (3, random_text(rng, 9)),
        (-1, chain[9]),
        (-1, chain[9]),
    ]
    return documents(texts) + [
        {"doc_id": doc_id, "text": text} for doc_id, text in edge_cases
    ]


def test_clusters_and_degrees_match_brute_force_across_many_tiles(docs_of, corpus):
    docs_df = with_conflicting_columns(docs_of(corpus), "digest", "class_id", "block")
    assert rows(cluster_near_duplicates(docs_df, block_texts=16)) == brute_force(corpus)


def test_near_duplicates_query_matches_brute_force(spark, data_dir, sample):
    assert rows(
        queries.near_duplicates(spark, str(data_dir / "sf0.01"))
    ) == brute_force(sample)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(docs_of):
    rng = random.Random(8)
    text = random_text(rng, 200)
    records = [
        (5, text),
        (2, edited(rng, text, 1)),
        (None, text),
        (2, "other"),
        (7, None),
        (7, None),
        (None, "lone"),
    ]
    docs_df = with_conflicting_columns(
        docs_of([{"doc_id": n, "text": text} for n, text in records]),
        "row",
        "keeper",
        "twin",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text", "keeper") == sort_nulls_last(
        (*records[i], "mine") for i in (1, 3, 4, 6)
    )


@pytest.fixture
def tiles_visited(monkeypatch) -> list[int]:
    """Return a list that records how many tiles each text is replicated to."""
    counts, plan_tiles = [], jaccard_join._tiles

    def record_tile_counts(*tables):
        tiles_df = materialize(plan_tiles(*tables))
        counts.extend(len(row.tiles) for row in tiles_df.collect())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", record_tile_counts)
    return counts


def test_large_near_duplicate_cluster_is_compared_only_with_its_outliers(
    docs_of, tiles_visited
):
    rng = random.Random(11)
    original = random_text(rng, 184)
    # With 180 shingles, two widely spaced edits change exactly the maximum allowed for core membership.
    texts = [
        edited(rng, original, num_edits) for num_edits in [1, 2] * 320 + [3, 3, 4, 5]
    ]
    corpus = documents(texts + texts[:20])
    assert rows(
        cluster_near_duplicates(docs_of(corpus), block_texts=16)
    ) == brute_force(corpus)
    assert sum(tiles_visited) < 4 * len(texts)


def test_deduplication_skips_tiles_for_texts_connected_within_blocks(
    docs_of, tiles_visited
):
    rng = random.Random(12)
    originals = [random_text(rng, 184) for _ in range(2)]
    corpus = documents(
        edited(rng, text, num_edits)
        for text in originals
        for num_edits in [1, 3] * 200 + [9]
    )
    deduped_df = drop_near_duplicates(docs_of(corpus), block_texts=32)
    assert rows(deduped_df, "doc_id") == sorted(
        {(cluster_id,) for _, cluster_id, _ in brute_force(corpus)}
    )
    assert sum(tiles_visited) < 2 * len(corpus)


def test_collision_rate_at_threshold_is_consistent_with_recall_bound():
    rng, forest = random.Random(9), LshForest()
    word_lists = [random_text(rng, 104).split() for _ in range(1500)]
    texts = pa.array(
        [" ".join(words[:count]) for words in word_lists for count in (104, 84)]
    )
    signatures = min_hashes(*shingle_hashes(texts, 5), forest.trees * forest.depth)
    signatures = signatures.reshape(-1, 2, forest.trees, forest.depth)
    for prefix_length, spare_trees in forest.spare_trees(0.8, 0.9995).items():
        matches = (
            (signatures[:, 0, :, :prefix_length] == signatures[:, 1, :, :prefix_length])
            .all(axis=2)
            .sum(axis=1)
        )
        collision_prob = 0.8**prefix_length
        assert matches.mean() == pytest.approx(forest.trees * collision_prob, rel=0.03)
        assert np.var(matches) == pytest.approx(
            forest.trees * collision_prob * (1 - collision_prob), rel=0.15
        )
        assert (matches > spare_trees).mean() >= 0.999


def test_shorter_prefixes_reduce_probes_caused_by_shared_boilerplate(docs_of):
    rng, forest = random.Random(10), LshForest()
    boilerplate = random_text(rng, 70)
    docs_df = docs_of(
        documents(f"{boilerplate} {random_text(rng, 130)}" for _ in range(1500))
    )
    signatures_df = docs_df.select("doc_id", forest.signature("text")).toDF(
        "text_no", "signature"
    )
    nodes_df = materialize(forest.shared_nodes(signatures_df))
    spare_trees = forest.spare_trees(0.8, 0.9995)
    assert (
        build_probes(nodes_df, spare_trees).count()
        < build_probes(nodes_df, {forest.depth: spare_trees[forest.depth]}).count() / 3
    )


def test_unreachable_recall_raises_and_empty_input_returns_no_rows(spark, folder_of):
    with pytest.raises(ValueError, match="more trees"):
        LshForest().spare_trees(0.3, 0.99)
    assert rows(queries.near_duplicates(spark, folder_of())) == []
