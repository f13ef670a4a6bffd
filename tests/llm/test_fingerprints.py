"""Test that content-defined fingerprints stay similar after small edits anywhere and differ for unrelated texts."""

import random
from functools import cache
from statistics import mean

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stockproof.llm.fingerprints import (
    MAX_PIECES,
    _find_trigger_points,
    edit_distance,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows


def scores(spark, pairs: list[tuple[str | None, str | None]]) -> list[float]:
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, one string, other string"
    )
    scored_df = pairs_df.coalesce(1).select(
        "n", fingerprint_similarity(fingerprint("one"), fingerprint("other"))
    )
    return [score for _, score in rows(scored_df)]


@settings(deadline=None)
@given(st.text("abc", max_size=70), st.text("abcd", max_size=70))
def test_edit_distance_matches_recursive_definition(left, right):
    @cache
    def distance(i: int, j: int) -> int:
        if not i or not j:
            return i + j
        return (
            distance(i - 1, j - 1)
            if left[i - 1] == right[j - 1]
            else 1 + min(distance(i - 1, j), distance(i, j - 1))
        )

    assert edit_distance(left, right) == distance(len(left), len(right))


def test_fingerprint_depends_only_on_text(docs_of):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, num_words) for num_words in (1, 2, 5, 40, 900, 80_000)),
    ]
    docs_df = with_conflicting_columns(
        docs_of(documents(texts + rng.sample(texts, len(texts)))), "fingerprint"
    )
    actual = set(rows(docs_df.select("text", fingerprint("text"))))
    assert len(actual) == len(texts)
    assert {text for text, digest in actual if digest == "4::"} == {None, ""}
    assert all(
        len(part) <= MAX_PIECES for _, digest in actual for part in digest.split(":")
    )


def test_similarity_decreases_with_fraction_of_text_changed(spark):
    rng = random.Random(3)
    texts = [random_text(rng, rng.randint(200, 2000)) for _ in range(40)]
    mutations = [
        lambda text: text,
        lambda text: "Moved along. " + edited(rng, text, 2),
        lambda text: text[: len(text) // 2] + random_text(rng, 1500)[: len(text) // 2],
        lambda text: random_text(rng, 2500)[: len(text)],
    ]
    actual = scores(
        spark, [(text, mutate(text)) for text in texts for mutate in mutations]
    )
    identical, lightly_edited, half_replaced, unrelated = (
        actual[i :: len(mutations)] for i in range(len(mutations))
    )
    assert set(identical) == {1.0} and min(lightly_edited) > 0.75
    assert 0.4 < mean(half_replaced) < 0.65 and min(half_replaced) > 0.1
    assert mean(unrelated) < 0.02


def test_similarity_covers_end_of_long_text_and_requires_compatible_block_sizes(spark):
    rng = random.Random(4)
    text = random_text(rng, 60_000)
    pairs = [
        (text, text[:-20_000] + random_text(rng, 3000)),
        (text, text[: len(text) * 2 // 3]),
        (text, text[:5000]),
    ]
    suffix_replaced, truncated, fragment, blank = scores(spark, [*pairs, (None, "")])
    assert (
        0.8 < suffix_replaced < 1
        and 0.6 < truncated < 0.95
        and (fragment, blank) == (0, 1)
    )


def test_handles_null_fingerprints_and_empty_input(spark, docs_of):
    assert rows(
        spark.range(0, 1, 1, 1).select(
            fingerprint_similarity(lit(None).cast("string"), lit("4::"))
        )
    ) == [(None,)]
    assert rows(docs_of([]).select(fingerprint("text"))) == []


@settings(deadline=None)
@given(st.binary(max_size=200), st.integers(1, 40))
def test_trigger_points_are_independent_of_hash_batch_size(content, batch_size):
    data = np.frombuffer(content, np.uint8)
    np.testing.assert_equal(
        _find_trigger_points(data, batch_size), _find_trigger_points(data)
    )
