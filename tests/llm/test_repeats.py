"""Test suffix arrays against ``sorted`` and substring deduplication against a brute-force reference."""

import hashlib
import math
import random
from itertools import groupby
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockproof.llm import queries, suffix_array
from stockproof.llm.batches import SLICE_BYTES
from stockproof.llm.repeats import deduplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    sort_nulls_last,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_rows, rows


def brute_force(docs: list[dict], length: int) -> list[tuple]:
    """Return each document's ID, byte size, retained bytes, and the start and end offsets of its removed spans."""
    texts = [
        (
            math.inf if doc["doc_id"] is None else doc["doc_id"],
            (doc["text"] or "").encode(),
        )
        for doc in docs
    ]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(texts, reverse=True):
        min_doc_id_by_window |= {
            text[start : start + length]: doc_id
            for start in range(len(text) - length + 1)
        }
    results = []
    for doc, (doc_id, text) in zip(docs, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if min_doc_id_by_window[text[start : start + length]] < doc_id:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc["doc_id"],
                len(text),
                retained_bytes,
                [span[0] for span in spans],
                [span[-1] + 1 for span in spans],
            )
        )
    return sort_nulls_last(results)


@pytest.fixture(scope="module")
def corpus() -> list[dict]:
    rng = random.Random(1)
    passage = random_text(rng, 60)
    article = random_text(rng, 400)
    letters = "".join(rng.choices("ABCDEFGHIJKLMNOP", k=200))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "z" * 49,
        "z" * 50,
        article,
        article,
        f"{random_text(rng, 45_000)} {passage}",
    ]
    texts += [
        letters[:100],
        letters[100:],
        letters[75:125],
        f"({letters[10:59]})",
        f"({letters[10:60]})",
    ]
    texts += [edited(rng, article, 12) for _ in range(6)] + [random_text(rng, 30) * 3]
    texts += [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(40)
    ]
    duplicate_docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [(-5, random_text(rng, 30)), (None, random_text(rng, 30))]
    ]
    return documents(texts) + duplicate_docs * 2 + [{"doc_id": None, "text": article}]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"a" * 20]), max_size=60
    ),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_to_requested_depth(parts, depth):
    text = b"".join(parts)
    with mock.patch.object(suffix_array, "WAVE_SUFFIXES", 16):
        suffixes = suffix_array.build_suffix_array(
            np.frombuffer(text, np.uint8), depth
        ).tolist()
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)


@pytest.mark.parametrize("length, hot_pieces", [(50, 10**6), (50, 8), (11, 30)])
def test_deduplication_matches_brute_force_with_and_without_hot_anchors(
    docs_of, corpus, length, hot_pieces
):
    docs_df = with_conflicting_columns(docs_of(corpus), "block", "content", "kept")
    result_df = deduplicate_substrings(
        docs_df, length, block_bytes=40_000, hot_pieces=hot_pieces
    )
    assert rows(
        result_df, "doc_id", "n_bytes", "kept", "removed.start", "removed.end"
    ) == brute_force(corpus, length)


def test_detects_duplicates_at_slice_boundaries(docs_of):
    text = "".join(random.Random(2).choices("abcdefghijklmnop", k=SLICE_BYTES + 500))
    for shift in (-1, 0):
        start = SLICE_BYTES + shift
        docs = documents([text], first_id=1) + [
            {"doc_id": 2, "text": text[start : start + 50]}
        ]
        assert rows(deduplicate_substrings(docs_of(docs)), "doc_id", "kept") == [
            (1, text.encode()),
            (2, b""),
        ]


def test_query_matches_brute_force_and_scans_source_once(spark, data_dir):
    result_df = queries.repeated_passages(spark, str(data_dir / "sf0.001"))
    assert rows(result_df) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(starts),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, retained_bytes, starts, _ in brute_force(
            read_rows(data_dir / "sf0.001", "documents"), 50
        )
    ]
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_empty_corpus_returns_no_rows(spark, folder_of):
    assert rows(queries.repeated_passages(spark, folder_of())) == []
