"""Test the toxicity classifier chain on held-out labels. The insults are synthetic test data."""

import random
import tracemalloc

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockproof.llm import queries
from stockproof.llm.toxicity import score_categories, train_chain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_rows, rows


def test_held_out_recall_and_precision_meet_thresholds(spark, data_dir, folder_of):
    docs, labels = (
        read_rows(data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    folder = folder_of(
        documents=docs, labels=[label for label in labels if label["doc_id"] % 3]
    )
    predictions = dict(
        rows(queries.toxic_documents(spark, folder), "doc_id", "is_toxic")
    )
    held_out = [
        (label["toxic"], predictions[label["doc_id"]])
        for label in labels
        if not label["doc_id"] % 3
    ]
    true_positives, false_negatives, false_positives = (
        held_out.count(outcome) for outcome in [(1, True), (1, False), (0, True)]
    )
    assert len(predictions) == len(docs)
    # About 1 in 15 documents labelled toxic contains no predictive term, which limits recall.
    assert (
        true_positives >= 0.9 * (true_positives + false_negatives)
        and false_positives <= 0.02 * true_positives
    )


def test_detects_toxicity_in_languages_with_few_labels(spark, data_dir, sample):
    predictions = dict(
        rows(
            queries.toxic_documents(spark, str(data_dir / "sf0.01")),
            "doc_id",
            "is_toxic",
        )
    )
    toxic_ids = {
        label["doc_id"]
        for label in read_rows(data_dir / "sf0.01", "labels")
        if label["toxic"]
    }
    non_english_ids = [
        doc["doc_id"]
        for doc in sample
        if doc["doc_id"] in toxic_ids and doc["lang"] != "en"
    ]
    assert non_english_ids and all(predictions[doc_id] for doc_id in non_english_ids)


@pytest.mark.parametrize(
    ("scale", "least_recall"),
    [
        # The small dataset has no French recall threshold: three or four examples are too few to generalize from.
        ("sf0.01", {"en": 0.85, "de": 0.5, "es": 0.25}),
        ("sf0.1", dict.fromkeys(["en", "de", "es", "fr"], 0.9)),
    ],
)
def test_held_out_recall_per_language(spark, data_dir, scale, least_recall):
    docs_df, labels_df = (
        queries.read_table(spark, str(data_dir / scale), name)
        for name in ("documents", "labels")
    )
    outcomes = []
    for fold in range(3):
        is_held_out = col("doc_id") % 3 == fold
        toxic_df = docs_df.join(
            labels_df.filter(is_held_out & (col("toxic") == 1)), "doc_id"
        )
        scored_df = score_categories(
            toxic_df, train_chain(docs_df, labels_df.filter(~is_held_out), ["toxic"])
        )
        outcomes += rows(scored_df.select("lang", col("p_toxic") >= 0.5))
    for lang, min_recall in least_recall.items():
        true_positives = outcomes.count((lang, True))
        false_negatives = outcomes.count((lang, False))
        assert (
            true_positives >= min_recall * (true_positives + false_negatives) > 0
        ), lang


def test_learns_large_vocabulary_of_rare_insults(spark, docs_of):
    rng = random.Random(4)
    filler = random_text(rng, 50).split()
    insults = [f"{n:04}dolt" for n in range(400)]
    suffixes = insults * 2 + [""] * 2400
    train_df = docs_of(
        documents(" ".join([*rng.sample(filler, 20), suffix]) for suffix in suffixes)
    )
    labels_df = spark.createDataFrame(
        [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)],
        "doc_id long, toxic int",
    )
    test_df = docs_of(
        documents(
            " ".join([*rng.sample(filler, 20), suffix])
            for suffix in insults + [""] * 100
        )
    )
    scored_df = score_categories(test_df, train_chain(train_df, labels_df, ["toxic"]))
    assert rows(scored_df.filter("p_toxic >= 0.5"), "doc_id") == [
        (n,) for n in range(len(insults))
    ]


def test_term_counts_are_not_held_in_driver_memory(spark, docs_of):
    rng = random.Random(7)
    num_examples = 2000
    words_per_doc = 500
    vocabularies = [[f"{letter}{n:03}" for n in range(600)] for letter in "ab"]
    docs_df = docs_of(
        documents(
            " ".join(rng.sample(vocabularies[n % 2], words_per_doc))
            for n in range(num_examples)
        )
    )
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(num_examples)], "doc_id long, toxic int"
    )
    tracemalloc.start()
    try:
        model = train_chain(docs_df, labels_df, ["toxic"])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * num_examples * words_per_doc
    flagged_df = score_categories(docs_df, model).filter("p_toxic >= 0.5")
    assert rows(flagged_df, "doc_id") == [(n,) for n in range(1, num_examples, 2)]


@pytest.fixture(scope="module")
def chain(spark, docs_of):
    """Train a chain where abuse means insult or threat. Abuse labels are too sparse to learn without chaining."""
    rng = random.Random(5)
    texts, labels = [], []
    for n in range(900):
        insult, threat = int(n % 4 == 0), int(n % 5 == 0)
        texts.append(
            f"{random_text(rng, 40)} {f'{n % 9}numbskull ' * insult}{f'{n % 7}clobber' * threat}"
        )
        labels.append((n, insult, threat, insult | threat if n < 45 else None, None))
    edge_case_labels = [
        (0, 0, 0, 0, None),
        (5000, 1, 1, 1, None),
        (None, 1, 1, 1, None),
        (900, None, None, None, None),
    ]
    labels_df = spark.createDataFrame(
        labels + edge_case_labels,
        "doc_id long, insult int, threat int, abuse int, never int",
    )
    docs_df = with_conflicting_columns(
        docs_of(documents(texts + EDGE_CASE_TEXTS) + documents(texts[:3])),
        "labels",
        "terms",
        "insult",
    )
    return train_chain(
        docs_df,
        with_conflicting_columns(labels_df, "text"),
        labels_df.columns[1:],
        max_examples=880,
    )


def test_chain_learns_downstream_category_from_upstream_categories(docs_of, chain):
    rng = random.Random(6)
    long_text = random_text(rng, 50_000)
    texts = [
        random_text(rng, 40),
        f"{random_text(rng, 40)} 3NUMBSKULLS!",
        f"2clobber {random_text(rng, 40)}",
        long_text,
        f"{long_text} 8numbskull",
    ]
    scored_df = score_categories(docs_of(documents(texts)), chain)
    assert rows(
        scored_df.select("doc_id", *(F.round(f"p_{name}") for name in chain.categories))
    ) == [
        (0, 0, 0, 0, 0),
        (1, 1, 0, 1, 0),
        (2, 0, 1, 1, 0),
        (3, 0, 0, 0, 0),
        (4, 1, 0, 1, 0),
    ]
    assert not chain.weights[2, : len(chain.terms)].any()


def test_edge_case_rows_are_preserved_and_scored_non_toxic(docs_of, chain):
    docs_df = with_conflicting_columns(
        docs_of(documents(EDGE_CASE_TEXTS) * 2 + [{}]), "p_abuse", "terms"
    )
    scored_rows = rows(score_categories(docs_df, chain), "terms", "p_abuse")
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS) + 1
    assert all(
        passthrough_value == "mine" and 0 <= probability < 0.5
        for passthrough_value, probability in scored_rows
    )


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_flags_no_documents_without_labels(spark, folder_of, texts):
    result_df = queries.toxic_documents(spark, folder_of(documents=documents(texts)))
    assert rows(result_df, "is_toxic") == [(False,)] * len(texts)
