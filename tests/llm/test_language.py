"""Test language identification on held-out documents and against naive Bayes without feature hashing."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockproof.llm import language, queries
from stockproof.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows, values

TRAINING_TEXTS = {
    "de": ["Der Hund läuft", "über die Straße"],
    "en": ["The dog runs across the street!"],
}


def is_held_out(doc: dict) -> bool:
    return zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0


def grams(text: str) -> list[str]:
    padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    return [
        padded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(padded) - size + 1)
    ]


@pytest.fixture(scope="module")
def model(docs_of):
    train_docs = [
        doc
        for lang, texts in TRAINING_TEXTS.items()
        for doc in documents(texts, lang=lang)
    ]
    return train_language_model(
        docs_of(
            train_docs + documents(["no label"]) + documents([None, "123"], lang="xx")
        ),
        20,
    )


def test_held_out_documents_are_classified_without_label_leakage(
    spark, folder_of, sample
):
    mislabelled = [
        doc | {"lang": "wrong"} if is_held_out(doc) else doc for doc in sample
    ]
    predictions = rows(
        queries.document_languages(spark, folder_of(documents=mislabelled))
    )
    assert [row[:2] for row in predictions] == [
        (doc["doc_id"], is_held_out(doc)) for doc in sample
    ]
    assert {row[2] for row in predictions} <= {doc["lang"] for doc in sample} | {"und"}
    is_correct = [
        row[2] == doc["lang"]
        for row, doc in zip(predictions, sample)
        if is_held_out(doc)
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= row[3] <= 1 for row in predictions
    )


def test_scores_match_naive_bayes_on_unhashed_ngrams(docs_of, model):
    def unnormalized_posterior(text: str, lang: str) -> float:
        counts = Counter(
            ngram for train_text in TRAINING_TEXTS[lang] for ngram in grams(train_text)
        )
        total = counts.total() + 0.1 * (2**20 - 1)
        return len(TRAINING_TEXTS[lang]) * math.prod(
            ((counts[ngram] + 0.1) / total) ** (1 / 3) for ngram in grams(text)
        )

    predictions_df = identify_language(
        docs_of(documents(["die", "the", "r", "42 STRAẞE, dog"])), model
    )
    for text, predicted, score in rows(predictions_df, "text", "lang_pred", "score"):
        weights = {lang: unnormalized_posterior(text, lang) for lang in TRAINING_TEXTS}
        assert predicted == max(weights, key=weights.get)
        assert score == pytest.approx(
            weights[predicted] / sum(weights.values()), abs=1e-4
        )


def test_handles_edge_case_rows_and_scores_long_text_in_full(docs_of, model):
    long_text = "der hund " * 20_000 + "across the street " * 40_000
    docs_df = with_conflicting_columns(
        docs_of(documents([*EDGE_CASE_TEXTS, long_text]) + [{}] * 2),
        "score",
        "lang_pred",
    )
    predictions = rows(identify_language(docs_df, model), "text", "lang_pred", "score")
    assert (
        len(predictions) == len(EDGE_CASE_TEXTS) + 3
        and (long_text, "en", 1.0) in predictions
    )
    for text, predicted, score in predictions:
        assert (
            (predicted == "und")
            == (score == 0)
            == (not any(map(str.isalpha, text or "")))
        )
    assert rows(
        filter_by_language_score(docs_df.filter("doc_id < 3 OR doc_id = 9"), model),
        "doc_id",
        "score",
    ) == [(9, "mine")]


def test_ties_break_alphabetically_and_model_respects_size_limit(docs_of, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 1000)
    docs_df = docs_of([{"text": "same", "lang": lang} for lang in "dcba"])
    tied_model = train_language_model(docs_df)
    assert tied_model.log_probabilities.size <= 1000
    assert (
        rows(identify_language(docs_df, tied_model), "lang_pred", "score")
        == [("a", 0.25)] * 4
    )
    assert rows(filter_by_language_score(docs_df, tied_model)) == []


@pytest.mark.parametrize("texts", [[], ["unlabelled"]])
def test_language_is_undetermined_without_training_data(spark, folder_of, texts):
    predictions_df = queries.document_languages(
        spark, folder_of(documents=documents(texts))
    )
    assert values(predictions_df, "lang_pred") == ["und"] * len(texts)


@pytest.mark.parametrize("step", [1, 2, 3, 7, 20])
def test_ngrams_are_independent_of_chunk_size(step):
    texts = pa.array(["", *TRAINING_TEXTS["de"], "1 2", "a", *TRAINING_TEXTS["en"], ""])

    def get_buckets_per_letter(chunk_size: int) -> list[tuple[int, list[int]]]:
        result = []
        for buckets, starts, text_ids in language._iter_sparse_rows(
            *language._extract_letters(texts), 17, chunk_size
        ):
            result += zip(
                np.repeat(text_ids, np.diff(starts, append=buckets.shape[1])),
                buckets.T.tolist(),
                strict=True,
            )
        return result

    assert get_buckets_per_letter(step) == get_buckets_per_letter(1000)
