"""Language identification by multinomial naive Bayes over hashed character n-grams.

Tasks count n-grams per language and Spark aggregates the counts. The resulting log-probability matrix has a bounded
size, and is broadcast to score slices of documents as sparse rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from stockproof.llm.batches import (
    SLICE_BYTES,
    sizes_to_bounds,
    apply_text_udf,
    slice_by_bytes,
    to_struct_array,
    sanitize_text,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

# Upper bound on the model size (64 MB). With very many languages, each gets fewer hash buckets.
MAX_MODEL_CELLS = 1 << 24

_SPACE_CODE_POINT = 0x20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities`` has a row for each of the sorted ``languages`` and a column for each hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, hash_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row that has a non-null ``lang`` and at least one letter.

    Duplicate rows each count, and other columns are ignored. If no row qualifies, the model has no languages.
    """
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), sanitize_text("text").alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    doc_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    languages = list(doc_counts)
    bits = min(hash_bits, (MAX_MODEL_CELLS // max(len(languages), 1)).bit_length() - 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros((len(languages), 1 << bits), np.int64)
        for batch in batches:
            lang_indices = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            for lang_index in np.unique(lang_indices):
                for texts in slice_by_bytes(
                    batch["text"].filter(lang_indices == lang_index)
                ):
                    for buckets, _, _ in _iter_sparse_rows(
                        *_extract_letters(texts), bits
                    ):
                        partial_counts[lang_index] += np.bincount(
                            buckets.ravel(), minlength=1 << bits
                        )
        cells = np.flatnonzero(partial_counts)
        yield pa.record_batch({"cell": cells, "grams": partial_counts.ravel()[cells]})

    totals = (
        labelled.mapInArrow(count_ngrams, "cell long, grams long")
        .groupBy("cell")
        .sum("grams")
        .toArrow()
    )
    counts = np.full((len(languages), 1 << bits), smoothing)
    counts.ravel()[totals[0].to_numpy()] += totals[1].to_numpy()
    log_probabilities = np.log(
        counts / counts[:, 1:].sum(axis=1, keepdims=True)
    ).astype(np.float32)
    log_probabilities[:, 0] = 0
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(languages, np.log(priors / priors.sum()), log_probabilities)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, predicted from the full ``text`` alone.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties go to the language that sorts first. All rows are kept, and existing columns with these names are replaced.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`identify_language` score is at least a positive ``min_score``."""
    return docs.filter(
        _predict_language(docs.sparkSession, model)["score"] >= min_score
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    languages = np.array(model.languages, object)
    log_priors = model.log_priors
    broadcast_weights = spark.sparkContext.broadcast(model.log_probabilities)
    bits = model.log_probabilities.shape[1].bit_length() - 1

    def score(texts: pa.Array) -> pa.Array:
        letters, bounds = _extract_letters(texts)
        log_likelihoods = np.zeros((len(languages), len(texts)))
        for buckets, starts, text_indices in _iter_sparse_rows(letters, bounds, bits):
            for total, weights in zip(log_likelihoods, broadcast_weights.value):
                total[text_indices] += np.add.reduceat(
                    weights.take(buckets).sum(axis=0), starts, dtype=float
                )
        # Each character appears in several n-grams, so scale the log-likelihood to avoid overcounting it.
        log_joint = log_likelihoods.T / MAX_NGRAM_LENGTH + log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.diff(bounds) > 1
        predictions = np.where(
            has_letter, languages[log_joint.argmax(axis=1)], UNDETERMINED
        )
        return to_struct_array(
            language=pa.array(predictions, pa.string()), score=posterior * has_letter
        )

    return apply_text_udf(score, "language string, score double", "text")


def _iter_sparse_rows(
    letters: np.ndarray, bounds: np.ndarray, bits: int, step: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (buckets, text start offsets, text indices) for ``step`` letters at a time, regardless of text length."""
    for offset in range(0, len(letters), step):
        slice_bounds = np.unique(
            np.clip(bounds, offset, offset + step + MAX_NGRAM_LENGTH - 1)
        )
        buckets = _hash_ngrams(
            letters[offset : slice_bounds[-1]], slice_bounds - offset, bits
        )[:, :step]
        starts = slice_bounds[slice_bounds < offset + buckets.shape[1]]
        yield buckets, starts - offset, np.searchsorted(bounds, starts, "right") - 1


def _hash_ngrams(letters: np.ndarray, bounds: np.ndarray, bits: int) -> np.ndarray:
    """Hash all n-grams, so that ``buckets[n - 1, i]`` is the bucket of the n-gram starting at letter ``i``.

    Bucket 0 is reserved for n-grams that cross a text boundary, and has zero weight.
    """
    buckets = np.zeros((MAX_NGRAM_LENGTH, len(letters)), np.intp)
    hashes = np.ones(len(letters) + 1, np.uint32)
    for offset, row in enumerate(buckets):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ letters[offset:]
        ) * _HASH_MULTIPLIER
        row[: len(hashes)] = np.maximum(hashes >> (32 - bits), 1)
        for offset_from_end in range(1, offset + 1):
            row[np.maximum(bounds[1:] - offset_from_end, bounds[:-1])] = 0
    return buckets


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points and text bounds, with a single space before, between and after words."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    bounds = sizes_to_bounds(np.array([len(text) for text in padded]))
    is_letter = np.strings.isalpha(
        np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
    )[code_points]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[bounds[:-1]] = True
    return np.where(is_letter, code_points, _SPACE_CODE_POINT)[
        keep_mask
    ], bounds - np.searchsorted(np.flatnonzero(~keep_mask), bounds)
