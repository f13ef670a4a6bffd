"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted sequentially by logistic regression. Each model's features are the document's word and stem
counts, its length, and the probabilities of all earlier categories. Training uses out-of-fold probabilities, so
later models weight them according to how well they generalize to unseen text.

Every term in the training set is a feature, with no minimum frequency. An adaptive elastic net keeps uninformative
terms at weight 0, so that their contributions cannot accumulate and decide the prediction for a very long text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    xxhash64,
)

from stockproof.llm.batches import (
    sizes_to_bounds,
    sliding_uint64,
    flatten,
    is_whitespace,
    to_list_array,
    apply_text_udf,
    run_start_mask,
    slice_by_bytes,
    hash_spans,
    chunk_ranges,
    sanitize_text,
)
from stockproof.llm.elastic_net import TOLERANCE, Columns, fit, compute_logits, sigmoid
from stockproof.session import run_concurrently
from stockproof.workspace import GrowingTable, materialize

MAX_EXAMPLES = 20_000

# Word prefixes of these byte lengths (at most 8) serve as stems, so that inflected forms share features.
STEM_BYTES = (4, 5, 6, 7, 8)

# Roughly the residual an example needs before its rare words get nonzero weights. Below 0.5, one example is enough.
_L1_PENALTY = 0.2
_L2_PENALTY = 0.1
_TYPICAL_TERM_COUNT = 1000

# Number of terms fetched by the first pass over the postings. Later passes fetch more, until no candidates remain.
_INITIAL_FETCH_SIZE = 512
_SLICE_ENTRIES = 1 << 18
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class ClassifierChain:
    """A trained chain. ``weights`` has one row per category, over ``terms``, intercept, length and categories."""

    categories: Sequence[str]
    terms: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class _Model:
    """A fitted model: training ``labels``, ``weights`` (terms, then dense inputs) and per-example probabilities."""

    labels: np.ndarray
    weights: np.ndarray
    predicted: np.ndarray


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    num_folds: int = 4,
) -> ClassifierChain:
    """Fit one model per category, in the order given. ``labels`` has ``doc_id`` and a 0/1 column per category.

    At most ``max_examples`` labelled rows are sampled by a hash of their id, and their text is not truncated. Term
    counts are never collected to the driver: each model is fitted in a task, using only terms that would reduce a loss.

    A row is used only for the categories where its label is not null. Conflicting labels resolve to the maximum, and
    labels without a matching document are ignored. A category without examples always gets a probability near 0.
    """
    examples = _sample_examples(docs, labels, categories, max_examples, num_folds)
    length = apply_text_udf(
        lambda texts: pc.list_value_length(_extract_terms(texts)), "int", "text"
    ).alias("length")
    sample = examples.select(
        "example", "draw", xxhash64("text").alias("digest"), "fold", "labels", length
    ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("digest", "ascending")])
    postings = _postings(examples, sample["example"].to_numpy())
    label_matrix = (
        pc.list_flatten(sample["labels"])
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, len(categories))
    )
    fold_ids = sample["fold"].to_numpy()
    inputs = _base_features(sample["length"].to_numpy())

    final_models = []
    for category_idx in range(len(categories)):
        # Each model holds out one fold. Fold ``num_folds`` is empty, so the final model trains on all examples.
        holdout_folds = (
            range(num_folds + 1) if category_idx < len(categories) - 1 else [num_folds]
        )
        label_sets = [
            np.where(fold_ids == fold, -1, label_matrix[:, category_idx])
            for fold in holdout_folds
        ]
        category_terms, models = _fit_on_all_terms(postings, inputs, label_sets)
        out_of_fold = np.zeros(len(sample))
        for fold, model in zip(holdout_folds, models):
            out_of_fold[fold_ids == fold] = model.predicted[fold_ids == fold]
        inputs = np.column_stack([inputs, out_of_fold])
        term_weights, input_weights = np.split(
            models[-1].weights, [len(category_terms)]
        )
        final_models.append(
            (
                category_terms[term_weights != 0],
                term_weights[term_weights != 0],
                input_weights,
            )
        )

    terms = np.unique(
        np.concatenate([category_terms for category_terms, *_ in final_models])
    )
    weights = np.zeros((len(categories), len(terms) + inputs.shape[1]))
    for category_weights, (category_terms, term_weights, input_weights) in zip(
        weights, final_models
    ):
        category_weights[np.searchsorted(terms, category_terms)] = term_weights
        category_weights[len(terms) : len(terms) + len(input_weights)] = input_weights
    return ClassifierChain(list(categories), terms, weights)


def score_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a probability column ``p_<category>`` for each category, computed from the full ``text``.

    Term counts are not normalized by length, so a few insults in a very long text are not diluted. Null text is
    treated as empty. All rows are preserved, and existing columns with the same names are overwritten.
    """
    terms, weights = chain.terms, chain.weights

    def predict(texts: pa.Array) -> pa.Array:
        term_lists = _extract_terms(texts)
        term_idx = pc.index_in(term_lists.values, pa.array(terms))
        doc_idx = pc.list_parent_indices(term_lists).filter(term_idx.is_valid())
        columns, rows, counts = _count_pairs(
            term_idx.drop_null().to_numpy(), doc_idx.to_numpy()
        )
        inputs = _base_features(pc.list_value_length(term_lists).to_numpy())
        for category_weights in weights:
            term_logits = np.bincount(
                rows, category_weights[columns] * _log_scale_counts(counts), len(texts)
            )
            input_logits = (
                inputs @ category_weights[len(terms) : len(terms) + inputs.shape[1]]
            )
            inputs = np.column_stack([inputs, sigmoid(term_logits + input_logits)])
        return to_list_array(
            inputs[:, -len(weights) :].ravel(), np.arange(len(texts) + 1) * len(weights)
        )

    probabilities = apply_text_udf(predict, "array<double>", "text")
    return docs.withColumns(
        {f"p_{name}": probabilities[i] for i, name in enumerate(chain.categories)}
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: int,
    num_folds: int,
) -> DataFrame:
    """Sample labelled documents and assign folds. Sampling on ids alone avoids shuffling text for the label join."""
    label_array = array(
        *(F.max((labels[name].cast("double") > 0).cast("int")) for name in categories)
    )
    labelled = (
        labels.groupBy("doc_id")
        .agg(label_array.alias("labels"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled = materialize(
        labelled.withColumn("draw", xxhash64("doc_id")).orderBy("draw").limit(limit)
    )
    joined = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    indexed = joined.withColumn("example", monotonically_increasing_id())
    examples = materialize(indexed.withColumn("fold", pmod("draw", lit(num_folds))))
    # Duplicate doc_ids can fan out in the join and exceed the limit.
    return (
        examples
        if examples.count() <= limit
        else materialize(examples.orderBy("draw", "text").limit(limit))
    )


def _postings(examples: DataFrame, example_ids: np.ndarray) -> DataFrame:
    """Build an inverted index from each ``term`` to its ``entries``.

    Each entry packs the example's index in ``example_ids`` into the upper 32 bits and the term count into the lower 32.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            example_idx = (
                pc.index_in(batch["example"], pa.array(example_ids))
                .to_numpy()
                .astype(np.int64)
            )
            for texts in slice_by_bytes(batch["text"]):
                term_lists = _extract_terms(texts)
                encoded = term_lists.values.dictionary_encode()
                doc_idx = pc.list_parent_indices(term_lists)
                columns, rows, counts = _count_pairs(
                    encoded.indices.to_numpy(), doc_idx.to_numpy()
                )
                entries = to_list_array(
                    example_idx[rows] << 32 | counts,
                    sizes_to_bounds(np.bincount(columns)),
                )
                yield pa.record_batch({"term": encoded.dictionary, "entries": entries})
                example_idx = example_idx[len(texts) :]

    texts = examples.select("example", sanitize_text("text").alias("text"))
    by_term = (
        texts.mapInArrow(build_postings, "term long, entries array<long>")
        .repartition("term")
        .groupBy("term")
    )
    return materialize(
        by_term.agg(sort_array(F.flatten(collect_list("entries"))).alias("entries"))
    )


def _fit_on_all_terms(
    postings: DataFrame, inputs: np.ndarray, label_sets: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[_Model]]:
    """Fit one model per label set with an active-set method. Return the active terms and the models.

    Alternates between fitting on the active terms and scanning the postings for others that would reduce a loss. It
    stops only when there are none, so the weights match those of a fit on the full vocabulary.
    """
    spark = postings.sparkSession
    fetched = GrowingTable()
    terms = np.zeros(0, np.int64)
    empty_columns = _to_sparse_columns(pa.array([], pa.list_(pa.int64())))
    models = [
        _fit_model(empty_columns, inputs, labels, np.zeros(inputs.shape[1]))
        for labels in label_sets
    ]
    while candidates := _find_candidate_terms(postings, terms, models).take(
        max(_INITIAL_FETCH_SIZE, 3 * len(terms))
    ):
        new_terms = np.array([row.term for row in candidates], np.int64)
        fetched.add(
            postings.join(
                broadcast(spark.createDataFrame(pa.table({"term": new_terms}))),
                "term",
                "left_semi",
            )
        )
        terms = np.concatenate([terms, new_terms])
        models = run_concurrently(
            spark, partial(_refit_model, fetched.read(), terms, inputs), models
        )
    return terms, models


def _fit_model(
    columns: Columns, inputs: np.ndarray, labels: np.ndarray, init_weights: np.ndarray
) -> _Model:
    weights = fit(columns, inputs, labels, init_weights, _L1_PENALTY, _L2_PENALTY)
    return _Model(labels, weights, sigmoid(compute_logits(columns, inputs, weights)))


def _refit_model(
    fetched: DataFrame, terms: np.ndarray, inputs: np.ndarray, model: _Model
) -> _Model:
    """Refit on the postings of ``terms`` in a single task, warm-starting from ``model``. New terms must come last."""
    num_old_terms = len(model.weights) - inputs.shape[1]
    labels = model.labels
    init_weights = np.insert(
        model.weights, num_old_terms, np.zeros(len(terms) - num_old_terms)
    )

    def align_entries(postings: pa.Table) -> pa.Array:
        return (
            postings["entries"]
            .take(pc.index_in(pa.array(terms), postings["term"]))
            .combine_chunks()
        )

    def refit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = _fit_model(
            _to_sparse_columns(align_entries(pa.Table.from_batches(batches))),
            inputs,
            labels,
            init_weights,
        )
        yield pa.record_batch(
            {"weights": [fitted.weights], "predicted": [fitted.predicted]}
        )

    (result,) = (
        fetched.coalesce(1)
        .mapInArrow(refit, "weights array<double>, predicted array<double>")
        .collect()
    )
    return _Model(labels, np.array(result.weights), np.array(result.predicted))


def _find_candidate_terms(
    postings: DataFrame, active_terms: np.ndarray, models: Sequence[_Model]
) -> DataFrame:
    """Return the inactive terms whose gain exceeds the L1 penalty for at least one model, highest gain first."""
    residuals_and_labels = [
        ((model.predicted - model.labels) * (model.labels >= 0), model.labels)
        for model in models
    ]

    def score_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_ranges(
                pc.list_value_length(batch["entries"]).to_numpy(), _SLICE_ENTRIES
            ):
                chunk = batch[start:stop]
                columns = _to_sparse_columns(chunk["entries"])
                gains = [
                    abs(columns.per_column(residuals)) / columns.prices(labels)
                    for residuals, labels in residuals_and_labels
                ]
                gain = np.max(gains, axis=0)
                candidates = pa.record_batch(
                    {"term": chunk["term"], "gain": gain}
                ).filter(gain > _L1_PENALTY + TOLERANCE)
                yield candidates.filter(
                    pc.invert(pc.is_in(candidates["term"], pa.array(active_terms)))
                )

    return postings.mapInArrow(score_terms, "term long, gain double").orderBy(
        desc("gain"), "term"
    )


def _to_sparse_columns(entries: pa.Array) -> Columns:
    packed = entries.flatten().to_numpy()
    return Columns(
        packed >> 32,
        _log_scale_counts(packed & 0xFFFFFFFF),
        sizes_to_bounds(pc.list_value_length(entries).to_numpy()),
    )


def _extract_terms(texts: pa.Array) -> pa.Array:
    """Tokenize each text into hashes of its lowercased words and punctuation runs, plus their stems as raw bytes."""
    data, bounds = flatten(pc.utf8_lower(texts))
    is_space = is_whitespace(data)
    is_boundary = np.append(
        run_start_mask(is_space) | run_start_mask(_IS_WORD_BYTE[data]), True
    )
    is_boundary[bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1][~is_space[boundaries[:-1]]]
    ends = boundaries[1:][~is_space[boundaries[:-1]]]

    prefixes = sliding_uint64(data)[starts]
    terms = np.column_stack(
        [
            hash_spans(data, starts, ends),
            *(prefixes << 8 * (8 - size) for size in STEM_BYTES),
        ]
    )
    is_valid = (ends - starts)[:, None] > np.array([0, *STEM_BYTES])
    return to_list_array(
        terms[is_valid].view(np.int64),
        sizes_to_bounds(is_valid.sum(axis=1))[np.searchsorted(starts, bounds)],
    )


def _count_pairs(
    columns: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (column, row) pairs, sorted by column and then row, with their counts."""
    pairs, counts = np.unique(columns.astype(np.int64) << 32 | rows, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _log_scale_counts(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)


def _base_features(lengths: np.ndarray) -> np.ndarray:
    """Return the intercept and a length feature, bounded below 1 so that length cannot outweigh the term features."""
    return np.column_stack(
        [np.ones(len(lengths)), lengths / (lengths + _TYPICAL_TERM_COUNT)]
    )
