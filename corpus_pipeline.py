"""Five-stage pipeline from raw documents to token ids in training order, built on :mod:`stockproof.llm`.

Each stage takes a session, the previous stage's output, and the source directory. All but the last preserve the
input columns. Nulls, duplicate rows, texts of any length and extra columns are handled as documented by the
underlying operators. Empty input produces empty output.

Usage: spark-submit corpus_pipeline.py SOURCE_FOLDER OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, size

from stockproof.llm import curriculum, jaccard_join, language, secret_scan
from stockproof.llm.queries import SCHEDULES, default_tokenizer, read_table
from stockproof.session import build_session
from stockproof.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language. Drops all if there are no ``lang`` training labels."""
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped, and null text stays null."""
    return secret_scan.redact_secrets(
        docs, secret_scan.common_identifiers(docs)
    ).withColumn("n_chars", length("text").cast("long"))


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, position: str | None = None
) -> DataFrame:
    """Return each document as often as the curriculum samples it, in training order. Skips those with no words."""
    return curriculum.build_training_order(
        docs,
        curriculum.assign_schedules_round_robin(docs, SCHEDULES),
        position=position,
    )


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Replace text with ``token_ids`` and flag whether they decode back to the original. Null text yields no ids."""
    round_trip = default_tokenizer(spark).round_trip("text")
    return docs.select(
        "doc_id",
        "lang",
        "source",
        round_trip["ids"].alias("token_ids"),
        size(round_trip["ids"]).cast("long").alias("n_tokens"),
        (round_trip["decoded"].cast("string") == coalesce("text", lit(""))).alias(
            "decodes"
        ),
        *keep,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return rows in training order with their ``position``.

    ``position`` is training progress from 0 to 1; sorting by it and ``doc_id`` restores the order. The cleaning
    stages are materialized as Parquet in the shared directory. Spark does not preserve row order when reading
    files back, so nothing is materialized after mixing.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-2]:
        docs = materialize(stage(spark, docs, sf_dir))
    return encode_tokens(
        spark,
        mix_sources(spark, docs, sf_dir, position="position"),
        sf_dir,
        keep=("position",),
    )


def write_token_files(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the output of :func:`run` to a new directory. Reading the files in name order gives the training order."""
    run(spark, sf_dir).write.parquet(output_dir)


if __name__ == "__main__":
    write_token_files(build_session(), *sys.argv[1:])
