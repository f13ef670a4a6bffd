"""Queries that run the corpus operators with production settings on the tables in a source folder."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, get, length, sha2, size

from stockproof.llm import (
    curriculum,
    jaccard_join,
    language,
    repeats,
    top_k,
    toxicity,
    web_archives,
)
from stockproof.llm.byte_bpe import ByteBpe
from stockproof.sources.files import literal
from stockproof.workspace import materialize, create_scratch_folder

# Weights at the start, middle and end of training. On average they are 3, 1 and 2, and they always add up to 6.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 0.75, 2.0), (1.5, 2.25, 2.0))

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a source folder."""
    return spark.read.parquet(literal(f"{folder}/{name}.parquet"))


def default_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return ByteBpe(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much is removed per document when 50-byte substrings are kept only in the first document with them."""
    return repeats.deduplicate_substrings(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier chain that predicts low quality, then toxicity."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").withColumn(
        "low_quality", 1 - col("quality")
    )
    scored = toxicity.score_categories(
        docs, toxicity.train_chain(docs, labels, ["low_quality", "toxic"])
    )
    return scored.select(
        "doc_id", (col("p_toxic") >= 0.5).alias("is_toxic"), "p_toxic", "p_low_quality"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join.cluster_near_duplicates(read_table(spark, folder, "documents"))


def archived_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to web archives, read them back and return each page's record metadata."""
    packages = web_archives.write_packages(
        read_table(spark, folder, "pages"), output_dir or create_scratch_folder(spark)
    )
    records = web_archives.read_records(web_archives.read_index(packages))
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    metadata = materialize(
        records.withColumns(payload_columns).drop("payload", "url", "captured_at")
    )
    return web_archives.resolve_revisits(metadata, *payload_columns).select(
        col("page_id").cast("long"),
        *payload_columns,
        "record_type",
        col("refers_to").cast("long"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, and when, ordered by first use."""
    docs = read_table(spark, folder, "documents")
    scheduled = curriculum.assign_positions(
        docs, curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    mix = scheduled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        get("positions", 0).alias("first_position"),
    )
    return mix.orderBy(asc_nulls_last("first_position"), "doc_id")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both results."""
    round_trip = default_tokenizer(spark, tokenizer_dir).round_trip("text", packed=True)
    return read_table(spark, folder, "documents").select(
        "doc_id",
        (length(round_trip["ids"]) / 4).cast("long").alias("n_tokens"),
        sha2(round_trip["ids"], 256).alias("ids_sha256"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 matches by inner product for every hundredth embedding, quantized to steps of 1/1024."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 1024).alias("vector")
    )
    return top_k.top_k_search(vectors.filter(col("vec_id") % 100 == 0), vectors, 10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on all but the 20% marked ``held_out``."""
    held_out = (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = language.train_language_model(docs.filter(~col("held_out")))
    return language.identify_language(docs.drop("lang"), model).drop("text")
