"""End-to-end tests that each stage's output propagates through the corpus pipeline."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import decoders

import corpus_pipeline
from stockproof.llm.byte_bpe import tokenizer_from_ranks
from stockproof.llm.queries import VOCABULARY_FILE, read_table
from stockproof.workspace import materialize
from tests.llm.corpora import documents, edited
from tests.support import rows


def test_each_stage_consumes_previous_stage_output(spark, folder_of, sample, tmp_path):
    rng = random.Random(1)
    words = [
        word
        for doc in sample
        if doc["lang"] == "en"
        for word in doc["text"].split()
        if word.isalpha()
    ]
    article, secret_prefix, long_text, null_id_text = (
        " ".join(rng.choices(words, k=count)) for count in (400, 50, 60_000, 50)
    )
    # The password is a dummy test value.
    injected_texts = [
        article,
        article,
        edited(rng, article, 2),
        f"{secret_prefix} password=not-a-real-password",
        long_text,
    ]
    docs = [doc | {"source": "b"} for doc in sample[:600]] + [{"text": null_id_text}]
    docs += documents([*injected_texts, None, "", "1 2"], 5000, source="a") * 2
    path = Path(folder := folder_of(documents=docs), "documents.parquet")
    table = pq.read_table(path)
    for name in ("score", "row", "size", "position", "token_ids"):
        table = table.append_column(name, pa.repeat("mine", len(table)))
    pq.write_table(table, path)

    current_df = read_table(spark, folder, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.columns == table.column_names
        stage_outputs[name] = stage(spark, current_df, folder)
        current_df = materialize(stage_outputs[name])

    result = rows(current_df, "doc_id", "token_ids", "decodes")
    doc_counts = Counter(doc_id for doc_id, *_ in result)
    injected_counts = {
        doc_id: count
        for doc_id, count in doc_counts.items()
        if doc_id is None or doc_id >= 5000
    }
    assert injected_counts == dict.fromkeys([5000, 5003, 5004, None], 2)
    assert len(doc_counts) > 480 and all(decodes for *_, decodes in result)

    tokenizer = tokenizer_from_ranks(
        Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )
    tokenizer.decoder = decoders.ByteLevel()
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids)
        for doc_id, token_ids, _ in result
        if doc_id in (5003, 5004)
    }
    assert decoded_texts == {
        5003: f"{secret_prefix} password=<SECRET>",
        5004: long_text,
    }

    corpus_pipeline.write_token_files(spark, folder, str(tmp_path / "tokens"))
    written = pa.concat_tables(
        map(pq.read_table, sorted((tmp_path / "tokens").glob("*.parquet")))
    )
    assert (
        written["doc_id"].to_pylist()
        == stage_outputs["source_mix"].toArrow()["doc_id"].to_pylist()
    )


def test_output_is_sorted_by_training_position(spark, folder_of, sample):
    result = corpus_pipeline.run(spark, folder_of(documents=sample[:200])).toArrow()
    sort_keys = list(zip(result["position"].to_pylist(), result["doc_id"].to_pylist()))
    assert sort_keys == sorted(set(sort_keys))
    assert 0 <= sort_keys[0][0] < 0.1 and 0.9 < sort_keys[-1][0] <= 1
    assert len(sort_keys) > len({doc_id for _, doc_id in sort_keys}) > 100


def test_empty_corpus_returns_no_rows(spark, folder_of):
    assert rows(corpus_pipeline.run(spark, folder_of())) == []
