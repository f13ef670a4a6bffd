"""Test token IDs against ``tiktoken``, offsets against ``tokenizers``, and lossless round-trip decoding."""

import base64
import hashlib
import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from stockproof.llm import queries
from stockproof.llm.byte_bpe import SPLIT_PATTERN, _split_words, tokenizer_from_ranks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_last,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def ranks_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY_FILE


@pytest.fixture(scope="module")
def independent(ranks_path) -> tiktoken.Encoding:
    lines = map(bytes.split, ranks_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "independent", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.default_tokenizer(spark)


@pytest.fixture(scope="module")
def tricky_texts() -> list[str | None]:
    rng = random.Random(1)
    parts = [
        *"   \n\n\t\r\x0b\x1c\x7f\x85\xa0᠎ 　'''.,!_-09",
        "s",
        "ll",
        "re",
        "The",
        "é",
        "漢",
        "🙂",
        "²",
        "́",
    ]
    fuzz_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(4000)
    ]
    return [*EDGE_CASE_TEXTS, *fuzz_texts, "<|endoftext|>"]


def test_round_trip_query_matches_tiktoken(
    spark, folder_of, sample, tricky_texts, independent
):
    def expected_row(doc: dict) -> tuple:
        text = doc.get("text") or ""
        ids = independent.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(content).hexdigest() for content in (packed, text.encode())
        )
        return doc.get("doc_id"), len(ids), *digests

    unicode_text = "".join(
        f"{chr(code)}'s" for code in range(1, 0x20000, 5) if not 0xD800 <= code < 0xE000
    )
    docs = (
        sample[:200] * 2
        + documents(
            [*tricky_texts, unicode_text, random_text(random.Random(2), 50_000)], 5000
        )
        + [{}]
    )
    assert rows(
        queries.token_round_trip(spark, folder_of(documents=docs))
    ) == sort_nulls_last(map(expected_row, docs))


def test_encoding_matches_tiktoken_for_all_whitespace_between_scripts(
    docs_of, tokenizer, independent
):
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e",
        "\u200b",
        "",
    ]
    affixes = ["a", ".", "'s", "я", "漢", "—", ""]
    parts = product(affixes, ["", " ", "\n"], whitespace, ["", " ", "\n"], affixes)
    encoded = rows(
        docs_of(documents(list(map("".join, parts)))).select(
            "doc_id", "text", tokenizer.encode("text")
        )
    )
    assert [
        text for _, text, ids in encoded if ids != independent.encode_ordinary(text)
    ] == []


def test_long_non_ascii_text_is_pretokenized_into_words():
    words, _ = _split_words(pa.array(["слово λέξη كلمة 漢字\nこれ " * 10_000]))
    assert set(words.to_pylist()) == {
        "слово",
        " слово",
        " λέξη",
        " كلمة",
        " 漢字",
        "\n",
        "これ",
        "これ ",
    }


def test_offsets_match_tokenizers_library(docs_of, tokenizer, tricky_texts, ranks_path):
    reference = tokenizer_from_ranks(ranks_path)
    docs_df = with_conflicting_columns(docs_of(documents(tricky_texts)), "ids")
    for _, text, offsets in rows(
        docs_df.select("doc_id", "text", tokenizer.offsets(tokenizer.encode("text")))
    ):
        assert [(span["start"], span["end"]) for span in offsets] == reference.encode(
            text or ""
        ).offsets


def test_decode_joins_multi_token_characters_and_replaces_invalid_ones(
    spark, tokenizer, independent
):
    ids = independent.encode_ordinary("a𓀀")
    assert len(ids) > 2
    id_lists = list(enumerate([ids, ids[:-1], None, [], [ids[0], None, -1, 10**6]]))
    decoded_df = (
        spark.createDataFrame(id_lists, "n int, ids array<int>")
        .coalesce(1)
        .select("n", tokenizer.decode("ids"))
    )
    assert [text for _, text in rows(decoded_df)] == ["a𓀀", "a�", "", "", "a���"]


def test_round_trip_handles_empty_input_and_empty_texts(docs_of, tokenizer):
    for texts in ([], [None, ""]):
        decoded_df = docs_of(documents(texts)).select(
            tokenizer.decode(tokenizer.encode("text"))
        )
        assert rows(decoded_df) == [("",)] * len(texts)
