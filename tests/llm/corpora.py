"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import Rows

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !?",
    "\0\0",
    "żółć 漢字 🙂🙂   İß",
    "z" * 3000,
    "ab " * 900,
]


def write_corpus(folder: Path, tables: Mapping[str, Rows]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def documents(texts: Iterable[str | None], first_id: int = 0, **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(texts, first_id)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(names, lit("mine")))


def sort_nulls_last(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls last, matching the order returned by ``rows``."""
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])
