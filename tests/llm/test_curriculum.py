"""Test source targets against iterative redistribution, and positions against the schedule integrals."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from stockproof.llm import queries
from stockproof.llm.curriculum import (
    MixtureConfig,
    assign_positions,
    build_training_order,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows


def redistributed_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, target in targets.items() if target > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def test_each_source_is_within_half_a_document_of_its_target(spark, folder_of, sample):
    docs = (
        sample
        + documents([*EDGE_CASE_TEXTS, "w " * 100_000], 5000, source=None)
        + documents([None], 6000, source="É")
    )
    docs += [{"doc_id": None, "text": "no id", "source": "Zed"}, sample[0]]
    doc_sizes = {
        doc["doc_id"]: len(re.findall(r"[^ \t-\r]+", doc["text"] or "")) for doc in docs
    }
    sources = {doc["doc_id"]: doc["source"] for doc in docs}
    source_sizes, sampled = Counter(), Counter()
    for doc in docs:
        source_sizes[doc["source"]] += doc_sizes[doc["doc_id"]]
    targets = redistributed_targets(source_sizes)

    mix = rows(
        queries.source_mix(spark, folder_of(documents=docs)),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    )
    assert len(mix) == len(docs)
    for doc_id, *metrics, num_words in mix:
        assert metrics == pytest.approx(
            [doc_sizes[doc_id], source_sizes[sources[doc_id]], targets[sources[doc_id]]]
        )
        assert num_words in (0, doc_sizes[doc_id], 2 * doc_sizes[doc_id])
        sampled[sources[doc_id]] += num_words
    for name, target in targets.items():
        assert (
            abs(sampled[name] - target)
            <= max(doc_sizes[doc_id] for doc_id in doc_sizes if sources[doc_id] == name)
            / 2
        )
    assert (
        0
        < sum(target == 2 * source_sizes[name] for name, target in targets.items())
        < len(targets)
    )


@pytest.fixture(scope="module")
def schedules(spark):
    records = [
        ("fading", [2.0, 0.0]),
        ("late", [0.0, 0.0, 4.0]),
        (None, [1.0]),
        ("absent", [9.0]),
    ]
    return spark.createDataFrame(
        records, "source string, schedule array<double>"
    ).coalesce(1)


@pytest.fixture(scope="module")
def even_docs() -> list[dict]:
    sources = ["fading", "late", None, "unscheduled"]
    return [
        {"doc_id": doc_id, "text": "ten " * 10, "source": sources[doc_id % 4]}
        for doc_id in range(800)
    ]


def test_training_order_follows_source_schedules(docs_of, even_docs, schedules):
    docs_df = with_conflicting_columns(
        docs_of(even_docs), "position", "size", "row", "own", "schedule"
    )
    ordered = build_training_order(
        docs_df, schedules, MixtureConfig(volume=1.125)
    ).collect()
    assert [row.position for row in ordered] == sorted(row.position for row in ordered)
    assert Counter(row.source for row in ordered) == {
        "fading": 300,
        "late": 300,
        None: 300,
    }
    assert {(row.size, row.row, row.own, row.schedule) for row in ordered} == {
        ("mine",) * 4
    }

    cdfs = {
        "fading": lambda t: 2 * t - t * t,
        "late": lambda t: (2 * t - 1) * abs(2 * t - 1),
        None: lambda t: t,
    }
    for source, cdf in cdfs.items():
        source_rows = [row for row in ordered if row.source == source]
        assert [cdf(row.position) for row in source_rows] == pytest.approx(
            [(i + 0.5) / 300 for i in range(300)]
        )
        assert len({row.doc_id for row in source_rows[:200]}) == 200


def test_positions_are_independent_of_row_order_and_source_partitioning(
    docs_of, even_docs, schedules
):
    def collect_positions(records: list[dict], **kwargs) -> list[tuple]:
        return rows(
            assign_positions(
                docs_of(records).withColumn("TARGET", lit(1)), schedules, **kwargs
            )
        )

    assert collect_positions(even_docs) == collect_positions(
        random.Random(1).sample(even_docs, len(even_docs)), stretch_rows=20
    )


def test_empty_input_returns_no_rows(spark, folder_of):
    assert rows(queries.source_mix(spark, folder_of())) == []
