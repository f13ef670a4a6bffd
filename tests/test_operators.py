"""Check the table-agnostic operators against standard window functions and plain Python references."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, least, lit, nullif

from stockproof.operators import narrowing
from stockproof.operators.changes import apply_changes
from stockproof.operators.integrity import (
    audit_parent_child,
    find_childless_parents,
    find_orphans,
)
from stockproof.operators.joins import (
    join_group_summary,
    join_evidence,
    filter_by_ids,
    with_labels,
)
from stockproof.operators.membership import BloomFilter, required_block_count
from stockproof.operators.narrowing import prefilter_by_ids
from stockproof.operators.ordered import (
    RunningAggregate,
    order_by_date_and_id,
    lower_median,
    with_row_numbers,
    collect_ordered_lists,
    position,
    with_running_aggregates,
)
from stockproof.workspace import materialize
from tests.support import rows, values


@pytest.fixture(scope="module")
def scattered(spark):
    """Build three groups, one with a null key, with unique ids spread over many blocks and sections."""
    rng = random.Random(5)
    ids = {
        rng.choice([-1, 1]) * rng.getrandbits(rng.choice([8, 18, 38, 63]))
        for _ in range(900)
    }
    days = [None, date(1969, 12, 31), date(2024, 1, 1)]
    keys = ["a", "a", "b", None]
    value_choices = [None, *range(-9, 9)]
    data = [
        (rng.choice(keys), rng.choice(days), row_id, rng.choice(value_choices))
        for row_id in ids
    ]
    return materialize(
        spark.createDataFrame(data, "key string, day date, id long, value long")
    )


def test_running_aggregates_match_window_functions(scattered):
    value = col("value")
    actual_df = with_running_aggregates(
        scattered,
        ["key"],
        order_by_date_and_id("day", "id"),
        place=position(),
        total=RunningAggregate(F.sum, value),
        highest_before=RunningAggregate(F.max, col("id"), "before"),
        rest=RunningAggregate(F.sum, value, "after"),
    )
    window = Window.partitionBy("key").orderBy(asc_nulls_last("day"), "id")
    expected_df = scattered.withColumns(
        {
            "place": F.row_number().over(window),
            "total": F.sum(value).over(window),
            "highest_before": F.max("id").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "rest": F.sum(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
        }
    )
    assert rows(actual_df) == rows(expected_df)


@pytest.mark.parametrize("spacing", [1, 30_000, 2**34])
def test_lower_median_is_exact(scattered, spacing):
    non_null_df = scattered.dropna(subset="value").withColumn(
        "value", col("value") * spacing
    )
    groups = defaultdict(list)
    for key, day, value in rows(non_null_df, "key", "day", "value"):
        groups[key, day].append(value)
    medians = lower_median(non_null_df, ["key", "day"], "value")
    expected = [
        (*key, statistics.median_low(group), len(group))
        for key, group in groups.items()
    ]
    assert Counter(rows(medians)) == Counter(expected)


def test_ordered_lists_are_complete_and_in_order(scattered):
    expected = defaultdict(list)
    for key, row_id in rows(scattered, "key", "id"):
        expected[key].append(row_id)
    assert (
        dict(rows(collect_ordered_lists(scattered, ["key"], "id", "id", "ids")))
        == expected
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_numbers(session.range(500), [desc("id")], "place")
    assert rows(numbered_df) == [
        (row_number, 500 - row_number) for row_number in range(1, 501)
    ]


@pytest.fixture(scope="module")
def family(spark):
    parents = spark.createDataFrame(
        [(1, 5), (2, 7), (3, 1), (4, None)], "id long, total long"
    )
    children = spark.createDataFrame(
        [(1, 2), (1, 3), (2, 1), (4, 1), (9, 4), (None, 6)], "parent long, amount long"
    )
    return materialize(parents), materialize(children)


def test_null_foreign_key_is_orphan_and_matches_no_parent(family):
    parents, children = family
    parents_with_null_and_duplicates = parents.union(parents).union(
        children.filter("parent IS NULL")
    )
    assert values(
        find_orphans(children, "parent", parents_with_null_and_duplicates, "id"),
        "parent",
    ) == [9, None]
    assert values(find_childless_parents(parents, "id", children, "parent"), "id") == [
        3
    ]


def test_parent_child_audit_supports_arbitrary_schemas(family):
    findings = audit_parent_child(
        *family,
        parent_key="id",
        child_key="parent",
        parent_amount="total",
        child_amount="amount",
    )
    assert rows(findings) == [
        (2, "total_differs", 1, 7, 1, -6),
        (3, "no_children", 0, 1, None, None),
        (9, "no_parent", 1, None, 4, None),
        (None, "no_parent", 1, None, 6, None),
    ]


def test_join_group_summary_is_null_safe(family):
    _, children = family
    joined_df = join_group_summary(
        children, children.groupBy("parent").count(), "parent"
    )
    assert rows(joined_df, "parent", "count") == [
        (1, 2),
        (1, 2),
        (2, 1),
        (4, 1),
        (9, 1),
        (None, 1),
    ]


def test_prefilter_prunes_large_table_without_dropping_matches(cluster_like):
    table = cluster_like.range(-50_000, 50_000).withColumn("label", col("id") * 2)
    ids_df = cluster_like.createDataFrame(
        [(-7,), (3,), (3,), (None,), (99_999,)], "id int"
    )
    assert {-7, 3} <= set(values(prefilter_by_ids(table, "id", ids_df), "id"))
    assert prefilter_by_ids(table, "id", ids_df).count() < 5
    assert prefilter_by_ids(table, "id", ids_df.filter("id IS NULL")).isEmpty()
    assert values(filter_by_ids(table, "id", ids_df), "id") == [-7, 3]
    assert rows(with_labels(ids_df, table)) == [
        (-7, -14),
        (3, 6),
        (3, 6),
        (99_999, None),
        (None, None),
    ]


def test_prefilter_has_no_false_negatives_on_bitmap_collisions(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(narrowing, "BITMAP_BITS", 10_007)
    table = cluster_like.range(-50_000, 50_000)
    ids_df = cluster_like.range(49_000, 50_000).union(
        cluster_like.range(-50_000, 0, 1500)
    )
    candidate_ids = values(prefilter_by_ids(table, "id", ids_df), "id")
    assert (
        set(values(ids_df, "id")) < set(candidate_ids) and len(candidate_ids) < 12_000
    )


def test_salted_evidence_join_matches_left_join(cluster_like):
    findings = cluster_like.range(900).withColumn(
        "key", nullif(least(col("id"), lit(3)), lit(0))
    )
    notes = [(3, "a"), (3, "a"), (3, "b"), (2, "c"), (None, "d")]
    evidence = cluster_like.createDataFrame(notes, "key long, note string")
    assert rows(join_evidence(findings, evidence, ["key"], "id")) == rows(
        findings.join(evidence, "key", "left")
    )


def test_apply_changes_uses_highest_change_id_per_key(spark):
    table = spark.createDataFrame(
        [(1, "kept"), (2, "old"), (3, "old")], "id long, text string"
    )
    log = [
        (5, "update", 2, None),
        (4, "delete", 2, "old"),
        (6, "delete", 3, "old"),
        (7, "delete", 8, "never there"),
        (8, "update", 9, "new"),
    ]
    changes = spark.createDataFrame(
        log * 2, "change_id long, op string, id long, text string"
    )
    assert rows(apply_changes(table, changes, "id")) == [
        (1, "kept"),
        (2, None),
        (9, "new"),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter(["id"], required_block_count(50_000))
    absent = values(
        bloom.surely_not_in(
            spark.range(100_000), materialize(bloom.blocks_of(spark.range(50_000)))
        ),
        "id",
    )
    assert absent[0] >= 50_000
    assert len(absent) > 50_000 * 0.998
