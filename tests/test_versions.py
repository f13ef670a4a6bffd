"""Tests that VersionHistory restores every nightly snapshot and stores only changed rows."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from stockproof import Store, VersionHistory
from stockproof.operators.changes import apply_changes
from tests.support import (
    rows,
    count_scanned_rows,
    count_shuffled_rows,
    stopping_before_publication,
)

SNAPSHOTS = {
    date(2024, 2, 1): [(1, "same"), (2, "a"), (3, None), (4, "goes")],
    date(2024, 2, 2): [(1, "same"), (2, "a "), (3, None)],
    date(2024, 2, 3): [(1, "same"), (2, "a"), (3, ""), (4, "goes")],
}
FIRST, SECOND, THIRD = SNAPSHOTS


def test_tracks_updates_deletes_and_reinserts_across_failures_and_reruns(
    spark, tmp_path
):
    def merge_snapshot(snapshot_date: date, records: list[tuple]) -> VersionHistory:
        history = VersionHistory(Store(spark, str(tmp_path)))
        history.merge(
            snapshot_date,
            {
                "notes": spark.createDataFrame(
                    records, "id long, text string"
                ).coalesce(1)
            },
        )
        return history

    merge_snapshot(FIRST, SNAPSHOTS[FIRST])
    merge_snapshot(SECOND, [(9, "replaced by the rerun")])
    merge_snapshot(SECOND, SNAPSHOTS[SECOND])
    with stopping_before_publication():
        merge_snapshot(THIRD, [])
    merge_snapshot(THIRD, SNAPSHOTS[THIRD])
    history = merge_snapshot(THIRD, SNAPSHOTS[THIRD])

    assert rows(
        history.versions("notes"), "id", "valid_from", "valid_to", "ended_by"
    ) == [
        (1, FIRST, None, None),
        (2, FIRST, SECOND, "edit"),
        (2, SECOND, THIRD, "edit"),
        (2, THIRD, None, None),
        (3, FIRST, THIRD, "edit"),
        (3, THIRD, None, None),
        (4, FIRST, SECOND, "delete"),
        (4, THIRD, None, None),
    ]
    assert history.store.read("notes").count() == 9
    assert {
        snapshot_date: rows(history.restore("notes", snapshot_date))
        for snapshot_date in history.nights
    } == SNAPSHOTS
    with pytest.raises(ValueError, match="has moved on"):
        merge_snapshot(SECOND, [])


def test_merge_with_few_changes_shuffles_few_rows(cluster_like):
    num_rows = 40_000
    history = VersionHistory(Store(cluster_like))
    base_df = cluster_like.range(0, 100 * num_rows, 100, 2).withColumn(
        "text", lit("same")
    )
    changes = [
        (1, "update", 700, "edited"),
        (2, "delete", 90_000, None),
        (3, "insert", -5, "new"),
    ]
    updated_df = apply_changes(
        base_df,
        cluster_like.createDataFrame(changes, ["change_id", "op", "id", "text"]),
        "id",
    )
    history.merge(FIRST, {"notes": base_df})

    assert (
        count_shuffled_rows(
            cluster_like, lambda: history.merge(SECOND, {"notes": updated_df})
        )
        < num_rows / 3
    )
    assert count_shuffled_rows(cluster_like, history.versions("notes").toArrow) < 100
    assert rows(history.restore("notes", FIRST)) == rows(base_df)
    assert set(rows(history.restore("notes", SECOND))) ^ set(rows(base_df)) == {
        (-5, "new"),
        (700, "same"),
        (700, "edited"),
        (90_000, "same"),
    }


def test_merge_scans_history_three_times_and_snapshot_twice(cluster_like):
    num_rows, store = 10_000, Store(cluster_like)

    def merge_snapshot(snapshot_date: date) -> None:
        text_col = when(col("id") == snapshot_date.day, "edited").otherwise("same")
        VersionHistory(store.reopened()).merge(
            snapshot_date,
            {"notes": cluster_like.range(num_rows).withColumn("text", text_col)},
        )

    merge_snapshot(FIRST)
    merge_snapshot(SECOND)
    assert (
        count_scanned_rows(cluster_like, lambda: merge_snapshot(THIRD)) < 5.1 * num_rows
    )


def test_merge_handles_null_ids_duplicate_ids_and_empty_snapshot(spark):
    unchanged_rows = [(None, "no id"), (1, "twice"), (1, "twice"), (3, None)]
    history = VersionHistory(Store(spark))
    for snapshot_date, records in {
        FIRST: [*unchanged_rows, (2, "a")],
        SECOND: [*unchanged_rows, (2, "b"), (2, "c")],
        THIRD: [],
    }.items():
        history.merge(
            snapshot_date,
            {
                "notes": spark.createDataFrame(
                    records, "id long, text string"
                ).coalesce(1)
            },
        )

    # Each row with a duplicate id closes all versions of that id, and a row with a null id is never closed.
    assert rows(history.versions("notes")) == [
        *[(1, "twice", FIRST, THIRD, "delete")] * 4,
        *[(2, "a", FIRST, SECOND, "edit")] * 2,
        *[(2, "b", SECOND, THIRD, "delete")] * 2,
        *[(2, "c", SECOND, THIRD, "delete")] * 2,
        (3, None, FIRST, THIRD, "delete"),
        (None, "no id", FIRST, None, None),
        (None, "no id", SECOND, None, None),
    ]


@pytest.mark.parametrize(
    ("id_type", "ids"), [("long", [-(2**63), 2**63 - 1]), ("string", ["a", "b"])]
)
def test_swapped_values_are_detected_as_edits(spark, id_type, ids):
    snapshots = {
        FIRST: {
            "columns": [(1, None, [])],
            "items": [(1, 1, [1, None])],
            "rows": [(1, 1, []), (2, 2, [])],
        },
        SECOND: {
            "columns": [(None, 1, [])],
            "items": [(1, 1, [None, 1])],
            "rows": [(2, 2, []), (1, 1, [])],
        },
    }
    history = VersionHistory(Store(spark))
    schema = f"id {id_type}, a long, b long, c array<long>"
    for snapshot_date, tables in snapshots.items():
        table_rows = {
            name: [(key, *row) for key, row in zip(ids, table)]
            for name, table in tables.items()
        }
        history.merge(
            snapshot_date,
            {
                name: spark.createDataFrame(table_rows[name], schema).coalesce(1)
                for name in table_rows
            },
        )
        assert {
            name: rows(history.restore(name, snapshot_date)) for name in table_rows
        } == table_rows
