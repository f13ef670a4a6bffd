"""Apply change data capture (CDC) logs, where the highest ``change_id`` determines a row's final state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from stockproof.operators.narrowing import split_by_prefilter

VERSION_COLUMN = "row_version"
DELETED_COLUMN = "is_deleted"


def is_delete() -> Column:
    """Return whether the change is a delete. All other operations are treated as upserts."""
    return col("op") == "delete"


def is_insert() -> Column:
    """Return whether the change was logged as an insert."""
    return col("op") == "insert"


def to_row_versions(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Convert change log entries to row versions with ``columns``, a version number and a delete flag."""
    return changes.select(
        *columns,
        col("change_id").alias(VERSION_COLUMN),
        is_delete().alias(DELETED_COLUMN)
    )


def sortable_version_struct(columns: Sequence[str], keys: Sequence[str]) -> Column:
    """Build a struct that sorts row versions from oldest to newest. Null versions sort first; deletes win ties."""
    return struct(
        VERSION_COLUMN,
        DELETED_COLUMN,
        *(
            name
            for name in columns
            if name not in (*keys, VERSION_COLUMN, DELETED_COLUMN)
        )
    )


def get_latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version of each key, including deletes.

    Uses an aggregate instead of a window so that frequently updated keys are partially aggregated before the shuffle.
    """
    latest = versions.groupBy(*keys).agg(
        F.max(sortable_version_struct(versions.columns, keys)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*versions.columns)


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a change log to a table. Duplicate and out-of-order entries do not affect the result.

    Rows that are not in the log pass through from the scan without a shuffle.
    """
    latest = get_latest_versions(to_row_versions(changes, *table.columns), [key])
    candidates, unaffected = split_by_prefilter(table, key, changes)
    unchanged = unaffected.unionByName(
        candidates.join(changes.select(key).distinct(), key, "left_anti")
    )
    return unchanged.unionByName(
        latest.filter(~col(DELETED_COLUMN)).select(*table.columns)
    )
