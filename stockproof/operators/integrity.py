"""Integrity checks for parent and child tables: orphaned children, childless parents and mismatched totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from stockproof.functions.numeric import difference, round_to, rounded_equal
from stockproof.functions.text import first_matching_case
from stockproof.operators.joins import join_group_summary


def find_orphans(
    children: DataFrame, child_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return children with a null key or no matching parent. Null or duplicate parent keys have no effect."""
    parent_keys = parents.select(col(parent_key).alias(child_key)).dropna().distinct()
    return join_group_summary(children, parent_keys, child_key, "left_anti")


def find_childless_parents(
    parents: DataFrame, parent_key: str, children: DataFrame, child_key: str
) -> DataFrame:
    """Return parents that no child references. Child keys are deduplicated before the shuffle."""
    referenced_keys = children.select(col(child_key).alias(parent_key)).distinct()
    return parents.join(referenced_keys, parent_key, "left_anti")


def aggregate_children(
    children: DataFrame, child_key: str, parent_key: str, **aggregates: Column
) -> DataFrame:
    """Aggregate children to one row per ``parent_key``, so that a hot key does not skew the join to parents."""
    grouped = children.groupBy(col(child_key).alias(parent_key))
    return grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def audit_parent_child(
    parents: DataFrame,
    children: DataFrame,
    *,
    parent_key: str,
    child_key: str,
    parent_amount: Column | str,
    child_amount: Column | str,
    scale: int = 2,
) -> DataFrame:
    """Run all three integrity checks on a header table and its detail table in a single join.

    Returns one row per ``key`` that violates a ``rule`` (``no_children``, ``no_parent`` or ``total_differs``),
    with ``child_count``, ``parent_total``, ``child_total`` and their ``difference``. Totals are compared at
    ``scale`` decimal places, and a null total is not a violation. ``parent_key`` must be unique.
    """
    headers = parents.select(
        col(parent_key).alias("key"),
        round_to(parent_amount, scale).alias("parent_total"),
        lit(True).alias("has_parent"),
    )
    details = aggregate_children(
        children,
        child_key,
        "key",
        child_count=count("*"),
        child_total=round_to(F.sum(child_amount), scale),
    )
    rule = first_matching_case(
        {
            "no_children": col("child_count").isNull(),
            "no_parent": col("has_parent").isNull(),
            "total_differs": ~rounded_equal("child_total", "parent_total", scale),
        }
    )
    return (
        headers.join(details, "key", "full")
        .select(
            "key",
            rule.alias("rule"),
            coalesce("child_count", lit(0)).alias("child_count"),
            "parent_total",
            "child_total",
            difference("child_total", "parent_total", scale).alias("difference"),
        )
        .dropna(subset="rule")
    )
