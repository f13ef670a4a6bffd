"""Mix data sources using weights that change over the course of training.

A *schedule* is a piecewise linear function giving a source's weight at evenly spaced knots from the start of training
(0) to the end (1). Its integral determines the source's share of the word budget, and its cumulative integral gives
the demand for words up to each position. A source's documents are shuffled with a seed and repeated for each epoch.
Each copy is assigned the position at which cumulative demand reaches its midpoint.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    col,
    concat,
    element_at,
    explode,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stockproof.functions.numeric import zero_if_null
from stockproof.llm.batches import (
    flatten,
    is_whitespace,
    find_marked_runs,
    apply_text_udf,
)
from stockproof.operators.joins import join_group_summary
from stockproof.workspace import materialize

# Approximate maximum number of documents per hash range of a source. There are also enough ranges to occupy every task.
ROWS_PER_RANGE = 20_000


@dataclass(frozen=True)
class MixtureConfig:
    """Sample ``volume`` times the corpus word count, with at most ``max_epochs`` passes over any source."""

    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        data, bounds = flatten(texts)
        return pa.array(
            np.diff(
                np.searchsorted(
                    find_marked_runs(~is_whitespace(data), bounds)[0], bounds
                )
            )
        )

    return apply_text_udf(count_words, "long", text)


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign a ``schedule`` to each distinct ``source`` round-robin, in code point order with nulls last."""
    schedule_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(schedules)
    schedule_array = lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("schedule", schedule_array[schedule_index])
    )


def assign_positions(
    docs: DataFrame,
    schedules: DataFrame,
    cfg: MixtureConfig = MixtureConfig(),
    stretch_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and the ``positions`` of the row's copies.

    ``schedules`` has one row per ``source``, whose ``schedule`` lists one or more non-negative weights. A source's
    shortfall is redistributed among the others by weight. Documents are never split or truncated, so a source
    misses its target by at most half a document. Results are deterministic regardless of input partitioning.

    Null is treated as a regular source, and a source without a schedule has target 0. Null or empty text has size 0 and
    no positions. Rows with duplicate or null ids get separate positions. Columns with the same names are overwritten.
    """
    positioned = _compute_positions(docs, schedules, cfg, stretch_rows)
    added_cols = positioned.drop("row").columns
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return positioned.select(*passthrough_cols, *added_cols)


def build_training_order(
    docs: DataFrame,
    schedules: DataFrame,
    cfg: MixtureConfig = MixtureConfig(),
    position: str | None = "position",
) -> DataFrame:
    """Return one row per copy sampled by :func:`assign_positions`, globally sorted by position and then by id.

    ``position`` names the column to add or replace. If it is ``None``, the input columns are returned unchanged.
    """
    copies = _compute_positions(docs, schedules, cfg, ROWS_PER_RANGE).select(
        "row", explode("positions").alias("position")
    )
    row = col("row").withField(position, col("position")) if position else col("row")
    return (
        copies.orderBy("position", "row.doc_id")
        .select(row.alias("row"))
        .select("row.*")
    )


def _compute_positions(
    docs: DataFrame, schedules: DataFrame, cfg: MixtureConfig, stretch_rows: int
) -> DataFrame:
    """Return the columns added by :func:`assign_positions`, with the input columns nested in a ``row`` struct."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(docs.count() // stretch_rows, num_partitions).bit_length() + 1
    range_key = struct("source", shiftright("draw", 64 - range_bits).alias("number"))

    # Carry input columns under temporary aliases instead of in one struct, so Spark can prune the unused ones.
    alias_to_name = {f"own_{index}": name for index, name in enumerate(docs.columns)}
    hashed_docs = docs.select(
        "*", "source", word_count("text"), xxhash64(lit(cfg.seed), "doc_id", "text")
    )
    hashed_docs = hashed_docs.toDF(*alias_to_name, "source", "size", "draw").withColumn(
        "stretch", range_key
    )

    range_sizes = materialize(
        hashed_docs.groupBy("stretch").agg(F.sum("size").alias("size"))
    ).select("stretch.source", "*")
    sources = _with_targets(
        range_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        schedules,
        cfg,
    )
    range_offset = _exclusive_cumsum(
        "size", Window.partitionBy("source").orderBy("stretch")
    )
    ranges = join_group_summary(
        range_sizes.withColumn("before", range_offset), sources, "source"
    ).drop("source", "size")

    docs_with_midpoints = hashed_docs.join(materialize(ranges), "stretch").withColumn(
        "middle",
        col("before")
        + _exclusive_cumsum("size", Window.partitionBy("stretch").orderBy("draw"))
        + col("size") / 2,
    )
    epoch_midpoints = array(
        *(col("middle") + epoch * col("source_size") for epoch in range(cfg.max_epochs))
    )
    sampled_midpoints = F.filter(
        epoch_midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
    )
    positions = transform(
        sampled_midpoints, lambda midpoint: _demand_quantile(midpoint / col("target"))
    )
    row = struct(*(col(alias).alias(name) for alias, name in alias_to_name.items()))
    return docs_with_midpoints.select(
        row.alias("row"), "size", "source_size", "target", positions.alias("positions")
    )


def _exclusive_cumsum(column: Column | str, window: Window) -> Column:
    return zero_if_null(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _with_targets(
    sources: DataFrame, schedules: DataFrame, cfg: MixtureConfig
) -> DataFrame:
    """Integrate the schedules into cumulative ``demand`` at each knot, and allocate the word budget by water-filling.

    Sources are exhausted in order of capacity per unit weight. Each prefix of exhausted sources gives a candidate level
    of words per unit weight for the remaining ones, and the actual level is the maximum of these candidates.
    """
    knots = when(size("schedule") > 1, col("schedule")).otherwise(
        concat("schedule", "schedule")
    )
    schedule = col("schedule")

    def integrate_up_to(knot: Column) -> Column:
        weight_sum = aggregate(
            F.slice(schedule, 1, knot + 1), lit(0.0), lambda acc, weight: acc + weight
        )
        return weight_sum - (schedule[0] + schedule[knot]) / 2

    integrated = schedules.select(
        "source", knots.cast("array<double>").alias("schedule")
    ).withColumn("demand", transform(schedule, lambda _, knot: integrate_up_to(knot)))
    weight = zero_if_null(element_at("demand", -1) / (size(schedule) - 1))
    capacity = when(weight > 0, col("source_size") * float(cfg.max_epochs)).otherwise(
        0.0
    )
    exhaustion_window = Window.orderBy(try_divide(capacity, weight), "source")
    full_window = exhaustion_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(
        full_window
    ) * cfg.volume - _exclusive_cumsum(capacity, exhaustion_window)
    remaining_weight = F.sum(weight).over(full_window) - _exclusive_cumsum(
        weight, exhaustion_window
    )
    source_levels = join_group_summary(sources, integrated, "source").withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    return source_levels.withColumn(
        "target", least(capacity, F.max("level").over(full_window) * weight)
    ).drop("level")


def _demand_quantile(fraction: Column) -> Column:
    """Return the position where a source's demand, which is quadratic between knots, reaches ``fraction`` of its total."""
    schedule = col("schedule")
    demand = col("demand")
    target_area = fraction * element_at(demand, -1)
    knot = size(F.filter(demand, lambda knot_demand: knot_demand < target_area)) - 1
    remaining_area = target_area - demand[knot]
    weight = schedule[knot]
    weight_at_quantile = sqrt(
        greatest(
            weight * weight + 2 * (schedule[knot + 1] - weight) * remaining_area,
            lit(0.0),
        )
    )
    return (knot + 2 * remaining_area / (weight + weight_at_quantile)) / (
        size(schedule) - 1
    )
