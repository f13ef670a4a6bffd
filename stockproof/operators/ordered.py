"""Order-dependent operators that scale to groups of any size.

A window function sorts each group in a single task, and one lot or product can account for a third of a ledger.
These operators split each group into blocks along its sort order. Blocks are processed independently, and only
one summary row per block is passed to the next stage.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    unix_date,
)

from stockproof.functions.numeric import as_column, zero_if_null
from stockproof.operators.joins import join_group_summary
from stockproof.workspace import materialize

# A block spans 2**16 consecutive ids and a section spans 2**20 blocks, which bounds window partition size.
BLOCK_BITS = 16
SECTION_BITS = 20

# monotonically_increasing_id stores the partition id above this many low bits.
_ROW_BITS = 33
_NULL_DAY_SENTINEL = 2**31 - 1


@dataclass(frozen=True)
class Ordering:
    """A total order within a group, with ``blocks`` that split it into contiguous ranges, from coarsest to finest."""

    columns: Sequence[Column]
    blocks: Sequence[Column]


def order_by_id(
    id_col: Column | str, *tie_breakers: str, block_bits: int = BLOCK_BITS
) -> Ordering:
    """Build an ascending ordering on an integer column. Only a few rows per group may share a value."""
    blocks = [
        shiftright(id_col, block_bits + SECTION_BITS),
        shiftright(id_col, block_bits),
    ]
    return Ordering([as_column(id_col), *map(col, tie_breakers)], blocks)


def order_by_date_and_id(date_col: str, id_col: str, *tie_breakers: str) -> Ordering:
    """Build an ascending ordering by date (nulls last), then by id as in :func:`order_by_id`."""
    epoch_day = coalesce(unix_date(date_col), lit(_NULL_DAY_SENTINEL))
    id_ordering = order_by_id(id_col, *tie_breakers)
    section, block = id_ordering.blocks
    return Ordering(
        [epoch_day, *id_ordering.columns], [struct(epoch_day, section), block]
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``F.sum``, ``F.min`` or ``F.max`` over the rows through, before or after the current row."""

    combine: Callable[[str], Column]
    value: Column
    over: Literal["through", "before", "after"] = "through"


def position() -> RunningAggregate:
    """Return a running aggregate for the 1-based row number within a group."""
    return RunningAggregate(F.sum, lit(1))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    ordering: Ordering,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, equivalent to a window partitioned by ``keys``. An empty frame yields null."""
    block_cols = {
        f"_block_{level}": block for level, block in enumerate(ordering.blocks)
    }
    order_cols = {f"_order_{i}": column for i, column in enumerate(ordering.columns)}
    value_cols = {name: aggregate.value for name, aggregate in aggregates.items()}
    scanned = _blockwise_prefix_scan(
        df.withColumns(block_cols | order_cols | value_cols),
        keys,
        list(block_cols),
        list(order_cols),
        aggregates,
    )
    return scanned.drop(*block_cols, *order_cols)


def _blockwise_prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: list[str],
    order_cols: list[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute window aggregates per block, seeding each block with a carry-in row that summarises the other blocks."""
    df = df.withColumn("_own", lit(True))
    if block_cols:
        summaries = df.groupBy(*keys, *block_cols).agg(
            *(
                aggregate.combine(name).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
        exclusive_aggregates = {
            name: (
                replace(aggregate, over="before")
                if aggregate.over == "through"
                else aggregate
            )
            for name, aggregate in aggregates.items()
        }
        carry_in = _blockwise_prefix_scan(
            summaries, keys, block_cols[:-1], block_cols[-1:], exclusive_aggregates
        )
        df = df.unionByName(
            carry_in.withColumn("_own", lit(False)), allowMissingColumns=True
        )

    def apply_window(name: str, aggregate: RunningAggregate) -> Column:
        direction = desc if aggregate.over == "after" else asc
        window = Window.partitionBy(*keys, *block_cols).orderBy(
            "_own", *map(direction, order_cols)
        )
        frame_end = Window.currentRow if aggregate.over == "through" else -1
        return aggregate.combine(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    results = {
        name: apply_window(name, aggregate) for name, aggregate in aggregates.items()
    }
    return df.withColumns(results).filter("_own").drop("_own")


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` and ``size``, using the lower middle value for even-sized groups.

    ``value_col`` must be a non-null integer or decimal column. To avoid a full sort, the first scan counts rows
    per block of values, and the second processes only the block that contains the median.
    """
    scale = getattr(df.schema[value_col].dataType, "scale", 0)
    block = shiftright((col(value_col) * 10**scale).cast("long"), BLOCK_BITS)
    bucketed = df.select(*keys, value_col, block.alias("_block"))
    count = col("count")
    block_counts = with_running_aggregates(
        bucketed.groupBy(*keys, "_block").count(),
        keys,
        Ordering([col("_block")], [shiftright("_block", SECTION_BITS)]),
        before=RunningAggregate(F.sum, count, "before"),
        after=RunningAggregate(F.sum, count, "after"),
    )
    group_size = zero_if_null("before") + count + zero_if_null("after")
    rank_in_block = shiftright(group_size + 1, 1) - zero_if_null("before")
    median_blocks = block_counts.filter(rank_in_block.between(1, count)).select(
        *keys, "_block", rank_in_block.alias("_place"), group_size.alias("size")
    )
    return (
        join_group_summary(
            bucketed, materialize(median_blocks), [*keys, "_block"], "inner"
        )
        .groupBy(*keys, "_place", "size", value_col)
        .count()
        .withColumn(
            "_through", F.sum(count).over(Window.partitionBy(*keys).orderBy(value_col))
        )
        .filter(col("_place").between(col("_through") - count + 1, col("_through")))
        .select(*keys, col(value_col).alias("median"), "size")
    )


def collect_ordered_lists(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Collect ``value_col`` into one array per group, in ascending order of ``order_col``.

    Blocks are collected and sorted independently, so the final step only concatenates sorted chunks. Each array
    is a single value and must fit in one task; keep long lists as rows if the consumer allows it.
    """
    sorted_items = sort_array(
        collect_list(
            struct(col(order_col).alias("number"), col(value_col).alias("value"))
        )
    )
    chunks = df.groupBy(*keys, shiftright(order_col, BLOCK_BITS).alias("block")).agg(
        sorted_items["value"].alias("piece")
    )
    sorted_chunks = sort_array(collect_list(struct("block", "piece")))
    return chunks.groupBy(*keys).agg(flatten(sorted_chunks["piece"]).alias(output_col))


def with_row_numbers(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1, in the total order given by ``order_cols``.

    The sort is range-partitioned and materialized so that task retries cannot change partition boundaries. Each
    partition then only needs its row offset, which comes from a lookup table with one row per partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumn("_place", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_part", shiftright("_place", _ROW_BITS))
    preceding_window = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = zero_if_null(F.sum("count").over(preceding_window)) - shiftleft(
        "_part", _ROW_BITS
    )
    partition_offsets = (
        sorted_df.groupBy("_part").count().select("_part", offset.alias("_shift"))
    )
    row_number = col("_place") + col("_shift") + 1
    return sorted_df.join(broadcast(partition_offsets), "_part").select(
        row_number.alias(output_col), *df.columns
    )
