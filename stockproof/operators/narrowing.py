"""Prefilters that avoid shuffling a large table when only a few of its rows are needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    first,
    lit,
    pmod,
    shiftright,
    struct,
)
from pyspark.sql.types import IntegralType

# Bitmap size in bits (at most 2**21 64-bit words). Prime, so that strided ids spread across all bits.
BITMAP_BITS = 134_217_689


def select_ids(wanted: DataFrame, key: str) -> DataFrame:
    """Select the non-null ``key`` values from ``wanted``. If ``key`` is absent, rename its only column to ``key``."""
    return (wanted.select(key) if key in wanted.columns else wanted.toDF(key)).filter(
        col(key).isNotNull()
    )


def prefilter_by_ids(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Prefilter ``df`` during the scan, before a join with the integer ids from :func:`select_ids`.

    Keeps every row whose ``key`` is in ``wanted``, plus false positives from collisions in the broadcast bitmap, so
    the join is still required. The plan is lazy and independent of data size. It evaluates ``wanted`` one extra time.
    """
    return df.join(*_build_bitmap(key, wanted), "left_semi")


def split_by_prefilter(
    df: DataFrame, key: str, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass :func:`prefilter_by_ids` and rows that cannot match ``wanted``.

    The latter can skip the join. Each row is in exactly one result; for non-integer keys, all rows are in the first.
    """
    ids_df = select_ids(wanted, key)
    if not all(
        isinstance(side.select(key).schema[0].dataType, IntegralType)
        for side in (df, ids_df)
    ):
        return df, df.limit(0)
    bitmap_df, is_bit_set = _build_bitmap(key, ids_df)
    return df.join(bitmap_df, is_bit_set, "left_semi"), df.join(
        bitmap_df, is_bit_set, "left_anti"
    )


def _build_bitmap(key: str, wanted: DataFrame) -> tuple[DataFrame, Column]:
    bit_pos = pmod(col(key).cast("long"), lit(BITMAP_BITS))
    word = shiftright(bit_pos, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_pos % 64).cast("int"))
    bitmap_df = (
        select_ids(wanted, key)
        .groupBy(word.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    is_bit_set = (word == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    return broadcast(bitmap_df), is_bit_set


def filter_from_min_id(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Keep rows at or above the minimum id in ``wanted``. Ids increase over time, so older files are skipped."""
    return df.filter(col(key) >= select_ids(wanted, key).agg(F.min(key)).scalar())


def with_shared_shuffle(rows: DataFrame) -> DataFrame:
    """Return the same rows through one shuffle that all consumers in a plan reuse. The first column must be unique.

    Without the shuffle, each consumer would push its filters and projections down into a separate scan.
    """
    return (
        rows.groupBy(rows.columns[0])
        .agg(first(struct("*")).alias("row"))
        .select("row.*")
    )
