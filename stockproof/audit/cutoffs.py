"""Convert the start date of the nightly audit window into an id cutoff.

Lines can be backdated, but ids increase with entry time. The value check therefore starts from the
first line of the last activity date before the window, and covers everything entered since.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_sub,
    desc,
    every,
    greatest,
    lit,
    struct,
    when,
)

from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.dates import build_calendar
from stockproof.functions.numeric import zero_if_null
from stockproof.operators.joins import union_all
from stockproof.sources.ledger import Ledger


def get_previous_activity_date(line_index: DataFrame, since: date) -> DataFrame:
    """Return one row with ``previous_date``: the latest date before ``since`` that has lines, or null."""
    return line_index.filter(col("line_date") < since).agg(
        F.max("line_date").alias("previous_date")
    )


def get_line_id_cutoff(line_index: DataFrame, since: date) -> DataFrame:
    """Return one row with ``cutoff_line_id``: the minimum id on the previous activity date, or 0 if there is none."""
    first_entry = (
        line_index.filter(col("line_date") < since)
        .orderBy(desc("line_date"), "line_id")
        .limit(1)
    )
    return first_entry.agg(zero_if_null(F.min("line_id")).alias("cutoff_line_id"))


def get_first_entry_per_day(line_index: DataFrame) -> DataFrame:
    """Reduce the index to one row per day, preserving all :func:`get_line_id_cutoff` results. Null ids sort first."""
    first_id = when(every(col("line_id").isNotNull()), F.min("line_id"))
    return line_index.groupBy("line_date").agg(first_id.alias("line_id"))


def get_movement_id_cutoff(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return one row with the cutoff line's first stock movement id (0 if none) and a ``found`` flag."""
    belongs_to_cutoff_line = (
        col("owner_id") == get_line_id_cutoff(ledger.line_index, cfg.since).scalar()
    )
    first_id = zero_if_null(F.min("movement_id"))
    return ledger.movements.filter(rules.is_stock(cfg) & belongs_to_cutoff_line).agg(
        first_id.alias("cutoff_movement_id"), (first_id != 0).alias("found")
    )


def get_line_id_cutoffs(line_index: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Return the line id cutoff for each run date from ``cfg.first_day`` to ``cfg.as_of``, scanning the index once."""
    active_days = (
        line_index.filter(col("line_date") < cfg.since)
        .groupBy("line_date")
        .agg(F.min("line_id").alias("line_id"))
    )
    effective_from = greatest(
        date_add("line_date", cfg.days_back + 1), lit(cfg.first_day)
    )
    candidates = active_days.select(
        effective_from.alias("as_of"), struct("line_date", "line_id").alias("day")
    )
    run_dates = build_calendar(
        line_index.sparkSession, cfg.first_day, cfg.as_of, "as_of"
    )
    daily_candidates = (
        union_all([run_dates, candidates])
        .groupBy("as_of")
        .agg(F.max("day").alias("day"))
    )

    # The unpartitioned window processes only one row per run date, regardless of index size.
    return daily_candidates.withColumn(
        "day", F.max("day").over(Window.orderBy("as_of"))
    ).select(
        "as_of",
        date_sub("as_of", cfg.days_back).alias("since"),
        col("day.line_date").alias("previous_date"),
        zero_if_null("day.line_id").alias("cutoff_line_id"),
    )


def get_movement_id_cutoffs(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Map each run date's line id cutoff to a movement id, as in :func:`get_movement_id_cutoff`."""
    line_cutoffs = get_line_id_cutoffs(ledger.line_index, cfg).select(
        "as_of", "cutoff_line_id"
    )
    stock_movements = ledger.movements.filter(rules.is_stock(cfg)).withColumnRenamed(
        "owner_id", "cutoff_line_id"
    )

    # Both broadcast tables have at most one row per run date.
    first_movements = (
        stock_movements.join(broadcast(line_cutoffs), "cutoff_line_id", "left_semi")
        .groupBy("cutoff_line_id")
        .agg(F.min("movement_id").alias("first_id"))
    )
    first_id = zero_if_null("first_id")
    return line_cutoffs.join(
        broadcast(first_movements), "cutoff_line_id", "left"
    ).select(
        "as_of",
        "cutoff_line_id",
        first_id.alias("cutoff_movement_id"),
        (first_id != 0).alias("found"),
    )
