"""Low-cost approximations of a full audit using sketches, a Bloom filter and sampling, each with a known error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from stockproof.audit.faults import find_unbalanced_lines
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.dates import build_calendar, year_month
from stockproof.functions.numeric import zero_if_null, ratio, wilson_interval
from stockproof.operators.joins import union_all
from stockproof.operators.membership import BloomFilter, required_block_count
from stockproof.sources.ledger import Ledger
from stockproof.sources.store import Store

LOOKBACKS = (3, 7, 30)

# A sketch retains about 2**14 hashes. Counts are exact up to that many ids, with a 0.8% standard error above it.
SKETCH_BITS = 14

OWNER_FILTER_TABLE = "owner_filter"
_OWNER_KEY = ("movement_type", "owner_id")


def daily_summaries(movements: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Count stock movements and build bounded-size sketches of their lot and line ids per ``movement_date``.

    Uses theta sketches, whose union does not depend on the order of the input rows or sketches.
    """
    return (
        movements.filter(rules.is_stock(cfg))
        .dropna(subset="movement_date")
        .groupBy("movement_date")
        .agg(
            count("*").alias("movement_count"),
            theta_sketch_agg("lot_id", SKETCH_BITS).alias("lots"),
            theta_sketch_agg("owner_id", SKETCH_BITS).alias("lines"),
        )
    )


def audit_reach(
    summaries: DataFrame, cfg: AuditConfig, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Estimate movement, lot and line counts per run date and lookback, using only :func:`daily_summaries`."""
    lookback_days = explode(lit(list(lookbacks)))
    run_dates = sequence("movement_date", date_add("movement_date", "lookback_days"))
    window_summaries = (
        summaries.filter(
            col("movement_date").between(
                date_sub(lit(cfg.first_day), max(lookbacks)), cfg.as_of
            )
        )
        .withColumn("lookback_days", lookback_days)
        .withColumn("as_of", explode(run_dates))
        .filter(col("as_of").between(cfg.first_day, cfg.as_of))
    )
    calendar = build_calendar(summaries.sparkSession, cfg.first_day, cfg.as_of, "as_of")

    def estimate_distinct_count(sketch_col: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_col, SKETCH_BITS))

    return (
        union_all(
            [window_summaries, calendar.withColumn("lookback_days", lookback_days)]
        )
        .groupBy("as_of", "lookback_days")
        .agg(
            zero_if_null(F.sum("movement_count")).alias("movement_count"),
            estimate_distinct_count("lots").alias("lot_count"),
            estimate_distinct_count("lines").alias("line_count"),
        )
    )


def store_owner_filter(ledger: Ledger, store: Store, cfg: AuditConfig) -> None:
    """Publish a Bloom filter of all lines and reservation owners, keyed by movement type and owner id."""
    owners = union_all(
        ids.select(lit(movement_type), "*").toDF(*_OWNER_KEY)
        for movement_type, ids in (
            (cfg.stock_type, ledger.doc_lines.select("line_id")),
            (cfg.reservation_type, ledger.reservation_owners.dropna().distinct()),
        )
    )
    block_count = required_block_count(owners.count())
    with store.transaction():
        store.replace(
            OWNER_FILTER_TABLE, BloomFilter(_OWNER_KEY, block_count).blocks_of(owners)
        )
        store.properties["block_count"] = block_count


def screen_for_orphans(
    movements: DataFrame, store: Store, cfg: AuditConfig
) -> DataFrame:
    """Return movements whose owner is not in the stored Bloom filter. All are orphans, but a few may be missed."""
    candidates = movements.filter(
        rules.is_stock(cfg) | rules.is_reservation(cfg)
    ).select("movement_id", *_OWNER_KEY)
    return BloomFilter(_OWNER_KEY, store.properties["block_count"]).surely_not_in(
        candidates, store.read(OWNER_FILTER_TABLE)
    )


def sampled_mismatch_rate(
    ledger: Ledger,
    cfg: AuditConfig,
    fraction: float = 0.1,
    seed: int = 0,
    z: float = 1.96,
) -> DataFrame:
    """Estimate the monthly rate of unbalanced lines and its Wilson interval from a deterministic sample.

    Lines are sampled by a hash of their id. Applying the same hash to ``owner_id`` selects all their movements,
    so both tables are sampled before any shuffle.
    """

    def is_sampled(id_col: str) -> Column:
        return shiftrightunsigned(xxhash64(lit(seed), id_col), 11) < fraction * 2**53

    lines = ledger.doc_lines.filter(rules.must_balance(cfg)).dropna(subset="line_date")
    population = lines.groupBy("line_date").agg(
        count("*").alias("population"), count_if(is_sampled("line_id")).alias("sampled")
    )
    unbalanced_lines = find_unbalanced_lines(
        lines.filter(is_sampled("line_id")),
        ledger.movements.filter(is_sampled("owner_id")),
        cfg,
    )
    counts = (
        union_all(
            [
                population,
                unbalanced_lines.select("line_date", lit(1).alias("sampled_off")),
            ]
        )
        .groupBy(year_month("line_date").alias("month"))
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("population", "sampled", "sampled_off")
            )
        )
    )
    low, high = wilson_interval(col("sampled_off"), col("sampled"), z)
    return counts.withColumns(
        {"rate": ratio("sampled_off", "sampled"), "low": low, "high": high}
    )
