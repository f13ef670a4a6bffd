"""Measure which rows the nightly checks test and which they skip."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    try_subtract,
    unix_date,
    when,
)

from stockproof.audit import checks, faults
from stockproof.audit.cutoffs import get_line_id_cutoff, get_line_id_cutoffs
from stockproof.audit.faults import (
    CHECK_NUMBERS,
    NO_MOVEMENT,
    NO_OWNER,
    UNBALANCED,
    VALUE_DRIFT,
    WRONG_PRICE,
)
from stockproof.audit.history import faulty_lines
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.dates import build_calendar
from stockproof.functions.numeric import zero_if_null, sum_where
from stockproof.functions.steps import step_value
from stockproof.functions.text import first_matching_case
from stockproof.operators.joins import union_all
from stockproof.operators.narrowing import prefilter_by_ids
from stockproof.sources.ledger import Ledger


def check_coverage(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Count the rows of each check's source table by ``outcome``.

    The outcome is the first rule that exempts the row, or else ``unknown`` (the comparison evaluated to null),
    ``sound`` or ``finding``. Each check's counts sum to the row count of its table.
    """
    ledger.require(
        "lots",
        "movements",
        "stock_docs",
        "doc_lines",
        "line_index",
        "reservation_owners",
    )
    has_drifted = rules.value_has_changed(cfg)
    drift_coverage = _count_by_first_failed_filter(
        ledger.lots,
        id_floor=col("lot_id") > cfg.min_lot_id,
        touched=rules.is_unconsumed(cfg),
        unknown=has_drifted.isNotNull(),
        sound=has_drifted,
    )
    coverage_by_check = {
        VALUE_DRIFT: drift_coverage,
        WRONG_PRICE: _price_coverage(ledger, cfg),
        NO_MOVEMENT: _posting_coverage(ledger, cfg),
        UNBALANCED: _balance_coverage(ledger, cfg),
        NO_OWNER: _reservation_coverage(ledger, cfg),
    }
    counts = union_all(
        df.withColumn("check_no", lit(check_no))
        for check_no, df in coverage_by_check.items()
    )
    return counts.select(
        "check_no", coalesce("outcome", lit("finding")).alias("outcome"), "row_count"
    )


def _count_by_first_failed_filter(
    df: DataFrame, keep_cols: Sequence[str] = (), **filters: Column
) -> DataFrame:
    """Count rows by the first filter they fail. Rows that pass all filters retain a null outcome and ``keep_cols``.

    Excluded rows are aggregated to one count per filter, so the next join only shuffles the remaining candidates.
    """
    if "outcome" not in df.columns:
        df = df.withColumns({"outcome": lit(None).cast("string"), "row_count": lit(1)})
    first_failed = first_matching_case(
        {name: ~condition.eqNullSafe(True) for name, condition in filters.items()}
    )
    group_cols = [
        when(col("outcome").isNull(), col(name)).alias(name) for name in keep_cols
    ]
    return (
        df.withColumn("outcome", coalesce("outcome", first_failed))
        .groupBy("outcome", *group_cols)
        .agg(F.sum("row_count").alias("row_count"))
    )


def _price_coverage(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    counts = _count_by_first_failed_filter(
        ledger.movements,
        ["lot_id", "qty", "amount"],
        type=rules.is_stock(cfg),
        date=col("movement_date") >= cfg.since,
        small_qty=rules.has_significant_qty(cfg),
    )
    lots = ledger.lots.select(
        "lot_id", col("unit_price").alias("lot_price"), lit(True).alias("has_lot")
    )
    lots = prefilter_by_ids(
        lots, "lot_id", checks.get_recent_stock_movements(ledger, cfg)
    )
    is_mispriced = rules.price_is_off(cfg.price_tolerance)
    return _count_by_first_failed_filter(
        counts.join(lots, "lot_id", "left"),
        no_lot=col("has_lot"),
        unknown=is_mispriced.isNotNull(),
        sound=is_mispriced,
    )


def _posting_coverage(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    docs = ledger.stock_docs.withColumn("has_document", lit(True))
    counts = _count_by_first_failed_filter(
        ledger.doc_lines.join(docs, "doc_id", "left"),
        ["line_id"],
        no_document=col("has_document"),
        date=col("doc_date") >= cfg.since,
        cancelled=rules.is_not_cancelled(cfg),
        kit=~rules.is_kit(cfg),
        zero_line=rules.is_non_zero(cfg),
    )
    recent_line_ids = checks.get_recent_document_lines(ledger, cfg).select("line_id")
    totals = faults.line_totals(
        prefilter_by_ids(ledger.movements, "owner_id", recent_line_ids), cfg
    )
    return _count_by_first_failed_filter(
        counts.join(totals, "line_id", "left"), sound=col("movement_count").isNull()
    )


def _balance_coverage(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    above_cutoff = (
        col("line_id") > get_line_id_cutoff(ledger.line_index, cfg.since).scalar()
    )
    counts = _count_by_first_failed_filter(
        ledger.doc_lines,
        ["line_id", "line_type", "net_value"],
        id_floor=above_cutoff,
        type=rules.must_balance(cfg),
    )
    totals = faults.line_totals(ledger.movements, cfg).filter(above_cutoff)
    is_unbalanced = rules.is_unbalanced(cfg)
    return _count_by_first_failed_filter(
        counts.join(totals, "line_id", "left"),
        no_movements=col("movement_count").isNotNull(),
        unknown=is_unbalanced.isNotNull(),
        sound=is_unbalanced,
    )


def _reservation_coverage(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    counts = _count_by_first_failed_filter(
        ledger.movements, ["owner_id"], type=rules.is_reservation(cfg)
    )
    owners = ledger.reservation_owners.distinct().withColumn("has_owner", lit(True))
    return _count_by_first_failed_filter(
        counts.join(owners, "owner_id", "left"), sound=col("has_owner").isNull()
    )


def cutoff_blind_spots(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return lines selected by either the id cutoff or the date window but not both, flagging unbalanced ones."""
    ledger.require("doc_lines", "line_index", "movements")
    above_cutoff = (
        col("line_id") > get_line_id_cutoff(ledger.line_index, cfg.since).scalar()
    )
    in_window = col("line_date") >= cfg.since
    lines = (
        ledger.doc_lines.filter(above_cutoff | in_window)
        .withColumn(
            "side",
            first_matching_case(
                {"date_only": ~above_cutoff, "id_only": ~in_window.eqNullSafe(True)}
            ),
        )
        .dropna(subset="side")
    )
    movements = prefilter_by_ids(ledger.movements, "owner_id", lines.select("line_id"))
    return lines.join(faults.line_totals(movements, cfg), "line_id", "left").select(
        "line_id",
        "side",
        "line_date",
        rules.is_unbalanced(cfg).eqNullSafe(True).alias("mismatched"),
    )


def audit_backfill(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Count the total and new ``findings`` that each past nightly run would have reported, per check.

    The ledger is audited once. Faults are counted by date and by the greatest cutoff below their id, and only these
    counts are exploded to the run dates that would have reported them. One cutoff per run is collected to the driver.
    """
    ledger.require(
        "lots",
        "movements",
        "stock_docs",
        "doc_lines",
        "line_index",
        "reservation_owners",
    )
    cutoffs_df = get_line_id_cutoffs(ledger.line_index, cfg).select(
        unix_date("as_of"), "cutoff_line_id"
    )
    cutoffs = dict(cutoffs_df.collect())

    check_no, day = col("check_no"), col("day")
    first_run_date = greatest(day, lit(cfg.first_day))
    last_date_in_window = when(
        check_no.isin(WRONG_PRICE, NO_MOVEMENT), date_add(day, cfg.days_back)
    )
    last_run_date = least(last_date_in_window, lit(cfg.as_of))

    def is_reported_on(run_date: Column) -> Column:
        return (check_no != UNBALANCED) | (
            step_value(unix_date(run_date), cutoffs) <= col("cutoff_below")
        )

    run_dates = F.filter(sequence(first_run_date, last_run_date), is_reported_on)
    reported_counts = (
        _count_faults(ledger, cfg, cutoffs.values())
        .filter(first_run_date <= last_run_date)
        .select(
            check_no, "count", posexplode(run_dates).alias("nights_before", "as_of")
        )
    )
    calendar = build_calendar(ledger.spark, cfg.first_day, cfg.as_of, "as_of")
    return (
        union_all(
            [
                reported_counts,
                calendar.withColumn("check_no", explode(lit(list(CHECK_NUMBERS)))),
            ]
        )
        .groupBy("as_of", "check_no")
        .agg(
            zero_if_null(F.sum("count")).alias("findings"),
            sum_where(col("nights_before") == 0, "count").alias("first_time"),
        )
    )


def _count_faults(
    ledger: Ledger, cfg: AuditConfig, cutoffs: Iterable[int]
) -> DataFrame:
    """Count dated faults by check, by ``day`` and, for check 4, by the greatest cutoff below their line id."""

    def select_check_and_day(df: DataFrame, check_no: int, date_col: str) -> DataFrame:
        return df.select(lit(check_no).alias("check_no"), col(date_col).alias("day"))

    is_unbalanced = col("check_no") == UNBALANCED
    cutoff_below = step_value(
        try_subtract("line_id", lit(1)), {cutoff: cutoff for cutoff in cutoffs}
    )
    orphaned_reservations = faults.find_orphaned_reservations(
        ledger.movements, ledger.reservation_owners, cfg
    )
    fault_dfs = [
        select_check_and_day(
            faults.find_drifted_lots(
                ledger.lots.filter(col("lot_id") > cfg.min_lot_id), cfg
            ),
            VALUE_DRIFT,
            "lot_date",
        ),
        select_check_and_day(
            faults.find_mispriced_movements(ledger.movements, ledger.lots, cfg),
            WRONG_PRICE,
            "movement_date",
        ),
        select_check_and_day(orphaned_reservations, NO_OWNER, "movement_date"),
        faulty_lines(ledger, cfg).select(
            "check_no",
            when(is_unbalanced, col("line_date"))
            .otherwise(col("doc_date"))
            .alias("day"),
            when(is_unbalanced, cutoff_below).alias("cutoff_below"),
        ),
    ]
    return (
        union_all(fault_dfs)
        .dropna(subset="day")
        .groupBy("check_no", "day", "cutoff_below")
        .count()
    )
