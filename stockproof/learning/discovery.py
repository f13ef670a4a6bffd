"""Unsupervised anomaly detection for data corruption that the audit checks do not cover.

Each document and lot is profiled with about a dozen coarse categorical traits. Values that are rare in its peer group
raise its score, and rarer values weigh more (histogram-based outlier score; Goldstein and Dengel, 2012). No trait is
assumed to have a correct value: if stock usually disagrees with the movements, agreement is the anomaly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    datediff,
    dayname,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    log10,
    map_from_arrays,
    regexp_replace,
    signum,
    sort_array,
    when,
)

from stockproof.audit.faults import join_movements_to_lots
from stockproof.audit.history import failed_line_check_no
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import as_column, zero_if_null, sum_where
from stockproof.functions.text import first_matching_case
from stockproof.operators.integrity import aggregate_children
from stockproof.operators.joins import join_group_summary, union_all
from stockproof.operators.ordered import with_row_numbers
from stockproof.sources.ledger import Ledger
from stockproof.workspace import materialize

# Values within these tolerances are treated as equal, to allow for rounding.
ABSOLUTE_TOLERANCE = 0.05
RELATIVE_TOLERANCE = 0.01

# These traits define a document's peer group and are themselves scored against all documents.
PEER_GROUP_TRAITS = ("subtype", "lines")

UNKNOWN = "unknown"

_PEER_TRAIT_KEYS = ["entity_type", "peer_group", "trait"]


def detect_anomalies(
    ledger: Ledger, cfg: AuditConfig, rarity_threshold: float = 0.02
) -> DataFrame:
    """Rank the documents and lots that have a trait value with a peer group frequency below ``rarity_threshold``.

    ``rare_traits`` lists the rare values, ``score`` sums their surprisal and ``rank`` orders by descending score. One
    missing value can make many traits unknown, so only the rarest unknown trait is scored. ``known_fault`` flags
    entities that the audit checks already report; the rest are candidates for new fault types.
    """
    ledger.require("lots", "movements", "stock_docs", "doc_lines")
    profiles = materialize(
        union_all(
            [_build_document_profiles(ledger, cfg), _build_lot_profiles(ledger, cfg)]
        )
    )
    traits = profiles.select("*", explode("traits").alias("trait", "value")).withColumn(
        "peer_group", when(~col("trait").isin(*PEER_GROUP_TRAITS), col("peer_group"))
    )
    histogram = materialize(traits.groupBy(*_PEER_TRAIT_KEYS, "value").count())
    peer_counts = histogram.groupBy(_PEER_TRAIT_KEYS).agg(F.sum("count").alias("peers"))
    rare_values = join_group_summary(histogram, peer_counts, _PEER_TRAIT_KEYS).filter(
        col("count") < col("peers") * rarity_threshold
    )

    # Sum as decimals so that ties stay exact and the ranking is deterministic.
    surprisal = log(col("peers") / col("count")).cast("decimal(12,6)")
    is_unknown = col("value") == UNKNOWN
    score = sum_where(~is_unknown, surprisal) + F.max(
        when(is_unknown, surprisal).otherwise(0)
    )
    descriptions = sort_array(collect_list(concat_ws("=", "trait", "value")))
    anomalies = (
        join_group_summary(
            traits, materialize(rare_values), [*_PEER_TRAIT_KEYS, "value"], "inner"
        )
        .groupBy("entity_type", "entity_id", "code", "known_fault")
        .agg(
            score.cast("double").alias("score"),
            array_join(descriptions, ", ").alias("rare_traits"),
        )
    )
    return with_row_numbers(
        materialize(anomalies), [desc("score"), "entity_type", "entity_id"], "rank"
    )


def _build_document_profiles(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    lot_prices = ledger.lots.select("lot_id", col("unit_price").alias("lot_price"))
    stock_movements = ledger.movements.filter(rules.is_stock(cfg)).join(
        lot_prices, "lot_id", "left"
    )
    lines = ledger.doc_lines.join(
        _aggregate_movements(stock_movements, "owner_id", "line_id", cfg),
        "line_id",
        "left",
    )
    line_flags = {
        "value_off_price": _classify_difference(
            "net_value", col("qty") * col("unit_price")
        )
        != "same",
        "qty_off_movements": _classify_difference("qty", "moved_qty") != "same",
        "moved_on_other_day": _differs_from_parent(
            "line_date", "first_moved", "last_moved"
        ),
        "moved_other_product": _differs_from_parent(
            "product_id", "least_product", "greatest_product"
        ),
        "moves_stock": col("movement_count").isNotNull(),
        "negative_price": col("unit_price") < 0,
        "blank_fields": greatest(*map(isnull, ledger.doc_lines.columns)),
    }
    summaries = lines.groupBy("doc_id").agg(
        *(
            bool_or(condition.eqNullSafe(True)).alias(name)
            for name, condition in line_flags.items()
        ),
        count("*").alias("line_count"),
        F.sum(F.abs("net_value")).alias("gross_value"),
        F.min("line_date").alias("first_line_date"),
        F.max("line_date").alias("last_line_date"),
        bool_or(col("any_mispriced") | rules.is_unbalanced(cfg)).alias(
            "has_wrong_value"
        ),
        bool_or(failed_line_check_no(cfg, in_force=lit(True)).isNotNull()).alias(
            "fails_if_in_force"
        ),
    )
    return _build_profile(
        ledger.stock_docs.join(summaries, "doc_id", "left").fillna(
            False, list(line_flags)
        ),
        "document",
        id_and_code=("doc_id", "doc_code"),
        known_fault=col("has_wrong_value")
        | (col("fails_if_in_force") & rules.is_not_cancelled(cfg)),
        traits={
            **{name: col(name) for name in line_flags},
            "lines": _order_of_magnitude(zero_if_null("line_count")),
            "gross_value": _order_of_magnitude(zero_if_null("gross_value")),
            "lines_on_other_day": _differs_from_parent(
                "doc_date", "first_line_date", "last_line_date"
            ).eqNullSafe(True),
            "weekday": dayname("doc_date"),
            "subtype": col("doc_subtype"),
        },
    )


def _build_lot_profiles(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    movement_stats = _aggregate_movements(
        join_movements_to_lots(ledger.movements, ledger.lots, cfg),
        "lot_id",
        "lot_id",
        cfg,
    )
    log_price = log10("unit_price").cast("decimal(12,6)")
    avg_log_prices = (
        ledger.lots.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(avg(log_price).alias("usual_log_price"))
    )
    return _build_profile(
        join_group_summary(
            ledger.lots.join(movement_stats, "lot_id", "left"),
            avg_log_prices,
            "product_id",
        ),
        "lot",
        id_and_code=("lot_id", "lot_code"),
        known_fault=col("any_mispriced")
        | (rules.is_unconsumed(cfg) & rules.value_has_changed(cfg)),
        traits={
            "initial_value_to_price": _classify_difference(
                "initial_value", col("qty") * col("unit_price")
            ),
            "current_value_to_price": _classify_difference(
                "current_value", col("on_hand_qty") * col("unit_price")
            ),
            "received_to_size": _classify_difference("received_qty", "qty"),
            "stock_to_movements": _classify_difference("on_hand_qty", "moved_qty"),
            "value_to_movements": _classify_difference("current_value", "moved_amount"),
            "stock_within_size": col("on_hand_qty").between(
                0, col("qty") + ABSOLUTE_TOLERANCE
            ),
            "days_to_first_movement": _order_of_magnitude(
                datediff("first_moved", "lot_date")
            ),
            "moved_other_product": _differs_from_parent(
                "product_id", "least_product", "greatest_product"
            ),
            "price_decades_from_product": F.round(log_price - col("usual_log_price")),
            "weekday": dayname("lot_date"),
        },
    )


def _aggregate_movements(
    priced_movements: DataFrame, foreign_key: str, parent_key: str, cfg: AuditConfig
) -> DataFrame:
    return aggregate_children(
        priced_movements,
        foreign_key,
        parent_key,
        movement_count=count("*"),
        moved_qty=F.sum("qty"),
        moved_amount=F.sum("amount"),
        first_moved=F.min("movement_date"),
        last_moved=F.max("movement_date"),
        least_product=F.min("product_id"),
        greatest_product=F.max("product_id"),
        any_mispriced=bool_or(rules.is_mispriced(cfg)),
    )


def _differs_from_parent(
    parent_col: str, child_min_col: str, child_max_col: str
) -> Column:
    """Check whether any child value differs from ``parent_col``, using the children's min and max."""
    return (col(child_min_col) != col(parent_col)) | (
        col(child_max_col) != col(parent_col)
    )


def _build_profile(
    df: DataFrame,
    entity_type: str,
    id_and_code: tuple[str, str],
    known_fault: Column,
    traits: dict[str, Column],
) -> DataFrame:
    id_col, code_col = id_and_code
    traits = traits | {"code_shape": _code_pattern(code_col)}
    trait_values = {
        name: coalesce(value.cast("string"), lit(UNKNOWN))
        for name, value in traits.items()
    }
    return df.select(
        lit(entity_type).alias("entity_type"),
        col(id_col).alias("entity_id"),
        col(code_col).alias("code"),
        concat_ws(
            "/",
            *(trait_values[name] for name in PEER_GROUP_TRAITS if name in trait_values),
        ).alias("peer_group"),
        known_fault.eqNullSafe(True).alias("known_fault"),
        map_from_arrays(lit(list(traits)), array(*trait_values.values())).alias(
            "traits"
        ),
    )


def _classify_difference(actual: Column | str, expected: Column | str) -> Column:
    """Label ``actual`` as ``same``, ``above`` or ``below``; ``far`` means off by over half the larger magnitude."""
    actual = as_column(actual).cast("double")
    expected = as_column(expected).cast("double")
    diff = actual - expected
    magnitude = greatest(F.abs(actual), F.abs(expected))
    return first_matching_case(
        {
            "same": F.abs(diff) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * magnitude,
            "far above": diff > magnitude / 2,
            "far below": diff < -magnitude / 2,
            "above": diff > 0,
            "below": diff < 0,
        }
    )


def _order_of_magnitude(value: Column) -> Column:
    """Round toward zero to a signed power of ten, or return 0 if the absolute value is below 1."""
    power = F.pow(lit(10), floor(log10(F.abs(value))))
    return (
        when(F.abs(value) < 1, 0).otherwise(signum(value) * power).cast("decimal(38,0)")
    )


def _code_pattern(code_col: str) -> Column:
    """Collapse runs of uppercase letters, lowercase letters and digits to ``A``, ``a`` and ``9`` respectively."""
    masked_code = col(code_col)
    for pattern, symbol in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"[0-9]+", "9")):
        masked_code = regexp_replace(masked_code, pattern, symbol)
    return masked_code
