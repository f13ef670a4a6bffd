"""Match orphaned movements to the document line that replaced their missing one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, lit, struct

from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import zero_if_null, round_to
from stockproof.operators.joins import join_group_summary
from stockproof.operators.narrowing import prefilter_by_ids
from stockproof.operators.ordered import order_by_id, position, with_running_aggregates
from stockproof.sources.ledger import Ledger
from stockproof.workspace import materialize

MATCH_KEYS = ["product_id", "day", "qty", "value"]


def relink_orphan_movements(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """For each ``owner_id`` of orphaned stock movements, propose a matching line that has no movements.

    Matching is on product, date, quantity and value. Multiple matches (``candidates`` counts the lines)
    are paired in id order, so no line is proposed twice.
    """

    def build_match_key(
        product_id: Column, day: Column, qty: Column, value: Column
    ) -> Column:
        fields = (
            product_id,
            day,
            round_to(qty, cfg.qty_scale),
            round_to(value, cfg.money_scale),
        )
        return struct(*(field.alias(name) for name, field in zip(MATCH_KEYS, fields)))

    stock = ledger.movements.filter(rules.is_stock(cfg) & col("owner_id").isNotNull())
    unmatched_ids = materialize(
        _symmetric_difference(
            stock.select("owner_id"), ledger.doc_lines.select("line_id")
        )
    )

    def prefilter_unmatched(df: DataFrame, key: str) -> DataFrame:
        """Prefilter by the unmatched ids. Both join sides keep the same ids, so false positives still match."""
        return prefilter_by_ids(
            df.withColumn("id", zero_if_null(key)),
            "id",
            unmatched_ids.select(zero_if_null("id")),
        ).drop("id")

    movement_groups = (
        prefilter_unmatched(stock, "owner_id")
        .groupBy(col("owner_id").alias("id"))
        .agg(
            count("*").alias("movement_count"),
            build_match_key(
                F.min("product_id"),
                F.min("movement_date"),
                F.sum("qty"),
                F.sum("amount"),
            ).alias("moved"),
        )
    )
    lines = prefilter_unmatched(ledger.doc_lines, "line_id").select(
        col("line_id").alias("id"),
        build_match_key(
            *map(col, ("product_id", "line_date", "qty", "net_value"))
        ).alias("booked"),
    )
    unmatched = materialize(
        movement_groups.join(lines, "id", "full")
        .filter(col("moved").isNull() | col("booked").isNull())
        .withColumn("signature", coalesce("moved", "booked"))
        .select(
            "id",
            "movement_count",
            col("booked").isNull().alias("is_stray"),
            "signature.*",
        )
    )
    ranked = materialize(
        with_running_aggregates(
            unmatched, ["is_stray", *MATCH_KEYS], order_by_id("id"), place=position()
        )
    )

    orphans = ranked.filter("is_stray").withColumnRenamed("id", "owner_id")
    unposted_lines = (
        ranked.filter(~col("is_stray"))
        .select(*MATCH_KEYS, "place", col("id").alias("line_id"))
        .dropna()
    )
    paired = orphans.join(unposted_lines, [*MATCH_KEYS, "place"], "left")
    return join_group_summary(
        paired, unposted_lines.groupBy(MATCH_KEYS).count(), MATCH_KEYS
    ).select(
        "owner_id",
        "movement_count",
        zero_if_null("count").alias("candidates"),
        "line_id",
    )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each ``id`` that appears in exactly one of two single-column DataFrames."""
    tagged_ids = (
        left.toDF("id")
        .withColumn("side", lit(1))
        .union(right.withColumn("side", lit(2)))
    )
    return (
        tagged_ids.groupBy("id")
        .agg(bit_or("side").alias("sides"))
        .filter(col("sides") != 3)
        .select("id")
    )
