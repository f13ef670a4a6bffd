"""Referential integrity and denormalized field checks across the ledger's tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import zero_if_null, ratio
from stockproof.functions.text import first_matching_case
from stockproof.operators.integrity import find_childless_parents
from stockproof.operators.joins import join_group_summary, union_all
from stockproof.sources.ledger import Ledger
from stockproof.workspace import materialize


class ForeignKey(NamedTuple):
    """A column of ``child`` that references the id of ``parent``, for rows where ``applies`` is true."""

    child: str
    column: str
    parent: str
    applies: Column | bool = True


def get_foreign_keys(cfg: AuditConfig) -> list[ForeignKey]:
    """Return all foreign keys in the ledger."""
    return [
        ForeignKey("doc_lines", "doc_id", "stock_docs"),
        ForeignKey("doc_lines", "product_id", "products"),
        ForeignKey("lots", "product_id", "products"),
        ForeignKey("lots", "warehouse_id", "warehouses"),
        ForeignKey("movements", "product_id", "products"),
        ForeignKey("movements", "lot_id", "lots"),
        ForeignKey("movements", "owner_id", "doc_lines", rules.is_stock(cfg)),
        ForeignKey(
            "movements", "owner_id", "reservation_owners", rules.is_reservation(cfg)
        ),
    ]


def find_broken_references(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return rows with a null or unmatched foreign key, with an ``orphan_count`` per reference and missing parent."""
    ledger.require(
        "lots",
        "movements",
        "stock_docs",
        "doc_lines",
        "products",
        "warehouses",
        "reservation_owners",
    )

    def find_orphans(foreign_key: ForeignKey) -> DataFrame:
        child = ledger.table(foreign_key.child)
        parent = ledger.table(foreign_key.parent)
        references = child.filter(lit(foreign_key.applies)).select(
            lit(f"{foreign_key.child}.{foreign_key.column}").alias("reference"),
            col(child.columns[0]).alias("child_id"),
            lit(foreign_key.parent).alias("parent_table"),
            col(foreign_key.column).alias("missing_id"),
        )
        return references.join(
            parent, col("missing_id") == col(parent.columns[0]), "left_anti"
        )

    orphans = materialize(union_all(map(find_orphans, get_foreign_keys(cfg))))
    group_keys = ["reference", "parent_table", "missing_id"]
    return join_group_summary(
        orphans,
        orphans.groupBy(group_keys).agg(count("*").alias("orphan_count")),
        group_keys,
    )


def find_unreferenced_rows(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return lots without receipts and unreferenced documents, owners and dimension rows, e.g. after deletions."""
    ledger.require(
        "lots",
        "movements",
        "stock_docs",
        "doc_lines",
        "products",
        "warehouses",
        "reservation_owners",
    )

    def to_output_schema(
        df: DataFrame, kind: Column | str, id_col: str, code_col: Column | str
    ) -> DataFrame:
        return df.select(lit(kind), id_col, code_col).toDF("kind", "row_id", "code")

    stock_movements = ledger.movements.filter(rules.is_stock(cfg))
    receipt_counts = stock_movements.groupBy("lot_id").agg(
        count_if(col("qty") > 0).alias("receipts")
    )
    lots_without_receipts = ledger.lots.join(receipt_counts, "lot_id", "left").filter(
        zero_if_null("receipts") == 0
    )
    lot_kind = when(col("receipts").isNull(), "lot_without_movements").otherwise(
        "lot_without_receipt"
    )

    reservations = ledger.movements.filter(rules.is_reservation(cfg))
    unused_owners = find_childless_parents(
        ledger.reservation_owners.dropna().distinct(),
        "owner_id",
        reservations,
        "owner_id",
    )
    product_refs = union_all(
        table.select("product_id")
        for table in (ledger.lots, ledger.doc_lines, ledger.movements)
    )
    unused_products = find_childless_parents(
        ledger.products, "product_id", product_refs, "product_id"
    )
    empty_docs = find_childless_parents(
        ledger.stock_docs, "doc_id", ledger.doc_lines, "doc_id"
    )
    unused_warehouses = find_childless_parents(
        ledger.warehouses, "warehouse_id", ledger.lots, "warehouse_id"
    )
    return union_all(
        [
            to_output_schema(
                empty_docs, "document_without_lines", "doc_id", "doc_code"
            ),
            to_output_schema(lots_without_receipts, lot_kind, "lot_id", "lot_code"),
            to_output_schema(
                unused_owners, "owner_without_reservations", "owner_id", lit(None)
            ),
            to_output_schema(
                unused_products, "unused_product", "product_id", "product_code"
            ),
            to_output_schema(
                unused_warehouses, "unused_warehouse", "warehouse_id", "warehouse_code"
            ),
        ]
    )


def find_denormalized_field_conflicts(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return rows whose denormalized product, date or code differs from the value in the parent row.

    The checks read labels and dates from different tables, so a conflict makes their results inconsistent.
    """
    ledger.require("lots", "movements", "stock_docs", "doc_lines", "products")
    lots = ledger.lots.select("lot_id", col("product_id").alias("lot_product_id"))
    owners = ledger.doc_lines.select(
        col("line_id").alias("owner_id"),
        col("product_id").alias("line_product_id"),
        "line_date",
    )
    stock_movements = ledger.movements.filter(rules.is_stock(cfg))
    movements = stock_movements.join(lots, "lot_id", "left").join(
        owners, "owner_id", "left"
    )
    products = ledger.products.withColumnRenamed("product_code", "listed_code")
    lines = ledger.doc_lines.join(ledger.stock_docs, "doc_id", "left").join(
        products, "product_id", "left"
    )
    return _find_conflicts(
        movements,
        "movement_id",
        movement_lot_product=("product_id", "lot_product_id"),
        movement_line_product=("product_id", "line_product_id"),
        movement_line_date=("movement_date", "line_date"),
    ).unionByName(
        _find_conflicts(
            lines,
            "line_id",
            line_doc_date=("line_date", "doc_date"),
            line_product_code=("product_code", "listed_code"),
        )
    )


def _find_conflicts(
    df: DataFrame, id_col: str, **column_pairs: tuple[str, str]
) -> DataFrame:
    def build_conflict(rule: str, child_col: str, parent_col: str) -> Column:
        details = struct(
            lit(rule).alias("rule"),
            col(id_col).alias("row_id"),
            col(child_col).cast("string").alias("own_value"),
            col(parent_col).cast("string").alias("parent_value"),
        )
        return when(col(child_col) != col(parent_col), details)

    conflicts = array(
        *(build_conflict(rule, *pair) for rule, pair in column_pairs.items())
    )
    return df.select(inline(conflicts)).dropna(subset="rule")


def find_line_index_drift(ledger: Ledger) -> DataFrame:
    """Return line ids where the date index and the lines disagree. Index drift silently shifts the id cutoff."""
    index_stats = ledger.line_index.groupBy("line_id").agg(
        count("*").alias("entries"),
        bool_or(col("line_date").isNull()).alias("has_undated"),
        F.min("line_date").alias("first_indexed"),
        F.max("line_date").alias("last_indexed"),
    )
    lines = ledger.doc_lines.select("line_id", "line_date", lit(True).alias("has_line"))
    line_date = col("line_date")
    dates_match = (
        line_date.eqNullSafe(col("first_indexed"))
        & line_date.eqNullSafe(col("last_indexed"))
        & (line_date.isNull() == col("has_undated"))
    )
    problem = first_matching_case(
        {
            "not_indexed": col("entries").isNull(),
            "no_line": col("has_line").isNull(),
            "wrong_date": ~dates_match,
            "repeated": col("entries") > 1,
        }
    )
    return (
        lines.join(index_stats, "line_id", "full")
        .select(
            "line_id",
            problem.alias("problem"),
            zero_if_null("entries").alias("entries"),
            "line_date",
            "first_indexed",
            "last_indexed",
        )
        .dropna(subset="problem")
    )


def build_movement_journal(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Build a denormalized view of all movements for drilling into findings.

    Lines and reservation owners are unioned and joined on kind and id, so movements are shuffled once for both.
    """
    ledger.require(
        "lots",
        "movements",
        "stock_docs",
        "doc_lines",
        "products",
        "warehouses",
        "reservation_owners",
    )
    lines = ledger.doc_lines.join(ledger.stock_docs, "doc_id", "left").select(
        lit("line").alias("owner_kind"), col("line_id").alias("owner_id"), "doc_code"
    )
    reservation_owners = ledger.reservation_owners.distinct().withColumn(
        "owner_kind", lit("reservation")
    )
    owners = union_all([lines, reservation_owners]).withColumn("is_known", lit(True))
    lots = ledger.lots.join(ledger.warehouses, "warehouse_id", "left").select(
        "lot_id", "lot_code", "warehouse_code"
    )
    owner_kind = first_matching_case(
        {"line": rules.is_stock(cfg), "reservation": rules.is_reservation(cfg)}, "other"
    )
    return (
        ledger.movements.withColumn("owner_kind", owner_kind)
        .join(owners, ["owner_kind", "owner_id"], "left")
        .join(lots, "lot_id", "left")
        .join(ledger.products, "product_id", "left")
        .select(
            "movement_id",
            "movement_date",
            "owner_kind",
            when(col("owner_kind") != "other", col("is_known").isNotNull()).alias(
                "owner_found"
            ),
            "doc_code",
            "lot_code",
            "warehouse_code",
            "product_code",
            "qty",
            "amount",
            ratio("amount", "qty").alias("movement_price"),
        )
    )
