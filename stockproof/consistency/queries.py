"""Queries that run the consistency checks on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from stockproof.config import AuditConfig
from stockproof.consistency import closed_month, codes, links, reconciliation
from stockproof.defaults import DEFAULTS
from stockproof.functions.dates import year_month
from stockproof.functions.numeric import float_to_decimal
from stockproof.operators.integrity import audit_parent_child
from stockproof.sources.export import classify_records, get_loaded_movements
from stockproof.sources.ledger import read_ledger, read_table, table_path
from stockproof.sources.store import Store


def line_reconciliation(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Reconcile each line's quantity and value against its movements."""
    return reconciliation.reconcile_lines(read_ledger(spark, source), cfg)


def document_reconciliation(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Find documents with unbalanced lines and flag whether the differences offset each other."""
    return reconciliation.reconcile_documents(read_ledger(spark, source), cfg)


def double_posted_movements(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Find movements duplicated under a new id and flag whether they explain their line's imbalance."""
    return reconciliation.find_duplicate_movements(read_ledger(spark, source), cfg)


def broken_references(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Find rows with a null or unmatched foreign key."""
    return links.find_broken_references(read_ledger(spark, source), cfg)


def childless_rows(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Find rows that no other row references."""
    return links.find_unreferenced_rows(read_ledger(spark, source), cfg)


def copied_field_conflicts(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Find denormalized products, dates and codes that differ from their source."""
    return links.find_denormalized_field_conflicts(read_ledger(spark, source), cfg)


def line_index_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find mismatches between the date index and the document lines."""
    return links.find_line_index_drift(read_ledger(spark, source))


def movement_journal(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish denormalized movements as the ``journal`` table, partitioned by month."""
    journal = links.build_movement_journal(read_ledger(spark, source), cfg)
    by_month = journal.withColumn("month", year_month("movement_date")).hint(
        "rebalance", "month"
    )
    return (
        Store(spark, output)
        .publish("journal", by_month, partition_by=["month"])
        .drop("month")
    )


def document_number_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in the document number sequence."""
    return codes.find_document_number_gaps(read_table(spark, source, "stock_docs"))


def ambiguous_codes(spark: SparkSession, source: str) -> DataFrame:
    """Find codes shared by multiple products, documents, lots or warehouses."""
    return codes.find_ambiguous_codes(read_ledger(spark, source))


def rows_with_ambiguous_codes(spark: SparkSession, source: str) -> DataFrame:
    """List each row with a duplicate code so that it can be renamed."""
    return codes.find_rows_with_ambiguous_codes(read_ledger(spark, source))


def closed_month_changes(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Find changes to a closed month's movements since they were exported."""
    exported = get_loaded_movements(
        classify_records(read_table(spark, source, "movement_export"))
    )
    return closed_month.find_closed_month_changes(
        exported, read_table(spark, source, "movements"), cfg.exported_month
    )


def order_book_audit(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Run the parent-child integrity checks on the ``orders`` and ``lineitem`` tables."""
    return audit_parent_child(
        spark.read.parquet(table_path(source, "orders")),
        spark.read.parquet(table_path(source, "lineitem")),
        parent_key="o_orderkey",
        child_key="l_orderkey",
        parent_amount=float_to_decimal("o_totalprice", cfg.money_scale),
        child_amount=float_to_decimal("l_extendedprice", cfg.money_scale),
        scale=cfg.money_scale,
    ).withColumnRenamed("key", "order_key")
