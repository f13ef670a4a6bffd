"""Sequence and uniqueness checks on the business codes of documents, lots, products and warehouses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    regexp_extract,
    struct,
    trim,
)

from stockproof.functions.text import plain_code
from stockproof.operators.joins import join_group_summary, union_all
from stockproof.operators.ordered import (
    RunningAggregate,
    order_by_id,
    collect_ordered_lists,
    with_running_aggregates,
)
from stockproof.sources.ledger import Ledger
from stockproof.workspace import materialize

CODE_COLUMNS = {
    "products": "product_code",
    "stock_docs": "doc_code",
    "lots": "lot_code",
    "warehouses": "warehouse_code",
}

# A document code ends in a slash followed by a number from a sequence shared by all documents.
SEQUENCE_NUMBER_PATTERN = r"/([0-9]{1,18})\z"

# Sequence numbers are denser than ids, so smaller blocks hold the same number of rows.
NUMBER_BLOCK_BITS = 10


def find_document_number_gaps(docs: DataFrame) -> DataFrame:
    """Return sequence number gaps left by deleted documents, with the documents before and after each gap."""
    sequence_number = regexp_extract(
        trim("doc_code"), SEQUENCE_NUMBER_PATTERN, 1
    ).try_cast("long")
    used_numbers = (
        docs.groupBy(sequence_number.alias("number"))
        .agg(
            F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
        )
        .dropna(subset="number")
    )
    previous = RunningAggregate(F.max, struct("number", "last_doc_id"), "before")
    missing_count = col("number") - col("previous.number") - 1
    return (
        with_running_aggregates(
            materialize(used_numbers),
            [],
            order_by_id("number", block_bits=NUMBER_BLOCK_BITS),
            previous=previous,
        )
        .filter(missing_count > 0)
        .select(
            (col("previous.number") + 1).alias("first_missing"),
            (col("number") - 1).alias("last_missing"),
            missing_count.alias("missing_count"),
            col("previous.last_doc_id").alias("doc_before"),
            col("first_doc_id").alias("doc_after"),
        )
    )


def find_rows_with_ambiguous_codes(ledger: Ledger) -> DataFrame:
    """Return one row per ``row_id`` whose normalized code is duplicated within its table.

    This is the long format of :func:`find_ambiguous_codes`, and stays distributed however many rows share a code.
    """
    ledger.require(*CODE_COLUMNS)
    all_codes = union_all(
        ledger.table(table_name).select(
            lit(table_name).alias("table_name"),
            plain_code(code_col).alias("plain_code"),
            col(code_col).alias("code"),
            col(ledger.table(table_name).columns[0]).alias("row_id"),
        )
        for table_name, code_col in CODE_COLUMNS.items()
    )
    duplicate_codes = (
        all_codes.groupBy("table_name", "plain_code")
        .count()
        .filter((col("count") > 1) & (col("plain_code") != ""))
        .drop("count")
    )
    return join_group_summary(
        all_codes, materialize(duplicate_codes), duplicate_codes.columns, "left_semi"
    )


def find_ambiguous_codes(ledger: Ledger) -> DataFrame:
    """Return duplicate codes, ignoring case and whitespace. These are ambiguous as reports show only the code."""
    ambiguous_rows = materialize(find_rows_with_ambiguous_codes(ledger))
    keys = ["table_name", "plain_code"]
    counts = ambiguous_rows.groupBy(keys).agg(
        count("*").alias("row_count"), count_distinct("code").alias("spellings")
    )
    return counts.join(
        collect_ordered_lists(ambiguous_rows, keys, "row_id", "row_id", "row_ids"), keys
    )
