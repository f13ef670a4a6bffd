"""Drill down from a finding to the ledger rows that need manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stockproof.audit.faults import (
    NO_MOVEMENT,
    NO_OWNER,
    UNBALANCED,
    VALUE_DRIFT,
    WRONG_PRICE,
)
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.operators.joins import union_all
from stockproof.operators.narrowing import prefilter_by_ids
from stockproof.sources.ledger import Ledger
from stockproof.sources.schemas import DAY, LEDGER_SCHEMAS, MONEY_COLUMNS
from stockproof.workspace import materialize

FINDING_KEYS = ("check_no", "entity_id")


def get_related_rows(
    findings: DataFrame, ledger: Ledger, cfg: AuditConfig
) -> DataFrame:
    """Return the flagged row and its related rows, regardless of date, for each finding of the five checks.

    A lot includes its stock movements, and a line its stock movements and document. A movement includes its lot
    and, if mispriced, its line and that line's document. A dangling foreign key produces no row.
    """
    distinct_findings = materialize(findings.select(*FINDING_KEYS).distinct())
    stock_movements = ledger.movements.filter(rules.is_stock(cfg))

    def select_refs(df: DataFrame, key_col: str, *checks: int) -> DataFrame:
        return df.filter(col("check_no").isin(*checks)).select(
            *FINDING_KEYS, col(key_col).alias("target")
        )

    def resolve_refs(table: DataFrame, join_key: str, *ref_dfs: DataFrame) -> DataFrame:
        refs = union_all(ref_dfs).withColumnRenamed("target", join_key)
        return refs.join(prefilter_by_ids(table, join_key, refs), join_key)

    lot_refs = select_refs(distinct_findings, "entity_id", VALUE_DRIFT)
    line_refs = select_refs(distinct_findings, "entity_id", NO_MOVEMENT, UNBALANCED)
    flagged_movements = materialize(
        resolve_refs(
            ledger.movements,
            "movement_id",
            select_refs(distinct_findings, "entity_id", WRONG_PRICE, NO_OWNER),
        )
    )
    lines = materialize(
        resolve_refs(
            ledger.doc_lines,
            "line_id",
            line_refs,
            select_refs(flagged_movements, "owner_id", WRONG_PRICE),
        )
    )
    related_by_table = {
        "lots": resolve_refs(
            ledger.lots,
            "lot_id",
            lot_refs,
            select_refs(flagged_movements, "lot_id", WRONG_PRICE, NO_OWNER),
        ),
        "movements": union_all(
            [
                flagged_movements,
                resolve_refs(stock_movements, "lot_id", lot_refs),
                resolve_refs(stock_movements, "owner_id", line_refs),
            ]
        ),
        "doc_lines": lines,
        "stock_docs": resolve_refs(
            ledger.stock_docs, "doc_id", lines.select(*FINDING_KEYS, "doc_id")
        ),
    }
    return union_all(
        _outline(table_name, df) for table_name, df in related_by_table.items()
    )


def _outline(table_name: str, df: DataFrame) -> DataFrame:
    schema = LEDGER_SCHEMAS[table_name]
    column_mapping = {
        "row_id": schema.names[0],
        "row_date": next(field.name for field in schema if field.dataType == DAY),
    }
    column_mapping |= (
        {"qty": "qty", "value": MONEY_COLUMNS[table_name]}
        if table_name in MONEY_COLUMNS
        else {}
    )
    output_cols = (col(column).alias(alias) for alias, column in column_mapping.items())
    return df.select(*FINDING_KEYS, lit(table_name).alias("table_name"), *output_cols)
