"""Build proposed edits as DataFrames and apply them to a ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from stockproof.config import AuditConfig
from stockproof.functions.numeric import TOTAL_TYPE, as_column
from stockproof.operators.joins import union_all, with_labels
from stockproof.operators.narrowing import prefilter_by_ids, split_by_prefilter
from stockproof.sources.ledger import Ledger
from stockproof.sources.schemas import ID, LEDGER_SCHEMAS, TEXT, schema_of

EDIT_SCHEMA = schema_of(
    table_name=TEXT,
    row_id=ID,
    action=TEXT,
    column_name=TEXT,
    old_value=TOTAL_TYPE,
    new_value=TOTAL_TYPE,
)

EDITABLE_COLUMNS = {
    "lots": ("unit_price", "initial_value", "current_value"),
    "doc_lines": ("net_value",),
    "movements": ("owner_id", "amount"),
}


def build_updates(
    df: DataFrame, table_name: str, column: str, new_value: Column | str
) -> DataFrame:
    """Build edits that set ``column`` to ``new_value`` for the given rows of ``table_name``.

    If the value overflows the column type, the action is ``refer``: the edit needs manual review and is never applied.
    """
    fits_type = (
        as_column(new_value)
        .try_cast(LEDGER_SCHEMAS[table_name][column].dataType)
        .isNotNull()
    )
    return _edits(
        df,
        table_name,
        when(fits_type, "update").otherwise("refer"),
        column,
        col(column),
        as_column(new_value),
    )


def build_deletions(movements: DataFrame) -> DataFrame:
    """Build edits that delete the given movements."""
    return _edits(movements, "movements", "delete", None, None, None)


def postings(lines: DataFrame) -> DataFrame:
    """Build edits that insert stock movement ``movement_id`` for each ``line_id``, using the line's values.

    The lot must be assigned manually.
    """
    return _edits(lines, "movements", "insert", "owner_id", None, col("line_id"))


def _edits(
    df: DataFrame,
    table_name: str,
    action: Column | str,
    column: str | None,
    old: Column | None,
    new: Column | None,
) -> DataFrame:
    values = (
        table_name,
        col(LEDGER_SCHEMAS[table_name].names[0]),
        action,
        column,
        old,
        new,
    )
    return df.select(
        *(
            lit(value).cast(field.dataType).alias(field.name)
            for field, value in zip(EDIT_SCHEMA, values)
        )
    )


def apply_plan(ledger: Ledger, plan: DataFrame, cfg: AuditConfig) -> Ledger:
    """Return the ledger with the plan's edits applied. For conflicting updates, the highest ``step`` takes precedence.

    Rows that the plan does not reference pass through without a shuffle.
    """
    action = col("action")
    lots, lines, movements = (
        _apply_table_edits(ledger.table(name), name, plan)
        for name in ("lots", "doc_lines", "movements")
    )
    new_ids = plan.filter(action == "insert").select(
        "row_id", col("new_value").cast(ID).alias("line_id")
    )
    unposted = _apply_updates(
        prefilter_by_ids(ledger.doc_lines, "line_id", new_ids), "doc_lines", plan
    )
    new_movements = with_labels(
        new_ids,
        unposted.select("line_id", "product_id", "line_date", "qty", "net_value"),
    ).select(
        col("row_id").alias("movement_id"),
        lit(cfg.stock_type).alias("movement_type"),
        col("line_id").alias("owner_id"),
        "product_id",
        col("line_date").alias("movement_date"),
        "qty",
        col("net_value").alias("amount"),
    )
    return ledger.replace(
        lots=lots, doc_lines=lines, movements=union_all([movements, new_movements])
    )


def _apply_table_edits(df: DataFrame, table_name: str, plan: DataFrame) -> DataFrame:
    key = df.columns[0]
    table_edits = plan.filter(col("table_name") == table_name)
    candidates, unaffected = split_by_prefilter(df, key, table_edits.select("row_id"))
    candidates = _apply_updates(candidates, table_name, plan)
    if table_name == "movements":
        candidates = candidates.join(
            table_edits.filter(col("action") == "delete").select(
                col("row_id").alias(key)
            ),
            key,
            "left_anti",
        )
    return unaffected.unionByName(candidates)


def _apply_updates(df: DataFrame, table_name: str, plan: DataFrame) -> DataFrame:
    key = df.columns[0]
    columns = EDITABLE_COLUMNS[table_name]
    latest_edit_exprs = [
        F.max(when(col("column_name") == column, struct("step", "new_value"))).alias(
            f"{column}_edit"
        )
        for column in columns
    ]
    table_updates = plan.filter(
        (col("table_name") == table_name) & (col("action") == "update")
    )
    row_updates = table_updates.groupBy(col("row_id").alias(key)).agg(
        *latest_edit_exprs
    )

    def apply_edit(column: str) -> Column:
        edit = col(f"{column}_edit")
        return when(edit.isNull(), col(column)).otherwise(
            edit["new_value"].cast(df.schema[column].dataType)
        )

    return (
        df.join(row_updates, key, "left")
        .withColumns({name: apply_edit(name) for name in columns})
        .select(*df.columns)
    )
