"""Change detection for closed accounting months."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    equal_null,
    last_day,
    lit,
    struct,
    when,
)

from stockproof.functions.numeric import TOTAL_TYPE, zero_if_null
from stockproof.functions.text import first_matching_case
from stockproof.operators.narrowing import prefilter_by_ids


def find_closed_month_changes(
    exported: DataFrame, movements: DataFrame, month: date
) -> DataFrame:
    """Return movements ``deleted``, ``edited`` or ``added`` since the month containing the given date was exported.

    Exported movements are matched by id, even if now dated in another month. Edits list their ``changed_columns``.
    """
    in_month = col("movement_date").between(month.replace(day=1), last_day(lit(month)))
    candidate_ids = exported.select("movement_id").union(
        movements.filter(in_month).select("movement_id")
    )
    current = prefilter_by_ids(movements, "movement_id", candidate_ids)

    value_cols = [name for name in movements.columns if name != "movement_id"]
    old = exported.select("movement_id", struct(*value_cols).alias("old"))
    new = current.select(
        "movement_id", struct(*value_cols).alias("new"), in_month.alias("in_month")
    )
    changed_cols = concat_ws(
        ",",
        *(when(~equal_null(f"old.{name}", f"new.{name}"), name) for name in value_cols),
    )
    change_type = first_matching_case(
        {
            "deleted": col("new").isNull(),
            "added": col("old").isNull() & col("in_month"),
            "edited": col("old") != col("new"),
        }
    )
    return (
        old.join(new, "movement_id", "full")
        .select(
            "movement_id",
            change_type.alias("change"),
            when(change_type == "edited", changed_cols).alias("changed_columns"),
            _net_change("qty").alias("qty_change"),
            _net_change("amount").alias("amount_change"),
        )
        .dropna(subset="change")
    )


def _net_change(col_name: str) -> Column:
    return (zero_if_null(f"new.{col_name}") - zero_if_null(f"old.{col_name}")).cast(
        TOTAL_TYPE
    )
