"""Column functions for formatting and normalizing report text."""

from collections.abc import Mapping
from functools import reduce
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
)

from stockproof.functions.numeric import TOTAL_TYPE, as_column


def format_money(value: Column | str) -> Column:
    """Format an amount with two to six decimal places, trimming extra trailing zeros."""
    return regexp_replace(
        as_column(value).cast(TOTAL_TYPE).cast("string"), "0{1,4}$", ""
    )


def replace_line_breaks(text: Column | str) -> Column:
    """Replace each CR and LF with a space so that a code cannot split a report line."""
    return translate(text, "\r\n", "  ")


def format_text(template: str) -> Column:
    """Fill ``{column}`` and ``{column:money}`` placeholders with the row's values.

    Dates render as yyyy-MM-dd and nulls as empty strings. Values are never parsed as template syntax.
    """
    parts = []
    for literal, field_name, format_spec, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if format_spec not in (None, "", "money"):
            raise ValueError(f"unknown style {format_spec!r} in {template!r}")
        if field_name:
            parts.append(
                format_money(field_name)
                if format_spec
                else col(field_name).cast("string")
            )
    return concat_ws("", *parts)


def plain_code(code: Column | str) -> Column:
    """Normalize a code by lowercasing it and collapsing and trimming whitespace."""
    return lower(trim(regexp_replace(code, "[ \t\r\n]+", " ")))


def first_matching_case(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition. Null conditions are treated as false."""
    (name, condition), *remaining_cases = cases.items()
    case_expr = reduce(
        lambda acc, case: acc.when(case[1], case[0]),
        remaining_cases,
        when(condition, name),
    )
    return case_expr.otherwise(otherwise)
