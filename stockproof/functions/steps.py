"""Step function lookup against a small table of thresholds, without a join."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def step_value(key: Column, steps: Mapping[int, int]) -> Column:
    """Return the value for the greatest threshold in ``steps`` at or below ``key``, or null if there is none.

    Uses a binary search per row, whereas a range join would compare every row with every step.
    The steps are embedded in the query plan, so their number must be bounded, e.g. by a date range.
    """
    thresholds = sorted(steps)
    if not thresholds:
        return lit(None).cast("long")
    threshold_array = _long_array(thresholds)
    strides = lit([1 << bit for bit in reversed(range(len(thresholds).bit_length()))])

    def advance_index(index: Column, stride: Column) -> Column:
        return when(
            get(threshold_array, index + stride) <= key, index + stride
        ).otherwise(index)

    return get(
        _long_array(steps[threshold] for threshold in thresholds),
        aggregate(strides, lit(-1), advance_index),
    )


def _long_array(values: Iterable[int]) -> Column:
    """Build a constant array from a single JSON literal, to avoid passing each element to Spark separately."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")
