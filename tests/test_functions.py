"""Test column expressions against Python's exact arithmetic."""

import bisect
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal, localcontext
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from stockproof.functions import rules
from stockproof.functions.dates import time_bucket, utc_date
from stockproof.functions.numeric import exact_ratio, float_to_decimal, ratio
from stockproof.functions.steps import step_value
from stockproof.functions.text import format_text, plain_code
from tests.support import round_half_up, rows

FIGURES = st.integers(-(10**18) + 1, 10**18 - 1).map(
    lambda unscaled: Decimal(unscaled).scaleb(-6)
)
IDS = st.integers(-(2**63), 2**63 - 1)
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def evaluate_expressions(spark, *expressions):
    return rows(
        spark.range(1).select(
            *(expr.alias(f"value_{i}") for i, expr in enumerate(expressions))
        )
    )[0]


@few_examples
@given(st.lists(st.tuples(FIGURES, FIGURES), min_size=30))
@example(
    [
        (Decimal("0.000001"), Decimal(2)),
        (Decimal("-0.000001"), Decimal(2)),
        (Decimal(1), Decimal(0)),
    ]
)
@example([(Decimal("400000"), Decimal("800000000000.000001"))])
def test_exact_ratio_rounds_once(spark, pairs):
    df = spark.createDataFrame(pairs, "amount decimal(18,6), qty decimal(18,6)")
    for amount, qty, price in rows(
        df.withColumn("price", exact_ratio("amount", "qty"))
    ):
        with localcontext(prec=80):
            assert price == (round_half_up(amount / qty, 6) if qty else None)


@few_examples
@given(st.lists(st.tuples(FIGURES, FIGURES.filter(bool), FIGURES), min_size=30))
@example(
    [
        (Decimal(amount), Decimal(3), Decimal(100))
        for amount in ("300.6", "300.600001", "299.4", "299.399999")
    ]
)
def test_price_comparison_is_exact_over_full_decimal_range(spark, triples):
    df = spark.createDataFrame(
        triples, "amount decimal(18,6), qty decimal(18,6), lot_price decimal(18,6)"
    )
    for amount, qty, price, is_mismatch in rows(
        df.withColumn("off", rules.price_is_off(Decimal("0.2")))
    ):
        assert is_mismatch == (
            abs(Fraction(amount) / Fraction(qty) - Fraction(price)) > Fraction(1, 5)
        )


@few_examples
@given(st.dictionaries(IDS, IDS), st.lists(IDS, min_size=10))
@example({}, [0])
@example({threshold: -threshold for threshold in range(0, 160, 10)}, [-1, 5, 155])
def test_step_value_matches_binary_search(spark, steps, keys):
    thresholds = sorted(steps)
    df = spark.createDataFrame([(key,) for key in [*keys, *thresholds]], "key long")
    for key, value in rows(df.withColumn("value", step_value(col("key"), steps))):
        insertion_index = bisect.bisect_right(thresholds, key)
        assert value == (
            steps[thresholds[insertion_index - 1]] if insertion_index else None
        )


def test_division_by_zero_returns_null(spark):
    assert evaluate_expressions(
        spark, ratio(lit(1), lit(0)), ratio(lit(1), lit(4))
    ) == (None, 0.25)


def test_float_to_decimal_rounds_string_representation(spark):
    amounts = [1.005, -2.675, float("nan"), -1e12]
    decimals = evaluate_expressions(
        spark, *(float_to_decimal(lit(amount), 2) for amount in amounts)
    )
    assert decimals == (Decimal("1.01"), Decimal("-2.68"), None, None)


def test_format_text_does_not_expand_placeholders_in_values(spark):
    df = spark.createDataFrame(
        [("%s {day}", date(2024, 1, 5), Decimal(100), Decimal("0.00005"), None)],
        "code string, day date, whole decimal(18,6), tiny decimal(18,6), absent decimal(18,6)",
    )
    text = format_text("{code}|{day}|{whole:money}|{tiny:money}|{absent:money}|{{}}")
    assert rows(df.select(text)) == [("%s {day}|2024-01-05|100.00|0.00005||{}",)]
    with pytest.raises(ValueError, match="unknown style"):
        format_text("{code:>8}")


def test_plain_code_normalizes_only_case_and_whitespace(spark):
    codes = [" ŻÓŁĆ\t\r\n 1 ", "a b", "É", "İ", "ΟΔΟΣ"]
    assert evaluate_expressions(spark, *(plain_code(lit(code)) for code in codes)) == (
        "żółć 1",
        "a b",
        "é",
        "i̇",
        "οδος",
    )


def test_utc_date_and_time_bucket_ignore_session_time_zone(cluster_like):
    evening_ts = lit(datetime(2024, 1, 31, 23, tzinfo=UTC))
    pre_epoch_ts = timestamp_micros(lit(-1))
    bucket = time_bucket(unix_micros(pre_epoch_ts), timedelta(minutes=10))
    result = evaluate_expressions(
        cluster_like, utc_date(evening_ts), utc_date(pre_epoch_ts), bucket
    )
    assert result == (date(2024, 1, 31), date(1969, 12, 31), -1)
