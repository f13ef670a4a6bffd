"""Date and time helpers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def build_calendar(
    spark: SparkSession, start_date: date, end_date: date, col_name: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, 1, 1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias(col_name)
    )


def year_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``F.unix_micros``."""
    return duration // timedelta(microseconds=1)


def time_bucket(epoch_micros: Column, duration: timedelta) -> Column:
    """Return the index of the bucket of width ``duration`` containing ``epoch_micros``, counted from the epoch."""
    width = lit(to_micros(duration))
    return call_function("div", epoch_micros - pmod(epoch_micros, width), width)
