"""Date and time functions in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    substring,
    unix_micros,
)


def time_bucket(timestamp: Column, interval: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    width = lit(interval // timedelta(microseconds=1))
    return call_function("div", micros - pmod(micros, width), width)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as a string, such as ``2025-03``."""
    return substring(utc_day(timestamp).cast("string"), 1, 7)
