"""Timestamp arithmetic and strict parsing. All sessions in this project run in UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Timestamp format of each source.
SHOP_TIME_PATTERN = rf"{_DATE}T{_TIME_OF_DAY}(\.\d{{3}})?"
CALLBACK_TIME_PATTERN = rf"{_DATE}T{_TIME_OF_DAY}Z"
EXPORT_TIME_PATTERN = rf"{_DATE} {_TIME_OF_DAY}"


def parse_time(text: Column, pattern: str) -> Column:
    """Parse ``text`` as a timestamp; null unless it is valid and fully matches ``pattern``."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp"))


def timestamp_literal(text: str) -> Column:
    """Return a timestamp literal for a string such as ``2025-04-01`` or ``2025-04-30 12:00:00``."""
    return lit(text).cast("timestamp")


def timestamp_from_micros(epoch_micros: int) -> Column:
    """Return a timestamp literal from microseconds since the epoch."""
    return timestamp_micros(lit(epoch_micros))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), to_micros(bucket_size))


def floor_timestamp(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the start of the epoch-aligned time bucket containing ``timestamp``."""
    return timestamp_micros(
        time_bucket_index(timestamp, bucket_size) * to_micros(bucket_size)
    )
