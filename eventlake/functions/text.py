"""Normalization of user-entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    trim,
    when,
)


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text`` and trim leading and trailing spaces."""
    return lower(trim(text))


def match_text(text: Column | str) -> Column:
    """Normalize a name or address for matching; null if the result is empty."""
    return _null_if_empty(normalize_text(text))


def match_digits(phone: Column | str) -> Column:
    """Extract the digits of a phone number; null if it has none."""
    return _null_if_empty(regexp_replace(phone, "[^0-9]", ""))


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign; null for any other text or on overflow."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(sql_type))


def folder_name(text: Column) -> Column:
    """Return a unique, filesystem-safe directory name for ``text``, hashing it if needed."""
    is_path_safe = text.rlike(r"\A[a-z0-9_.-]{1,120}\z")
    return when(is_path_safe, text).otherwise(concat(lit("~"), sha2(text, 256)))


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and special characters literally."""
    return "`" + name.replace("`", "``") + "`"
