"""Strict parsing of JSON objects.

``from_json`` cannot report which field made a record malformed, or distinguish 7 from "7" in a
string column. Parsing to a variant preserves each field's JSON type for per-field validation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from eventlake.functions.evaluation import with_pushdown_barrier
from eventlake.functions.text import parse_integer


def with_json_object(df: DataFrame, json_col: str, into: str) -> DataFrame:
    """Parse ``json_col`` into the variant column ``into``; null unless exactly one JSON object."""
    # The parser ignores trailing content after the first value. To detect it, wrap the text in an
    # array followed by a sentinel, and accept it only if the second element is that sentinel.
    sentinel = xxhash64(json_col)
    wrapped_json = concat(
        lit("["), json_col, lit(","), sentinel.cast("string"), lit("]")
    )
    parsed_df = df.withColumn(into, with_pushdown_barrier(try_parse_json(wrapped_json)))
    is_single_value = try_variant_get(into, "$[1]", "bigint") == sentinel
    is_object = col(json_col).rlike(r"\A[ \t\r\n]*\{")
    value = when(is_single_value & is_object, try_variant_get(into, "$[0]", "variant"))
    return parsed_df.withColumn(into, with_pushdown_barrier(value))


@dataclass(frozen=True)
class JsonField:
    """Typed accessor for a top-level field of a parsed JSON object. Names are case-sensitive."""

    document: Column
    name: str

    def text(self) -> Column:
        """Return the value cast to a string, regardless of its JSON type."""
        return self._as("string")

    def string(self) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        return when(self._type == "STRING", self.text())

    def integer(self, sql_type: str = "bigint", *, or_quoted: bool = False) -> Column:
        """Return the value if it is a JSON integer that fits ``sql_type``, otherwise null.

        With ``or_quoted``, integer strings such as "42" are also accepted.
        """
        number = when(self._type == "BIGINT", self._as(sql_type))
        return (
            coalesce(number, parse_integer(self.string(), sql_type))
            if or_quoted
            else number
        )

    def number(self) -> Column:
        """Return the value as a double if it is a JSON number, otherwise null."""
        return when(self._type.rlike("^(DECIMAL|BIGINT|DOUBLE)"), self._as("double"))

    def has_value(self) -> Column:
        """Return whether the field is present and not a JSON null."""
        return self.text().isNotNull()

    @cached_property
    def _type(self) -> Column:
        return schema_of_variant(self._as("variant"))

    def _as(self, sql_type: str) -> Column:
        return try_variant_get(self.document, f"$.{self.name}", sql_type)
