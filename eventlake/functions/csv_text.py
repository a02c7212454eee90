"""Parse RFC 4180 CSV text stored in a column.

Spark's CSV reader applies one header to all files and does not expose a record's field count.
Export files each have their own header and need per-record validation, so they are parsed here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Possessive quantifiers never backtrack, so matching takes linear time for any field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_ANY_FIELD = rf"(?:{_QUOTED}?+)?+[^,\r\n]*+"
_RECORD = rf"(?!\z)({_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\r\n|\n|\r|\z)"
_CLEAN_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'


def split_records(content: Column) -> Column:
    """Split file content into records, header first. Quoted line breaks do not end a record."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields.

    Returns null if a quote is unterminated or text follows a closing quote.
    """
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_CLEAN_FIELD})"), 1)
    is_well_formed = record.rlike(rf"\A{_CLEAN_FIELD}(?:,{_CLEAN_FIELD})*+\z")
    return when(~record.contains('"'), split(record, ",")).when(
        is_well_formed, transform(fields, _unquote)
    )


def get_field_by_name(fields: Column, header: Column, name: Column | str) -> Column:
    """Return the field for column ``name``, or null if it is empty or not in the header."""
    return nullif(get(fields, array_position(header, name).cast("int") - 1), lit(""))


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
