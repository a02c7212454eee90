"""Parsing of bulk export files into records, with typed field access by header name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from eventlake.functions.csv_text import get_field_by_name, split_fields, split_records
from eventlake.functions.evaluation import with_pushdown_barrier
from eventlake.functions.text import parse_integer
from eventlake.functions.times import EXPORT_TIME_PATTERN, parse_time
from eventlake.sources.schemas import INT, LONG, TEXT, TIMESTAMP

# Nullable integer columns across all entities.
INTEGER_COLUMNS = {
    "lead_id": LONG,
    "campaign_id": LONG,
    "program_id": LONG,
    "score_delta": INT,
    "employees": INT,
}

LIST_SEPARATOR = r"\|"
CHUNK_RECORDS = 1000


def export_records(files: DataFrame) -> DataFrame:
    """Explode each file's ``payload`` into one row per record, keeping the file's other columns.

    Adds ``record_no`` (1-based), the raw ``record``, its ``fields``, the file's ``header`` as
    Bronze column names, ``source_id`` and ``event_timestamp``. The last two are null unless the
    record has as many fields as the header.
    """
    envelope_columns = [name for name in files.columns if name != "payload"]
    records = _split_into_chunks(files, envelope_columns).select(
        *envelope_columns,
        "header",
        "_skipped",
        posexplode("_chunk").alias("_index", "record"),
    )
    parsed = records.withColumn(
        "fields", with_pushdown_barrier(split_fields(col("record")))
    )
    return parsed.select(
        *envelope_columns,
        "header",
        "record",
        "fields",
        (col("_skipped") + col("_index") + 1).cast(LONG).alias("record_no"),
        when(_has_all_fields(), parse_field("source_id", LONG)).alias("source_id"),
        when(_has_all_fields(), parse_field("event_timestamp", TIMESTAMP)).alias(
            "event_timestamp"
        ),
    )


def parse_field(name: str, kind: DataType = TEXT) -> Column:
    """Parse a record's field as type ``kind``, returning null if it is missing, empty or invalid."""
    raw_value = get_field_by_name(col("fields"), col("header"), name)
    if kind in (INT, LONG):
        return parse_integer(raw_value, kind.simpleString())
    if kind == TIMESTAMP:
        return parse_time(raw_value, EXPORT_TIME_PATTERN)
    return (
        split(raw_value, LIST_SEPARATOR) if isinstance(kind, ArrayType) else raw_value
    )


def undeclared_fields(declared_columns: Sequence[str]) -> Column:
    """Return the fields not in ``declared_columns`` as a map from column name to string value."""
    names = array_except("header", lit(list(declared_columns)))
    values = transform(
        names, lambda name: get_field_by_name(col("fields"), col("header"), name)
    )
    return map_from_arrays(names, values)


def record_rejection_reason(integer_columns: Mapping[str, DataType]) -> Column:
    """Return the first failed check on field count, key or ``integer_columns``, or null if valid."""
    reason = (
        when(~_has_all_fields(), "wrong_field_count")
        .when(col("source_id").isNull(), "bad_source_id")
        .when(col("event_timestamp").isNull(), "bad_event_timestamp")
    )
    for name, data_type in integer_columns.items():
        reason = reason.when(
            parse_field(name).isNotNull() & parse_field(name, data_type).isNull(),
            f"bad_{name}",
        )
    return reason


def _split_into_chunks(files: DataFrame, envelope_columns: Sequence[str]) -> DataFrame:
    """Split files into a header and record chunks, so a large file is spread over many tasks."""
    lines = col("_lines")
    lines_df = files.select(
        *envelope_columns,
        with_pushdown_barrier(split_records(col("payload"))).alias("_lines"),
    )
    offsets = sequence(lit(0), greatest(size(lines) - 2, lit(0)), lit(CHUNK_RECORDS))
    chunks = transform(
        offsets, lambda offset: F.slice(lines, offset + 2, CHUNK_RECORDS)
    )
    header = transform(split_fields(get(lines, 0)), _normalize_column_name)
    return (
        lines_df.select(*envelope_columns, header.alias("header"), lines)
        .select(
            *envelope_columns, "header", posexplode(chunks).alias("_number", "_chunk")
        )
        .withColumn("_skipped", col("_number") * CHUNK_RECORDS)
        .hint("rebalance", "payload_id", "_skipped")
    )


def _has_all_fields() -> Column:
    return (array_size("fields") == array_size("header")).eqNullSafe(True)


def _normalize_column_name(title: Column) -> Column:
    """Convert a header such as ``Lead Id`` to ``lead_id``, avoiding collisions with key columns."""
    name = translate(lower(title), " ", "_")
    is_reserved = name.isin("source_id", "event_timestamp", "")
    return (
        when(title == "Id", "source_id")
        .when(title == "Date", "event_timestamp")
        .when(is_reserved, concat(lit("field_"), name))
        .otherwise(name)
    )
