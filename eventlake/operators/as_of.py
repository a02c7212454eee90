"""As-of joins: match each row to the latest version of its key at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lead,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from eventlake.operators.timelines import Timelines, forward_fill
from eventlake.session import union_all

# Limits for broadcasting a version history. Versions per key are also capped because each row is
# compared with every version of its key.
MAX_BROADCAST_BYTES = 8 * 2**20
MAX_BROADCAST_VERSIONS_PER_KEY = 64


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    into: str,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the matching version to ``rows`` as the struct column ``into``, or null if none matches.

    Both sides must have the ``key`` and ``time`` columns, which uniquely identify a version. Null
    keys never match. The sides are unioned and sorted into one timeline per key, avoiding a cross
    product of rows and versions. ``like`` is an optional, cheaper DataFrame with the same key and
    time distribution as the two sides.
    """
    value_cols = [name for name in versions.columns if name != key]
    versions_df = versions.filter(col(key).isNotNull()).select(
        key, time, struct(*value_cols).alias(into), lit(0).cast("bigint").alias("_turn")
    )
    combined_df = union_all([versions_df, _salt_rows_after_versions(rows)])
    distribution_df = combined_df if like is None else _salt_rows_after_versions(like)
    timelines = Timelines(distribution_df, [key], [time, "_turn"])
    matched_df = timelines.running(combined_df, _version=forward_fill(col(into)))
    return matched_df.filter(col("_turn") > 0).select(
        *rows.columns, col("_version").alias(into)
    )


def as_of_lookup(
    rows: DataFrame, versions: DataFrame, key: str, time: str, into: str
) -> DataFrame:
    """Run an as-of join against a typically small history, such as a dimension table's.

    If the measured size allows, the history is broadcast so that ``rows`` is not shuffled.
    Otherwise this falls back to ``as_of_join``.
    """
    value_cols = [name for name in versions.columns if name != key]
    if not _can_broadcast(versions, key, value_cols):
        return as_of_join(rows, versions, key, time, into)
    intervals_df = versions.select(
        col(key).alias("_key"),
        col(time).alias("_from"),
        lead(time).over(Window.partitionBy(key).orderBy(time)).alias("_to"),
        struct(*value_cols).alias(into),
    )
    event_time, valid_to = col(time), col("_to")
    is_valid = (event_time >= col("_from")) & (
        valid_to.isNull() | (event_time < valid_to)
    )
    joined_df = rows.join(
        broadcast(intervals_df), (col(key) == col("_key")) & is_valid, "left"
    )
    return joined_df.drop("_key", "_from", "_to")


def _salt_rows_after_versions(rows: DataFrame) -> DataFrame:
    """Salt rows so that timestamp ties sort after their version and can span partitions."""
    return rows.withColumn("_turn", pmod(xxhash64(*rows.columns), lit(2**62)) + 1)


def _can_broadcast(versions: DataFrame, key: str, value_cols: Sequence[str]) -> bool:
    key_stats_df = versions.groupBy(key).agg(
        count("*").alias("versions"),
        F.sum(octet_length(to_json(struct(key, *value_cols)))).alias("bytes"),
    )
    max_versions, total_bytes = key_stats_df.agg(
        F.max("versions"), F.sum("bytes")
    ).first()
    return (max_versions or 0) <= MAX_BROADCAST_VERSIONS_PER_KEY and (
        total_bytes or 0
    ) <= MAX_BROADCAST_BYTES
