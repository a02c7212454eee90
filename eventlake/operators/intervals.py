"""Interval joins between events and the followers that occur within a given time after them.

Time is split into buckets as long as the interval, so a match is in the event's own bucket or the
next. The bucket is part of the join key, which spreads a hot key across partitions by time. Both
interval bounds are inclusive, and null keys or timestamps never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from eventlake.functions.times import time_bucket_index
from eventlake.operators.joins import skew_safe_lookup, disable_broadcast


def flag_followed_by(
    events_df: DataFrame,
    followers_df: DataFrame,
    key: Sequence[str],
    time: str,
    within: timedelta,
    **flag_conditions: Column,
) -> DataFrame:
    """Flag each event that has a follower with the same key at most ``within`` later.

    Each keyword argument maps a flag column to the condition its followers must meet. Pairs are
    never materialized: an event is flagged if the last follower in its own bucket is not before it,
    or the first in the next bucket is within the interval. Followers are therefore aggregated to
    two timestamps per flag, key and bucket.
    """
    event_time = col(time)
    in_next_bucket = col("_ahead") == 1
    bounds = []
    for flag, condition in flag_conditions.items():
        bounds.append(
            F.max(when(condition & ~in_next_bucket, event_time)).alias(f"_last_{flag}")
        )
        bounds.append(
            F.min(when(condition & in_next_bucket, event_time)).alias(f"_next_{flag}")
        )
    bounds_df = (
        _explode_to_adjacent_buckets(followers_df, key, time, within)
        .groupBy(*key, "_slot")
        .agg(*bounds)
    )

    joined_df = skew_safe_lookup(
        events_df.withColumn("_slot", time_bucket_index(time, within)),
        bounds_df,
        [*key, "_slot"],
    )
    flags = [
        (
            (col(f"_last_{flag}") >= event_time)
            | (col(f"_next_{flag}") <= event_time + lit(within))
        )
        .eqNullSafe(True)
        .alias(flag)
        for flag in flag_conditions
    ]
    return joined_df.select(*events_df.columns, *flags)


def with_min_follower_value(
    events_df: DataFrame,
    followers_df: DataFrame,
    key: Sequence[str],
    time: str,
    within: timedelta,
    value_col: str,
) -> DataFrame:
    """Add the minimum ``value_col`` among each event's followers, or null if it has none.

    Uses running minimums instead of materializing pairs. Followers in the next bucket are shifted
    back by ``within`` and match the events at or after them, while followers in the same bucket
    match the events at or before them.
    """
    in_next_bucket = col("_ahead") == 1
    shifted_time = when(in_next_bucket, col(time) - lit(within)).otherwise(col(time))
    shifted_followers_df = _explode_to_adjacent_buckets(
        followers_df, key, time, within
    ).select(*key, "_slot", "_ahead", shifted_time.alias(time), value_col)
    bucketed_events_df = events_df.withColumn("_slot", time_bucket_index(time, within))
    combined_df = bucketed_events_df.unionByName(
        shifted_followers_df, allowMissingColumns=True
    )
    bucket_window = Window.partitionBy(*key, "_slot")
    min_value = least(
        F.min(when(in_next_bucket, col(value_col))).over(bucket_window.orderBy(time)),
        F.min(when(~in_next_bucket, col(value_col))).over(
            bucket_window.orderBy(desc(time))
        ),
    )
    return (
        combined_df.withColumn(value_col, min_value)
        .filter("_ahead IS NULL")
        .select(*events_df.columns, value_col)
    )


def interval_join(
    events_df: DataFrame,
    followers_df: DataFrame,
    key: Sequence[str],
    time: str,
    within: timedelta,
    how: str = "inner",
    condition: Column | None = None,
    spread: int = 1,
) -> DataFrame:
    """Join each event to every follower with the same key that occurs at most ``within`` later.

    The follower's timestamp is returned as ``followed_at``. On watermarked streams the time bound
    also lets Spark evict state. ``condition`` is an additional join predicate. The events of each
    key and bucket are salted ``spread`` ways by timestamp, and followers are replicated to every
    salt value. Events with a null key never match and are distributed across all partitions.
    """
    aliases = {name: f"_follower_{name}" for name in [*key, "_slot", "_lane"]}
    right_df = _explode_to_adjacent_buckets(followers_df, key, time, within).drop(
        "_ahead"
    )
    right_df = right_df.withColumn(
        "_lane", explode(lit(list(range(spread))).cast("array<bigint>"))
    )
    right_df = right_df.withColumnsRenamed(aliases | {time: "followed_at"})
    join_conditions = [col(name) == col(alias) for name, alias in aliases.items()]
    join_conditions.append(col("followed_at") >= col(time))
    join_conditions.append(col("followed_at") <= col(time) + lit(within))
    if condition is not None:
        join_conditions.append(condition)
    has_key = reduce(and_, [col(name).isNotNull() for name in key])
    salt = when(has_key, pmod(xxhash64(time), spread)).otherwise(xxhash64(time))
    left_df = events_df.withColumns(
        {"_slot": time_bucket_index(time, within), "_lane": salt}
    )
    return left_df.join(disable_broadcast(right_df), join_conditions, how).drop(
        *aliases.values(), "_slot", "_lane"
    )


def _explode_to_adjacent_buckets(
    followers_df: DataFrame, key: Sequence[str], time: str, within: timedelta
) -> DataFrame:
    """Emit each follower twice: once for its own bucket and once for the previous bucket."""
    for name in [*key, time]:
        followers_df = followers_df.filter(col(name).isNotNull())
    exploded_df = followers_df.withColumn("_ahead", explode(array(lit(0), lit(1))))
    return exploded_df.withColumn(
        "_slot", time_bucket_index(time, within) - col("_ahead")
    )
