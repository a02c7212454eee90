"""Event counts over trailing time windows, at a cost independent of the window length."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from eventlake.functions.times import to_micros
from eventlake.operators.joins import skew_safe_lookup
from eventlake.operators.timelines import Timelines, total


def with_trailing_counts(
    events: DataFrame,
    key_col: str,
    time_col: str,
    windows: Mapping[str, timedelta],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a column per named window, counting the key's events in the window ending at each event.

    Both bounds are inclusive, and events with the same timestamp are counted. A range frame would
    rescan the whole window for each event, which is quadratic for a hot key. Instead, each event
    contributes +1 when it occurs and -1 when it leaves a window, so the counts are running sums.
    Events with the same timestamp are aggregated into one delta. ``like`` is an optional, cheaper
    DataFrame to sample, with the same distribution of keys and timestamps.
    """
    # Microseconds after which an event has left each window. It enters all of them at offset 0.
    expiry_offsets = {
        name: to_micros(duration) + 1 for name, duration in windows.items()
    }
    offsets = array(
        *[lit(n).cast("bigint") for n in sorted({0, *expiry_offsets.values()})]
    )
    is_event = col("_delay") == 0

    def explode_offsets(df: DataFrame, *extra_cols: str) -> DataFrame:
        shifted_time = timestamp_micros(unix_micros(time_col) + col("_delay")).alias(
            time_col
        )
        return df.withColumn("_delay", explode(offsets)).select(
            key_col, shifted_time, "_delay", *extra_cols
        )

    event_count = col("count")
    running_counts = {
        name: total(
            when(is_event, event_count).when(col("_delay") == offset, -event_count)
        )
        for name, offset in expiry_offsets.items()
    }
    timelines = Timelines(
        explode_offsets(events if like is None else like), [key_col], [time_col]
    )
    counts_df = timelines.running(
        explode_offsets(events.groupBy(key_col, time_col).count(), "count"),
        **running_counts,
    )
    return skew_safe_lookup(
        events,
        counts_df.filter(is_event).select(key_col, time_col, *running_counts),
        [key_col, time_col],
    )
