"""Batch and streaming sessionization: group each key's events by an inactivity gap."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from eventlake.functions.times import to_micros, time_bucket_index
from eventlake.sources.schemas import BOOLEAN, LONG, TEXT, struct


def sessionize(
    events: DataFrame, key_col: str, time_col: str, gap: timedelta, **sums: Column
) -> DataFrame:
    """Return one row per session, from its first event to ``gap`` after its last, with ``sums``.

    Events exactly ``gap`` apart share a session. Events in the same ``gap``-sized time bucket
    always do, so they are pre-aggregated before the shuffle. This reduces even a hot key to one
    row per bucket.
    """
    valid_df = events.filter(col(key_col).isNotNull() & col(time_col).isNotNull())
    partial_sessions = valid_df.groupBy(
        key_col, time_bucket_index(time_col, gap).alias("_slot")
    ).agg(
        F.min(time_col).alias("session_start"),
        (F.max(time_col) + lit(gap)).alias("session_end"),
        *[F.sum(value).alias(name) for name, value in sums.items()],
    )
    return merge_sessions(partial_sessions.drop("_slot"), key_col)


def merge_sessions(sessions: DataFrame, key_col: str) -> DataFrame:
    """Merge each key's adjacent or overlapping sessions, summing the remaining columns."""
    sum_cols = [
        name
        for name in sessions.columns
        if name not in (key_col, "session_start", "session_end")
    ]
    window = Window.partitionBy(key_col).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions.withColumn("_opens", col("session_start") > max_previous_end)
    numbered_df = flagged_df.withColumn("_session", count_if("_opens").over(window))
    merged_df = numbered_df.groupBy(key_col, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[F.sum(name).alias(name) for name in sum_cols],
    )
    return merged_df.drop("_session")


def build_partial_sessions(
    events: DataFrame, key_col: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Pre-aggregate an event stream into ``(key_col, start, end, n_events)`` partial sessions.

    The key must be a string, and the bounds are in microseconds. Each task aggregates its events
    per ``gap``-sized time bucket, so a hot key shuffles few rows.
    """
    gap_micros = to_micros(gap)

    # Defined locally so that executors do not need this package installed.
    def aggregate_by_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = pa.table(batch).group_by([key_col, "slot"], use_threads=False)
            aggregated = buckets.aggregate(
                [("at", "min"), ("at", "max"), ("at", "count")]
            )
            yield from aggregated.select(
                [key_col, "at_min", "at_max", "at_count"]
            ).to_batches()

    bucketed_df = events.select(
        key_col,
        time_bucket_index(time_col, gap).alias("slot"),
        unix_micros(time_col).alias("at"),
    )
    schema = f"{key_col} string, at_min bigint, at_max bigint, at_count bigint"
    aggregated_df = (
        bucketed_df.dropna()
        .mapInArrow(aggregate_by_bucket, schema)
        .toDF(key_col, "start", "end", "n_events")
    )
    return aggregated_df.withColumn("end", col("end") + gap_micros)


def emit_closed_sessions(
    partial_sessions: DataFrame, key_col: str, gap: timedelta, grace_period: timedelta
) -> DataFrame:
    """Emit each session once the watermark is more than ``grace_period`` past its end.

    The input is the watermarked output of ``build_partial_sessions``. Each key's open partial
    sessions are held in map state by time bucket, so new events read and write a single entry. One
    timer per key merges them, emits and evicts the closed sessions, and is reset to the next
    session end.

    ``is_late`` flags a session that may adjoin or overlap one already emitted. A row with a null
    ``is_late`` is a marker, not a session: it reports when a newly arrived partial session ends.
    """
    gap_micros = to_micros(gap)
    grace_micros = to_micros(grace_period)
    long_schema = struct(value=LONG)
    session_schema = struct(start=LONG, end=LONG, n_events=LONG, is_late=BOOLEAN)
    output_row = Row(key_col, *session_schema.names)

    def merge_pair(left: tuple, right: tuple) -> tuple:
        starts, ends, counts, late_flags = zip(left, right)
        return min(starts), max(ends), sum(counts), any(late_flags)

    # Defined locally so that executors do not need this package installed.
    class SessionProcessor(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.pieces = handle.getMapState("pieces", long_schema, session_schema)
            self.alarm = handle.getValueState("alarm", long_schema)

        def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
            cutoff_micros = timerValues.getCurrentWatermarkInMs() * 1000 - grace_micros
            updates = {}
            for row in rows:
                session = (row.start, row.end, row.n_events, row.start < cutoff_micros)
                bucket = (row.end // gap_micros,)
                updates[bucket] = (
                    merge_pair(updates[bucket], session)
                    if bucket in updates
                    else session
                )
            current_timer = self.alarm.get()
            for bucket, session in updates.items():
                stored = current_timer and self.pieces.getValue(bucket)
                self.pieces.updateValue(
                    bucket, merge_pair(stored, session) if stored else session
                )
            ends = [end for _, end, *_ in updates.values()]
            self.ring_after(min(ends), current_timer)
            yield output_row(*key, max(ends), max(ends), 0, None)

        def handleExpiredTimer(
            self, key, timerValues, expiredTimerInfo
        ) -> Iterator[Row]:
            cutoff_micros = timerValues.getCurrentWatermarkInMs() * 1000 - grace_micros
            sessions = []
            for stored in sorted(tuple(value) for _, value in self.pieces.iterator()):
                overlaps_previous = sessions and stored[0] <= sessions[-1][1]
                sessions.append(
                    merge_pair(sessions.pop(), stored) if overlaps_previous else stored
                )
            self.pieces.clear()
            open_sessions = [
                session for session in sessions if session[1] >= cutoff_micros
            ]
            for session in open_sessions:
                self.pieces.updateValue((session[1] // gap_micros,), session)
            if open_sessions:
                self.ring_after(open_sessions[0][1], None)
            else:
                self.alarm.clear()
            return iter(
                [
                    output_row(*key, *session)
                    for session in sessions
                    if session[1] < cutoff_micros
                ]
            )

        def ring_after(self, end_micros: int, current_timer: tuple | None) -> None:
            expiry_ms = max((end_micros + grace_micros) // 1000 + 1, 1)
            if current_timer and current_timer[0] <= expiry_ms:
                return
            if current_timer:
                self.handle.deleteTimer(current_timer[0])
            self.handle.registerTimer(expiry_ms)
            self.alarm.update((expiry_ms,))

    output_schema = StructType([*struct(**{key_col: TEXT}), *session_schema])
    closed_df = partial_sessions.groupBy(key_col).transformWithState(
        SessionProcessor(), output_schema, "append", "eventtime"
    )
    bounds = [
        timestamp_micros(bound).alias(f"session_{bound}") for bound in ("start", "end")
    ]
    return closed_df.select(key_col, *bounds, "n_events", "is_late")
