"""Maintain a table of closed sessions from a stream with arbitrarily late events.

Only open sessions are kept in the state store (see ``operators.sessions``). A session containing a
late event may overlap sessions that have already closed. It is merged with them and replaces them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from eventlake.operators.changelog import INSERT, RETRACT, build_changelog
from eventlake.operators.sessions import (
    emit_closed_sessions,
    merge_sessions,
    build_partial_sessions,
)
from eventlake.session import cached
from eventlake.sources.lake import Lake
from eventlake.sources.layout import hourly_layout
from eventlake.streaming.current import ChangelogTable, with_batch_id
from eventlake.streaming.runner import ALLOWED_LATENESS, TriggerConfig
from eventlake.streaming.timers import DEADLINE_COLUMN, EventTimeTimers

# Tracks the maximum number of hour boundaries crossed by any closed session.
_LONGEST_SESSION_BOOKMARK = "longest"


def maintain_sessions(
    lake: Lake,
    name: str,
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    trigger: TriggerConfig,
) -> DataFrame:
    """Publish each session once its gap and the allowed lateness have passed, and return them."""
    session_table = ChangelogTable(
        lake, name, [key, "session_end"], hourly_layout("session_end")
    )
    timers = EventTimeTimers(lake, name, trigger)
    changelog = session_table.changes()
    partial_sessions = build_partial_sessions(events, key, time_col, gap)
    last_event_time = timestamp_micros("end") - lit(gap)
    watermarked_df = timers.driven_by(
        [partial_sessions], last_event_time, gap + ALLOWED_LATENESS
    )
    hour_bounds = [
        hourly_layout(f"session_{bound}").number().alias(bound)
        for bound in ("start", "end")
    ]

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df):
            closes_at = unix_micros(F.max("session_end") + lit(ALLOWED_LATENESS))
            stats = (
                batch_df.groupBy("is_late", *hour_bounds)
                .agg(closes_at.alias("closes_at"))
                .collect()
            )
            changes_df = (
                batch_df.filter("NOT is_late")
                .drop("is_late")
                .withColumn("op", lit(INSERT))
            )
            hour_spans = [row.end - row.start for row in stats]
            if late_stats := [row for row in stats if row.is_late]:
                max_span = changelog.bookmark(_LONGEST_SESSION_BOOKMARK, 0)
                hours = {
                    hour
                    for row in late_stats
                    for hour in range(row.start, row.end + max_span + 1)
                }
                revisions_df = _merge_late_sessions(
                    batch_df.filter("is_late").drop("is_late"), session_table, hours
                )
                hour_spans += (
                    revisions_df.select(hour_bounds)
                    .selectExpr("max(end - start)")
                    .first()
                )
                changes_df = changes_df.unionByName(revisions_df)
            changelog.append(
                with_batch_id(changes_df, batch),
                batch=batch,
                **changelog.raised(DEADLINE_COLUMN, *[row.closes_at for row in stats]),
                **changelog.raised(_LONGEST_SESSION_BOOKMARK, *hour_spans),
            )

    closed_sessions = emit_closed_sessions(watermarked_df, key, gap, ALLOWED_LATENESS)
    timers.run(closed_sessions, changelog, write_batch, session_table.publish)
    return session_table.publish().read()


def _merge_late_sessions(
    late_df: DataFrame, session_table: ChangelogTable, hours: set[int]
) -> DataFrame:
    """Return the changelog rows produced by merging late sessions into the stored sessions."""
    key = session_table.key[0]
    stored_df = late_df.limit(0)
    if session_table.changes().exists:
        stored_df = session_table.as_changed(hours).join(
            late_df.select(key), key, "left_semi"
        )
    merged_df = merge_sessions(stored_df.unionByName(late_df), key)
    return build_changelog(stored_df, merged_df, session_table.key).filter(
        col("op") != RETRACT
    )
