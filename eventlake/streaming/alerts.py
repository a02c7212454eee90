"""An append-only log of missed-deadline alerts, with retractions for late settling events.

A settling event is the follow-up that satisfies a deadline. Timers in the state store raise and
retract the alerts (see ``operators.deadlines``), and state is retained for only about an hour. Rows
that arrive later than that are reconciled against the log and a journal of settling events instead,
reading only the hourly partitions relevant to those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    lit,
    unix_micros,
    when,
)

from eventlake.functions.times import time_bucket_index
from eventlake.operators.changelog import DELETE, INSERT
from eventlake.operators.deadlines import (
    LATE_EVENT,
    LATE_SETTLER,
    PENDING,
    SETTLER,
    Deadline,
    detect_missed_deadlines,
)
from eventlake.operators.intervals import with_min_follower_value
from eventlake.operators.joins import null_safe_join
from eventlake.session import cached, run_concurrently
from eventlake.sources.lake import Lake
from eventlake.sources.layout import hourly_layout
from eventlake.sources.tables import Table, publish
from eventlake.streaming.current import ChangelogTable
from eventlake.streaming.runner import TriggerConfig, state_partition_count
from eventlake.streaming.timers import DEADLINE_COLUMN, EventTimeTimers


def maintain_active_alerts(
    lake: Lake,
    name: str,
    inputs: Sequence[DataFrame],
    deadline: Deadline,
    trigger: TriggerConfig,
) -> DataFrame:
    """Publish and return the alerts that were raised and not retracted, one flat row per alert."""
    alerts_table = ChangelogTable(
        lake, name, deadline.event, hourly_layout(deadline.time), order=["op"]
    )
    log_alerts(
        lake,
        f"changes/{name}",
        inputs,
        deadline,
        trigger,
        on_interval=alerts_table.publish,
    )
    return alerts_table.publish().read()


def log_alerts(
    lake: Lake,
    name: str,
    inputs: Sequence[DataFrame],
    deadline: Deadline,
    trigger: TriggerConfig,
    arrival: str | None = None,
    on_interval: Callable[[], object] | None = None,
) -> Table:
    """Append a message to the table ``name`` whenever an alert is raised or retracted.

    In ``inputs``, ``waits`` is true for events awaiting a follow-up, false for settling events, and
    null for rows that only advance the clock. The clock defaults to event time, and events may
    arrive out of order. If every input is ordered by an ``arrival`` column, it can be the clock
    instead; the log, including message timestamps, is then independent of batch boundaries.
    """
    timers = EventTimeTimers(lake, name, trigger)
    layout = hourly_layout(deadline.time)
    log = lake.table(name, layout)
    journal = lake.table(f"journals/{name}", layout)
    num_shards = log.bookmark("shards", state_partition_count(lake.spark))
    clock = col(arrival or deadline.time)
    awaits_follow_up = col("waits")
    is_eligible = col(deadline.time).isNotNull() & (
        awaits_follow_up | (~awaits_follow_up & deadline.has_key())
    )
    events_df = timers.driven_by(
        inputs, clock, deadline.within + deadline.grace, is_eligible
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        op = col("op")
        with cached(batch_df):
            summary_df = batch_df.groupBy(op, layout.number()).agg(
                unix_micros(F.max("sent_at"))
            )
            summary_rows = summary_df.collect()
            pending_deadlines = [
                sent_at for op_type, _, sent_at in summary_rows if op_type == PENDING
            ]
            late_hours = {
                hour
                for op_type, hour, _ in summary_rows
                if op_type in (LATE_EVENT, LATE_SETTLER)
            }

            messages_df = batch_df.filter(op.isin(INSERT, DELETE))
            settling_df = batch_df.filter(op == SETTLER).select(
                *deadline.key, deadline.time, "sent_at"
            )
            if late_hours:
                lookup_hours = layout.around(late_hours, ahead=2 * deadline.within)
                history_df = _union_with_stored(
                    batch_df.filter(op == LATE_EVENT), log, lookup_hours
                )
                late_df = batch_df.filter(op.isin(LATE_EVENT, LATE_SETTLER))
                all_settling_df = _union_with_stored(settling_df, journal, lookup_hours)
                messages_df = messages_df.unionByName(
                    _build_late_corrections(
                        history_df, late_df, all_settling_df, deadline
                    )
                )
            bookmarks = {
                "batch": batch_id,
                "shards": num_shards,
                **log.raised(DEADLINE_COLUMN, *pending_deadlines),
            }
            writes = [partial(log.draft_addition, messages_df, **bookmarks)]
            if any(op_type == SETTLER for op_type, *_ in summary_rows):
                writes.append(partial(journal.draft_addition, settling_df))
            publish(run_concurrently(lake.spark, writes))

    outcomes_df = detect_missed_deadlines(
        events_df.withColumn("arrived", clock), deadline, num_shards
    )
    timers.run(outcomes_df, log, write_batch, on_interval)
    return log


def _union_with_stored(
    df: DataFrame, table: Table, hours: Collection[int]
) -> DataFrame:
    return df.unionByName(table.read(hours)) if table.exists else df


def _build_late_corrections(
    history_df: DataFrame,
    late_df: DataFrame,
    settling_df: DataFrame,
    deadline: Deadline,
) -> DataFrame:
    """Return the missing alerts and retractions for the keys and time buckets in ``late_df``.

    ``history_df`` contains the stored messages and the late events whose deadline has passed.
    """
    op = col("op")
    join_keys = [*deadline.key, "slot"]
    time_bucket = time_bucket_index(deadline.time, deadline.within).alias("slot")
    affected_keys_df = late_df.select(*deadline.key, time_bucket).distinct()
    affected_history_df = null_safe_join(
        history_df.select("*", time_bucket), affected_keys_df, join_keys, "left_semi"
    )
    events_df = affected_history_df.groupBy(deadline.event).agg(
        F.min("sent_at").alias("due"),
        bool_or(op == INSERT).alias("was_raised"),
        bool_or(op == DELETE).alias("was_withdrawn"),
    )
    settling_df = settling_df.join(
        affected_keys_df.select(*deadline.key), list(deadline.key), "left_semi"
    )
    evaluated_df = with_min_follower_value(
        events_df.filter("NOT was_withdrawn"),
        settling_df.withColumnRenamed("sent_at", "settled_at"),
        deadline.key,
        deadline.time,
        deadline.within,
        "settled_at",
    )
    due_at = col("due")
    settled_at = col("settled_at")
    was_raised = col("was_raised")
    should_raise = ~was_raised & coalesce(settled_at > due_at, lit(True))
    should_retract = (was_raised | should_raise) & settled_at.isNotNull()
    sent_at_by_op = {
        INSERT: when(should_raise, due_at),
        DELETE: when(should_retract, greatest(settled_at, due_at)),
    }
    sent_at_cols = [
        sent_at.alias(op_type) for op_type, sent_at in sent_at_by_op.items()
    ]
    return evaluated_df.unpivot(deadline.event, sent_at_cols, "op", "sent_at").dropna(
        subset="sent_at"
    )
