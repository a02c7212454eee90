"""Stateful detection of events that are not settled by a matching event before a deadline.

State is grouped by time bucket and key shard. Each group holds the events waiting in that bucket
and the settling events that could match them. A group's timeout fires when its next message is due,
and one final time to evict it. An evicted group leaves no state behind, so late rows for it are
passed downstream to be reconciled against stored tables.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlake.functions.times import HOUR, to_micros, time_bucket_index
from eventlake.operators.changelog import DELETE, INSERT

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ops emitted in addition to the insert and delete messages: each settling event, once; the latest
# time for which a group has a message pending; and, for an evicted group, its late events as they
# become due and the keys of its late settling events.
SETTLER = "settler"
PENDING = "pending"
LATE_EVENT = "late_event"
LATE_SETTLER = "late_settler"

NO_DEADLINE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Deadline:
    """Matching and timing rules for settling events.

    An event is settled by another with the same non-null ``key`` in ``[time, time + within]``.
    Events are deduplicated on key, ``details`` and time. An event is due ``grace`` after its
    interval ends or on its first arrival, whichever is later. Its state is kept for ``retention``
    beyond the grace period.
    """

    key: Sequence[str]
    time: str
    within: timedelta
    grace: timedelta
    details: Sequence[str] = ()
    retention: timedelta = HOUR

    @property
    def event(self) -> list[str]:
        return [*self.key, *self.details, self.time]

    def has_key(self) -> Column:
        return reduce(and_, [col(name).isNotNull() for name in self.key])


def detect_missed_deadlines(
    events_df: DataFrame, deadline: Deadline, num_shards: int
) -> DataFrame:
    """Emit ``(*deadline.event, op, sent_at)`` rows for events that miss their deadline.

    ``events_df`` must be a watermarked stream with ``waits`` and ``arrived`` columns. An insert is
    emitted once the watermark passes an event's due time, unless a settling event arrived by then.
    A delete follows once the watermark passes the arrival of the first settling event.
    """
    is_waiting = col("waits")
    event_time = col(deadline.time)
    bucket_offset = explode(when(is_waiting, lit([0])).otherwise(lit([0, 1])))
    # Events with a null key never match, so shard them by timestamp to avoid skew.
    shard_hash = when(deadline.has_key(), xxhash64(*deadline.key)).otherwise(
        xxhash64(event_time)
    )
    sharded_df = events_df.withColumn("slot", bucket_offset).withColumns(
        {
            "slot": time_bucket_index(event_time, deadline.within) - col("slot"),
            "shard": pmod(shard_hash, num_shards),
            deadline.time: unix_micros(event_time),
            "arrived": unix_micros("arrived"),
            "raised": lit(False),
        }
    )
    buffer_schema = to_arrow_schema(
        sharded_df.select(*deadline.event, "waits", "arrived", "raised").schema
    )
    durations_us = [
        to_micros(duration)
        for duration in (deadline.within, deadline.grace, deadline.retention)
    ]
    processor = _DeadlineStateProcessor(buffer_schema, deadline.key, *durations_us)
    output_df = sharded_df.groupBy("slot", "shard").applyInPandasWithState(
        lambda group_key, batches, state: processor.update(
            group_key[0], batches, state
        ),
        from_arrow_schema(processor.outcome),
        "rows binary, is_complete boolean",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return output_df.withColumns(
        {n: timestamp_micros(n) for n in (deadline.time, "sent_at")}
    )


class _DeadlineStateProcessor:
    """Updates each group's state on the executors. All times are in microseconds."""

    def __init__(
        self,
        buffer_schema: pa.Schema,
        key: Sequence[str],
        within: int,
        grace: int,
        retention: int,
    ) -> None:
        self.held = pa.schema(field.with_nullable(True) for field in buffer_schema)
        self.key = key
        self.event = buffer_schema.names[:-3]
        self.time = buffer_schema.names[-4]
        self.within = within
        self.grace = grace
        self.retention = retention
        self.outcome = pa.schema(
            [*self.held][:-3] + [("op", pa.string()), ("sent_at", pa.int64())]
        )

    def update(
        self, bucket: int, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bucket_start = int(bucket) * self.within
        watermark = state.getCurrentWatermarkMs() * 1000
        expiry = bucket_start + 2 * self.within + self.grace + self.retention
        serialized, is_complete = (
            state.get if state.exists else (None, watermark <= expiry)
        )
        rows = (
            pa.ipc.open_stream(serialized).read_all()
            if serialized
            else self.held.empty_table()
        )
        outputs = []
        for batch in () if state.hasTimedOut else batches:
            new_rows = pa.table(
                {name: batch[name].to_numpy() for name in self.held.names}, self.held
            )
            event_time, is_waiting, arrived_at = self._numbers(
                new_rows, self.time, "waits", "arrived"
            )
            outputs.append(
                self._as(
                    SETTLER,
                    new_rows,
                    arrived_at,
                    ~is_waiting & (event_time < bucket_start + self.within),
                )
            )
            if not is_complete:
                bucketed_rows = new_rows.set_column(
                    len(self.event) - 1,
                    self.time,
                    [np.full(len(new_rows), bucket_start)],
                )
                outputs.append(
                    self._as(LATE_SETTLER, bucketed_rows, arrived_at, ~is_waiting)
                )
            rows = self._distinct(
                pa.concat_tables([rows, new_rows.filter(is_waiting | is_complete)])
            )

        event_time, is_waiting, arrived_at, is_raised = self._numbers(
            rows, self.time, "waits", "arrived", "raised"
        )
        due_at = np.maximum(event_time + self.within + self.grace, arrived_at)
        settled_at = self._settled_at(
            rows, event_time - bucket_start, is_waiting, arrived_at
        )
        is_open = is_waiting & (is_raised | (settled_at > due_at))
        should_raise = is_open & ~is_raised & (due_at < watermark)
        is_raised = is_raised | should_raise
        should_retract = is_raised & (settled_at < watermark)
        is_open &= ~should_retract & (is_complete | ~is_raised)
        next_emit_at = np.where(is_raised, settled_at, due_at)
        is_pending = is_open & (next_emit_at < NO_DEADLINE)
        outputs.append(
            self._as(INSERT if is_complete else LATE_EVENT, rows, due_at, should_raise)
        )
        outputs.append(
            self._as(DELETE, rows, np.maximum(settled_at, due_at), should_retract)
        )
        if is_pending.any():
            last_emit_at = np.where(settled_at < NO_DEADLINE, settled_at, due_at)[
                is_pending
            ].max()
            outputs.append(
                self._as(PENDING, rows[:1], np.array([last_emit_at]), np.array([True]))
            )

        timeout_at = next_emit_at[is_pending].min(
            initial=expiry if watermark <= expiry else NO_DEADLINE
        )
        if timeout_at < NO_DEADLINE:
            retained_rows = rows.set_column(
                len(self.held) - 1, "raised", [is_raised]
            ).filter(is_open | ~is_waiting)
            state.update((self._stored(retained_rows), is_complete))
            state.setTimeoutTimestamp(max(int(timeout_at) // 1000, 1))
        elif state.exists:
            state.remove()
        if outputs := [table for table in outputs if table is not None]:
            yield pa.concat_tables(outputs).to_pandas(use_threads=False)

    def _settled_at(
        self,
        rows: pa.Table,
        offsets: np.ndarray,
        is_waiting: np.ndarray,
        arrived_at: np.ndarray,
    ) -> np.ndarray:
        """Return the earliest arrival of a settling event in each row's interval, without a join.

        With settling events sorted by key and time, each interval is a contiguous range. Its
        minimum is a sparse-table range query over two overlapping blocks of power-of-two length.
        """
        key_ids = np.zeros(len(rows), np.int64)
        for name in self.key:
            codes = (
                rows[name]
                .combine_chunks()
                .dictionary_encode("encode")
                .indices.to_numpy()
            )
            key_ids = np.unique(key_ids * len(rows) + codes, return_inverse=True)[1]
        sort_keys = key_ids * 3 * self.within + offsets
        order = np.flatnonzero(~is_waiting)[np.argsort(sort_keys[~is_waiting])]
        low = np.searchsorted(sort_keys[order], sort_keys)
        high = np.searchsorted(sort_keys[order], sort_keys + self.within, "right")
        settled_at = np.full(len(rows), NO_DEADLINE)
        block_min = arrived_at[order]
        width = 1
        while (fits := high - low >= width).any():
            settled_at[fits] = np.minimum(
                block_min[low[fits]], block_min[high[fits] - width]
            )
            block_min = np.minimum(block_min[:-width], block_min[width:])
            width = 2 * width
        return settled_at

    def _distinct(self, rows: pa.Table) -> pa.Table:
        grouped = rows.group_by([*self.event, "waits"], use_threads=False)
        deduplicated = grouped.aggregate([("arrived", "min"), ("raised", "any")])
        return deduplicated.rename_columns(
            {"arrived_min": "arrived", "raised_any": "raised"}
        )

    def _as(
        self, op: str, rows: pa.Table, sent_at: np.ndarray, mask: np.ndarray
    ) -> pa.Table | None:
        if not mask.any():
            return None
        events = rows.select(self.event).filter(mask)
        return pa.table(
            [*events.columns, [op] * len(events), sent_at[mask]], schema=self.outcome
        )

    @staticmethod
    def _numbers(rows: pa.Table, *names: str) -> list[np.ndarray]:
        return [rows[name].to_numpy() for name in names]

    @staticmethod
    def _stored(rows: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_table(rows)
        return sink.getvalue().to_pybytes()
