"""Stream-stream interval join with bounded state and support for arbitrarily late rows.

Spark's watermarked join matches rows within the retention period and evicts older state. All rows
are also appended to a journal table. When a row is late enough that it or its match may have been
dropped, its key and time bucket are rejoined from the journal and any missing pairs are backfilled.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, lit, unix_micros, when

from eventlake.functions.times import (
    HOUR,
    timestamp_from_micros,
    to_interval_string,
    to_micros,
    time_bucket_index,
)
from eventlake.operators.intervals import interval_join
from eventlake.session import cached, run_concurrently, union_all
from eventlake.sources.lake import Lake
from eventlake.sources.layout import hourly_layout
from eventlake.sources.tables import Table, publish
from eventlake.streaming.runner import TriggerConfig, write_each_result

EVENT = "event"
FOLLOWER = "follower"
PAIR = "pair"

# An inner join emits nothing when the watermark advances, so state eviction can wait for new data.
_JOIN_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class IntervalJoinSpec:
    """Arguments for ``interval_join``, plus how long join state is retained for late rows."""

    key: Sequence[str]
    time: str
    within: timedelta
    spread: int = 1
    retention: timedelta = HOUR

    def join(self, events: DataFrame, followers: DataFrame) -> DataFrame:
        key = self.key
        time_col = self.time
        within = self.within
        return interval_join(
            events, followers, key, time_col, within, spread=self.spread
        )


def maintain_interval_join(
    lake: Lake,
    name: str,
    events: DataFrame,
    followers: DataFrame,
    spec: IntervalJoinSpec,
    trigger: TriggerConfig,
) -> DataFrame:
    """Append each matched pair to table ``name`` in the batch where its second row arrives."""
    key = list(spec.key)
    time_col = spec.time
    layout = hourly_layout(spec.time)
    table = lake.table(name, layout)
    journal = lake.table(f"journals/{name}", layout)
    inputs = {EVENT: events, FOLLOWER: followers}
    inputs = {side: df.dropna(subset=[*key, time_col]) for side, df in inputs.items()}
    delay = to_interval_string(spec.retention)
    streams_by_kind = {
        PAIR: spec.join(*[df.withWatermark(time_col, delay) for df in inputs.values()])
    }
    streams_by_kind |= inputs

    def select_kind(df: DataFrame, kind: str) -> DataFrame:
        return df.filter(col("kind") == kind).select(streams_by_kind[kind].columns)

    def find_missing_pairs(
        batch_df: DataFrame, late_df: DataFrame, late_hours: Collection[int]
    ) -> DataFrame:
        bucket = time_bucket_index(time_col, spec.within)
        event_buckets = when(
            col("kind") == FOLLOWER, array(bucket, bucket - 1)
        ).otherwise(array(bucket))
        affected_buckets = late_df.select(
            *key, explode(event_buckets).alias("_cell")
        ).distinct()

        def filter_to_affected(df: DataFrame) -> DataFrame:
            matched_df = df.withColumn("_cell", bucket).join(
                affected_buckets, [*key, "_cell"], "left_semi"
            )
            return matched_df.select(df.columns)

        hours_to_scan = layout.around(
            late_hours, back=2 * spec.within, ahead=2 * spec.within
        )
        sources = [batch_df]
        if table.exists:
            sources += [
                table.read(hours_to_scan).withColumn("kind", lit(PAIR)),
                journal.read(hours_to_scan),
            ]
        history_df = union_all(sources).join(
            affected_buckets.select(key), key, "left_semi"
        )
        expected_df = spec.join(
            filter_to_affected(select_kind(history_df, EVENT)),
            select_kind(history_df, FOLLOWER),
        )
        return expected_df.exceptAll(filter_to_affected(select_kind(history_df, PAIR)))

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        is_late = col(time_col) <= timestamp_from_micros(
            _get_join_watermark(table, spec) + to_micros(spec.within)
        )
        with cached(batch_df):
            input_df = batch_df.filter(col("kind") != PAIR).drop("followed_at")
            per_hour = input_df.groupBy("kind", layout.number().alias("hour"))
            max_event_time = unix_micros(F.max(time_col)).alias("newest")
            hourly_stats = per_hour.agg(
                max_event_time, bool_or(is_late).alias("has_late")
            ).collect()

            pairs_df, bookmarks = select_kind(batch_df, PAIR), {"batch": batch}
            if late_hours := {row.hour for row in hourly_stats if row.has_late}:
                pairs_df = pairs_df.union(
                    find_missing_pairs(batch_df, input_df.filter(is_late), late_hours)
                )
            for side in inputs:
                bookmarks |= table.raised(
                    side, *[row.newest for row in hourly_stats if row.kind == side]
                )
            writes = [
                partial(table.draft_addition, pairs_df, **bookmarks),
                partial(journal.draft_addition, input_df),
            ]
            publish(run_concurrently(lake.spark, writes))

    stream = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in streams_by_kind.items()
    )
    checkpoint = lake.checkpoint(name)
    write_each_result(
        stream,
        "append",
        table,
        write_batch,
        checkpoint,
        trigger,
        settings=_JOIN_SETTINGS,
    )
    return table.read()


def _get_join_watermark(table: Table, spec: IntervalJoinSpec) -> int:
    """Return the join's watermark after the committed batches, in epoch microseconds (initially 0)."""
    slowest_input_time = min(table.bookmark(side, 0) for side in (EVENT, FOLLOWER))
    return max(slowest_input_time - to_micros(spec.retention), 0)
