"""Event-time timers for stateful queries that must not drop late rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from eventlake.functions.times import to_micros
from eventlake.session import union_all
from eventlake.sources.files import FileSystem
from eventlake.sources.lake import Lake
from eventlake.sources.tables import Table
from eventlake.streaming.runner import TriggerConfig, write_each_result

# Bookmark in which writers record the latest timer deadline, in epoch microseconds.
DEADLINE_COLUMN = "waits_until"

# Timers have millisecond precision and fire only after the watermark has passed them.
_MARGIN = timedelta(milliseconds=10)


class EventTimeTimers:
    """Run the stateful query ``name`` and manage the watermark that fires its timers.

    Each input also has a directory of ticks: heartbeat timestamps that only advance its watermark.
    """

    def __init__(self, lake: Lake, name: str, pace: TriggerConfig) -> None:
        self._lake = lake
        self._name = name
        self._pace = pace
        self._files = FileSystem(lake.spark, lake.out_dir)
        self._tick_folders: list[str] = []

    def driven_by(
        self,
        inputs: Sequence[DataFrame],
        event_time: Column,
        timeout: timedelta,
        condition: Column | None = None,
    ) -> DataFrame:
        """Union the events matching ``condition``, with a watermark that tracks the slowest input.

        Spark drops rows that are behind the watermark. To avoid this, each event emits a separate
        tick row to advance the watermark and passes through with a null watermark column. If all
        remaining input is in one batch, ticks are shifted past the usual ``timeout`` of its events.
        """
        is_last_batch = self._pace.input_is_complete and not self._pace.files_per_batch
        tick = event_time + lit(timeout + _MARGIN) if is_last_batch else event_time
        tick_and_null = array(tick, lit(None))
        ticks = (
            tick_and_null
            if condition is None
            else when(condition, tick_and_null).otherwise(array(tick))
        )
        streams = [
            self._with_ticks(
                events.filter(event_time.isNotNull()).withColumn(
                    "_tick", explode(ticks)
                )
            )
            for events in inputs
        ]
        if is_last_batch:
            streams = [union_all(streams)]
        watermarked_df = union_all(
            stream.withWatermark("_tick", "0 seconds") for stream in streams
        )
        return watermarked_df.filter(col("_tick").isNull())

    def run(
        self,
        results: DataFrame,
        table: Table,
        write: Callable[..., object],
        publish: Callable[[], object] | None = None,
    ) -> None:
        """Write each micro-batch to ``table``, then fire pending timers if the input is complete.

        The watermark advances only just past the last deadline, so the query can be resumed later.
        """
        checkpoint = self._lake.checkpoint(self._name)
        run_query = partial(
            write_each_result, results, "append", table, write, checkpoint, self._pace
        )
        batches = run_query(publish).recentProgress
        if not self._pace.input_is_complete:
            self._keep_clocks(batches)
        elif (deadline := table.bookmark(DEADLINE_COLUMN)) is not None:
            target_watermark = max(deadline, 0) + to_micros(_MARGIN)
            if max(map(_get_batch_watermark, batches), default=0) < target_watermark:
                for tick_dir in self._tick_folders:
                    self._tick(tick_dir, target_watermark)
                run_query()

    def _with_ticks(self, events: DataFrame) -> DataFrame:
        tick_dir = self._lake.path(f"ticks/{self._name}/{len(self._tick_folders)}")
        self._files.make_folder(tick_dir)
        self._tick_folders.append(tick_dir)
        lines = self._lake.spark.readStream.text(tick_dir, pathGlobFilter="*.txt")
        ticks = lines.select(
            timestamp_micros(lines.value.cast("bigint")).alias("_tick")
        )
        return union_all([ticks, events]).observe(
            tick_dir, F.max(unix_micros("_tick")).alias("at")
        )

    def _keep_clocks(self, batches: Sequence[StreamingQueryProgress]) -> None:
        """Persist each input's watermark for the next run, as checkpoints store only the minimum."""
        for tick_dir in self._tick_folders:
            metrics = [batch.observedMetrics.get(tick_dir) for batch in batches]
            if tick_times := [
                row["at"] for row in metrics if row and row["at"] is not None
            ]:
                self._tick(tick_dir, max(tick_times))

    def _tick(self, tick_dir: str, time_micros: int) -> None:
        self._files.create_text(f"{tick_dir}/{uuid.uuid4().hex}.txt", str(time_micros))


def _get_batch_watermark(batch: StreamingQueryProgress) -> int:
    watermark = batch.eventTime.get("watermark")
    return (
        int(np.datetime64(watermark.removesuffix("Z"), "us").astype(int))
        if watermark
        else 0
    )
