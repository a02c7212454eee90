"""Helpers for running streaming queries that resume without losing or duplicating data."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlake.session import (
    run_concurrently,
    is_local_mode,
    create_empty_df,
    with_settings,
)
from eventlake.sources.files import FileSystem
from eventlake.sources.tables import Table

T = TypeVar("T")
BatchHandler = Callable[[DataFrame, int], None]

# An event is on time if it is at most this far behind the latest event time seen.
ALLOWED_LATENESS = timedelta(seconds=5)

# A query copies the session config on start, so serialize starts to keep overrides from leaking.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming job.

    By default the job processes the available data and returns. With an ``interval`` it runs until
    stopped. ``more_to_come`` tells a job that returns not to treat its input as complete, so it
    does not emit alerts and sessions that later events could still change.
    While a job runs, it publishes its table of current rows once per ``publish_every``.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    more_to_come: bool = False
    publish_every: timedelta = timedelta(minutes=1)

    @property
    def input_is_complete(self) -> bool:
        return self.interval is None and not self.more_to_come

    @property
    def options(self) -> dict[str, str]:
        """Options for the file source."""
        return (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )

    def start(
        self,
        writer: DataStreamWriter,
        checkpoint: str,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _QUERY_START_LOCK, with_settings(writer._spark, settings or {}):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )


CATCH_UP = TriggerConfig()
LIVE = TriggerConfig(interval="30 seconds")


def start_parquet_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    pace: TriggerConfig,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to Parquet using Spark's exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return pace.start(
        writer.partitionBy(*partition_by) if partition_by else writer, checkpoint
    )


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    pace: TriggerConfig,
    fed_by: Sequence[StreamingQuery] = (),
) -> None:
    """Run ``handler`` on every micro-batch. The last batch is replayed after a failure.

    The upstream queries in ``fed_by`` stop with this query, and it stops if any of them fails.
    """
    await_all(
        [*fed_by, pace.start(stream.writeStream.foreachBatch(handler), checkpoint)]
    )
    _create_tables_if_idle(stream, handler, checkpoint)


def write_each_result(
    results: DataFrame,
    output_mode: str,
    table: Table,
    write: Callable[..., object],
    checkpoint: str,
    pace: TriggerConfig,
    publish: Callable[[], object] | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Write a stateful query to ``table``, calling ``write(df, batch=...)`` once per micro-batch.

    ``publish`` runs every ``pace.publish_every`` outside the query thread, so it blocks no batch.
    """
    last_published_at = time.monotonic()

    def publish_if_due() -> None:
        nonlocal last_published_at
        if (
            publish
            and time.monotonic() - last_published_at
            >= pace.publish_every.total_seconds()
        ):
            last_published_at = time.monotonic()
            publish()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            # Spark commits state while computing a batch, so a replayed batch must still be run.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_df, batch=batch_id)

    with use_state_partitions(results.sparkSession):
        writer = results.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        query = pace.start(writer, checkpoint, settings)
    await_all([query], publish_if_due)
    _create_tables_if_idle(results, process_batch, checkpoint)
    return query


def is_batch_applied(table: Table, batch_id: int) -> bool:
    """Return whether ``table`` already has this micro-batch. Writers set its ``batch`` bookmark."""
    last_batch_id = table.bookmark("batch")
    if last_batch_id is not None and batch_id < last_batch_id:
        raise ValueError(
            f"The table holds batch {last_batch_id} but the stream is at {batch_id}: "
            "its checkpoint was lost, or belongs to another table"
        )
    return batch_id == last_batch_id


def await_all(
    queries: Sequence[StreamingQuery], meanwhile: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    try:
        active_queries = list(queries)
        while active_queries:
            meanwhile()
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def run_streaming_jobs(
    spark: SparkSession,
    jobs: Sequence[Callable[[], T]],
    fed_by: Sequence[StreamingQuery] = (),
) -> list[T]:
    """Run streaming jobs concurrently. Stop them all if a job or a ``fed_by`` query fails."""
    unrelated_run_ids = {query.runId for query in spark.streams.active} - {
        query.runId for query in fed_by
    }

    def run_or_stop_all(job: Callable[[], T]) -> T:
        try:
            return job()
        except Exception:
            for query in spark.streams.active:
                if query.runId not in unrelated_run_ids:
                    query.stop()
            raise

    with use_state_partitions(spark):
        tasks = [*jobs, partial(await_all, fed_by)]
        return run_concurrently(
            spark, [partial(run_or_stop_all, task) for task in tasks]
        )[:-1]


def state_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a new stateful query, capped at one per core in local mode.

    Each partition has a state store to open and commit in every batch, and adaptive execution
    cannot coalesce them. On a cluster, ``spark.sql.shuffle.partitions`` is used unchanged.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return (
        min(shuffle_partitions, cores) if is_local_mode(spark) else shuffle_partitions
    )


def use_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which new stateful queries use ``state_partition_count`` partitions."""
    return with_settings(
        spark, {"spark.sql.shuffle.partitions": str(state_partition_count(spark))}
    )


def _create_tables_if_idle(
    stream: DataFrame, handler: BatchHandler, checkpoint: str
) -> None:
    """Process one empty batch if the stream has had no input yet, so its output tables exist."""
    spark = stream.sparkSession
    if not FileSystem(spark, checkpoint).names(f"{checkpoint}/offsets"):
        handler(create_empty_df(spark, stream.schema), -1)
