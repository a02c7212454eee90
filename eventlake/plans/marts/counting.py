"""Count marts that update incrementally from signed Gold deltas and emit their own change feed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, col, lit, when

from eventlake.functions.text import quoted
from eventlake.operators.changelog import DELETE, INSERT, UPDATE
from eventlake.session import cached, run_concurrently, create_literal_df, union_all
from eventlake.sources.deltas import SIGN_COLUMN, get_deltas_table
from eventlake.sources.lake import Lake
from eventlake.sources.layout import TimeLayout
from eventlake.sources.schemas import INT, LONG, TIMESTAMP, struct
from eventlake.sources.tables import StagedWrite, Table, publish

SYNC_LOG_SCHEMA = struct(
    sync_no=INT,
    n_inserted=LONG,
    n_updated=LONG,
    n_deleted=LONG,
    n_rows=LONG,
    refreshed_at=TIMESTAMP,
)


@dataclass(frozen=True)
class CountingMart:
    """Per-``key`` counts of rows in the Gold table ``source`` matching each condition in ``counts``.

    ``with_key`` adds the key columns to Gold rows. Groups whose counts are all 0 are omitted. The
    mart is fully recomputed only on the first sync, or when Gold was overwritten or the grouping
    ``definition`` has changed. Each sync atomically publishes the mart, its changed rows in
    ``deliveries/<name>`` for the reporting system, and a log entry in ``syncs/<name>``. A failed
    or repeated sync therefore has no side effects.
    """

    lake: Lake
    name: str
    source: str
    key: Sequence[str]
    with_key: Callable[[DataFrame], DataFrame]
    counts: Mapping[str, Column]
    layout: TimeLayout | None = None
    definition: str = ""

    def table(self) -> Table:
        return self.lake.table(self.name, self.layout)

    def sync_log(self) -> Table:
        return self.lake.table(f"syncs/{self.name}")

    def last_synced(self) -> datetime | None:
        synced_at = self.table().bookmark("synced_at")
        return synced_at and datetime.fromisoformat(synced_at)

    def refresh(self) -> DataFrame:
        publish(self.draft_sync())
        return self.table().read()

    def draft_sync(self, scheduled_at: datetime | None = None) -> list[StagedWrite]:
        """Stage a sync's writes. With ``scheduled_at``, it is logged even if Gold is unchanged."""
        mart = self.table()
        gold = self.lake.table(self.source)
        synced_version = mart.bookmark("gold", 0)
        is_incremental = (
            synced_version >= gold.version.first
            and mart.bookmark("definition") == self.definition
        )
        if (
            is_incremental
            and synced_version == gold.version.number
            and scheduled_at is None
        ):
            return []
        deltas = gold.read(() if is_incremental else None).withColumn(
            SIGN_COLUMN, lit(1)
        )
        if is_incremental and synced_version < gold.version.number:
            deltas = get_deltas_table(self.lake, self.source).appended_since(
                synced_version
            )
        with cached(self._compared(mart, deltas, is_incremental)) as diff:
            bookmarks = {"gold": gold.version.number, "definition": self.definition}
            return self._drafts(
                mart, diff, scheduled_at or datetime.now(timezone.utc), bookmarks
            )

    def _compared(
        self, mart: Table, deltas: DataFrame, is_incremental: bool
    ) -> DataFrame:
        """Return new counts for all groups in the affected partitions, with ``_op`` set if changed."""
        key = list(map(quoted, self.key))
        increments = [
            when(condition, col(SIGN_COLUMN)).alias(name)
            for name, condition in self.counts.items()
        ]
        null_old_counts = lit(None).cast("array<bigint>").alias("_old")
        inputs = [self.with_key(deltas).select(*key, *increments, null_old_counts)]
        if mart.exists:
            partitions = (
                self.layout.touched_by(inputs[0])
                if self.layout and is_incremental
                else None
            )
            existing = mart.read(partitions).withColumn("_old", array(*self.counts))
            inputs.append(existing if is_incremental else existing.drop(*self.counts))
        totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in self.counts]
        groups = (
            union_all(inputs).groupBy(key).agg(*totals, F.max("_old").alias("_old"))
        )
        old_counts = col("_old")
        new_counts = array(*self.counts)
        is_empty = array_max(new_counts) == 0
        op = (
            when(is_empty, DELETE)
            .when(old_counts.isNull(), INSERT)
            .when(old_counts != new_counts, UPDATE)
        )
        existing_or_nonempty = groups.filter(old_counts.isNotNull() | ~is_empty)
        return existing_or_nonempty.select(*key, *self.counts, op.alias("_op"))

    def _drafts(
        self, mart: Table, diff: DataFrame, synced_at: datetime, bookmarks: dict
    ) -> list[StagedWrite]:
        changes = diff.dropna(subset="_op")
        partition_expr = self.layout.number() if self.layout else lit(None)
        op_counts, partitions = Counter(), set()
        for op, partition, count in (
            changes.groupBy("_op", partition_expr.alias("_period")).count().collect()
        ):
            op_counts[op] += count
            partitions |= {partition} - {None}

        sync_no = mart.bookmark("sync_no", 0) + 1
        n_rows = mart.bookmark("n_rows", 0) + op_counts[INSERT] - op_counts[DELETE]
        bookmarks |= {
            "sync_no": sync_no,
            "n_rows": n_rows,
            "synced_at": synced_at.isoformat(),
        }
        rows = diff.filter(~col("_op").eqNullSafe(DELETE)).drop("_op")
        if self.layout:
            rows = rows.filter(self.layout.holds(partitions))
        log_entry = (
            sync_no,
            op_counts[INSERT],
            op_counts[UPDATE],
            op_counts[DELETE],
            n_rows,
            synced_at,
        )
        log_df = create_literal_df(
            self.lake.spark, SYNC_LOG_SCHEMA.names, [log_entry]
        ).to(SYNC_LOG_SCHEMA)
        change_feed = self.lake.table(f"deliveries/{self.name}")
        writes = [
            partial(mart.draft_replacement, partitions, rows, **bookmarks),
            partial(
                change_feed.draft_addition, changes.withColumn("_sync_no", lit(sync_no))
            ),
            partial(self.sync_log().draft_addition, log_df),
        ]
        return run_concurrently(self.lake.spark, writes)
