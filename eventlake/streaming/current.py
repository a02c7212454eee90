"""Current-state tables that are maintained by a stream and readable without this library."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from eventlake.operators.changelog import DELETE
from eventlake.operators.joins import null_safe_join
from eventlake.operators.snapshots import newest
from eventlake.sources.lake import Lake
from eventlake.sources.layout import TimeLayout
from eventlake.sources.tables import Table
from eventlake.streaming.runner import TriggerConfig, write_each_result

BATCH_ID_COLUMN = "_batch"


@dataclass(frozen=True)
class ChangelogTable:
    """A table ``name`` with one row per ``key``, materialized from the changelog ``changes/<name>``.

    Micro-batches only append to the changelog. Publishing merges the changes since the last publish:
    the latest change per key by ``order`` is upserted, or removes the key if its ``op`` is a delete.
    If ``layout`` partitions by a time column in the key, only changed partitions are rewritten. Each
    version has a manifest in ``_versions``, whose directories can be read as plain Parquet without
    merging.
    """

    lake: Lake
    name: str
    key: Sequence[str]
    layout: TimeLayout | None = None
    order: Sequence[str] = (BATCH_ID_COLUMN,)

    def changes(self) -> Table:
        return self.lake.table(f"changes/{self.name}", self.layout)

    def as_changed(self, periods: Collection[int]) -> DataFrame:
        """Return the rows in ``periods`` with all changes applied, including unpublished ones."""
        return self._standing(
            newest(self.changes().read(periods), self.key, self.order)
        )

    def publish(self) -> Table:
        changelog = self.changes()
        table = self.lake.table(self.name, self.layout)
        applied_version = table.bookmark("changes", 0)
        latest_version = changelog.version.number
        if latest_version > applied_version:
            latest_df = changelog.appended_since(applied_version)
            if latest_version > applied_version + 1:
                latest_df = newest(latest_df, self.key, self.order)
            changed_partitions = (
                changelog.changed_since(applied_version) if self.layout else None
            )
            merged_df = self._standing(latest_df)
            if table.exists:
                changed_keys_df = changelog.appended_since(applied_version).select(
                    *self.key
                )
                merged_df = merged_df.union(
                    null_safe_join(
                        table.read(changed_partitions),
                        changed_keys_df,
                        self.key,
                        "left_anti",
                    )
                )
            table.replace(changed_partitions or (), merged_df, changes=latest_version)
        table.list_folders()
        return table

    def _standing(self, latest_df: DataFrame) -> DataFrame:
        active_df = (
            latest_df.filter(col("op") != DELETE)
            if "op" in latest_df.columns
            else latest_df
        )
        return active_df.drop("op", BATCH_ID_COLUMN)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))


def maintain_streaming_aggregate(
    target: ChangelogTable, aggregate_df: DataFrame, trigger: TriggerConfig
) -> DataFrame:
    """Run a streaming aggregation and return it, publishing at ``trigger``'s interval and at the end.

    Running aggregates are held in Spark's state store, so a micro-batch reads no stored results and
    writes only the keys it updates. Without a watermark, late events are never dropped and state is
    never evicted.
    """
    changelog = target.changes()
    checkpoint_dir = target.lake.checkpoint(target.name)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        changelog.append(with_batch_id(batch_df, batch_id), batch=batch_id)

    write_each_result(
        aggregate_df,
        "update",
        changelog,
        append_batch,
        checkpoint_dir,
        trigger,
        target.publish,
    )
    return target.publish().read()
