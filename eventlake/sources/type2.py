"""SCD Type 2 tables with incremental merges that skip unaffected history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from eventlake.functions.times import DAY
from eventlake.session import cached, run_concurrently, materialize
from eventlake.sources.deltas import added, signed_difference
from eventlake.sources.lake import HISTORY_DIR, Lake
from eventlake.sources.layout import TimeLayout
from eventlake.sources.tables import StagedWrite, Table

WEEK = 7 * DAY


class Type2Table:
    """Row versions valid from ``valid_from`` until ``valid_to``, numbered within each key.

    Current versions are stored in a keyed table, and closed versions are partitioned by the week
    of ``valid_to``. A change can affect only its key's tail: the versions that end at or after the
    change time. A merge therefore never reads or rewrites weeks before its earliest change.
    """

    def __init__(self, lake: Lake, name: str, key: str, number: str) -> None:
        self.key, self.number = key, number
        self.open = lake.keyed_table(name, key)
        self.past = lake.table(f"{HISTORY_DIR}/{name}", TimeLayout("valid_to", WEEK))

    def draft(self, versions_df: DataFrame, **bookmarks) -> list[StagedWrite]:
        bookmarks |= {HISTORY_DIR: True}
        with cached(versions_df):
            writes = [
                partial(self.open.draft, versions_df.filter("is_current"), **bookmarks),
                partial(self.past.draft, versions_df.filter("NOT is_current")),
            ]
            return run_concurrently(self.open.spark, writes)

    def tails(self, change_times_df: DataFrame) -> DataFrame:
        """Return the tail of each key in ``change_times_df``, with its ``since`` column added.

        The input has one row per key, where ``since`` is the earliest change time. A version that
        started before ``since`` is the tail's anchor: it keeps its start time and version number.
        """
        closed_df = (
            read_from_earliest_change_week(self.past, change_times_df)
            .join(change_times_df, self.key)
            .filter("valid_to >= since")
        )
        current_df = self.open.read_keys(change_times_df).join(
            change_times_df, self.key
        )
        return materialize(closed_df.unionByName(current_df), "tails")

    def continuing(
        self, versions_df: DataFrame, tails_df: DataFrame, *monotonic_cols: str
    ) -> DataFrame:
        """Renumber versions recomputed from the anchors onward so they continue the stored history.

        Each of ``monotonic_cols`` is clamped to at least the anchor's value.
        """
        anchor_cols = [
            col(name).alias(f"_anchor_{name}")
            for name in (self.number, *monotonic_cols)
        ]
        version_offset = coalesce(col(f"_anchor_{self.number}") - 1, lit(0))
        clamped_cols = {
            name: greatest(name, f"_anchor_{name}") for name in monotonic_cols
        }
        joined_df = versions_df.join(
            get_anchor_versions(tails_df).select(self.key, *anchor_cols),
            self.key,
            "left",
        )
        renumbered_df = joined_df.withColumn(
            self.number, col(self.number) + version_offset
        )
        return renumbered_df.withColumns(clamped_cols).select(versions_df.columns)

    def draft_tails(
        self, before: DataFrame, after: DataFrame, **bookmarks
    ) -> list[StagedWrite]:
        """Stage writes that replace the ``before`` tails with ``after``, skipping unchanged weeks."""
        deltas_df = materialize(
            signed_difference(before.select(after.columns), after), "versions"
        )
        closed_df = deltas_df.filter("NOT is_current")
        current_df = added(deltas_df).filter("is_current")
        changed_weeks = self.past.layout.touched_by(closed_df)
        unchanged_df = self.past.read(changed_weeks).join(
            closed_df, [self.key, self.number], "left_anti"
        )
        writes = [
            partial(self.open.draft_upsert, current_df, current_df, **bookmarks),
            partial(
                self.past.draft_replacement,
                changed_weeks,
                added(closed_df).unionByName(unchanged_df),
            ),
        ]
        return run_concurrently(self.open.spark, writes)


def get_earliest_change_times(df: DataFrame, key: str) -> DataFrame:
    return materialize(
        df.groupBy(key).agg(F.min("event_timestamp").alias("since")), "news"
    )


def read_from_earliest_change_week(
    table: Table, change_times_df: DataFrame
) -> DataFrame:
    """Read a table partitioned by week, starting from the week of the earliest change."""
    first_week = change_times_df.agg(F.min(TimeLayout("since", WEEK).number())).first()[
        0
    ]
    return table.read(
        ()
        if first_week is None
        else {week for week in table.partitions() if week >= first_week}
    )


def get_anchor_versions(tails_df: DataFrame) -> DataFrame:
    return tails_df.filter("valid_from < since")
