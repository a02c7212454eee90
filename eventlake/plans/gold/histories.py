"""Type 2 histories of lead attributes and company firmographics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake.functions.text import match_text
from eventlake.operators.snapshots import latest_non_null, build_scd2_history
from eventlake.operators.timelines import Timelines, forward_fill
from eventlake.plans.ingest.exports import load_lead_exports
from eventlake.session import run_concurrently, union_all
from eventlake.sources.bronze import next_increment
from eventlake.sources.lake import Lake
from eventlake.sources.layout import TimeLayout
from eventlake.sources.tables import StagedWrite, publish
from eventlake.sources.type2 import (
    WEEK,
    Type2Table,
    get_anchor_versions,
    read_from_earliest_change_week,
    get_earliest_change_times,
)

TRACKED_ATTRIBUTES = ("job_title", "company", "lead_status")
FIRMOGRAPHICS = ("industry", "employees")


def merge_lead_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_until: str = "2025-04-01",
) -> DataFrame:
    """Merge newly loaded snapshots into the history of job title, company and status.

    If the table does not exist, it is first built from the rows loaded before ``first_load_until``.
    """
    lake = Lake(spark, data_dir, out_dir)
    if not lake.table("gold/lead_history").exists:
        merge_history(lake, "lead_history", TRACKED_ATTRIBUTES, first_load_until)
    merge_history(lake, "lead_history", TRACKED_ATTRIBUTES)
    return lake.output("gold/lead_history")


def load_exports_to_gold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new lead exports into Bronze, and merge the new rows into the status history."""
    lake = Lake(spark, data_dir, out_dir)
    if not lake.table("gold/lead_status_history").exists:
        merge_history(lake, "lead_status_history", ["lead_status"])
    load_lead_exports(lake)
    merge_history(lake, "lead_status_history", ["lead_status"])
    return lake.output("gold/lead_status_history").drop("version_no")


def build_company_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each company's industry and size over time, as last reported by any of its leads."""
    lake = Lake(spark, data_dir, out_dir)
    leads = lake.bronze("leads_raw").withColumn("company_key", match_text("company"))
    leads_with_company = leads.dropna(subset="company_key")
    company_snapshots = leads_with_company.groupBy(
        "company_key", "event_timestamp"
    ).agg(
        *[
            latest_non_null(name, "source_id").alias(f"reported_{name}")
            for name in FIRMOGRAPHICS
        ]
    )
    timelines = Timelines(leads_with_company, ["company_key"], ["event_timestamp"])
    fill_exprs = {name: forward_fill(col(f"reported_{name}")) for name in FIRMOGRAPHICS}
    filled = timelines.settle(timelines.running(company_snapshots, **fill_exprs))
    history = build_scd2_history(filled, timelines, FIRMOGRAPHICS)
    return lake.publish("gold/company_history", history.drop("version_no"))


def merge_history(
    lake: Lake, name: str, tracked_columns: Sequence[str], until: str | None = None
) -> None:
    """Rebuild each changed lead's SCD2 versions from its earliest new snapshot onward.

    The stored versions alone are not enough: a late-arriving B between two A snapshots restores the
    second A, which the history had dropped as unchanged. The snapshots are therefore also appended
    to a state table partitioned by week, which avoids rereading older Bronze rows.
    """
    history = Type2Table(lake, f"gold/{name}", "source_id", "version_no")
    state_table = lake.table(f"state/{name}", TimeLayout("event_timestamp", WEEK))
    increment = next_increment(
        history.open, lake.bronze_table("leads_raw"), until=until
    )
    if increment.is_idle:
        return
    new_snapshots = increment.rows["leads_raw"].select(
        "source_id", "event_timestamp", *tracked_columns
    )

    def build_versions(snapshots: DataFrame) -> DataFrame:
        timelines = Timelines(snapshots, ["source_id"], ["event_timestamp"])
        return build_scd2_history(snapshots, timelines, tracked_columns)

    def stage_history_writes() -> list[StagedWrite]:
        if not history.open.exists:
            return history.draft(build_versions(new_snapshots), **increment.bookmarks)
        change_times = get_earliest_change_times(new_snapshots, "source_id")
        affected_versions = history.tails(change_times)
        later_snapshots = (
            read_from_earliest_change_week(state_table, change_times)
            .join(change_times, "source_id")
            .filter("event_timestamp >= since")
        )
        anchors = get_anchor_versions(affected_versions).withColumnRenamed(
            "valid_from", "event_timestamp"
        )
        versions = build_versions(
            union_all([new_snapshots, later_snapshots, anchors]).select(
                new_snapshots.columns
            )
        )
        renumbered = history.continuing(versions, affected_versions)
        return history.draft_tails(affected_versions, renumbered, **increment.bookmarks)

    history_writes, state_write = run_concurrently(
        lake.spark,
        [stage_history_writes, partial(state_table.draft_addition, new_snapshots)],
    )
    publish([*history_writes, state_write])
