"""The Gold lead tables: one row per person, and one per lead record."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, max_by, struct, when

from eventlake.functions.text import quoted
from eventlake.plans.gold.persons import draft_persons, publish_persons
from eventlake.session import cached, run_concurrently
from eventlake.sources.bronze import Increment, next_increment
from eventlake.sources.deltas import added, get_deltas_table, signed_difference
from eventlake.sources.keyed import KeyedTable
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import RECORD_KEY
from eventlake.sources.tables import StagedWrite, publish

CURRENT_LEADS = "gold/current_leads"

# The earliest time at which any snapshot of a lead had both occurred and been ingested.
KNOWN_SINCE = "_known_since"

# The initial Gold columns. Columns that a source adds later are excluded until approved.
LEAD_FIELDS = (
    "channel",
    "full_name",
    "email",
    "phone",
    "job_title",
    "company",
    "industry",
    "employees",
    "country",
    "territory",
    "lead_status",
)


def build_gold_leads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per person, with the latest non-null value of each field, and the lead map.

    Leads resolve to the same person if they share a contact or fuzzy-match within a company.
    """
    lake = Lake(spark, data_dir, out_dir)
    publish_persons(draft_persons(lake))
    return lake.output("gold/leads")


def upsert_current_leads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_until: str = "2025-04-01",
) -> DataFrame:
    """Upsert newly loaded snapshots into the current leads table and return each merge action.

    If the table does not exist, it is first built from the rows loaded before ``first_load_until``.
    """
    lake = Lake(spark, data_dir, out_dir)
    if not current_leads_table(lake).exists:
        publish(draft_current_leads(lake, first_load_until))
    previous_timestamps = (
        lake.output(CURRENT_LEADS).select(*RECORD_KEY).toDF("source_id", "before")
    )
    publish(draft_current_leads(lake))

    merge_action = (
        when(col("before").isNull(), "inserted")
        .when(col("before") < col("event_timestamp"), "updated")
        .otherwise("unchanged")
    )
    joined = lake.output(CURRENT_LEADS).join(previous_timestamps, "source_id", "left")
    return joined.select(
        *RECORD_KEY,
        "email",
        "company",
        "lead_status",
        merge_action.alias("merge_action"),
    )


def current_leads_table(lake: Lake) -> KeyedTable:
    return lake.keyed_table("gold/current_leads", "source_id")


def lead_increment(lake: Lake, until: str | None) -> Increment:
    table = current_leads_table(lake)
    bronze_table = lake.bronze_table("leads_raw", table.bookmark("approved", []))
    return next_increment(table, bronze_table, until=until)


def draft_current_leads(lake: Lake, until: str | None = None) -> list[StagedWrite]:
    """Stage an upsert of the entire next increment, if there is one."""
    increment = lead_increment(lake, until)
    if increment.is_idle:
        return []
    return draft_snapshots(lake, increment.rows["leads_raw"], increment)


def draft_snapshots(
    lake: Lake, snapshots: DataFrame, increment: Increment
) -> list[StagedWrite]:
    """Stage an upsert of ``snapshots``, keeping any stored snapshot that is at least as recent."""
    table = current_leads_table(lake)
    fields = map(quoted, [*LEAD_FIELDS, *table.bookmark("approved", [])])
    known_since = greatest("event_timestamp", "_ingested_at").alias(KNOWN_SINCE)
    incoming = snapshots.select(*RECORD_KEY, *fields, known_since)
    if not table.exists:
        return [table.draft(_get_latest_per_lead(incoming), **increment.bookmarks)]
    existing = table.read_keys(incoming)
    with cached(
        signed_difference(
            existing, _get_latest_per_lead(incoming.unionByName(existing))
        )
    ) as deltas:
        write_tasks = [
            partial(table.draft_upsert, added(deltas), deltas, **increment.bookmarks),
            partial(get_deltas_table(lake, CURRENT_LEADS).draft_addition, deltas),
        ]
        return run_concurrently(lake.spark, write_tasks)


def approve_columns(lake: Lake, column_names: Sequence[str]) -> None:
    """Add Bronze columns to the current leads table, backfilled from each row's source snapshot."""
    table = current_leads_table(lake)
    approved = table.bookmark("approved", [])
    if new_columns := [
        name
        for name in dict.fromkeys(column_names)
        if name not in table.read(()).columns
    ]:
        snapshots = lake.bronze_table("leads_raw", new_columns).read()
        values = snapshots.select(*RECORD_KEY, *map(quoted, new_columns)).distinct()
        backfilled = table.read().join(values, list(RECORD_KEY), "left")
        table.overwrite(backfilled, approved=approved + new_columns)


def _get_latest_per_lead(leads: DataFrame) -> DataFrame:
    snapshot = struct(*map(quoted, leads.drop("source_id", KNOWN_SINCE).columns))
    latest_snapshot = max_by(snapshot, "event_timestamp").alias("_newest")
    merged = leads.groupBy("source_id").agg(
        latest_snapshot, F.min(KNOWN_SINCE).alias(KNOWN_SINCE)
    )
    return merged.select("source_id", "_newest.*", KNOWN_SINCE)
