"""The Gold activities table, loaded incrementally from Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from eventlake.operators.joins import filter_new_keys
from eventlake.operators.snapshots import earliest
from eventlake.plans.gold.dictionary import canonicalize
from eventlake.plans.gold.events import EVENT_KEY, union_events, get_event_increment
from eventlake.plans.ingest.webhooks import load_callbacks
from eventlake.session import cached
from eventlake.sources.bronze import Increment
from eventlake.sources.lake import Lake
from eventlake.sources.layout import daily_layout
from eventlake.sources.schemas import RECORD_KEY
from eventlake.sources.tables import StagedWrite, Table, publish
from eventlake.streaming.runner import CATCH_UP, TriggerConfig

ACTIVITIES = "gold/activities"


def merge_gold_activities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_until: str = "2025-04-29",
) -> DataFrame:
    """Merge the events ingested since the last merge into Gold, regardless of event time.

    If the table does not exist, it is first built from rows ingested before ``first_load_until``.
    """
    lake = Lake(spark, data_dir, out_dir)
    if not activities_table(lake).exists:
        publish(draft_activities(lake, first_load_until))
    last_merge_no = activities_table(lake).version.number
    publish(draft_activities(lake))
    return (
        activities_table(lake)
        .read()
        .select(
            *EVENT_KEY,
            to_date("event_timestamp").alias("event_date"),
            "lead_id",
            "campaign_id",
            "canonical_type",
            (col("merge_no") > last_merge_no).alias("in_increment"),
        )
    )


def stream_webhooks_to_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Stream webhook callbacks into Bronze and merge each micro-batch's new rows into Gold.

    Gold is first built from the existing Bronze data; ``is_new`` flags rows merged after that. Gold
    tracks its own Bronze bookmark, so a failed merge leaves it unchanged and the next merge catches
    up. Returns one row per ID and timestamp, preferring an activity over an email event.
    """
    lake = Lake(spark, data_dir, out_dir)
    publish(draft_activities(lake))
    load_callbacks(
        lake, pace, lambda: publish(draft_activities(lake, appended_only=True))
    )
    output_cols = ["lead_id", "canonical_type", (col("merge_no") > 1).alias("is_new")]
    events = activities_table(lake).read().select(*EVENT_KEY, *output_cols)
    return earliest(events, RECORD_KEY, ["origin"]).drop("origin")


def activities_table(lake: Lake) -> Table:
    return lake.table(ACTIVITIES, daily_layout("event_timestamp"))


def build_canonical_activities(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ingestion time, and add their canonical type."""
    grouped_events = events.groupBy(events.drop("_ingested_at").columns)
    deduplicated_df = grouped_events.agg(F.min("_ingested_at").alias("_ingested_at"))
    deduplicated_df = deduplicated_df.withColumn("_type", col("activity_type"))
    canonical_df = canonicalize(deduplicated_df, dictionary, "activity_type")
    return canonical_df.withColumnsRenamed(
        {"activity_type": "canonical_type", "_type": "activity_type"}
    )


def activity_increment(
    lake: Lake, until: str | None, appended_only: bool = False
) -> Increment:
    return get_event_increment(lake, activities_table(lake), until, appended_only)


def draft_activities(
    lake: Lake, until: str | None = None, appended_only: bool = False
) -> list[StagedWrite]:
    """Stage the merge of the entire next increment, if there is one."""
    increment = activity_increment(lake, until, appended_only)
    if increment.is_idle:
        return []
    return draft_events(lake, union_events(*increment.rows.values()), increment)


def draft_events(
    lake: Lake, events: DataFrame, increment: Increment
) -> list[StagedWrite]:
    """Stage an append of the ``events`` not yet in Gold, scanning only their date partitions."""
    table = activities_table(lake)
    incoming_df = build_canonical_activities(events, lake.read("data_dictionary"))
    incoming_df = incoming_df.withColumn("merge_no", lit(table.version.number + 1))
    if not table.exists:
        return [table.draft_addition(incoming_df, **increment.bookmarks)]
    with cached(incoming_df):
        existing_df = table.read(table.layout.touched_by(incoming_df))
        return [
            table.draft_addition(
                filter_new_keys(incoming_df, existing_df, EVENT_KEY),
                **increment.bookmarks,
            )
        ]
