"""Last-touch attribution of email opens and clicks to sends."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from eventlake.operators.joins import null_safe_join
from eventlake.operators.timelines import Timelines, forward_fill
from eventlake.plans.gold.activities import activities_table
from eventlake.plans.gold.events import is_type
from eventlake.session import cached, run_concurrently
from eventlake.sources.bronze import next_increment
from eventlake.sources.deltas import added, get_deltas_table, signed_difference
from eventlake.sources.lake import Lake
from eventlake.sources.layout import daily_layout
from eventlake.sources.schemas import RECORD_KEY
from eventlake.sources.tables import StagedWrite, Table, publish

ENGAGEMENT = "gold/email_engagement"
SEND_KEY = ["send_id", "sent_at"]
COUNTED_TYPES = ("email_sent", "email_open", "email_click")

# Maximum time between a send and an open or click attributed to it.
ATTRIBUTION_LOOKBACK = timedelta(hours=168)


def attribute_email_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attribute each open and click to its lead's latest send in the lookback window, if any."""
    return attribute_responses(
        Lake(spark, data_dir, out_dir).bronze("email_events_raw")
    )


def build_email_engagement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each send with its open and click counts and its first open and click timestamps."""
    lake = Lake(spark, data_dir, out_dir)
    publish(draft_engagement(lake))
    return engagement_table(lake).read()


def engagement_table(lake: Lake) -> Table:
    return lake.table(ENGAGEMENT, daily_layout("sent_at"))


def draft_engagement(
    lake: Lake, until: str | None = None, appended_only: bool = False
) -> list[StagedWrite]:
    """Stage the merge of the next increment of Bronze email events, if there is one."""
    table = engagement_table(lake)
    source_table = lake.bronze_table("email_events_raw")
    increment = next_increment(
        table, source_table, until=until, appended_only=appended_only
    )
    if increment.is_idle:
        return []
    read_history = partial(increment.so_far, source_table.name)
    return _draft_engagement_merge(
        lake,
        table,
        increment.rows[source_table.name],
        read_history,
        increment.bookmarks,
    )


def draft_engagement_from_gold(lake: Lake) -> list[StagedWrite]:
    """Stage the engagement merge from Gold activities, so rows rejected there are not counted."""
    table = engagement_table(lake)
    source_table = activities_table(lake)
    last_version = table.bookmark("activities", 0)
    is_email = col("origin") == "email"
    if last_version == source_table.version.number:
        return []
    new_events = source_table.appended_since(last_version).filter(is_email)
    bookmarks = {"activities": source_table.version.number}
    return _draft_engagement_merge(
        lake,
        table,
        new_events,
        lambda days: source_table.read(days).filter(is_email),
        bookmarks,
    )


def _draft_engagement_merge(
    lake: Lake,
    table: Table,
    new_events: DataFrame,
    read_history: Callable[[Collection[int] | None], DataFrame],
    bookmarks: Mapping[str, int],
) -> list[StagedWrite]:
    """Recompute attribution for the leads in ``new_events`` and stage the changed date partitions.

    A new response can be attributed to a send from the preceding week, and a new send can take over
    a response from such a send. Recomputing those sends in turn requires the events from the week
    after them.
    """
    if not table.exists:
        return [table.draft(email_engagement(read_history(None)), **bookmarks)]
    new_events, event_layout = new_events.filter(is_type(*COUNTED_TYPES)), daily_layout(
        "event_timestamp"
    )
    send_days = event_layout.around(
        event_layout.touched_by(new_events), back=ATTRIBUTION_LOOKBACK
    )

    def filter_affected_leads(df: DataFrame) -> DataFrame:
        return null_safe_join(
            df, new_events.select("lead_id").distinct(), ["lead_id"], "left_semi"
        )

    events = filter_affected_leads(
        read_history(event_layout.around(send_days, ahead=ATTRIBUTION_LOOKBACK))
    )
    recomputed_df = email_engagement(events).filter(table.layout.holds(send_days))
    with cached(
        signed_difference(filter_affected_leads(table.read(send_days)), recomputed_df)
    ) as deltas:
        changed_days = table.layout.touched_by(deltas)
        merged_df = (
            table.read(changed_days)
            .join(deltas, SEND_KEY, "left_anti")
            .unionByName(added(deltas))
        )
        write_tasks = [
            partial(table.draft_replacement, changed_days, merged_df, **bookmarks),
            partial(get_deltas_table(lake, ENGAGEMENT).draft_addition, deltas),
        ]
        return run_concurrently(lake.spark, write_tasks)


def attribute_responses(
    emails: DataFrame, lookback: timedelta = ATTRIBUTION_LOOKBACK
) -> DataFrame:
    """Return each open and click with its attributed send, or nulls if there is none."""
    responses = _with_attributed_send(emails, lookback).filter(~is_type("email_sent"))
    return responses.select(*RECORD_KEY, "lead_id", "activity_type", "send.*")


def email_engagement(
    emails: DataFrame, lookback: timedelta = ATTRIBUTION_LOOKBACK
) -> DataFrame:
    """Aggregate opens and clicks per send, within the partitions where attribution sorted them."""
    attributed_df = _with_attributed_send(emails, lookback).filter(
        col("send").isNotNull()
    )
    grouped_by_send = attributed_df.groupBy(
        "send.send_id", "send.sent_at", "lead_id", "send.campaign_id", "send.variant"
    )
    is_open = is_type("email_open")
    is_click = is_type("email_click")
    return grouped_by_send.agg(
        count_if(is_open).alias("n_opens"),
        count_if(is_click).alias("n_clicks"),
        F.min(when(is_open, col("event_timestamp"))).alias("first_open_at"),
        F.min(when(is_click, col("event_timestamp"))).alias("first_click_at"),
    )


def _with_attributed_send(emails: DataFrame, lookback: timedelta) -> DataFrame:
    """Deduplicate sends, opens and clicks, and add the attributed send as a ``send`` struct.

    A send is attributed to itself. On equal timestamps, sends sort first and by ID, so a response
    is attributed to the send with the highest ID.
    """
    is_send = is_type("email_sent")
    events = emails.filter(is_type(*COUNTED_TYPES)).select(
        *RECORD_KEY,
        "lead_id",
        "activity_type",
        "campaign_id",
        "variant",
        (~is_send).cast("tinyint").alias("is_response"),
    )
    send_struct = struct(
        col("source_id").alias("send_id"),
        col("event_timestamp").alias("sent_at"),
        "campaign_id",
        "variant",
    )
    timelines = Timelines(
        events, ["lead_id"], ["event_timestamp", "is_response", "source_id"]
    )
    matched_df = timelines.running(
        events.distinct(), latest=forward_fill(when(is_send, send_struct))
    )
    is_within_lookback = col("latest.sent_at") >= col("event_timestamp") - lit(lookback)
    is_attributable = is_send | (col("lead_id").isNotNull() & is_within_lookback)
    return matched_df.withColumn("send", when(is_attributable, col("latest")))
