"""A unified lead event model for activities and email events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, greatest, lit, to_date

from eventlake.functions.times import timestamp_literal
from eventlake.sources.bronze import Increment, next_increment
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import EVENT_TABLES
from eventlake.sources.tables import Table

# Uniquely identifies an event. Rows with the same key are duplicates from a replayed load.
EVENT_KEY = ("origin", "source_id", "event_timestamp")

ENGAGEMENT_TYPES = ("email_open", "email_click", "form_fill")

# Funnel stage for each event type. All other types map to stage 0.
STAGES = {
    "lead_created": 1,
    "form_fill": 1,
    "email_sent": 2,
    "email_open": 3,
    "email_click": 3,
    "score_change": 4,
    "mql_reached": 5,
    "crm_sync": 6,
}


def union_events(activities: DataFrame, emails: DataFrame) -> DataFrame:
    """Union both event tables and add ``origin``. Supports batch and streaming DataFrames."""
    common_cols = [
        "source_id",
        "event_timestamp",
        "lead_id",
        "activity_type",
        "campaign_id",
        "detail",
        "_ingested_at",
    ]
    return activities.select(
        lit("activity").alias("origin"), *common_cols, "score_delta"
    ).unionByName(
        emails.select(lit("email").alias("origin"), *common_cols, "variant"),
        allowMissingColumns=True,
    )


def read_bronze_events(lake: Lake) -> DataFrame:
    return union_events(lake.bronze("activities_raw"), lake.bronze("email_events_raw"))


def get_event_increment(
    lake: Lake, target: Table, until: str | None = None, appended_only: bool = False
) -> Increment:
    """Return the activities and email events not yet merged into ``target``, in that order."""
    sources = [lake.bronze_table(name) for name in EVENT_TABLES]
    return next_increment(target, *sources, until=until, appended_only=appended_only)


def filter_lead_events(events: DataFrame) -> DataFrame:
    return events.filter(col("lead_id").isNotNull())


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on the event key and ``columns``, projecting first to keep the shuffle small."""
    return events.select(*EVENT_KEY, *columns).distinct()


def is_type(*types: str) -> Column:
    return col("activity_type").isin(*types)


def is_engagement() -> Column:
    return is_type(*ENGAGEMENT_TYPES)


def before(df: DataFrame, cutoff: str) -> DataFrame:
    """Filter to rows with an event time before ``cutoff``, regardless of ingestion time."""
    return df.filter(col("event_timestamp") < timestamp_literal(cutoff))


def known_from_date() -> Column:
    """Return the day after the later of a row's event time and ingestion time."""
    return to_date(greatest("event_timestamp", "_ingested_at")) + 1


def stage() -> Column:
    stage_map = create_map(*[lit(part) for item in STAGES.items() for part in item])
    return coalesce(stage_map[col("activity_type")], lit(0))
