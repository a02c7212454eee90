"""Point-in-time lead scoring features, computed without leaking future data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, when

from eventlake.functions.times import DAY, timestamp_literal
from eventlake.operators.trailing import with_trailing_counts
from eventlake.plans.gold.events import (
    before,
    read_bronze_events,
    is_engagement,
    is_type,
    filter_lead_events,
    deduplicate_events,
)
from eventlake.plans.gold.records import current
from eventlake.sources.lake import Lake

ROLLING_WINDOWS = {"n_events_1d": DAY, "n_events_7d": 7 * DAY, "n_events_30d": 30 * DAY}


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = "2025-04-01",
) -> DataFrame:
    """Publish one wide feature row per lead, using only data from before ``as_of``."""
    lake = Lake(spark, data_dir, out_dir)
    snapshots = before(lake.bronze("leads_raw"), as_of)
    leads = current(snapshots, "channel", "industry", "employees", id_as="lead_id")
    features = with_engagement_features(
        leads, filter_lead_events(read_bronze_events(lake)), "lead_id", as_of
    )
    return lake.publish("marts/lead_features_as_of", features)


def rolling_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each event with its lead's event counts over the trailing 1, 7 and 30 days."""
    events = filter_lead_events(read_bronze_events(Lake(spark, data_dir, out_dir)))
    deduplicated = deduplicate_events(events, "lead_id")
    return with_trailing_counts(
        deduplicated, "lead_id", "event_timestamp", ROLLING_WINDOWS, like=events
    )


def with_engagement_features(
    entities: DataFrame, events: DataFrame, key: str, as_of: str
) -> DataFrame:
    """Add recency, trailing counts and lead score from each entity's events before ``as_of``."""
    event_time = col("event_timestamp")
    cutoff = timestamp_literal(as_of)

    def in_last_days(days: int, condition: Column) -> Column:
        return condition & (event_time >= cutoff - lit(days * DAY))

    is_recent_send = in_last_days(30, is_type("email_sent"))
    aggregations = {
        "engagements_7d": count_if(in_last_days(7, is_engagement())),
        "sends_30d": count_if(is_recent_send),
        "opens_30d": count_if(in_last_days(30, is_type("email_open"))),
        "clicks_30d": count_if(in_last_days(30, is_type("email_click"))),
        "form_fills_30d": count_if(in_last_days(30, is_type("form_fill"))),
        "lead_score": F.sum(when(is_type("score_change"), col("score_delta"))),
    }
    recency = datediff(cutoff, F.max(when(is_engagement(), event_time)))

    relevant_events = events.filter(
        is_engagement() | is_recent_send | is_type("score_change")
    )
    deduplicated = deduplicate_events(
        before(relevant_events, as_of), key, "activity_type", "score_delta"
    )
    features = deduplicated.groupBy(key).agg(
        recency.alias("days_since_last_engagement"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    )
    return entities.join(features, key, "left").fillna(0, list(aggregations))
