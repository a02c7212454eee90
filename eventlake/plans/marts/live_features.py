"""Streaming per-lead aggregates over the activity and email streams."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from eventlake.functions.times import timestamp_literal
from eventlake.plans.gold.events import (
    EVENT_KEY,
    union_events,
    is_engagement,
    is_type,
    filter_lead_events,
)
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import EVENT_TABLES
from eventlake.streaming.current import ChangelogTable, maintain_streaming_aggregate
from eventlake.streaming.restating import Transform
from eventlake.streaming.runner import CATCH_UP, TriggerConfig


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that gives the same result over events as over its own partial results."""

    merge: Callable[[Column | str], Column]
    value: Column


def conditional_count(condition: Column) -> MergeableAggregate:
    return MergeableAggregate(F.sum, when(condition, 1).otherwise(0))


def conditional_score(condition: Column) -> MergeableAggregate:
    delta = when(is_type("score_change") & condition, col("score_delta"))
    return MergeableAggregate(F.sum, coalesce(delta, lit(0)))


def latest(condition: Column) -> MergeableAggregate:
    return MergeableAggregate(F.max, when(condition, col("event_timestamp")))


def stream_scoring_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
    today: str = "2025-05-01",
) -> DataFrame:
    """Maintain one row per lead with its opens, clicks, form fills, score and last engagement.

    Days since the last engagement change even without new events, so they are computed on read.
    """
    lake = Lake(spark, data_dir, out_dir)
    aggregates = {
        "n_opens": conditional_count(is_type("email_open")),
        "n_clicks": conditional_count(is_type("email_click")),
        "n_form_fills": conditional_count(is_type("form_fill")),
        "last_engagement_at": latest(is_engagement()),
        "lead_score": conditional_score(lit(True)),
    }
    features = maintain_lead_totals(
        lake, "scoring_features", read_event_streams(lake, trigger), aggregates, trigger
    )
    return features.select(
        "lead_id",
        "n_opens",
        "n_clicks",
        "n_form_fills",
        "last_engagement_at",
        datediff(timestamp_literal(today), "last_engagement_at").alias(
            "days_since_last_engagement"
        ),
        "lead_score",
    )


def read_event_streams(lake: Lake, trigger: TriggerConfig) -> DataFrame:
    return union_events(
        *[lake.bronze_stream(table, **trigger.options) for table in EVENT_TABLES]
    )


def select_aggregation_inputs(events: DataFrame) -> DataFrame:
    """Filter to lead events and select the columns needed for aggregation."""
    return filter_lead_events(events).select(
        *EVENT_KEY, "lead_id", "activity_type", "score_delta"
    )


def aggregate_lead_totals(
    events: DataFrame, aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Compute ``aggregates`` per lead. ``events`` must already be deduplicated."""
    return events.groupBy("lead_id").agg(
        *[
            aggregate.merge(aggregate.value).alias(name)
            for name, aggregate in aggregates.items()
        ]
    )


def maintain_lead_totals(
    lake: Lake,
    name: str,
    events: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    trigger: TriggerConfig,
    transform: Transform = lambda df: df,
) -> DataFrame:
    """Add new events to each lead's totals, and store the changed rows after applying ``transform``.

    Duplicates can arrive arbitrarily late, so no watermark can bound them. The state store
    therefore keeps the key of every counted event in addition to the totals.
    """
    totals = aggregate_lead_totals(
        select_aggregation_inputs(events).dropDuplicates(list(EVENT_KEY)), aggregates
    )
    return maintain_streaming_aggregate(
        ChangelogTable(lake, f"marts/{name}", ["lead_id"]), transform(totals), trigger
    )
