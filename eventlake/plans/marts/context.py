"""Denormalized context records, one per lead and per campaign, for question-answering agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    sort_array,
    struct,
    transform,
    when,
)

from eventlake.operators.ranking import collect_top_k
from eventlake.plans.gold.campaigns import read_bronze_campaigns
from eventlake.plans.gold.events import (
    read_bronze_events,
    is_engagement,
    is_type,
    filter_lead_events,
    deduplicate_events,
)
from eventlake.plans.gold.records import current
from eventlake.plans.marts.summaries import MAX_RECENT_EVENTS, merged_events
from eventlake.sources.lake import Lake

TOP_FORMS = 3


def lead_context(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each lead's attributes, event count, last engagement and 20 most recent events."""
    lake = Lake(spark, data_dir, out_dir)
    attributes = ["full_name", "company", "lead_status"]
    leads = current(lake.bronze("leads_raw"), *attributes, id_as="lead_id")

    context = _with_event_history(
        leads, filter_lead_events(read_bronze_events(lake)), "lead_id"
    )
    return lake.publish(
        "marts/lead_context", _prepare_for_lookup(context, "lead_id", "recent_events")
    )


def campaign_context(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each campaign's program, sends, recipients, form fills and three most used forms."""
    lake = Lake(spark, data_dir, out_dir)
    records = build_campaign_records(
        read_bronze_campaigns(lake), read_bronze_events(lake)
    )
    return lake.publish("marts/campaign_context", records)


def person_records(
    people: DataFrame,
    owners: DataFrame,
    lead_events: DataFrame,
    lead_sends: DataFrame,
    programs: DataFrame,
) -> DataFrame:
    """Build one record per person: attributes, leads, recent events, sends and clicked programs.

    The metrics are rolled up from the per-lead summaries.
    """
    lead_ids = owners.groupBy("person_id").agg(
        sort_array(collect_list("lead_id")).alias("lead_ids")
    )
    sends = lead_sends.join(owners, "lead_id").join(programs, "campaign_id", "left")
    clicked_programs = collect_set(when(col("n_clicked") > 0, col("program_id")))
    send_stats = sends.groupBy("person_id").agg(
        *[F.sum(name).alias(name) for name in ("n_sends", "n_clicked")],
        sort_array(clicked_programs).alias("clicked_programs"),
    )
    recent_events = transform(
        "recent", lambda event: event.dropFields("source_id", "origin")
    )
    history = merged_events(lead_events.join(owners, "lead_id"), "person_id").select(
        "person_id",
        "n_events",
        "last_engagement_at",
        recent_events.alias("recent_events"),
    )
    context = people.join(lead_ids, "person_id").join(send_stats, "person_id", "left")
    context = context.join(history, "person_id", "left")
    context = context.fillna(0, ["n_sends", "n_clicked", "n_events"])
    return _prepare_for_lookup(
        context, "person_id", "recent_events", "clicked_programs"
    )


def build_campaign_records(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    def get_campaign_events(origin: str, activity_type: str, column: str) -> DataFrame:
        condition = (
            (col("origin") == origin)
            & is_type(activity_type)
            & col("campaign_id").isNotNull()
        )
        return deduplicate_events(events.filter(condition), "campaign_id", column)

    sends = get_campaign_events("email", "email_sent", "lead_id")
    send_stats = sends.groupBy("campaign_id").agg(
        count("*").alias("n_sends"),
        count_distinct("lead_id").alias("n_recipients"),
        F.min("event_timestamp").alias("first_sent_at"),
        F.max("event_timestamp").alias("last_sent_at"),
    )
    form_counts = (
        get_campaign_events("activity", "form_fill", "detail")
        .groupBy("campaign_id", "detail")
        .count()
    )
    return with_responses(campaigns, send_stats, form_counts)


def with_responses(
    campaigns: DataFrame, send_stats: DataFrame, form_counts: DataFrame
) -> DataFrame:
    """Build campaign records from send statistics and the fill ``count`` of each form."""
    fill_totals = form_counts.groupBy("campaign_id").agg(
        F.sum("count").alias("n_form_fills")
    )
    most_used_first = [desc("count"), asc("detail")]
    top_forms = collect_top_k(
        form_counts.dropna(),
        ["campaign_id"],
        most_used_first,
        TOP_FORMS,
        col("detail"),
        "top_forms",
    )

    context = campaigns.select("campaign_id", "campaign_name", "program_name")
    for metrics in (send_stats, fill_totals, top_forms):
        context = context.join(metrics, "campaign_id", "left")
    context = context.fillna(0, ["n_sends", "n_recipients", "n_form_fills"])
    return _prepare_for_lookup(context, "campaign_id", "top_forms")


def _with_event_history(entities: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Add each entity's event count, last engagement time and most recent events."""
    events = deduplicate_events(events, key, "activity_type")
    totals = events.groupBy(key).agg(
        count("*").alias("n_events"),
        F.max(when(is_engagement(), col("event_timestamp"))).alias(
            "last_engagement_at"
        ),
    )
    newest_first = [desc("event_timestamp"), desc("source_id"), desc("origin")]
    event_struct = struct("event_timestamp", "activity_type")
    recent = collect_top_k(
        events, [key], newest_first, MAX_RECENT_EVENTS, event_struct, "recent_events"
    )
    return (
        entities.join(totals, key, "left")
        .join(recent, key, "left")
        .fillna({"n_events": 0})
    )


def _prepare_for_lookup(context: DataFrame, key: str, *array_columns: str) -> DataFrame:
    """Replace null arrays with empty ones, and sort by key so lookups skip most row groups."""
    filled_arrays = {
        name: coalesce(name, array().cast(context.schema[name].dataType))
        for name in array_columns
    }
    return context.withColumns(filled_arrays).sortWithinPartitions(key)
