"""Staged writes for a scheduled run's funnel, feature and context marts, from Gold summaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, datediff, explode, lit, xxhash64

from eventlake.functions.times import DAY, timestamp_literal
from eventlake.plans.gold.activities import activities_table
from eventlake.plans.gold.events import (
    before,
    is_engagement,
    is_type,
    filter_lead_events,
)
from eventlake.plans.gold.persons import PERSONS
from eventlake.plans.marts import context, leads
from eventlake.plans.marts.features import with_engagement_features
from eventlake.plans.marts.following import PersonSummary, SummaryRegistry
from eventlake.plans.marts.summaries import (
    CAMPAIGN_EVENTS,
    LEAD_EVENTS,
    LEAD_SENDS,
    PERSON_FUNNEL,
    RECIPIENTS,
    STAGE_TRANSITIONS,
)
from eventlake.session import union_all
from eventlake.sources.tables import StagedWrite

# The longest lookback window of any event-count feature.
FEATURE_WINDOW = 30 * DAY


def draft_person_funnel(summaries: SummaryRegistry) -> list[StagedWrite]:
    """Stage the person funnel, moving persons between stages as they advance, merge or split."""
    return summaries.draft(PERSON_FUNNEL)


def draft_lead_funnel(
    summaries: SummaryRegistry, dates: Sequence[str] = leads.REPORT_DATES
) -> list[StagedWrite]:
    """Stage the lead funnel as of the start of each date by summing earlier stage transitions."""
    as_of = explode(array(*[lit(date.fromisoformat(day)) for day in dates]))
    transitions = (
        summaries.read(STAGE_TRANSITIONS)
        .withColumn("as_of", as_of)
        .filter("day < as_of")
    )
    counts = transitions.groupBy("as_of", "stage").agg(
        F.sum("n_leads").alias("n_leads")
    )
    return [
        summaries.lake.table("marts/lead_funnel").draft(
            leads.build_funnel_rows(counts, dates)
        )
    ]


def draft_person_context(summaries: SummaryRegistry) -> list[StagedWrite]:
    """Stage records for changed persons, or for all if the campaign-to-program mapping changed."""
    programs = summaries.lake.output("gold/campaigns").select(
        "campaign_id", "program_id"
    )
    digest = programs.dropna().agg(bit_xor(xxhash64(*programs.columns))).first()[0]
    build = partial(context.person_records, programs=programs)
    mart = PersonSummary(
        "marts/person_context", [LEAD_EVENTS, LEAD_SENDS], build, f"programs {digest}"
    )
    return summaries.draft(mart)


def draft_campaign_context(summaries: SummaryRegistry) -> list[StagedWrite]:
    lake = summaries.lake
    events = summaries.read(CAMPAIGN_EVENTS)
    sends = events.filter(is_type("email_sent"))
    reach = sends.join(summaries.read(RECIPIENTS), "campaign_id", "left").select(
        "campaign_id",
        col("count").alias("n_sends"),
        "n_recipients",
        col("first_at").alias("first_sent_at"),
        col("last_at").alias("last_sent_at"),
    )
    form_fills = events.filter(is_type("form_fill")).select(
        "campaign_id", "detail", "count"
    )
    records = context.with_responses(lake.output("gold/campaigns"), reach, form_fills)
    return [lake.table("marts/campaign_context").draft(records)]


def draft_person_features(summaries: SummaryRegistry, as_of: str) -> list[StagedWrite]:
    """Stage every person's time-dependent features, reading only the last 30 days of events.

    Score and recency come from the lead summaries. A summary that includes events at or after
    ``as_of`` would leak future data, so older history is scanned for those leads only.
    """
    lake = summaries.lake
    cutoff = timestamp_literal(as_of)
    events = activities_table(lake)
    window_start = lake.spark.range(1).select(
        (cutoff - lit(FEATURE_WINDOW)).alias("event_timestamp")
    )
    (first_day,) = events.layout.touched_by(window_start)
    recent = filter_lead_events(
        events.read({day for day in events.partitions() if day >= first_day})
    )

    totals = summaries.read(LEAD_EVENTS)
    is_relevant = is_engagement() | is_type("score_change")
    leaking_leads = (
        recent.filter(is_relevant & (col("event_timestamp") >= cutoff))
        .select("lead_id")
        .distinct()
    )
    if not leaking_leads.isEmpty():
        history = (
            before(events.read(), as_of)
            .filter(is_relevant)
            .join(leaking_leads, "lead_id", "semi")
        )
        totals = union_all(
            [totals.join(leaking_leads, "lead_id", "anti"), LEAD_EVENTS.parts(history)]
        )

    lead_persons = lake.output("gold/lead_persons").withColumnRenamed(
        "source_id", "lead_id"
    )
    lifetime_features = (
        totals.join(lead_persons, "lead_id")
        .groupBy("person_id")
        .agg(
            datediff(cutoff, F.max("last_engagement_at")).alias(
                "days_since_last_engagement"
            ),
            F.sum("lead_score").alias("lead_score"),
        )
    )
    persons = lake.output(PERSONS).select("person_id", "n_leads", "company", "country")
    window_features = with_engagement_features(
        persons, recent.join(lead_persons, "lead_id"), "person_id", as_of
    )
    features = window_features.drop(*lifetime_features.columns[1:]).join(
        lifetime_features, "person_id", "left"
    )
    features = features.fillna({"lead_score": 0}).select(window_features.columns)
    return [lake.table("marts/lead_features").draft(features)]
