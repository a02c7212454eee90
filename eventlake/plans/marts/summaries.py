"""Incrementally maintained full-history aggregates for the funnel, feature and context marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from eventlake.operators.ranking import collect_top_k
from eventlake.plans.gold.activities import ACTIVITIES
from eventlake.plans.gold.engagement import ENGAGEMENT
from eventlake.plans.gold.events import (
    STAGES,
    is_engagement,
    is_type,
    filter_lead_events,
    stage,
)
from eventlake.plans.marts.following import PersonSummary, Summary, merge_by_sum
from eventlake.sources.deltas import SIGN_COLUMN

MAX_RECENT_EVENTS = 20

# Maps each stage to the column that holds the timestamp of its first event.
STAGE_FIRST_AT_COLUMNS = {
    stage_id: f"stage_{stage_id}_at" for stage_id in range(max(STAGES.values()) + 1)
}

_ORDER_COLUMNS = ("event_timestamp", "source_id", "origin")


def merged_events(parts: DataFrame, key: str = "lead_id") -> DataFrame:
    """Merge partial ``LEAD_EVENTS`` rows per lead, or by any ``key`` that groups leads."""
    totals = parts.groupBy(key).agg(
        F.sum("n_events").alias("n_events"),
        F.sum("lead_score").alias("lead_score"),
        F.max("last_engagement_at").alias("last_engagement_at"),
        *[F.min(name).alias(name) for name in STAGE_FIRST_AT_COLUMNS.values()],
    )
    events = parts.select(key, inline("recent"))
    entry = struct(*_ORDER_COLUMNS, "activity_type")
    recent = collect_top_k(
        events,
        [key],
        list(map(desc, _ORDER_COLUMNS)),
        MAX_RECENT_EVENTS,
        entry,
        "recent",
    )
    return totals.join(recent, key)


def _build_event_partials(events: DataFrame) -> DataFrame:
    event_time = col("event_timestamp")
    return filter_lead_events(events).select(
        "lead_id",
        lit(1).alias("n_events"),
        when(is_type("score_change"), col("score_delta")).alias("lead_score"),
        when(is_engagement(), event_time).alias("last_engagement_at"),
        *[
            when(stage() == stage_id, event_time).alias(name)
            for stage_id, name in STAGE_FIRST_AT_COLUMNS.items()
        ],
        array(struct(*_ORDER_COLUMNS, "activity_type")).alias("recent"),
    )


def _build_send_partials(sends: DataFrame) -> DataFrame:
    clicked = (
        when(col("n_clicks") > 0, col(SIGN_COLUMN)).otherwise(0).alias("n_clicked")
    )
    return filter_lead_events(sends).select(
        "lead_id", "campaign_id", col(SIGN_COLUMN).alias("n_sends"), clicked
    )


def _build_recipient_partials(lead_sends: DataFrame) -> DataFrame:
    return lead_sends.select("campaign_id", col(SIGN_COLUMN).alias("n_recipients"))


def _build_campaign_partials(events: DataFrame) -> DataFrame:
    is_send = (col("origin") == "email") & is_type("email_sent")
    is_form_fill = (col("origin") == "activity") & is_type("form_fill")
    return events.filter((is_send | is_form_fill) & isnotnull("campaign_id")).select(
        "campaign_id",
        "activity_type",
        when(is_form_fill, col("detail")).alias("detail"),
        lit(1).alias("count"),
        *[col("event_timestamp").alias(name) for name in ("first_at", "last_at")],
    )


def _merge_campaign_partials(parts: DataFrame) -> DataFrame:
    return parts.groupBy("campaign_id", "activity_type", "detail").agg(
        F.sum("count").alias("count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def _build_stage_transition_partials(leads: DataFrame) -> DataFrame:
    """Return signed lead count deltas by day and stage.

    A lead enters a stage at its first event for that stage, and exits at its first event for any
    higher stage.
    """
    transitions = []
    for stage_id, name in STAGE_FIRST_AT_COLUMNS.items():
        higher_stage_times = [
            col(column)
            for other_id, column in STAGE_FIRST_AT_COLUMNS.items()
            if other_id > stage_id
        ]
        entered_at = col(name)
        exited_at = array_min(array(*higher_stage_times).cast("array<timestamp>"))
        was_in_stage = entered_at.isNotNull() & (
            exited_at.isNull() | (entered_at < exited_at)
        )
        for timestamp, sign in ((entered_at, 1), (exited_at, -1)):
            day = when(was_in_stage, to_date(timestamp)).alias("day")
            delta = sign * col(SIGN_COLUMN)
            transitions.append(
                struct(day, lit(stage_id).alias("stage"), delta.alias("n_leads"))
            )
    return leads.select(inline(array(*transitions))).dropna()


def _build_person_stages(
    people: DataFrame, owners: DataFrame, leads: DataFrame
) -> DataFrame:
    max_stage = greatest(
        *[
            when(isnotnull(name), stage_id)
            for stage_id, name in STAGE_FIRST_AT_COLUMNS.items()
        ]
    )
    totals = owners.join(leads, "lead_id").groupBy("person_id")
    totals = totals.agg(
        F.max(max_stage).alias("stage"), F.sum("n_events").alias("n_events")
    )
    persons = people.select("person_id", "n_leads").join(totals, "person_id", "left")
    return persons.fillna(0, ["stage", "n_events"])


def _build_funnel_partials(persons: DataFrame) -> DataFrame:
    signed_counts = [
        (col(SIGN_COLUMN) * col(name)).alias(name) for name in ("n_leads", "n_events")
    ]
    return persons.select("stage", col(SIGN_COLUMN).alias("n_persons"), *signed_counts)


LEAD_EVENTS = Summary(
    "summaries/lead_events", ACTIVITIES, _build_event_partials, merged_events, "lead_id"
)
LEAD_SENDS = Summary(
    "summaries/lead_sends",
    ENGAGEMENT,
    _build_send_partials,
    merge_by_sum(["lead_id", "campaign_id"], "n_sends", "n_clicked"),
    "lead_id",
)
CAMPAIGN_EVENTS = Summary(
    "summaries/campaign_events",
    ACTIVITIES,
    _build_campaign_partials,
    _merge_campaign_partials,
)
RECIPIENTS = Summary(
    "summaries/recipients",
    LEAD_SENDS,
    _build_recipient_partials,
    merge_by_sum(["campaign_id"], "n_recipients"),
)
# Net change in lead count per day and stage. The funnel for any date is their cumulative sum.
STAGE_TRANSITIONS = Summary(
    "summaries/stage_moves",
    LEAD_EVENTS,
    _build_stage_transition_partials,
    merge_by_sum(["day", "stage"], "n_leads"),
)
PERSON_STAGES = PersonSummary(
    "summaries/person_stages", [LEAD_EVENTS], _build_person_stages, unused=["recent"]
)
# Person, lead and event counts, grouped by the highest stage reached by any of a person's leads.
PERSON_FUNNEL = Summary(
    "marts/person_funnel",
    PERSON_STAGES,
    _build_funnel_partials,
    merge_by_sum(["stage"], "n_persons", "n_leads", "n_events"),
)
