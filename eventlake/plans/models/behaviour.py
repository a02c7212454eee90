"""Point-in-time behavioural features and outcome labels for the lead scoring models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    log1p,
    signum,
    unix_micros,
    when,
)

from eventlake.functions.times import timestamp_literal, to_micros
from eventlake.plans.gold.events import (
    before,
    is_engagement,
    is_type,
    filter_lead_events,
)
from eventlake.plans.marts.live_features import (
    MergeableAggregate,
    conditional_count,
    select_aggregation_inputs,
    latest,
    aggregate_lead_totals,
    conditional_score,
)

HORIZON = timedelta(days=30)


def subtract_horizon(day: str) -> str:
    return (date.fromisoformat(day) - HORIZON).isoformat()


def behaviour_aggregates(as_of: str) -> dict[str, MergeableAggregate]:
    """Return aggregates for events before ``as_of``. They are mergeable, so also suit streaming."""
    in_month = col("event_timestamp") >= timestamp_literal(as_of) - lit(HORIZON)
    in_week = col("event_timestamp") >= timestamp_literal(as_of) - lit(
        timedelta(days=7)
    )
    return {
        "n_events": conditional_count(lit(True)),
        "sends": conditional_count(is_type("email_sent") & in_month),
        "opens": conditional_count(is_type("email_open") & in_month),
        "clicks": conditional_count(is_type("email_click") & in_month),
        "form_fills": conditional_count(is_type("form_fill") & in_month),
        "visits": conditional_count(is_type("page_visit") & in_month),
        "engagements_week": conditional_count(is_engagement() & in_week),
        "handovers": conditional_count(is_type("crm_sync")),
        "qualifications": conditional_count(is_type("mql_reached")),
        "opt_outs": conditional_count(is_type("email_unsubscribe", "email_bounce")),
        "score_month": conditional_score(in_month),
        "last_engagement_at": latest(is_engagement()),
    }


def aggregate_behaviour(events: DataFrame, as_of: str) -> DataFrame:
    """Return one row of aggregates for each lead with an event before ``as_of``."""
    return aggregate_lead_totals(
        select_aggregation_inputs(before(events, as_of)).distinct(),
        behaviour_aggregates(as_of),
    )


def model_feature_exprs(as_of: str) -> dict[str, Column]:
    idle_micros = unix_micros(timestamp_literal(as_of)) - unix_micros(
        "last_engagement_at"
    )
    return feature_exprs_for_idle_time(idle_micros / to_micros(HORIZON))


def feature_exprs_for_idle_time(idle_horizons: Column) -> dict[str, Column]:
    """Return linear model features from the aggregates, non-null even for leads without events.

    Counts cover one horizon and are log-scaled, so they are comparable between training and scoring
    and a single very active lead cannot dominate the fit.
    """

    def signed_log1p(name: str) -> Column:
        return coalesce(signum(name) * log1p(F.abs(name)), lit(0.0))

    numeric_columns = [
        "sends",
        "opens",
        "clicks",
        "form_fills",
        "visits",
        "engagements_week",
        "score_month",
    ]
    flag_columns = ["handovers", "qualifications", "opt_outs"]
    return {
        **{name: signed_log1p(name) for name in numeric_columns},
        **{name: when(col(name) > 0, 1.0).otherwise(0.0) for name in flag_columns},
        "idle": least(idle_horizons, lit(1.0)),
    }


def with_outcome_label(
    leads: DataFrame, events: DataFrame, start: str, label_col: str
) -> DataFrame:
    """Label each lead with whether it has any of ``events`` in ``[start, start + HORIZON)``."""
    event_time = col("event_timestamp")
    in_horizon = (event_time >= timestamp_literal(start)) & (
        event_time < timestamp_literal(start) + lit(HORIZON)
    )
    positives = (
        filter_lead_events(events)
        .filter(in_horizon)
        .select("lead_id", lit(True).alias(label_col))
    )
    return leads.join(positives.distinct(), "lead_id", "left").fillna(
        {label_col: False}
    )
