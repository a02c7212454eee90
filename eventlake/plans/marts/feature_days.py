"""Point-in-time feature mart: one row per lead and day, from Gold as of the start of that day."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, sequence, to_date, when

from eventlake.functions.times import DAY
from eventlake.operators.daily import build_interval_deltas, build_daily_snapshots
from eventlake.plans.gold.activities import activities_table
from eventlake.plans.gold.events import (
    is_engagement,
    is_type,
    known_from_date,
    filter_lead_events,
)
from eventlake.plans.gold.leads import KNOWN_SINCE, current_leads_table
from eventlake.plans.marts.training_set import LABEL_DAYS, RECENT_DAYS
from eventlake.session import run_concurrently, union_all
from eventlake.sources.lake import Lake
from eventlake.sources.layout import daily_layout
from eventlake.sources.tables import Table, publish

FEATURE_DAYS = "marts/lead_feature_days"
RECENCY = "days_since_last_engagement"

# Each flag is 1 from the day a lead's first event of any listed type becomes available.
_LIFETIME_EVENT_TYPES = {
    "handovers": ["crm_sync"],
    "qualifications": ["mql_reached"],
    "opt_outs": ["email_unsubscribe", "email_bounce"],
}


def feature_mart(lake: Lake) -> Table:
    return lake.table(FEATURE_DAYS, daily_layout("feature_date"))


def get_partition_range(mart: Table, start_date: date, end_date: date) -> range:
    return range(
        mart.layout.containing(str(start_date)),
        mart.layout.containing(str(end_date)) + 1,
    )


def extend_feature_mart(lake: Lake, start_date: date, run_date: date) -> Table:
    """Add missing days through ``run_date`` and backfill labels whose window has now closed.

    ``converted`` is null until the label window closes. No other days are written. Data that was
    not available as of ``run_date`` is ignored, even if Gold already contains it.
    """
    mart = feature_mart(lake)
    last_run = date.fromisoformat(mart.bookmark("through", str(start_date - DAY)))
    if run_date <= last_run:
        return mart
    events = filter_lead_events(activities_table(lake).read()).filter(
        known_from_date() <= lit(run_date)
    )
    lead_arrivals = (
        current_leads_table(lake)
        .read()
        .select(
            col("source_id").alias("lead_id"),
            (to_date(KNOWN_SINCE) + 1).alias("day"),
            lit(True).alias("is_lead"),
        )
    )
    # Lifetime features are stored for all IDs because events can arrive before their lead record.
    # The state table summarizes everything up to the last run, so older Gold data can be skipped.
    state_table = lake.table(f"journals/{FEATURE_DAYS}")
    matured_range = (last_run - (LABEL_DAYS - 1) * DAY, run_date - LABEL_DAYS * DAY)
    lifetime_deltas, feature_dfs = _build_lifetime_deltas(events), []
    if mart.exists:
        watermark = _start(last_run)
        new_events = events.filter(
            (col("event_timestamp") >= watermark) | (col("_ingested_at") >= watermark)
        )
        lifetime_deltas = _build_lifetime_deltas(new_events).unionByName(
            state_table.read()
        )
        feature_dfs.append(
            mart.read(get_partition_range(mart, *matured_range)).drop("converted")
        )
    deltas = union_all(
        [lead_arrivals, lifetime_deltas, *_build_rolling_deltas(events, last_run + DAY)]
    )
    feature_dfs.append(_build_daily_features(deltas, last_run + DAY, run_date))

    labeled = _with_labels(union_all(feature_dfs), events, *matured_range)
    new_state = lifetime_deltas.groupBy("lead_id").agg(
        *[F.max(name).alias(name) for name in lifetime_deltas.columns[1:]]
    )
    writes = [
        partial(mart.draft_replacement, (), labeled, through=str(run_date)),
        partial(state_table.draft, new_state),
    ]
    publish(run_concurrently(lake.spark, writes))
    return mart


def with_conversions(df: DataFrame, events: DataFrame, date_column: str) -> DataFrame:
    """Add ``converted``: whether the lead was handed to sales in the 30 days from ``date_column``."""
    handovers = events.filter(is_type("crm_sync")).select(
        "lead_id", to_date("event_timestamp")
    )
    label_date = explode(sequence(col("on") - (LABEL_DAYS - 1), "on"))
    positives = (
        handovers.distinct()
        .toDF("lead_id", "on")
        .select("lead_id", label_date.alias(date_column))
        .distinct()
    )
    labeled = df.join(
        positives.withColumn("converted", lit(True)), [date_column, "lead_id"], "left"
    )
    return labeled.fillna({"converted": False})


def _rolling_feature_exprs() -> dict[int, dict[str, Column]]:
    """Return an event's contribution to each rolling feature, keyed by window length in days."""
    count_event_types = {
        "sends": "email_sent",
        "opens": "email_open",
        "clicks": "email_click",
        "form_fills": "form_fill",
        "visits": "page_visit",
    }
    monthly_exprs = {
        name: is_type(event_type).cast("bigint")
        for name, event_type in count_event_types.items()
    }
    monthly_exprs["score_month"] = when(
        is_type("score_change"), col("score_delta").cast("bigint")
    )
    return {
        RECENT_DAYS: monthly_exprs,
        7: {"engagements_week": is_engagement().cast("bigint")},
    }


def _build_rolling_deltas(events: DataFrame, start_date: date) -> list[DataFrame]:
    deltas = []
    for window_days, exprs in _rolling_feature_exprs().items():
        recent = events.filter(
            col("event_timestamp") >= _start(start_date - window_days * DAY)
        )
        interval_deltas = recent.select(
            "*",
            build_interval_deltas(
                known_from_date(), to_date("event_timestamp") + window_days
            ),
        )
        signed_exprs = [
            (col("step") * expr).alias(name) for name, expr in exprs.items()
        ]
        deltas.append(interval_deltas.select("lead_id", "day", *signed_exprs))
    return deltas


def _build_lifetime_deltas(events: DataFrame) -> DataFrame:
    return events.select(
        "lead_id",
        known_from_date().alias("day"),
        when(is_engagement(), to_date("event_timestamp")).alias("engaged_on"),
        *[
            is_type(*event_types).cast("int").alias(name)
            for name, event_types in _LIFETIME_EVENT_TYPES.items()
        ],
    )


def _build_daily_features(
    deltas: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    rolling_columns = [
        name for exprs in _rolling_feature_exprs().values() for name in exprs
    ]
    lifetime_columns = [*_LIFETIME_EVENT_TYPES, "engaged_on", "is_lead"]
    aggregations = dict.fromkeys(rolling_columns, F.sum) | dict.fromkeys(
        lifetime_columns, F.max
    )
    snapshots = build_daily_snapshots(
        deltas, "lead_id", aggregations, start_date, end_date
    ).filter("is_lead")
    recency = datediff("day", "engaged_on").alias(RECENCY)
    features = snapshots.select(
        col("day").alias("feature_date"),
        "lead_id",
        recency,
        *rolling_columns,
        *_LIFETIME_EVENT_TYPES,
    )
    return features.fillna(0, [*rolling_columns, *_LIFETIME_EVENT_TYPES])


def _with_labels(
    features: DataFrame, events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    label_events = events.filter(col("event_timestamp") >= _start(start_date))
    label = when(col("feature_date") <= lit(end_date), col("converted"))
    return with_conversions(features, label_events, "feature_date").withColumn(
        "converted", label
    )


def _start(day: date) -> Column:
    return lit(day).cast("timestamp")
