"""Anomaly detection on daily event counts per activity type, with the top driver per dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, to_date, when

from eventlake.plans.gold.activities import activities_table, draft_activities
from eventlake.plans.gold.leads import current_leads_table, draft_current_leads
from eventlake.session import cached, run_concurrently
from eventlake.sources.lake import Lake
from eventlake.sources.tables import publish

FINDING_KEY = ("event_date", "activity_type", "dimension")


def investigate_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    baseline_days: int = 7,
    factor: float = 2,
) -> DataFrame:
    """Publish each activity type's daily count and baseline, with the top driver per dimension.

    The baseline is the mean over the preceding ``baseline_days``. A day is anomalous if its count
    is above ``baseline * factor`` or below ``baseline / factor``. The output is sorted by date and
    activity type so that lookups benefit from data skipping.
    """
    lake = Lake(spark, data_dir, out_dir)
    merge_tasks = [
        lambda: publish(draft_activities(lake)),
        lambda: publish(draft_current_leads(lake)),
    ]
    run_concurrently(spark, merge_tasks)
    events = activities_table(lake).read()
    leads = current_leads_table(lake).read()
    with cached(compute_daily_counts(events, leads)) as counts:
        return lake.publish(
            "marts/anomalies",
            findings(counts, baseline_days, factor).orderBy(*FINDING_KEY),
        )


def compute_daily_counts(events: DataFrame, leads: DataFrame) -> DataFrame:
    """Count events per day, activity type and ``value`` of campaign, company and territory.

    Events are pre-aggregated per lead so that high-volume leads do not skew the join.
    """
    event_date = to_date("event_timestamp").alias("event_date")
    campaign = col("campaign_id").cast("string").alias("campaign")
    typed_events = events.dropna(subset="activity_type")
    lead_counts = typed_events.groupBy(
        event_date, "activity_type", campaign, "lead_id"
    ).count()
    attributes = leads.select(col("source_id").alias("lead_id"), "company", "territory")
    unpivoted = lead_counts.join(attributes, "lead_id", "left").unpivot(
        ["event_date", "activity_type", "count"],
        ["campaign", "company", "territory"],
        "dimension",
        "value",
    )
    return unpivoted.groupBy(*FINDING_KEY, "value").agg(F.sum("count").alias("count"))


def findings(counts: DataFrame, baseline_days: int, factor: float) -> DataFrame:
    """Evaluate every date that has a full baseline window.

    Ties for the top driver are broken by ascending value, nulls first.
    """
    start_date, end_date = counts.agg(
        F.min("event_date") + baseline_days, F.max("event_date")
    ).first()
    day_offset, count = col("later"), col("count")
    exploded = counts.withColumn("later", explode(lit(list(range(baseline_days + 1)))))
    shifted = exploded.withColumn("event_date", col("event_date") + day_offset)
    value_counts = (
        shifted.filter(col("event_date").between(lit(start_date), lit(end_date)))
        .groupBy(*FINDING_KEY, "value")
        .agg(
            F.sum(when(day_offset == 0, count).otherwise(0)).alias("today"),
            F.sum(when(day_offset > 0, count).otherwise(0)).alias("before"),
        )
    )
    # Scale changes by the window length so they stay integers and ties compare exactly.
    scaled_change = (baseline_days * col("today") - col("before")).alias("change")
    top_driver = F.min(struct(-F.abs(scaled_change), "value", scaled_change))
    day_total = F.sum("today")
    prior_total = F.sum("before")
    return value_counts.groupBy(*FINDING_KEY).agg(
        day_total.alias("n_events"),
        (prior_total / baseline_days).alias("baseline"),
        (
            (baseline_days * day_total > factor * prior_total)
            | (factor * baseline_days * day_total < prior_total)
        ).alias("is_anomaly"),
        top_driver["value"].alias("driver"),
        (top_driver["change"] / baseline_days).alias("driver_change"),
    )
