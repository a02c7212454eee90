"""Ordered event timelines and milestone metrics for leads and persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, unix_micros

from eventlake.functions.times import HOUR, to_micros
from eventlake.operators.crossings import find_first_crossings
from eventlake.operators.joins import skew_safe_lookup
from eventlake.operators.ranking import compute_mean_and_median
from eventlake.operators.timelines import (
    Timelines,
    next_value,
    running_max,
    position,
    previous,
)
from eventlake.plans.gold.events import (
    union_events,
    read_bronze_events,
    get_event_increment,
    is_type,
    filter_lead_events,
    deduplicate_events,
    stage,
)
from eventlake.plans.identity import links
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import RECORD_KEY
from eventlake.sources.tables import StagedWrite, publish
from eventlake.sources.type2 import Type2Table, get_earliest_change_times

MILESTONES = (
    "email_sent",
    "email_open",
    "email_click",
    "score_change",
    "mql_reached",
    "crm_sync",
)
QUALIFYING_SCORE = 50

# Break timestamp ties by id; an activity sorts before an email event with the same id.
_ORDER_COLUMNS = ("event_timestamp", "source_id", "is_email")


def build_lead_journey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each lead's events in order, with the stage reached and an SCD2 validity interval."""
    lake = Lake(spark, data_dir, out_dir)
    publish(draft_journeys(lake))
    return lake.output("gold/lead_journey").drop("origin")


def person_journey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one timeline per person across all of their leads, flagging each change of lead."""
    lake = Lake(spark, data_dir, out_dir)
    person_map = links.resolve_person_ids_by_contact(lake.bronze("leads_raw"))
    events = links.with_person_id(
        _with_order_columns(read_bronze_events(lake)), "lead_id", person_map
    )
    timeline = Timelines(events, ["person_id"], _ORDER_COLUMNS).running(
        deduplicate_events(events, "person_id", "lead_id", "activity_type", "is_email"),
        seq=position(),
        lead_before=previous(col("lead_id")),
    )
    lead_changed = (col("lead_id") != col("lead_before")).eqNullSafe(True)
    return timeline.select(
        "person_id",
        "seq",
        "lead_id",
        *RECORD_KEY,
        "activity_type",
        lead_changed.alias("switched_lead"),
    )


def stage_durations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute mean and median hours from lead creation to each milestone, by monthly cohort."""
    events = filter_lead_events(read_bronze_events(Lake(spark, data_dir, out_dir)))
    creation_times = (
        events.filter(is_type("lead_created"))
        .groupBy("lead_id")
        .agg(F.min("event_timestamp").alias("created_at"))
    )
    milestones = skew_safe_lookup(
        events.filter(is_type(*MILESTONES)), creation_times, "lead_id", "inner"
    )
    valid_milestones = milestones.filter(col("event_timestamp") >= col("created_at"))
    elapsed_micros = unix_micros("event_timestamp") - unix_micros("created_at")
    durations = valid_milestones.groupBy(
        "lead_id",
        trunc("created_at", "month").alias("cohort_month"),
        col("activity_type").alias("milestone"),
    ).agg(F.min(elapsed_micros).alias("elapsed"))
    return compute_mean_and_median(
        durations, ["cohort_month", "milestone"], "elapsed"
    ).select(
        "cohort_month",
        "milestone",
        col("n").alias("n_leads"),
        (col("mean") / to_micros(HOUR)).alias("mean_hours"),
        (col("median") / to_micros(HOUR)).alias("median_hours"),
    )


def lead_score_crossings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: int = QUALIFYING_SCORE,
) -> DataFrame:
    """Return when each lead's score first reached the threshold, and its source-reported MQL time."""
    activities = filter_lead_events(
        Lake(spark, data_dir, out_dir).bronze("activities_raw")
    )
    score_changes = (
        activities.filter(is_type("score_change"))
        .select(*RECORD_KEY, "lead_id", "score_delta")
        .dropna()
    )
    timelines = Timelines(score_changes, ["lead_id"], ["event_timestamp", "source_id"])
    scores = find_first_crossings(
        score_changes.distinct(), timelines, "score_delta", {"crossing": threshold}
    )
    mql_events = activities.filter(is_type("mql_reached"))
    reported_times = mql_events.groupBy("lead_id").agg(
        F.min("event_timestamp").alias("reported_at")
    )
    crossings = scores.filter(col("crossing").isNotNull())
    return crossings.join(reported_times, "lead_id", "left").select(
        "lead_id",
        col("crossing.event_timestamp").alias("crossed_at"),
        col("crossing.level").alias("score_at_crossing"),
        col("score_delta").alias("final_score"),
        "reported_at",
    )


def draft_journeys(lake: Lake, until: str | None = None) -> list[StagedWrite]:
    """Stage a rebuild of each changed lead's journey from its earliest new event onward."""
    table = Type2Table(lake, "gold/lead_journey", "lead_id", "seq")
    increment = get_event_increment(lake, table.open, until)
    if increment.is_idle:
        return []
    new_events = filter_lead_events(union_events(*increment.rows.values()))
    if not table.open.exists:
        return table.draft(lead_journey(new_events), **increment.bookmarks)
    affected_steps = table.tails(get_earliest_change_times(new_events, "lead_id"))
    stored_events = affected_steps.withColumnRenamed("valid_from", "event_timestamp")
    rebuilt_steps = lead_journey(
        new_events.unionByName(stored_events, allowMissingColumns=True)
    )
    return table.draft_tails(
        affected_steps,
        table.continuing(rebuilt_steps, affected_steps, "stage"),
        **increment.bookmarks,
    )


def lead_journey(events: DataFrame) -> DataFrame:
    """Return one row per lead event. ``stage`` is a running maximum, so it never decreases."""
    events = _with_order_columns(events)
    timeline = Timelines(events, ["lead_id"], _ORDER_COLUMNS).running(
        deduplicate_events(events, "lead_id", "activity_type", "is_email"),
        seq=position(),
        stage=running_max(stage()),
        valid_to=next_value(col("event_timestamp")),
    )
    return timeline.select(
        "lead_id",
        "seq",
        "source_id",
        "activity_type",
        "stage",
        col("event_timestamp").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "origin",
    )


def _with_order_columns(events: DataFrame) -> DataFrame:
    return filter_lead_events(events).withColumn(
        "is_email", (col("origin") == "email").cast("tinyint")
    )
