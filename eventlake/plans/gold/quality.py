"""Data quality expectations that gate the write to each Gold table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventlake.operators.expectations import Rule, evaluate
from eventlake.operators.joins import skew_safe_lookup
from eventlake.plans.gold.activities import draft_activities
from eventlake.plans.gold.campaigns import draft_campaigns
from eventlake.plans.gold.engagement import draft_engagement
from eventlake.plans.gold.events import is_type
from eventlake.plans.gold.leads import draft_current_leads
from eventlake.plans.gold.records import current
from eventlake.session import run_concurrently, create_literal_df
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import RECORD_KEY
from eventlake.sources.tables import publish

EMAIL_TYPES = (
    "email_sent",
    "email_open",
    "email_click",
    "email_bounce",
    "email_unsubscribe",
)


def check_expectations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge into each Gold table only if its sources pass all rules, and report on every rule.

    A table whose sources fail is not written and keeps its last good version. The report is stored
    and returned either way.
    """
    lake = Lake(spark, data_dir, out_dir)
    checks = [_check_leads, _check_activities, _check_email_events, _check_campaigns]
    reports = run_concurrently(spark, [check(lake).collect for check in checks])
    passed_checks = {
        check for check, report in zip(checks, reports) if all(r.passed for r in report)
    }
    required_checks = {
        draft_current_leads: {_check_leads},
        draft_campaigns: {_check_campaigns},
        draft_engagement: {_check_email_events},
        draft_activities: {_check_activities, _check_email_events},
    }
    merge_tasks = [
        partial(stage_fn, lake)
        for stage_fn, required in required_checks.items()
        if required <= passed_checks
    ]
    for staged_writes in run_concurrently(spark, merge_tasks):
        publish(staged_writes)

    results = [result for report in reports for result in report]
    report = create_literal_df(
        spark, ["rule_name", "n_rows", "n_failed", "passed"], results
    )
    count_columns = {name: col(name).cast("bigint") for name in ("n_rows", "n_failed")}
    return lake.publish("alerts/expectations", report.withColumns(count_columns))


def _check_leads(lake: Lake) -> DataFrame:
    rules = [
        Rule("email_has_at", col("email").contains("@")),
        Rule("employees_positive", col("employees") > 0),
    ]
    return evaluate(current(lake.bronze("leads_raw"), "email", "employees"), rules)


def _check_activities(lake: Lake) -> DataFrame:
    activities = lake.bronze("activities_raw")
    # Rows with the same id and timestamp are duplicates, so an id with one timestamp is unique.
    has_single_timestamp = F.min("event_timestamp") == F.max("event_timestamp")
    id_uniqueness = activities.groupBy("source_id").agg(
        has_single_timestamp.alias("is_unique")
    )
    df = skew_safe_lookup(
        activities.select(*RECORD_KEY, "lead_id").distinct(), id_uniqueness, "source_id"
    )
    df = _with_is_known(df, "lead_id", lake.bronze("leads_raw"))
    rules = [
        Rule("activity_id_unique", col("is_unique")),
        Rule("activity_lead_known", col("is_known")),
    ]
    return evaluate(df, rules)


def _check_email_events(lake: Lake) -> DataFrame:
    emails = lake.bronze("email_events_raw")
    df = emails.select(*RECORD_KEY, "activity_type", "campaign_id").distinct()
    df = _with_is_known(df, "campaign_id", lake.bronze("campaigns_raw"))
    rules = [
        Rule("email_type_known", is_type(*EMAIL_TYPES)),
        Rule("send_campaign_known", col("is_known"), applies=is_type("email_sent")),
    ]
    return evaluate(df, rules)


def _check_campaigns(lake: Lake) -> DataFrame:
    campaigns = lake.bronze("campaigns_raw").distinct()
    rules = [Rule("campaign_not_future", col("event_timestamp") <= col("_ingested_at"))]
    return evaluate(campaigns, rules)


def _with_is_known(
    df: DataFrame, foreign_key: str, reference_df: DataFrame
) -> DataFrame:
    """Add ``is_known``, which is true where ``foreign_key`` matches an id in ``reference_df``."""
    known_ids = reference_df.select(
        col("source_id").alias(foreign_key), lit(True).alias("is_known")
    )
    return skew_safe_lookup(df, known_ids.distinct(), foreign_key)
