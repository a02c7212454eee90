"""Test data quality expectations on the Gold tables that feed the marts. Emails are synthetic."""

import pytest

from eventlake.operators.expectations import ExpectationFailed, Rule
from eventlake.plans import refresh
from eventlake.plans.gold.guards import BLOCK, BLOCKED_WRITES, QUARANTINE
from eventlake.plans.guarded_refresh import guard_gold_writes
from eventlake.plans.marts.campaigns import refresh_engagement_mart
from eventlake.sources.lake import Lake
from tests.support import assert_matches_sql, day, event, lead, collect_sorted

GOLD_TABLES = (
    "gold/current_leads",
    "gold/campaigns",
    "gold/activities",
    "gold/email_engagement",
)


def test_guarded_writes_match_sql_and_rerun_is_idempotent(spark, sample, out):
    assert_matches_sql(guard_gold_writes(spark, sample, out), "guarded_writes", sample)
    lake = Lake(spark, sample, out)
    versions = [lake.table(name).version for name in GOLD_TABLES]
    guard_gold_writes(spark, sample, out, runs=[(None, QUARANTINE)])
    assert [lake.table(name).version for name in GOLD_TABLES] == versions


def test_invalid_rows_are_excluded_from_marts_until_they_pass_validation(
    spark, tables, out
):
    lake = Lake(spark, tables.path, out)

    def run_guarded_writes(on_failure: str) -> list[tuple]:
        report_df = guard_gold_writes(
            spark, tables.path, out, runs=[(None, on_failure)]
        )
        return collect_sorted(
            report_df, "table_name", "n_offered", "n_failed", "blocked", "n_gold"
        )

    tables.add(
        "leads_raw", lead(1, day(0), email="a@x.example"), lead(2, day(0), email=None)
    )
    tables.add("campaigns_raw", lead(7, day(0)))
    sends = [
        event(n, day(1), "email_sent", lead_id=n, campaign_id=7) for n in (1, 2, 2)
    ]
    tables.add("email_events_raw", *sends, event(3, day(1), "email_sent", lead_id=None))
    assert run_guarded_writes(BLOCK) == [
        ("activities", 3, 3, True, 0),
        ("campaigns", 1, 0, False, 1),
        ("leads", 2, 1, True, 0),
    ]
    alerts_df = lake.output(f"{BLOCKED_WRITES}/gold/current_leads")
    assert collect_sorted(alerts_df, "n_failed", "broken_rules") == [
        (1, ["email_has_at"])
    ]

    run_guarded_writes(QUARANTINE)
    assert collect_sorted(
        lake.output("quarantine/gold/activities"), "source_id", "broken_rules"
    ) == [
        (2, ["lead_known"]),
        (3, ["lead_known", "campaign_known"]),
    ]
    assert collect_sorted(
        lake.output("marts/daily_engagement"), "campaign_id", "sent"
    ) == [(7, 1)]
    assert collect_sorted(lake.output("marts/lead_counts"), "n_leads") == [(1,)]

    tables.add("leads_raw", lead(2, day(5), email="b@x.example"))
    assert run_guarded_writes(QUARANTINE)[0] == ("activities", 2, 1, False, 2)
    assert collect_sorted(lake.output("quarantine/gold/activities"), "source_id") == [
        (3,)
    ]
    assert collect_sorted(
        lake.output("marts/daily_engagement"), "campaign_id", "sent"
    ) == [(7, 2)]
    assert collect_sorted(lake.output("marts/lead_counts"), "n_leads") == [(2,)]


def test_applies_custom_rules_and_reports_empty_tables(spark, tables):
    tables.add("leads_raw", lead(1, day(0), employees=-1), lead(2, day(0), employees=4))
    rules = {"leads": [Rule("has_staff", "employees > 0")]}
    report_df = guard_gold_writes(
        spark, tables.path, runs=[(None, QUARANTINE)], rules=rules
    )
    assert collect_sorted(
        report_df, "table_name", "n_failed", "n_gold", "newest_at"
    ) == [
        ("activities", 0, 0, None),
        ("campaigns", 0, 0, None),
        ("leads", 1, 1, day(0)),
    ]


def test_constraint_violation_blocks_gold_write_in_scheduled_refresh_and_other_jobs(
    spark, tables, out
):
    tables.add("email_events_raw", event(1, day(0), "email_sent", campaign_id=7))
    constraints = {"gold/email_engagement": {"has_campaign": "campaign_id IS NOT NULL"}}
    refresh.run_scheduled_refresh(
        spark, tables.path, out, strict=True, constraints=constraints
    )

    tables.add("email_events_raw", event(2, day(1), "email_sent"))
    run_log_df = refresh.run_scheduled_refresh(spark, tables.path, out)
    lake = Lake(spark, tables.path, out)
    failed_steps = collect_sorted(lake.output("alerts/failed_steps"), "table_name")
    assert (
        failed_steps == [("daily_engagement",), ("email_engagement",)]
        and run_log_df.count() == 6
    )
    with pytest.raises(ExpectationFailed, match="has_campaign"):
        refresh_engagement_mart(spark, tables.path, out)
    assert collect_sorted(
        lake.output("marts/daily_engagement"), "campaign_id", "sent"
    ) == [(7, 1)]
