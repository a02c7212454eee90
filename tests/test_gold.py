"""Test that incremental Gold merges match full rebuilds and failures keep the last valid state."""

from datetime import timedelta

import pytest

from eventlake.jobs import get_all_jobs
from eventlake.plans import refresh, steps
from eventlake.plans.gold import (
    activities,
    engagement,
    histories,
    journeys,
    leads,
    quality,
)
from eventlake.plans.identity import resolution
from eventlake.plans.marts import freshness, live_features
from eventlake.sources.lake import Lake
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    callback,
    expect_crash,
    day,
    event,
    lead,
    collect_sorted,
)

INCREMENTAL_JOBS = {
    "upsert_current_leads": ("upserted_leads", "gold/current_leads", "merge_action"),
    "merge_gold_activities": ("merged_activities", "gold/activities", "in_increment"),
    "merge_lead_history": ("lead_history", "gold/lead_history", None),
    "refresh_engagement_mart": ("daily_engagement", "marts/daily_engagement", None),
    "refresh_lead_mart": ("lead_counts", "marts/lead_counts", None),
}


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_merge_matches_full_rebuild_and_is_idempotent(spark, sample, out, job):
    sql_name, table, report_column = INCREMENTAL_JOBS[job]
    first_run_df = get_all_jobs()[job](spark, sample, out)
    assert_matches_sql(first_run_df, sql_name, sample)
    version = Lake(spark, sample, out).table(table).version

    second_run_df = get_all_jobs()[job](spark, sample, out)
    assert Lake(spark, sample, out).table(table).version == version
    ignored_columns = [report_column] if report_column else []
    assert collect_sorted(second_run_df.drop(*ignored_columns)) == collect_sorted(
        first_run_df.drop(*ignored_columns)
    )


def test_late_arriving_snapshot_does_not_overwrite_newer_record(spark, tables):
    late_arrival = {"_ingested_at": day(100)}
    tables.add(
        "leads_raw",
        lead(1, day(5), company="new"),
        lead(1, day(1), company="old", **late_arrival),
        lead(2, day(1), company="gone"),
        lead(2, day(2), **late_arrival),
        lead(3, day(1), **late_arrival),
    )
    assert collect_sorted(
        leads.upsert_current_leads(spark, tables.path),
        "source_id",
        "company",
        "merge_action",
    ) == [
        (1, "new", "unchanged"),
        (2, None, "updated"),
        (3, None, "inserted"),
    ]


def test_late_change_splits_scd2_version_only_when_merge_succeeds(
    spark, tables, out, crash
):
    tables.add(
        "leads_raw",
        lead(1, day(1), lead_status="A"),
        lead(1, day(3), lead_status="A"),
        lead(2, day(1)),
    )
    initial_rows = collect_sorted(histories.merge_lead_history(spark, tables.path, out))
    tables.add("leads_raw", lead(1, day(2), lead_status="B", _ingested_at=day(100)))
    crash()
    with expect_crash():
        histories.merge_lead_history(spark, tables.path, out)
    assert (
        collect_sorted(Lake(spark, tables.path, out).output("gold/lead_history"))
        == initial_rows
    )

    result_df = histories.merge_lead_history(spark, tables.path, out)
    assert collect_sorted(
        result_df, "source_id", "valid_from", "valid_to", "lead_status"
    ) == [
        (1, day(1), day(2), "A"),
        (1, day(2), day(3), "B"),
        (1, day(3), None, "A"),
        (2, day(1), None, None),
    ]
    assert collect_sorted(
        Lake(spark, tables.path, out).output("gold/lead_history")
    ) == collect_sorted(result_df)


def test_gold_catches_up_with_bronze_after_failed_merge(spark, tables, out, crash):
    tables.add("activities_raw", event(1, day(0), "form_fill", lead_id=1))
    tables.add("email_events_raw", event(1, day(0), "email_open", lead_id=2))
    activities.stream_webhooks_to_gold(spark, tables.path, out)
    tables.add("webhook_deliveries", callback(2))
    crash("gold/")
    with expect_crash():
        activities.stream_webhooks_to_gold(spark, tables.path, out)
    stored_df = Lake(spark, tables.path, out).output("gold/activities")
    assert collect_sorted(stored_df, "source_id", "origin") == [
        (1, "activity"),
        (1, "email"),
    ]

    result_df = activities.stream_webhooks_to_gold(spark, tables.path, out)
    assert collect_sorted(result_df, "source_id", "lead_id", "is_new") == [
        (1, 1, False),
        (2, None, True),
    ]


def test_attribution_uses_latest_send_within_seven_day_lookback(spark, tables):
    one_microsecond = timedelta(microseconds=1)
    tables.add(
        "email_events_raw",
        event(1, day(1), "email_sent", campaign_id=70),
        event(2, day(1), "email_sent", campaign_id=None),
        event(3, day(1), "email_sent", lead_id=None),
        event(10, day(1) - one_microsecond, "email_open"),
        event(11, day(1), "email_open", campaign_id=99),
        event(12, day(8), "email_click"),
        event(13, day(8) + one_microsecond, "email_open"),
        event(14, day(1), "email_open", lead_id=None),
    )
    result_df = engagement.attribute_email_events(spark, tables.path)
    assert collect_sorted(result_df, "source_id", "send_id", "campaign_id") == [
        (10, None, None),
        (11, 2, None),
        (12, 2, None),
        (13, None, None),
        (14, None, None),
    ]


def test_journey_breaks_ties_by_id_then_origin_and_stage_never_decreases(spark, tables):
    tables.add(
        "activities_raw", *[event(2, day(0), "mql_reached")] * 2, event(3, day(0), None)
    )
    tables.add(
        "email_events_raw",
        event(2, day(0), "email_open"),
        event(1, day(0), "email_sent"),
    )
    assert collect_sorted(
        journeys.build_lead_journey(spark, tables.path),
        "seq",
        "activity_type",
        "stage",
        "is_current",
    ) == [
        (1, "email_sent", 2, False),
        (2, "mql_reached", 5, False),
        (3, "email_open", 5, False),
        (4, None, 5, True),
    ]


def test_failed_expectation_keeps_last_valid_version_and_publishes_other_tables(
    spark, tables, out
):
    tables.add("leads_raw", lead(1, day(0), email="a@x.example", employees=3))
    assert set(
        collect_sorted(quality.check_expectations(spark, tables.path, out), "passed")
    ) == {(True,)}
    tables.add("leads_raw", lead(2, day(0), email=None, employees=3))
    tables.add("activities_raw", event(1, day(0), "form_fill", lead_id=2))

    report_df = quality.check_expectations(spark, tables.path, out)
    assert collect_sorted(report_df.filter("not passed")) == [
        ("email_has_at", 2, 1, False)
    ]
    lake = Lake(spark, tables.path, out)
    assert [
        lake.output(f"gold/{name}").count() for name in ("current_leads", "activities")
    ] == [1, 1]


def test_scheduled_refresh_publishes_gold_before_marts(spark, sample, out):
    run_log_df = refresh.run_scheduled_refresh(spark, sample, out, strict=True)
    assert_matches_sql(run_log_df.drop("finished_at"), "refreshed_row_counts", sample)
    assert [
        layer for _, layer in collect_sorted(run_log_df, "finished_at", "layer")
    ] == ["gold"] * 6 + ["mart"] * 2
    assert_matches_sql(
        Lake(spark, sample, out).table("marts/daily_engagement").read(),
        "daily_engagement",
        sample,
    )


def test_incremental_runs_match_full_rebuild_and_rerun_leaves_gold_unchanged(
    spark, sample, out
):
    assert_matches_sql(
        refresh.run_incremental_refresh(spark, sample, out),
        "person_funnel_by_run",
        sample,
    )
    lake = Lake(spark, sample, out)
    assert_matches_sql(lake.output("gold/leads"), "merged_persons", sample)
    assert_matches_sql(
        lake.output("gold/lead_journey").drop("origin"), "lead_journey", sample
    )
    assert_matches_sql(lake.output("gold/email_engagement"), "email_engagement", sample)
    table_names = [
        "leads",
        "activities",
        "campaigns",
        "programs",
        "email_engagement",
        "lead_journey",
    ]
    versions = [lake.table(f"gold/{name}").version for name in table_names]

    assert_matches_sql(
        refresh.serve_from_gold(spark, sample, out), "person_context", sample
    )
    assert [lake.table(f"gold/{name}").version for name in table_names] == versions
    for mart in ("campaign_performance", "lead_funnel", "campaign_context"):
        assert_matches_sql(lake.output(f"marts/{mart}"), mart, sample)
    assert_matches_sql(lake.output("marts/ab_test"), "variant_tests", sample)
    report_df = freshness.mart_freshness(spark, sample, out, now=None, own_log=True)
    assert collect_sorted(report_df, "mart", "is_stale") == [
        (mart, False) for mart in sorted([*refresh.SERVED_MARTS, "person_funnel"])
    ]


@pytest.mark.parametrize("after", [False, True])
def test_person_merges_and_splits_commit_atomically_with_lead_mapping(
    spark, tables, out, crash, after
):
    def read_state():
        lake = Lake(spark, tables.path, out)
        persons = collect_sorted(lake.output("gold/leads"), "person_id", "n_leads")
        return persons, [
            person_id
            for _, person_id in collect_sorted(lake.output("gold/lead_persons"))
        ]

    tables.add(
        "leads_raw",
        lead(2, day(0), company="c", full_name="ann", email="ann@x.example", phone="1"),
        lead(3, day(0), company="c", full_name="anne", email="anne@x.example"),
        lead(4, day(0), email="anne@x.example"),
        lead(5, day(0)),
    )
    leads.build_gold_leads(spark, tables.path, out)
    initial_state = read_state()
    assert initial_state == ([(2, 3), (5, 1)], [2, 2, 2, 5])

    tables.add(
        "leads_raw", lead(1, day(9), phone="1"), lead(2, day(9), company="moved")
    )
    crash(after=after)
    with expect_crash():
        leads.build_gold_leads(spark, tables.path, out)
    updated_state = ([(1, 2), (3, 2), (5, 1)], [1, 1, 3, 3, 5])
    assert read_state() == (updated_state if after else initial_state)
    leads.build_gold_leads(spark, tables.path, out)
    assert read_state() == updated_state


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (leads.upsert_current_leads, "gold/current_leads"),
        (histories.merge_lead_history, "gold/lead_history"),
        (resolution.update_identity_map, "gold/identity_map"),
    ],
)
def test_single_lead_update_rewrites_one_bucket(spark, tables, out, job, table):
    tables.add(
        "leads_raw", *[lead(n, day(0), email=f"{n}@x.example") for n in range(100)]
    )
    job(spark, tables.path, out)
    tables.add("leads_raw", lead(7, day(200), company="new", email="7@x.example"))
    job(spark, tables.path, out)
    assert len(Lake(spark, tables.path, out).table(table).version.touched) == 1


def test_stream_ignores_uncommitted_loads(spark, tables, out, crash):
    tables.add("webhook_deliveries", callback(leadId=1))
    crash("bronze/")
    with expect_crash():
        get_all_jobs()["ingest_webhooks"](spark, tables.path, out)
    assert live_features.stream_scoring_features(spark, tables.path, out).count() == 0
    get_all_jobs()["ingest_webhooks"](spark, tables.path, out)
    features_df = live_features.stream_scoring_features(spark, tables.path, out)
    assert collect_sorted(features_df, "lead_id", "n_form_fills") == [(1, 1)]


def test_late_callback_rewrites_only_affected_mart_partitions_after_failure(
    spark, tables, out, crash
):
    tables.add(
        "email_events_raw",
        event(1, day(0), "email_sent"),
        event(2, day(50), "email_sent"),
    )
    initial_files = set(
        refresh.stream_topics_to_marts(spark, tables.path, out).inputFiles()
    )
    click = callback(
        3, eventType="email_click", leadId=1, occurredAt="2025-02-22T00:00:00Z"
    )
    tables.add("webhook_deliveries", click, callback(4, eventType=""))
    crash("marts/campaign_days")
    with pytest.raises(Exception, match="Not refreshed: campaign_days"):
        refresh.stream_topics_to_marts(
            spark, tables.path, out, retries=steps.RetryPolicy(attempts=1)
        )

    mart_df = refresh.stream_topics_to_marts(spark, tables.path, out)
    assert collect_sorted(mart_df, "event_date", "clicked") == [
        (day(0).date(), 0),
        (day(50).date(), 1),
    ]
    assert len(initial_files & set(mart_df.inputFiles())) == 1
    lake = Lake(spark, tables.path, out)
    assert lake.output(freshness.REFRESH_LOG).filter("status = 'failed'").count() == 1
    assert lake.output("gold/activities").count() == 3


def test_steps_are_retried_and_persistent_failure_skips_only_downstream_steps(
    spark, tables, out
):
    lake, attempts = Lake(spark, tables.path, out), []

    def make_flaky_publisher(name, n_failures):
        def publish():
            attempts.append(name)
            if attempts.count(name) <= n_failures:
                raise SimulatedCrash("simulated crash")
            return 1

        return publish

    phases = [
        [
            steps.Step("recovers", "gold", make_flaky_publisher("recovers", 2)),
            steps.Step("broken", "gold", make_flaky_publisher("broken", 9)),
        ],
        [
            steps.Step(
                f"of_{name}",
                "mart",
                make_flaky_publisher(name.upper(), 0),
                reads=[name],
            )
            for name in ("recovers", "broken")
        ],
    ]
    retry_policy = steps.RetryPolicy(attempts=3, first_pause_seconds=0)
    assert collect_sorted(
        steps.run_steps(lake, phases, retry_policy), "table_name"
    ) == [
        ("of_recovers",),
        ("recovers",),
    ]
    assert (attempts.count("broken"), attempts.count("BROKEN")) == (3, 0)
    assert collect_sorted(lake.table("alerts/failed_steps").read(), "table_name") == [
        ("broken",),
        ("of_broken",),
    ]
    with pytest.raises(steps.RefreshFailed):
        steps.run_steps(lake, phases, retry_policy, strict=True)
