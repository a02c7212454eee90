"""Edge-case tests for marts, features and extracts. All personal data is synthetic."""

from datetime import date, timedelta

from eventlake.plans.marts import (
    access,
    campaigns,
    features,
    freshness,
    leads,
    training_set,
)
from eventlake.plans.marts.anomalies import investigate_anomalies
from eventlake.plans.marts.enrichment import enrich_leads
from eventlake.sources.lake import Lake
from tests.support import (
    InputTables,
    assert_matches_sql,
    at,
    expect_crash,
    day,
    event,
    lead,
    collect_sorted,
)


def test_late_send_reattributes_open_and_rewrites_only_affected_partitions(
    spark, tables, out
):
    sends = [event(1, day(0), "email_sent"), event(2, day(20), "email_sent")]
    tables.add("email_events_raw", *sends, event(3, day(26), "email_open"))
    files_before = set(
        campaigns.refresh_engagement_mart(spark, tables.path, out).inputFiles()
    )
    tables.add(
        "email_events_raw", event(4, day(25), "email_sent", _ingested_at=day(200))
    )

    mart_df = campaigns.refresh_engagement_mart(spark, tables.path, out)
    assert collect_sorted(mart_df, "send_date", "opened") == [
        (day(n).date(), int(n == 25)) for n in (0, 20, 25)
    ]
    (unchanged_file,) = files_before & set(mart_df.inputFiles())
    assert "date=2025-01-01" in unchanged_file


def test_updated_lead_is_removed_from_old_group_after_crashed_refresh(
    spark, tables, out, crash
):
    tables.add(
        "data_dictionary",
        {"field_name": "country", "raw_value": "österreich", "canonical_value": "AT"},
    )
    tables.add(
        "leads_raw",
        lead(1, day(0), country="Atlantis"),
        lead(2, day(0), country=" ÖSTERREICH"),
    )
    leads.refresh_lead_mart(spark, tables.path, out)
    tables.add("leads_raw", lead(1, day(200), country="Österreich"))
    crash("marts/")
    with expect_crash():
        leads.refresh_lead_mart(spark, tables.path, out)
    assert collect_sorted(
        leads.refresh_lead_mart(spark, tables.path, out), "country", "n_leads"
    ) == [("AT", 2)]


def test_training_snapshots_are_point_in_time_correct(spark, tables, out):
    microsecond = timedelta(microseconds=1)
    march_10 = at("2025-03-10")
    tables.add(
        "leads_raw",
        lead(1, day(0), lead_status="old"),
        lead(1, day(1), lead_status="new", _ingested_at=march_10),
    )
    tables.add(
        "activities_raw",
        event(1, at("2025-02-01"), "form_fill"),
        event(2, at("2025-02-01") - microsecond, "form_fill"),
        event(3, at("2025-02-05"), "form_fill", _ingested_at=march_10),
        event(4, march_10 - microsecond, "form_fill"),
        event(5, at("2025-01-20"), "form_fill", _ingested_at=march_10),
        event(6, at("2025-04-09"), "crm_sync"),
        event(7, at("2025-03-02"), "crm_sync"),
    )
    assert_matches_sql(
        training_set.build_training_set(spark, tables.path, out),
        "training_set",
        tables.path,
    )

    tables.add("leads_raw", lead(2, day(0)))
    rerun_df = training_set.build_training_set(
        spark, tables.path, out, first_day="2025-03-05", last_day="2025-03-05"
    )
    assert collect_sorted(rerun_df.filter("lead_id = 2"), "snapshot_date") == [
        (date(2025, 3, 5),)
    ]
    assert rerun_df.count() == 32


def test_rolling_windows_include_both_bounds_and_tied_timestamps(spark, tables):
    timestamps = [day(0), day(1), day(1), day(7) + timedelta(microseconds=1), day(30)]
    tables.add(
        "activities_raw", *[event(n, ts, None) for n, ts in enumerate(timestamps)]
    )
    result = features.rolling_features(spark, tables.path)
    assert collect_sorted(
        result, "source_id", "n_events_1d", "n_events_7d", "n_events_30d"
    ) == [
        (0, 1, 1, 1),
        (1, 3, 3, 3),
        (2, 3, 3, 3),
        (3, 1, 3, 4),
        (4, 1, 1, 5),
    ]


def test_extracts_exclude_restricted_columns_and_rows(spark, tables, out):
    tables.add(
        "leads_raw",
        lead(1, day(0), territory="emea"),
        lead(
            1,
            day(1),
            territory="EMEA",
            email='"a@b"@X.example',
            full_name="Ann Example",
        ),
        lead(2, day(0), territory="emea", email="no address"),
        lead(3, day(0)),
    )
    assert collect_sorted(
        access.team_row_extract(spark, tables.path, out), "team", "source_id"
    ) == [
        ("ai", 2),
        ("bi", 2),
    ]
    access.team_column_extract(spark, tables.path, out)
    extract_df = spark.read.parquet(
        *Lake(spark, tables.path, out)
        .table("extracts/bi/masked_leads")
        .read()
        .inputFiles()
    )
    assert collect_sorted(extract_df) == [
        (1, None, "***@X.example"),
        (2, None, "***"),
        (3, None, None),
    ]


def test_mart_is_stale_after_thirty_minutes_or_if_never_refreshed(spark, tables, out):
    lake = Lake(spark, tables.path, out)
    refresh_log = [
        ("fresh", at("11:30:00")),
        ("stale", at("11:29:59.999")),
        ("future", at("12:00:01")),
    ]
    refreshes_df = spark.createDataFrame(
        refresh_log, "mart string, refreshed_at timestamp"
    )
    report_df = freshness.report_freshness(
        lake, refreshes_df, ["fresh", "stale", "future"], "2025-03-14 12:00"
    )
    assert collect_sorted(report_df, "mart", "age_seconds", "is_stale") == [
        ("fresh", 1800, False),
        ("future", None, True),
        ("stale", 1800, True),
    ]
    assert collect_sorted(lake.table("alerts/stale_marts").read(), "mart") == [
        ("future",),
        ("stale",),
    ]


def test_freshness_uses_only_successful_refreshes_up_to_now(spark, tables, out):
    entries = [
        ("edge", "11:30:00", "succeeded"),
        ("edge", "11:30:00", "failed"),
        *[("edge", "11:40:00", "failed")] * 2,
        ("edge", "11:50:00", "Succeeded"),
        ("edge", "12:00:01", "failed"),
        ("old", "11:29:59.999", "succeeded"),
        ("old", "12:00:01", "succeeded"),
        ("Old", "10:00:00", "failed"),
        ("untimed", None, "succeeded"),
    ]
    refresh_log = [
        {"mart": m, "refreshed_at": ts and at(ts), "status": s} for m, ts, s in entries
    ]
    tables.add("mart_refreshes", *refresh_log)
    report_df = freshness.mart_freshness(
        spark, tables.path, out, now="2025-03-14 12:00"
    )
    assert collect_sorted(report_df.drop("last_refreshed")) == [
        ("Old", None, True, 1),
        ("edge", 1800, False, 1),
        ("old", 1800, True, 0),
        ("untimed", None, True, 0),
    ]
    assert Lake(spark, tables.path, out).output("alerts/stale_marts").count() == 3


def test_mart_freshness_matches_sql_on_sample_data(spark, sample):
    assert_matches_sql(
        freshness.mart_freshness(spark, sample), "mart_freshness", sample
    )


def test_rebuilding_snapshot_without_leads_clears_its_partition(
    spark, tables, out, tmp_path
):
    tables.add("leads_raw", lead(1, day(0)))
    training_set.build_training_set(spark, tables.path, out, "2025-03-01", "2025-03-03")
    empty_input_path = InputTables(tmp_path / "nothing").path
    rebuilt_df = training_set.build_training_set(
        spark, empty_input_path, out, "2025-03-02", "2025-03-02"
    )
    assert [date.day for (date,) in collect_sorted(rebuilt_df, "snapshot_date")] == [
        1,
        3,
    ]


def test_tied_timestamps_on_hot_key_get_same_rolling_counts(spark, tables, sliced):
    tied_events = [event(n, day(2), "page_visit") for n in range(3000)]
    tables.add(
        "activities_raw",
        event(1, day(1), "page_visit"),
        event(1, day(-9), None),
        *tied_events
    )
    counts_df = (
        features.rolling_features(spark, tables.path)
        .groupBy(*features.ROLLING_WINDOWS)
        .count()
    )
    assert collect_sorted(counts_df) == [
        (1, 1, 1, 1),
        (1, 1, 2, 1),
        (3001, 3001, 3002, 3000),
    ]


def test_imputation_requires_clear_majority_and_ignores_imputed_values(spark, tables):
    mapping = {
        "field_name": "industry",
        "raw_value": "it",
        "canonical_value": "Software",
    }
    tables.add("data_dictionary", mapping)
    tables.add(
        "leads_raw",
        lead(
            1,
            day(0),
            email="a@one.example",
            company=" Acme",
            industry="IT",
            employees=9,
        ),
        lead(
            2,
            day(0),
            email="b@ONE.example",
            company="acme",
            industry="unlisted",
            employees=4,
        ),
        lead(3, day(0), email="c@x@one.example", company=" ", employees=-1),
        lead(4, day(0), email="d@two.example", company="solo"),
        lead(5, day(0), email="e@two.example"),
        lead(6, day(0), email="one.example"),
    )
    assert collect_sorted(enrich_leads(spark, tables.path)) == [
        (1, "acme", "Software", 9, []),
        (2, "acme", "Software", 4, ["industry"]),
        (3, "acme", "Software", 4, ["company", "industry", "employees"]),
        (4, "solo", None, None, []),
        (5, None, None, None, []),
        (6, None, None, None, []),
    ]


def test_anomaly_requires_more_than_twice_baseline_and_breaks_ties_nulls_first(
    spark, tables
):
    tables.add("leads_raw", lead(1, day(0), company="b"), lead(2, day(0), company="a"))
    baseline_events = [event(n, day(n), "form_fill", campaign_id=5) for n in range(7)]
    doubled_events = [
        event(7, day(7), "form_fill"),
        event(8, day(7), "form_fill", 2, campaign_id=6),
    ]
    tables.add(
        "activities_raw",
        *baseline_events,
        *doubled_events,
        event(9, day(8), "page_visit")
    )
    anomalies_df = investigate_anomalies(spark, tables.path).filter(
        "dimension != 'territory'"
    )
    assert [row[1:] for row in collect_sorted(anomalies_df.drop("baseline"))] == [
        ("form_fill", "campaign", 2, False, None, 1.0),
        ("form_fill", "company", 2, False, "a", 1.0),
        ("form_fill", "campaign", 0, True, "5", -6 / 7),
        ("form_fill", "company", 0, True, "b", -1.0),
        ("page_visit", "campaign", 1, True, None, 1.0),
        ("page_visit", "company", 1, True, "b", 1.0),
    ]
