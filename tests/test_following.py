"""Test that the funnel, feature and context marts apply Gold changes and match a full rebuild."""

from eventlake.plans import refresh, steps
from eventlake.plans.marts.features import with_engagement_features
from eventlake.sources.lake import Lake
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    event,
    lead,
    collect_sorted,
)

DOWNSTREAM_MARTS = [
    "person_funnel",
    "lead_funnel",
    "lead_features",
    "person_context",
    "campaign_context",
]
BRONZE_TABLES = ["leads_raw", "activities_raw", "email_events_raw"]
NO_RETRIES = steps.RetryPolicy(attempts=1)


def merge_gold(lake: Lake) -> None:
    steps.run_steps(lake, refresh.build_gold_phases(lake), NO_RETRIES, strict=True)


def refresh_marts(lake: Lake, as_of: str, strict: bool = True) -> None:
    steps.run_steps(
        lake,
        refresh.build_mart_phases(lake, DOWNSTREAM_MARTS, as_of),
        NO_RETRIES,
        strict,
    )


def assert_matches_full_rebuild(lake: Lake, data_dir: str, as_of: str) -> None:
    for mart in ("lead_funnel", "campaign_context"):
        assert_matches_sql(lake.output(f"marts/{mart}"), mart, data_dir)
    core_context_df = lake.output("marts/person_context").select(
        *refresh.CORE_CONTEXT_COLUMNS
    )
    assert_matches_sql(core_context_df, "person_context", data_dir)

    lead_persons_df = lake.output("gold/lead_persons").withColumnRenamed(
        "source_id", "lead_id"
    )
    persons_df = lake.output("gold/leads").select(
        "person_id", "n_leads", "company", "country"
    )
    events_df = lake.output("gold/activities").join(lead_persons_df, "lead_id")
    expected_df = with_engagement_features(persons_df, events_df, "person_id", as_of)
    assert_same_rows(
        lake.output("marts/lead_features").toArrow(), expected_df.toArrow()
    )

    events_by_person = {
        person_id: [] for (person_id,) in collect_sorted(persons_df, "person_id")
    }
    sort_columns = ["event_timestamp", "source_id", "origin"]
    for person_id, timestamp, *_, activity_type in reversed(
        collect_sorted(events_df, "person_id", *sort_columns, "activity_type")
    ):
        events_by_person[person_id].append((timestamp, activity_type))
    for row in lake.output("marts/person_context").collect():
        assert (
            list(map(tuple, row.recent_events)) == events_by_person[row.person_id][:20]
        )


def test_two_batches_with_late_rows_match_full_rebuild(spark, sample, tables, out):
    lake = Lake(spark, tables.path, out)
    tables.add_all(sample, "campaigns_raw", "programs_raw", "data_dictionary")
    for batch_index in range(2):
        tables.add_share(
            sample, BRONZE_TABLES, batch_index, 2, _ingested_at=day(200 + batch_index)
        )
        merge_gold(lake)
        refresh_marts(lake, "2025-04-10")
    assert lake.output("deltas/marts/person_context").count() > 0
    assert_matches_full_rebuild(lake, sample, "2025-04-10")


def test_increment_updates_affected_persons_skips_old_partitions_and_recovers_from_crash(
    spark, tables, out, scanned, crash
):
    lake = Lake(spark, tables.path, out)
    as_of = "2025-04-20"
    tables.add("campaigns_raw", lead(7, day(0), program_id=3))
    tables.add(
        "leads_raw", *[lead(n, day(0), email=f"{n}@x.example") for n in range(50)]
    )
    score_events = [
        event(n, day(1), "score_change", n, score_delta=n) for n in range(49)
    ]
    tables.add("activities_raw", *score_events)
    sends = [event(n, day(2), "email_sent", n, campaign_id=7) for n in range(50)]
    tables.add(
        "email_events_raw", *sends, event(50, day(2), "email_sent", None, campaign_id=7)
    )
    merge_gold(lake)
    refresh_marts(lake, as_of)
    assert collect_sorted(lake.output("marts/person_funnel")) == [
        (2, 1, 1, 1),
        (4, 49, 49, 98),
    ]

    tables.add("leads_raw", lead(49, day(100), email="1@x.example"))
    tables.add("activities_raw", event(90, day(100), "crm_sync", 2))
    tables.add(
        "email_events_raw", event(91, day(3), "email_click", 3, _ingested_at=day(100))
    )
    merge_gold(lake)
    scanned.clear()
    crash("marts/person_funnel")
    refresh_marts(lake, as_of, strict=False)
    assert collect_sorted(lake.output("alerts/failed_steps"), "table_name") == [
        ("person_funnel",)
    ]
    refresh_marts(lake, as_of)
    event_paths = [
        path
        for path in scanned
        if path.startswith((f"{out}/gold/act", f"{out}/gold/email"))
    ]
    assert event_paths and all(path.endswith("write=00000002") for path in event_paths)

    assert collect_sorted(lake.output("marts/person_funnel")) == [
        (4, 48, 49, 98),
        (6, 1, 1, 3),
    ]
    deltas = collect_sorted(
        lake.output("deltas/marts/person_context"), "person_id", "_sign"
    )
    assert deltas == [(1, -1), (1, 1), (2, -1), (2, 1), (3, -1), (3, 1), (49, -1)]
    assert_matches_full_rebuild(lake, tables.path, as_of)

    tables.add("campaigns_raw", lead(7, day(101), program_id=4))
    merge_gold(lake)
    refresh_marts(lake, as_of)
    clicked_df = lake.output("marts/person_context").filter("n_clicked > 0")
    assert collect_sorted(clicked_df, "person_id", "clicked_programs") == [(3, [4])]
