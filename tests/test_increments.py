"""Test the cost of incremental runs: rows rewritten by merges and changes delivered to marts."""

import random
from pathlib import Path

import pytest

from eventlake.plans.gold.histories import merge_lead_history
from eventlake.plans.gold.journeys import build_lead_journey
from eventlake.plans.ingest.webhooks import load_callbacks
from eventlake.plans.marts import campaigns, leads, schedule
from eventlake.sources import key_filter
from eventlake.sources.lake import Lake
from eventlake.streaming.runner import CATCH_UP
from tests.support import (
    assert_matches_sql,
    callback,
    expect_crash,
    day,
    event,
    lead,
    count_rows_per_file,
    collect_sorted,
    count_rows_written,
)


def test_single_email_open_updates_one_send_partition_and_mart_row(spark, tables, out):
    sends = [
        event(n, day(n // 20), "email_sent", lead_id=n % 20, campaign_id=n % 3)
        for n in range(300)
    ]
    tables.add("email_events_raw", *sends)
    campaigns.refresh_engagement_mart(spark, tables.path, out)
    tables.add(
        "email_events_raw", event(900, day(9.5), "email_open", 4, _ingested_at=day(200))
    )
    mart_df = campaigns.refresh_engagement_mart(spark, tables.path, out)
    assert_matches_sql(mart_df, "daily_engagement", tables.path)

    lake = Lake(spark, tables.path, out)
    deltas_df = lake.output("deltas/gold/email_engagement")
    assert collect_sorted(deltas_df, "send_id", "n_opens", "_sign") == [
        (184, 0, -1),
        (184, 1, 1),
    ]
    for name in ("gold/email_engagement", "marts/daily_engagement"):
        assert lake.table(name).version.touched == ["date=2025-01-10"]
    delivered_df = lake.output("deliveries/marts/daily_engagement").filter(
        "_sync_no = 2"
    )
    assert collect_sorted(delivered_df, "campaign_id", "opened", "_op") == [
        (1, 1, "+U")
    ]


def test_scheduler_logs_every_sync_and_matches_full_rebuild(spark, sample, out):
    assert_matches_sql(
        schedule.sync_marts_on_schedule(spark, sample, out), "mart_syncs", sample
    )
    for mart in ("daily_engagement", "lead_counts"):
        assert_matches_sql(
            Lake(spark, sample, out).output(f"marts/{mart}"), mart, sample
        )


def test_syncs_only_due_marts_and_recovers_from_failed_sync(
    spark, tables, out, crash, scanned
):
    def sync_at(time_of_day: str) -> list[tuple]:
        sync_log_df = schedule.sync_due_marts(
            spark, tables.path, out, f"2025-01-02 {time_of_day}"
        )
        return collect_sorted(sync_log_df.drop("refreshed_at"))

    entry = {"field_name": "country", "raw_value": "peru", "canonical_value": "PE"}
    tables.add("data_dictionary", entry)
    tables.add("leads_raw", lead(1, day(0)), lead(1, day(1.005), country="Peru"))
    tables.add("email_events_raw", event(1, day(0), "email_sent"))
    first_sync_rows = [("engagement", 1, 1, 0, 0, 1), ("leads", 1, 1, 0, 0, 1)]
    assert sync_at("00:00") == sync_at("00:14") == first_sync_rows

    scanned.clear()
    crash("marts/lead_counts")
    with expect_crash():
        sync_at("01:00")
    lake = Lake(spark, tables.path, out)
    assert collect_sorted(lake.output("marts/lead_counts"), "country") == [("unknown",)]
    second_sync_rows = [("engagement", 2, 0, 0, 0, 1), ("leads", 2, 1, 0, 1, 1)]
    assert sync_at("01:05") == sorted(first_sync_rows + second_sync_rows)
    assert not [path for path in scanned if f"{out}/gold/" in path]
    delivered_df = lake.output("deliveries/marts/lead_counts").filter("_sync_no = 2")
    assert collect_sorted(delivered_df, "country", "_op") == [
        ("PE", "+I"),
        ("unknown", "-D"),
    ]


def test_data_dictionary_change_reaggregates_lead_mart(spark, tables, out):
    tables.add("leads_raw", lead(1, day(0), country="Peru"), lead(2, day(0)))
    leads.refresh_lead_mart(spark, tables.path, out)
    entry = {"field_name": "country", "raw_value": "peru", "canonical_value": "PE"}
    tables.add("data_dictionary", entry)
    assert_matches_sql(
        leads.refresh_lead_mart(spark, tables.path, out), "lead_counts", tables.path
    )


def changed_status(number: int, lead_id: int, time, **more) -> dict:
    return lead(lead_id, time, lead_status=str(number * number % 7), **more)


def next_step(number: int, lead_id: int, time, **more) -> dict:
    return event(
        number,
        time,
        ["page_visit", "form_fill", "crm_sync"][number % 3],
        lead_id,
        **more,
    )


@pytest.mark.parametrize(
    ("job", "name", "table", "make"),
    [
        (merge_lead_history, "lead_history", "leads_raw", changed_status),
        (build_lead_journey, "lead_journey", "activities_raw", next_step),
    ],
)
def test_updating_one_percent_of_keys_does_not_rewrite_historical_rows(
    spark, tables, out, job, name, table, make
):
    rng = random.Random(4)
    n_leads = 1000
    rows_per_lead = 30
    rows = [
        make(n, n % n_leads, day(3 * (n // n_leads)))
        for n in range(n_leads * rows_per_lead)
    ]
    tables.add(table, *rows)
    n_stored = job(spark, tables.path, out).count()
    initial_row_counts = count_rows_per_file(out)

    updated_keys = rng.sample(range(n_leads), n_leads // 100)
    tables.add(
        table, *[make(rng.randrange(10**6), key, day(95)) for key in updated_keys]
    )
    job(spark, tables.path, out)
    assert (
        count_rows_written(out, initial_row_counts)
        <= n_leads + 2 * len(updated_keys)
        < n_stored / 20
    )

    late_timestamps = [day(rng.randrange(-2, 99) + 0.5) for _ in updated_keys]
    tables.add(
        table,
        *[
            make(n, n % 5, ts, _ingested_at=day(200))
            for n, ts in enumerate(set(late_timestamps))
        ],
    )
    assert_matches_sql(job(spark, tables.path, out), name, tables.path)


@pytest.mark.parametrize("is_overfull", [False, True])
def test_deduplication_scans_only_loads_matched_by_key_filter(
    spark, tables, out, scanned, monkeypatch, is_overfull
):
    def ingest_and_get_scanned_loads(*callbacks: dict) -> list[str]:
        tables.add("webhook_deliveries", *callbacks)
        scanned.clear()
        load_callbacks(Lake(spark, tables.path, out), CATCH_UP)
        return [
            Path(path).name for path in scanned if path.startswith(f"{out}/bronze/")
        ]

    if is_overfull:
        monkeypatch.setattr(key_filter, "DEFAULT_WORDS", 1)
    scanned_loads = [
        ingest_and_get_scanned_loads(*map(callback, range(n, n + 100)))
        for n in (0, 100)
    ]
    scanned_loads.append(ingest_and_get_scanned_loads(callback(150), callback(200)))
    first_load = "write=00000001"
    second_load = "write=00000002"
    assert scanned_loads == (
        [[], [first_load], [first_load, second_load]]
        if is_overfull
        else [[], [], [second_load]]
    )
    assert Lake(spark, tables.path, out).bronze("activities_raw").count() == 201
