"""Test jobs against hand-computed results on small datasets with ties, nulls and boundaries."""

import hashlib
import json
import math
from datetime import date, timedelta

import pytest

from eventlake.jobs import get_all_jobs
from tests.support import (
    RETIRED_DEMO_KEY,
    at,
    callback,
    cart,
    day,
    delivery,
    event,
    export,
    lead,
    order,
    collect_sorted,
    view,
)

ONE_MICROSECOND = timedelta(microseconds=1)
DATE = "2025-05-01 09:30:00"


@pytest.fixture
def run(spark, tables):
    return lambda job, *columns: collect_sorted(
        get_all_jobs()[job](spark, tables.path), *columns
    )


def with_received_at(row: dict, timestamp: str) -> dict:
    return row | {"received_at": at(timestamp)}


def test_purchase_funnel_uses_inclusive_bounds_and_requires_order_after_cart_add(
    tables, run
):
    tables.add(
        "pageviews",
        *[view("18:00:00", user) for user in ("a", "a", "b", "c", "d", None)],
    )
    tables.add("pageviews", view(None), view("18:00:00", "a", page_type="Product"))
    cart_adds = [
        ("18:10:00", "a"),
        ("18:10:00.001", "b"),
        ("18:05:00", "c"),
        ("18:00:00", "d"),
    ]
    tables.add(
        "cart_events", *[cart(*args) for args in cart_adds], cart("18:00:00", None)
    )
    tables.add(
        "shop_orders",
        order("18:20:00", "a"),
        order("18:11:00", "b"),
        order("18:04:00", "c"),
    )
    tables.add("shop_orders", order("18:01:00", "d", status="cancelled"))
    assert run("purchase_funnel") == [(at("18:00:00"), None, 6, 4, 2)]


def test_traffic_joins_orders_on_minute_and_exact_category(tables, run):
    tables.add(
        "pageviews",
        view("18:00:00"),
        view("18:00:59.999", category="A", page_type="home"),
        view(None),
    )
    tables.add(
        "shop_orders",
        *[order("18:00:30")] * 2,
        order("18:00:30", status="cancelled", category="A"),
    )
    tables.add(
        "shop_orders", order("18:00:30", category="a"), order("18:01:00", category="A")
    )
    assert run("traffic_vs_conversion") == [
        (at("18:00"), None, 1, 2, 2.0),
        (at("18:00"), "A", 1, 0, 0.0),
    ]


def test_cart_remove_ratio_uses_latest_product_name_and_avoids_division_by_zero(
    tables, run
):
    tables.add(
        "cart_events",
        cart(None, quantity=2, product_name="untimed"),
        *[
            cart("18:00", action="remove", quantity=3, product_name=name)
            for name in ("b", "B")
        ],
        cart("19:00", quantity=None),
        cart("20:00", action="wish", product_name="unused"),
        cart("18:00", product="q", action="remove"),
        cart("18:00", product=None),
    )
    assert run("cart_remove_ratio") == [("p", "B", 2, 6, 3.0), ("q", None, 0, 1, None)]


def test_dead_letter_report_counts_only_first_failure_reason(tables, run):
    dead_letters = [
        delivery(None),
        delivery("{", RETIRED_DEMO_KEY),
        delivery("[]"),
        callback("1"),
        callback(),
    ]
    tables.add(
        "webhook_deliveries",
        *dead_letters,
        with_received_at(callback("1"), "2025-04-01"),
    )
    tables.add(
        "export_files",
        export("leads", "not, a\ntable"),
        export("leads") | {"signature": None},
    )
    may_1 = at("2025-05-01")
    april_1 = at("2025-04-01")
    assert run("dead_letter_report") == [
        ("export", "bad_signature", 1, may_1, True),
        ("export", "no_payload", 0, None, False),
        ("webhook", "bad_fields", 2, april_1, True),
        ("webhook", "bad_signature", 1, may_1, True),
        ("webhook", "malformed", 1, may_1, True),
        ("webhook", "no_payload", 1, may_1, True),
    ]


def test_schema_drift_counts_top_level_fields_once_even_when_null(tables, run):
    payload = dict.fromkeys(
        "id occurredAt leadId eventType campaignId variant scoreDelta".split()
    )
    bodies = [
        json.dumps(payload | {"Detail": {"detail": 1}}),
        '{"Detail": 1, "Detail": 2}',
        "{}",
        "[]",
    ]
    tables.add("webhook_deliveries", *map(delivery, bodies))
    tables.add(
        "webhook_deliveries",
        with_received_at(
            delivery(json.dumps(payload | {"detail": None})), "2025-05-02"
        ),
    )
    may_1 = date(2025, 5, 1)
    assert run("schema_drift_report") == [
        (may_1, "Detail", "new", 2, 3),
        (may_1, "detail", "removed", 0, 3),
    ]


def test_ingest_paths_keep_retries_in_union_and_reconcile_by_event(tables, run):
    tables.add(
        "webhook_deliveries",
        *[callback(1, leadId="7")] * 2,
        callback(2, leadId=8),
        callback("3"),
    )
    header = ["Date", "Lead Id", "Id", "Variant"]
    records = [[DATE, "x", 1, ""], ["2025-05-02 00:00:00", 9, 2, "A"], [DATE, 9, 4]]
    tables.add(
        "export_files",
        export("activities", header, *records),
        export("leads", header, *records),
    )
    columns = ["ingest_path", "source_id", "lead_id", "activity_type", "variant"]
    assert run("union_ingest_paths", *columns) == [
        ("export", 1, None, None, None),
        ("export", 2, 9, None, "A"),
        *[("webhook", 1, None, "form_fill", None)] * 2,
        ("webhook", 2, 8, "form_fill", None),
    ]
    assert run("reconcile_ingest_paths") == [
        (date(2025, 5, 1), 1, 1, 0),
        (date(2025, 5, 2), 0, 0, 1),
    ]


def test_canonicalize_leads_looks_up_per_field_and_treats_empty_values_as_unmapped(
    tables, run
):
    entry = {
        "field_name": "country",
        "raw_value": "österreich",
        "canonical_value": "AT",
    }
    tables.add("data_dictionary", entry)
    first = lead(
        1, day(0), country=" ÖSTERREICH ", industry="österreich", lead_status=""
    )
    tables.add("leads_raw", first, first, lead(1, day(1), country="Osterreich"))
    assert run("canonicalize_leads") == [
        (1, day(0), "AT", "unknown", "unknown", 2),
        (1, day(1), "unknown", "unknown", "unknown", 1),
    ]


def test_campaign_hierarchy_uses_latest_records_and_keeps_orphans(tables, run):
    tables.add(
        "programs_raw",
        lead(1, day(0), program_name="old"),
        lead(1, day(1), program_name="P"),
        lead(2, day(0)),
    )
    tables.add(
        "campaigns_raw",
        lead(5, day(0), program_id=2, variants=["Z"]),
        lead(
            5,
            day(1),
            program_id=1,
            campaign_name="C",
            variants=["A", None, "a", "A"],
            control_variant="a",
        ),
        lead(6, day(0), program_id=9, variants=[None]),
    )
    assert run("build_gold_campaigns") == [
        (5, "A", 1, "P", "C", False, False, "P > C > A"),
        (5, "a", 1, "P", "C", True, False, "P > C > a"),
        (6, None, 9, None, None, False, True, ""),
    ]


def test_person_journey_spans_linked_leads_and_breaks_ties(tables, run):
    tables.add(
        "leads_raw",
        lead(1, day(0), phone="(1) 2"),
        lead(2, day(0), phone="12"),
        lead(2, day(1)),
    )
    tables.add(
        "activities_raw",
        *[event(5, day(0), "b", 2)] * 2,
        event(1, day(0), "c", 9),
        event(1, day(1), "x", None),
    )
    tables.add("email_events_raw", event(5, day(0), "c", 2), event(4, day(0), "a", 1))
    columns = ["person_id", "seq", "lead_id", "activity_type", "switched_lead"]
    assert run("person_journey", *columns) == [
        (1, 1, 1, "a", False),
        (1, 2, 2, "b", True),
        (1, 3, 2, "c", False),
        (9, 1, 9, "c", False),
    ]


def test_stage_durations_start_at_earliest_creation_and_use_exact_median(tables, run):
    created = [event(n, day(30), "lead_created", n) for n in (1, 2, 3, 4)]
    synced = [
        event(10 + n, day(30 + days), "crm_sync", n)
        for n, days in [(1, 0), (2, 1), (3, 2), (4, 9), (5, 1)]
    ]
    ignored = [
        event(20, day(29), "crm_sync", 2),
        event(21, day(35), "crm_sync", 2),
        event(22, day(33), "lead_created", 4),
    ]
    tables.add("activities_raw", *created, *synced, *ignored)
    assert run("stage_durations") == [(date(2025, 1, 1), "crm_sync", 4, 72.0, 36.0)]


def test_company_history_forward_fills_values_and_breaks_ties_by_highest_id(
    tables, run
):
    tables.add(
        "leads_raw",
        lead(1, day(0), company=" Acme"),
        lead(1, day(1), company="ACME", industry="loses", employees=5),
        lead(2, day(1), company="acme", industry="wins"),
        lead(3, day(2), company="acme", employees=5),
        lead(3, day(3), company="acme", employees=6),
        lead(4, day(0), company=" ", industry="skipped"),
    )
    assert run("build_company_history") == [
        ("acme", day(0), day(1), False, None, None),
        ("acme", day(1), day(3), False, "wins", 5),
        ("acme", day(3), None, True, "wins", 6),
    ]


@pytest.fixture
def two_variants(tables):
    """Load variants A (4 sends, 1 clicked) and B (2 sends, 1 clicked).

    One additional send has no campaign.
    """
    tables.add("campaigns_raw", lead(5, day(0), program_id=1, control_variant="B"))
    tables.add("campaigns_raw", lead(5, day(1), program_id=2, control_variant="A"))
    assignments = [(1, "A"), (2, "A"), (3, "A"), (None, "A"), (3, "B"), (4, "B")]
    sends = [
        event(n, day(0), "email_sent", lead_id, campaign_id=5, variant=variant)
        for n, (lead_id, variant) in enumerate(assignments)
    ]
    responses = [
        event(10, day(7), "email_click", 1),
        event(11, day(1), "email_click", 1),
        event(12, day(7) + ONE_MICROSECOND, "email_click", 2),
        event(13, day(0), "email_click", 3),
        event(14, day(1), "email_open", 4),
        event(15, day(1), "email_open", None),
    ]
    tables.add(
        "email_events_raw",
        *sends,
        sends[0],
        *responses,
        event(9, day(0), "email_sent", 7),
    )


def test_campaign_performance_totals_are_consistent_across_rollup_levels(
    two_variants, run
):
    assert run("campaign_performance") == [
        ("campaign", None, None, None, 1, 0, 0, 0.0, 0.0),
        ("campaign", 2, 5, None, 6, 1, 2, 1 / 6, 2 / 6),
        ("program", None, None, None, 1, 0, 0, 0.0, 0.0),
        ("program", 2, None, None, 6, 1, 2, 1 / 6, 2 / 6),
        ("total", None, None, None, 7, 1, 2, 1 / 7, 2 / 7),
        ("variant", None, None, None, 1, 0, 0, 0.0, 0.0),
        ("variant", 2, 5, "A", 4, 0, 1, 0.0, 0.25),
        ("variant", 2, 5, "B", 2, 1, 1, 0.5, 0.5),
    ]


def test_ab_test_compares_variant_with_latest_control(two_variants, run):
    z_score = pytest.approx(0.25 / math.sqrt(1 / 3 * 2 / 3 * (1 / 2 + 1 / 4)))
    assert run("ab_test") == [
        (5, "A", True, 4, 1, 0.25, None, None),
        (5, "B", False, 2, 1, 0.5, 1.0, z_score),
    ]


def test_flatten_activities_joins_snapshots_as_of_event_time(tables, run):
    tables.add("leads_raw", *[lead(1, day(1), company="then")] * 2, lead(1, day(2)))
    tables.add("campaigns_raw", lead(5, day(0), campaign_name="C", program_id=3))
    tables.add("programs_raw", lead(3, day(2), program_name="P"))
    times = [day(1) - ONE_MICROSECOND, day(1), day(2)]
    tables.add(
        "activities_raw",
        *[event(n, ts, "x", campaign_id=5) for n, ts in enumerate(times)] * 2,
    )
    tables.add("activities_raw", event(3, day(1), "x", None, campaign_id=6))
    assert run(
        "flatten_activities", "source_id", "company", "campaign_name", "program_name"
    ) == [
        (0, None, "C", None),
        (1, "then", "C", None),
        (2, None, "C", "P"),
        (3, None, None, None),
    ]


def test_feature_windows_include_start_and_exclude_cutoff(tables, run):
    cutoff = at("2025-04-01")
    start_7d = cutoff - timedelta(days=7)
    start_30d = cutoff - timedelta(days=30)
    tables.add(
        "leads_raw",
        lead(1, day(0), channel="form"),
        lead(1, cutoff, channel="late"),
        lead(2, day(0)),
        lead(3, cutoff),
    )
    form_fills = [
        event(n, ts, "form_fill")
        for n, ts in enumerate(
            [
                start_7d,
                start_7d - ONE_MICROSECOND,
                start_30d,
                start_30d - ONE_MICROSECOND,
                cutoff,
            ]
        )
    ]
    score_changes = [
        event(10 + n, day(0), "score_change", score_delta=delta)
        for n, delta in enumerate([5, -7, None])
    ]
    tables.add(
        "activities_raw", *form_fills, *score_changes, form_fills[0], score_changes[0]
    )
    tables.add(
        "email_events_raw",
        event(1, cutoff - ONE_MICROSECOND, "email_open"),
        event(2, start_30d, "email_sent"),
    )
    assert run("build_feature_table") == [
        (1, "form", None, None, 1, 2, 1, 1, 0, 3, -2),
        (2, None, None, None, None, 0, 0, 0, 0, 0, 0),
    ]


def test_lead_context_lists_latest_twenty_events_in_order(tables, run):
    tables.add(
        "leads_raw", lead(1, day(0), company="gone"), lead(1, day(1)), lead(2, day(0))
    )
    tables.add(
        "activities_raw",
        *[event(n, day(1), f"a{n}") for n in range(20)] * 2,
        event(1, day(0), "form_fill"),
    )
    tables.add(
        "email_events_raw",
        event(19, day(1), "email_sent"),
        event(1, day(9), "email_open", 7),
    )
    active_lead, inactive_lead = run("lead_context")
    assert active_lead[:6] == (1, None, None, None, 22, day(0))
    assert [kind for _, kind in active_lead[6]] == [
        "email_sent",
        *[f"a{n}" for n in range(19, 0, -1)],
    ]
    assert inactive_lead[4:] == (0, None, [])


def test_campaign_context_ranks_forms_and_has_empty_metrics_without_events(tables, run):
    tables.add(
        "campaigns_raw",
        lead(5, day(0), campaign_name="C", program_id=9),
        lead(6, day(0)),
    )
    details = ["z", "z", "b", "a", "B", None, None, None]
    form_fills = [
        event(n, day(0), "form_fill", campaign_id=5, detail=detail)
        for n, detail in enumerate(details)
    ]
    tables.add(
        "activities_raw",
        *form_fills,
        form_fills[2],
        event(20, day(0), "email_sent", campaign_id=5),
    )
    sends = [
        event(n, day(n), "email_sent", lead_id, campaign_id=5)
        for n, lead_id in enumerate([1, 1, None])
    ]
    tables.add("email_events_raw", *sends, sends[0])
    assert run("campaign_context") == [
        (5, "C", None, 3, 1, day(0), day(2), 8, ["z", "B", "a"]),
        (6, None, None, 0, 0, None, None, 0, []),
    ]


def test_retries_are_deduplicated_and_any_byte_difference_is_a_conflict(tables, run):
    original = callback(1)
    with_trailing_space = delivery(callback(1)["body"] + " ")
    rows = [
        with_received_at(original, "2025-05-09"),
        original,
        with_trailing_space,
        *[callback(2, "unchecked key")] * 2,
        callback("3"),
    ]
    tables.add(
        "webhook_deliveries", *[row | {"delivery_id": n} for n, row in enumerate(rows)]
    )
    tables.add(
        "webhook_deliveries",
        callback(2, occurredAt="1999-01-01T00:00:00Z") | {"delivery_id": 9},
    )
    columns = ["source_id", "first_delivery_id", "n_deliveries", "has_conflict"]
    assert run("stream_dedup_deliveries", *columns) == [
        (1, 1, 3, True),
        (2, 3, 2, False),
        (2, 9, 1, False),
    ]


def test_signed_payloads_land_unchanged_in_hourly_partitions(tables, run):
    payload = " é\r\n"
    rows = [
        with_received_at(delivery(payload), "2025-05-01 23:59:59.999"),
        delivery(""),
        delivery(None),
        delivery("x", RETIRED_DEMO_KEY),
    ]
    tables.add(
        "webhook_deliveries", *[row | {"delivery_id": n} for n, row in enumerate(rows)]
    )
    tables.add("export_files", export("anything", payload) | {"file_id": 0})
    may_1 = date(2025, 5, 1)
    digest = hashlib.sha256(payload.encode()).hexdigest()
    assert run("land_raw_payloads") == [
        ("export", 0, may_1, 0, 5, digest),
        ("webhook", 0, may_1, 23, 5, digest),
        ("webhook", 1, may_1, 0, 0, hashlib.sha256().hexdigest()),
    ]
