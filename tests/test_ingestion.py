"""Tests for ingesting signed payloads into Bronze, using synthetic and often invalid payloads."""

import pytest

from eventlake.jobs import get_all_jobs
from eventlake.plans.gold import activities, histories
from eventlake.plans.ingest import (
    exports,
    loading,
    monitoring,
    queue,
    records,
    signing,
    webhooks,
)
from eventlake.plans.marts import leads as lead_marts
from eventlake.sources.lake import Lake
from eventlake.streaming.runner import TriggerConfig
from tests.support import (
    RETIRED_DEMO_KEY,
    assert_matches_sql,
    at,
    callback,
    expect_crash,
    delivery,
    event,
    export,
    lead,
    collect_sorted,
    sign_payload,
)

DATE = "2025-05-01 09:30:00"


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("ingest_webhooks", "appended_callbacks"),
        ("replay_dead_letters", "replayed_dead_letters"),
        ("ingest_bulk_exports", "appended_exports"),
        ("promote_reviewed_columns", "leads_with_industry_code"),
        ("stream_topics_to_marts", "campaign_days"),
        ("evolve_lead_schema", "widened_leads"),
        ("stream_webhooks_to_gold", "activities_with_callbacks"),
        ("load_exports_to_gold", "status_history_with_exports"),
    ],
)
def test_ingestion_is_idempotent(spark, sample, out, job, name):
    for _ in range(2):
        assert_matches_sql(get_all_jobs()[job](spark, sample, out), name, sample)


def test_signature_verification_statuses(spark, tables):
    signatures = [
        sign_payload("x").upper(),
        sign_payload("x", RETIRED_DEMO_KEY),
        sign_payload("x") + " ",
        "",
        None,
    ]
    rows = [{"body": "x", "signature": signature} for signature in signatures]
    tables.add("webhook_deliveries", *rows, delivery(""), delivery(None))
    statuses = [
        row[-1] for row in collect_sorted(signing.verify_signatures(spark, tables.path))
    ]
    assert statuses == [
        "valid",
        "retired_key",
        "invalid",
        "unsigned",
        "unsigned",
        "valid",
        "no_payload",
    ]


def test_missing_signing_key_raises(spark, tables, monkeypatch):
    session = spark.newSession()
    session.conf.set(signing.CURRENT_KEY_SETTING, "")
    monkeypatch.delenv(signing.CURRENT_KEY_VARIABLE, raising=False)
    with pytest.raises(ValueError, match=signing.CURRENT_KEY_SETTING):
        webhooks.ingest_webhooks(session, tables.path)


def test_only_configured_key_is_accepted_and_not_leaked_in_query_plan(
    spark, tables, capsys
):
    # Dummy secret used only by this test.
    secret = "not-a-real-secret"
    tables.add(
        "webhook_deliveries",
        delivery("x", secret),
        delivery("x"),
        delivery("x", RETIRED_DEMO_KEY),
    )
    session = spark.newSession()
    session.conf.set(signing.CURRENT_KEY_SETTING, secret)
    session.conf.set(signing.RETIRED_KEY_SETTING, "")
    result = signing.verify_signatures(session, tables.path)
    assert [row[-1] for row in collect_sorted(result)] == [
        "valid",
        "invalid",
        "invalid",
    ]
    result.explain("formatted")
    assert (
        bytes(byte ^ 0x36 for byte in secret.encode()).hex().upper()
        not in capsys.readouterr().out
    )


def test_validation_lists_all_invalid_fields_in_order(spark, tables):
    cases = [
        (callback(leadId=None, extra={"id": "x"}), []),
        (callback(2**63 - 1, scoreDelta=-(2**31), eventType=""), []),
        (delivery("{}"), ["id", "occurredAt", "eventType"]),
        (
            callback("1", leadId=1.0, campaignId=[], scoreDelta=2**31),
            ["id", "leadId", "campaignId", "scoreDelta"],
        ),
        (
            callback(2**63, occurredAt="2025-02-29T00:00:00Z", eventType=5),
            ["id", "occurredAt", "eventType"],
        ),
        (callback(occurredAt="2025-05-01T09:30:00"), ["occurredAt"]),
        (delivery(callback()["body"] * 2), ["malformed"]),
        (delivery("null"), ["malformed"]),
        (delivery(None), ["malformed"]),
    ]
    tables.add("webhook_deliveries", *[row for row, _ in cases])
    result = collect_sorted(webhooks.validate_webhooks(spark, tables.path))
    assert [row[1:] for row in result] == [(not errors, errors) for _, errors in cases]


def test_routes_each_event_type_to_its_own_topic(spark, tables):
    event_types = ["a", "A", "a/b ", "日本", "x" * 500]
    tables.add(
        "webhook_deliveries",
        *[callback(eventType=name) for name in [*event_types, "", 5]],
    )
    topics = [
        topic
        for _, topic, _ in collect_sorted(webhooks.route_webhooks(spark, tables.path))
    ]
    assert topics == [f"marketing.{name}" for name in event_types] + ["dead_letter"] * 2


def test_deduplicates_events_across_sources_retries_and_tables(spark, tables, out):
    tables.add("email_events_raw", event(1, at(DATE), "email_open"))
    tables.add("export_files", export("activities", ["Id", "Date"], [2, DATE]))
    late_callback = callback(
        4, occurredAt="2020-01-01T00:00:00Z", eventType="email_sent"
    )
    tables.add(
        "webhook_deliveries",
        callback(1),
        callback(2),
        callback(3, leadId=7),
        callback(3, leadId=8),
        late_callback,
    )
    exports.ingest_bulk_exports(spark, tables.path, out)
    webhooks.ingest_webhooks(spark, tables.path, out)
    tables.add("webhook_deliveries", callback(3, leadId=9), late_callback)

    result = webhooks.ingest_webhooks(spark, tables.path, out)
    assert collect_sorted(result, "source_id", "bronze_table", "lead_id") == [
        (3, "activities_raw", 7),
        (4, "email_events_raw", None),
    ]
    bronze_df = Lake(spark, tables.path, out).bronze("activities_raw")
    assert [
        row.source_id
        for row in bronze_df.dropna(subset=bronze_df.columns[-3:])
        .orderBy("source_id")
        .collect()
    ] == [2, 3]


def test_crash_between_bronze_writes_creates_no_duplicates(spark, tables, out, crash):
    tables.add(
        "webhook_deliveries",
        callback(1),
        callback(2, eventType="email_open"),
        delivery("{"),
    )
    crash("email_events_raw")
    with expect_crash():
        webhooks.ingest_webhooks(spark, tables.path, out)
    assert collect_sorted(
        webhooks.ingest_webhooks(spark, tables.path, out), "source_id"
    ) == [(1,), (2,)]
    dead_letters_df = loading.dead_letters(
        Lake(spark, tables.path, out), "webhook"
    ).read()
    assert collect_sorted(dead_letters_df, "payload", "reason") == [("{", "malformed")]


def test_replay_recovers_retired_key_and_quoted_number_payloads_once(
    spark, tables, out
):
    tables.add("activities_raw", event(2, at(DATE), "form_fill"))
    dead_letters = [
        callback("-1", leadId="5"),
        callback(-1, RETIRED_DEMO_KEY),
        callback("2"),
        callback("+3"),
    ]
    tables.add(
        "webhook_deliveries",
        *dead_letters,
        callback(4, "a made-up wrong key"),
        callback(5),
    )
    for _ in range(2):
        result = webhooks.replay_dead_letters(spark, tables.path, out)

    assert [row[1:] for row in collect_sorted(result.drop("event_timestamp"))] == [
        (True, -1, 5, False),
        (True, -1, None, False),
        (True, 2, None, True),
        (False, None, None, None),
        (False, None, None, None),
    ]
    lake = Lake(spark, tables.path, out)
    assert collect_sorted(
        lake.bronze_table("activities_raw").appended(), "source_id", "lead_id"
    ) == [(-1, 5)]
    unrecovered_df = lake.table("dead_letters/webhook_unrecovered").read()
    assert collect_sorted(unrecovered_df, "reason") == [
        ("bad_fields",),
        ("bad_signature",),
    ]


def test_export_records_are_loaded_intact_or_quarantined_with_reason(
    spark, tables, out
):
    tables.add(
        "export_files",
        export(
            "campaigns",
            ["Variants", "Date", "Campaign Name", "Id", "Program Id"],
            ["A|B", DATE, 'Say "hi",\nplease', 1, ""],
            ["", DATE, "again", 1, 5],
            ["", DATE, "too few", 2],
            ["", DATE, "", "#REF", 5],
            ["", "05/01/2025", "", 3, 5],
            ["", DATE, "", 4, "1.5"],
        ),
        export("campaigns", ["Id", "Date"], [9, DATE], key="a made-up wrong key"),
        export("invoices", ["Id", "Date"], [9, DATE]),
        export("campaigns"),
    )
    result = exports.ingest_bulk_exports(spark, tables.path, out)
    assert collect_sorted(result, "source_id", "record_no") == [(1, 1)]

    lake = Lake(spark, tables.path, out)
    bronze_df = lake.bronze("campaigns_raw")
    assert collect_sorted(bronze_df, "campaign_name", "variants", "program_id") == [
        ('Say "hi",\nplease', ["A", "B"], None)
    ]
    assert "/source=export/date=2025-05-01/hour=0/" in bronze_df.first()["_source_path"]
    assert collect_sorted(
        loading.dead_letters(lake, "export_records").read(), "record_no", "reason"
    ) == [
        (1, "unknown_entity"),
        (3, "wrong_field_count"),
        (4, "bad_source_id"),
        (5, "bad_event_timestamp"),
        (6, "bad_program_id"),
    ]
    assert collect_sorted(loading.dead_letters(lake, "export").read(), "reason") == [
        ("bad_signature",)
    ]


def test_record_numbers_are_preserved_across_chunks(spark, tables, monkeypatch):
    monkeypatch.setattr(records, "CHUNK_RECORDS", 3)
    sizes = (0, 1, 2, 3, 4, 7)
    files = [
        export("leads", ["Id", "Date"], *[[n + 1, DATE] for n in range(size)])
        for size in sizes
    ]
    tables.add("export_files", *files, export("leads"))
    records_df = records.export_records(
        signing.to_export_payloads(Lake(spark, tables.path).read("export_files"))
    )
    actual = [
        row[1:]
        for row in collect_sorted(records_df, "payload_id", "record_no", "source_id")
    ]
    assert actual == [(n + 1, n + 1) for size in sizes for n in range(size)]


def test_new_columns_evolve_bronze_schema_raise_alerts_and_are_excluded_from_gold(
    spark, tables, out
):
    tables.add("leads_raw", lead(1, at(DATE), notes="kept"))
    tables.add(
        "export_files",
        export(
            "leads", ["Id", "Date", "Notes"], [1, DATE, "ignored"], [2, DATE, "new"]
        ),
    )
    assert (
        collect_sorted(
            exports.evolve_lead_schema(spark, tables.path, out), "industry_code"
        )
        == [(None,)] * 2
    )

    header = ["Id", "Date", "Shoe Size", "_ingested_at", "Is New"]
    tables.add("export_files", export("leads", header, [3, DATE, 44, "x", "y"]))
    result = exports.evolve_lead_schema(
        spark, tables.path, out, shown=["notes", "shoe_size"]
    )
    assert collect_sorted(result.drop("event_timestamp")) == [
        (1, False, "kept", None),
        (2, True, "new", None),
        (3, True, None, "44"),
    ]
    lake = Lake(spark, tables.path, out)
    alerts = set(
        collect_sorted(lake.table(exports.SCHEMA_ALERTS).read(), "field_name", "drift")
    )
    assert {
        ("shoe_size", "new"),
        ("_ingested_at", "new"),
        ("notes", "removed"),
    } <= alerts
    assert "shoe_size" not in lake.bronze("leads_raw").columns


def test_wide_files_load_alongside_normal_files_across_runs(spark, tables, out):
    for run in (1, 2):
        extra_columns = [f"Extra {run} {i}" for i in range(501)]
        tables.add(
            "export_files",
            export("leads", ["Id", "Date", *extra_columns], [run, DATE, *range(501)]),
            export("leads", ["Id", "Date"], [10 + run, DATE]),
        )
        result = exports.evolve_lead_schema(
            spark, tables.path, out, shown=["extra_2_500"]
        )
    assert collect_sorted(result, "source_id", "extra_2_500") == [
        (1, None),
        (2, "500"),
        (11, None),
        (12, None),
    ]


def test_lead_exports_accept_any_string_column_name_and_preserve_punctuation(
    spark, tables, out
):
    header = ["Id", "Date", "Campaign Id", "Industry-Code", "A.b `c`", "Lead Status"]
    tables.add(
        "export_files", export("leads", header, [1, DATE, "spring-25", "x", "y", "new"])
    )
    output_columns = ["campaign_id", "industry_code", "industry-code", "a.b_`c`"]
    (row,) = exports.evolve_lead_schema(
        spark, tables.path, out, output_columns
    ).collect()
    assert row[3:] == ("spring-25", None, "x", "y")
    history_df = histories.load_exports_to_gold(spark, tables.path)
    assert collect_sorted(history_df, "source_id", "lead_status") == [(1, "new")]
    assert exports.ingest_bulk_exports(spark, tables.path).count() == 0


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_keeps_earliest_delivery_regardless_of_batch_size(
    spark, tables, files_per_batch
):
    tables.add(
        "webhook_deliveries", callback(leadId=222) | {"received_at": at("2025-05-02")}
    )
    tables.add(
        "webhook_deliveries", callback(leadId=111) | {"received_at": at("2025-05-01")}
    )
    gold_df = activities.stream_webhooks_to_gold(
        spark, tables.path, pace=TriggerConfig(files_per_batch=files_per_batch)
    )
    assert collect_sorted(gold_df, "lead_id", "is_new") == [(111, True)]


def test_column_promotion_backfills_once_and_applies_to_new_leads(spark, tables, out):
    tables.add("leads_raw", lead(1, at(DATE)))
    header = ["Id", "Date", "Industry Code", "Shoe Size"]
    older_date = "2025-01-01 00:00:00"
    tables.add(
        "export_files",
        export("leads", header, [1, older_date, "old", 40], [2, DATE, "A", 41]),
    )
    lake = Lake(spark, tables.path, out)

    def run_promotion():
        result = lead_marts.promote_reviewed_columns(spark, tables.path, out)
        return collect_sorted(result, "source_id", "industry_code", "mart_leads")

    assert run_promotion() == [(1, None, 1), (2, "A", 1)]
    version = lake.table("gold/current_leads").version
    assert run_promotion() == [(1, None, 1), (2, "A", 1)]
    assert lake.table("gold/current_leads").version == version
    tables.add("export_files", export("leads", header, [3, DATE, "A", 42]))
    assert run_promotion() == [(1, None, 1), (2, "A", 2), (3, "A", 2)]
    assert (
        "shoe_size"
        not in lake.output("gold/current_leads").columns
        + lake.output("marts/lead_counts").columns
    )


def test_column_promotion_supports_arbitrary_column_names(spark, tables):
    tables.add(
        "export_files",
        export("leads", ["Id", "Date", "Bucket", "A.b"], [1, DATE, "x", "y"]),
    )
    result = lead_marts.promote_reviewed_columns(
        spark, tables.path, approved=["bucket", "a.b"]
    )
    assert [tuple(row) for row in result.collect()] == [(1, at(DATE), "x", "y", 1)]


def test_replay_clears_alarms_and_recovers_from_crash(spark, tables, out, crash):
    retired_key_kwargs = {"key": RETIRED_DEMO_KEY}
    tables.add(
        "webhook_deliveries",
        callback(1, **retired_key_kwargs),
        callback("2"),
        delivery("{", **retired_key_kwargs),
    )
    tables.add(
        "export_files", export("leads", ["Id", "Date"], [7, DATE], **retired_key_kwargs)
    )
    crash(queue.REPLAY_RESULTS)
    with expect_crash():
        queue.drain_dead_letter_queue(spark, tables.path, out)

    def drain_and_collect_alarms():
        report_df = queue.drain_dead_letter_queue(spark, tables.path, out)
        return collect_sorted(
            report_df.filter("alarm"), "phase", "source", "reason", "depth"
        )

    assert drain_and_collect_alarms() == [
        ("after", "webhook", "malformed", 1),
        ("before", "export", "bad_signature", 1),
        ("before", "webhook", "bad_fields", 1),
        ("before", "webhook", "bad_signature", 2),
    ]
    assert drain_and_collect_alarms() == [
        (phase, "webhook", "malformed", 1) for phase in ("after", "before")
    ]
    lake = Lake(spark, tables.path, out)
    assert collect_sorted(lake.output(queue.ALARMS).groupBy("alarm").count()) == [
        (False, 3),
        (True, 4),
    ]
    assert collect_sorted(lake.bronze("activities_raw"), "source_id") == [(1,), (2,)]
    assert collect_sorted(
        exports.ingest_bulk_exports(spark, tables.path, out), "source_id"
    ) == [(7,)]


def test_backlog_alerts_only_above_threshold_and_clears_after_ingestion(
    spark, tables, out
):
    tables.add("webhook_deliveries", callback(1), callback(1), callback(2))

    def get_backlog(threshold):
        report_df = monitoring.ingest_backlog(
            spark, tables.path, out, max_backlog=threshold
        )
        return collect_sorted(report_df, "n_accepted", "n_pending", "alert")

    assert (get_backlog(2), get_backlog(1)) == ([(2, 2, False)], [(2, 2, True)])
    webhooks.ingest_webhooks(spark, tables.path, out)
    assert get_backlog(1) == [(2, 0, False)]
