"""Dead-letter queue operations for both ingestion paths: alarms, replay and draining."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from eventlake.plans.ingest import loading
from eventlake.plans.ingest.callbacks import validate_callbacks
from eventlake.plans.ingest.landing import landing_zone
from eventlake.plans.ingest.monitoring import dead_letter_depths
from eventlake.plans.ingest.signing import (
    EXPORT,
    WEBHOOK,
    SigningKeys,
    to_callback_payloads,
    to_export_payloads,
    payload_rejection_reason,
)
from eventlake.plans.ingest.webhooks import append_callbacks
from eventlake.session import cached, run_concurrently, materialize, union_all
from eventlake.sources.lake import Lake
from eventlake.sources.tables import publish

DEAD_LETTER_KEY = ["source", "payload_id"]

# Replay result per dead letter: its latest rejection reason, or null if it was recovered.
REPLAY_RESULTS = "dead_letters/verdicts"
ALARMS = "alerts/dead_letter_alarms"


def drain_dead_letter_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enqueue rejected payloads, replay the queue, and report its depths before and after.

    The replay also accepts the retired key and quoted integers. Recovered callbacks go to Bronze,
    and recovered files go to the landing zone for the next load. Every alarm that is raised or
    cleared is appended to ``alerts/dead_letter_alarms``.
    """
    lake = Lake(spark, data_dir, out_dir)
    keys = SigningKeys.of(spark)
    callbacks = validate_callbacks(
        to_callback_payloads(lake.read("webhook_deliveries")), keys.current
    )
    files = to_export_payloads(lake.read("export_files")).withColumn(
        "reason", payload_rejection_reason(keys.current)
    )

    def enqueue(source: str, validated_df: DataFrame) -> None:
        with cached(validated_df.dropna(subset="reason")) as rejected_df:
            loading.write_dead_letters(lake, source, rejected_df)

    run_concurrently(
        spark, [partial(enqueue, WEBHOOK, callbacks), partial(enqueue, EXPORT, files)]
    )
    depths_before = _report_queue_depths(lake)
    replay(lake, keys)
    reports_by_phase = {"before": depths_before, "after": _report_queue_depths(lake)}
    return union_all(
        report.select(lit(phase).alias("phase"), "*")
        for phase, report in reports_by_phase.items()
    )


def read_pending_dead_letters(lake: Lake) -> DataFrame:
    """Return the dead letters still in the queue, each with its latest rejection reason."""
    dead_letters = union_all(
        loading.dead_letters(lake, source).read().withColumn("source", lit(source))
        for source in (WEBHOOK, EXPORT)
    )
    replay_results = lake.table(REPLAY_RESULTS)
    if not replay_results.exists:
        return dead_letters
    latest_results = replay_results.read().select(
        *DEAD_LETTER_KEY, struct("reason").alias("verdict")
    )
    reason = when(col("verdict").isNull(), col("reason")).otherwise(
        col("verdict.reason")
    )
    with_latest_reason = dead_letters.join(
        latest_results, DEAD_LETTER_KEY, "left"
    ).withColumn("reason", reason)
    return with_latest_reason.drop("verdict").dropna(subset="reason")


def replay(lake: Lake, keys: SigningKeys) -> None:
    """Re-ingest dead letters that now pass validation, and only then mark them as recovered.

    Both writes are idempotent, so an interrupted replay is safe to rerun.
    """
    pending = read_pending_dead_letters(lake).withColumnRenamed("reason", "was")
    pending = pending.withColumn("_source_path", lit(lake.path("dead_letters")))
    is_callback = col("source") == WEBHOOK
    callbacks = validate_callbacks(
        pending.filter(is_callback), keys.current, keys.retired, or_quoted=True
    )
    files = pending.filter(~is_callback).withColumn(
        "reason", payload_rejection_reason(keys.current, keys.retired)
    )
    validated_df = materialize(union_all([callbacks, files]), "replay")

    zone = landing_zone(lake, EXPORT)
    recovered_files = validated_df.filter(~is_callback & col("reason").isNull()).select(
        zone.schema.names
    )
    run_concurrently(
        lake.spark,
        [
            partial(append_callbacks, lake, validated_df.filter(is_callback)),
            partial(zone.append_new, recovered_files),
        ],
    )
    changed = validated_df.filter(~col("reason").eqNullSafe(col("was")))
    if not changed.isEmpty():
        lake.keyed_table(REPLAY_RESULTS, *DEAD_LETTER_KEY).upsert(
            changed.select(*DEAD_LETTER_KEY, "reason")
        )


def _report_queue_depths(lake: Lake) -> DataFrame:
    """Record alarm state changes since the last report, then publish the current queue depths."""
    depths_table = lake.table("alerts/dead_letter_depths")
    draft = depths_table.draft(dead_letter_depths(read_pending_dead_letters(lake)))
    alarm_columns = ["source", "reason", "alarm"]
    if depths_table.exists:
        changes = draft.read().join(depths_table.read(), alarm_columns, "left_anti")
    else:
        changes = draft.read().filter("alarm")
    alarm_events = changes.select(
        *alarm_columns, "depth", lit(datetime.now(timezone.utc)).alias("changed_at")
    )
    lake.table(ALARMS).append(alarm_events)
    publish([draft])
    return depths_table.read()
