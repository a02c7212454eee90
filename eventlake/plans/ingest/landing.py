"""Landing zone for authenticated raw payloads, partitioned by source, date and hour of receipt."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2

from eventlake.plans.ingest.loading import write_dead_letters
from eventlake.plans.ingest.signing import (
    EXPORT,
    WEBHOOK,
    SigningKeys,
    to_callback_payloads,
    to_export_payloads,
    payload_rejection_reason,
)
from eventlake.session import cached, run_concurrently, union_all
from eventlake.sources.lake import Lake
from eventlake.sources.layout import hourly_layout
from eventlake.sources.logs import AppendOnlyLog
from eventlake.sources.schemas import LONG, TEXT, TIMESTAMP, struct
from eventlake.streaming.runner import CATCH_UP, TriggerConfig, for_each_batch

_ENVELOPE_FIELDS = {
    "payload_id": LONG,
    "received_at": TIMESTAMP,
    "payload": TEXT,
    "signature": TEXT,
}
LANDING_SCHEMAS = {
    WEBHOOK: struct(**_ENVELOPE_FIELDS),
    EXPORT: struct(**_ENVELOPE_FIELDS, entity=TEXT, file_name=TEXT),
}


def land_raw_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Land authenticated callbacks and export files, and send the rest to the dead-letter queue.

    Returns each payload's partition, with its size and SHA-256 computed from the stored copy.
    """
    lake = Lake(spark, data_dir, out_dir)
    run_concurrently(
        spark,
        [lambda: land_callbacks(lake, trigger), lambda: land_exports(lake, trigger)],
    )
    landed = union_all(
        landing_zone(lake, source)
        .read(with_folders=True)
        .withColumn("source", lit(source))
        for source in LANDING_SCHEMAS
    )
    return landed.select(
        "source",
        "payload_id",
        col("date").alias("landing_date"),
        col("hour").alias("landing_hour"),
        octet_length("payload").cast("bigint").alias("n_bytes"),
        sha2("payload", 256).alias("digest"),
    )


def land_callbacks(lake: Lake, trigger: TriggerConfig) -> None:
    """Land the callbacks that arrived since the last run."""
    callbacks = to_callback_payloads(
        lake.stream("webhook_deliveries", **trigger.options)
    )
    _land_payloads(lake, WEBHOOK, callbacks, lake.checkpoint("land_callbacks"), trigger)


def land_exports(
    lake: Lake, trigger: TriggerConfig, entities: Sequence[str] = ()
) -> None:
    """Land the export files that arrived since the last run, optionally filtered to ``entities``."""
    files = to_export_payloads(lake.stream("export_files", **trigger.options))
    if entities:
        files = files.filter(col("entity").isin(*entities))
    _land_payloads(
        lake,
        EXPORT,
        files,
        lake.checkpoint("-".join(["land_exports", *entities])),
        trigger,
    )


def landing_zone(lake: Lake, source: str) -> AppendOnlyLog:
    folder = f"landing/source={source}"
    return lake.log(
        folder, LANDING_SCHEMAS[source], ["payload_id"], hourly_layout("received_at")
    )


def _land_payloads(
    lake: Lake,
    source: str,
    payloads: DataFrame,
    checkpoint: str,
    trigger: TriggerConfig,
) -> None:
    zone = landing_zone(lake, source)

    def process_batch(batch: DataFrame, _: int) -> None:
        valid_df = batch.filter(col("reason").isNull()).select(zone.schema.names)
        with cached(batch):
            run_concurrently(
                lake.spark,
                [
                    lambda: zone.append_new(valid_df),
                    lambda: write_dead_letters(lake, source, batch),
                ],
            )

    validated_df = payloads.withColumn(
        "reason", payload_rejection_reason(SigningKeys.of(lake.spark).current)
    )
    for_each_batch(validated_df, process_batch, checkpoint, trigger)
