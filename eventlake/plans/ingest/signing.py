"""Payload signature verification."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from eventlake.functions.signatures import PADDED_KEY_PATTERN, has_valid_signature
from eventlake.sources.lake import Lake

CURRENT_KEY_SETTING = "spark.eventlake.signing.secret"
RETIRED_KEY_SETTING = "spark.eventlake.signing.retiredSecret"

# Fallback environment variables, used when the Spark config has no current key.
CURRENT_KEY_VARIABLE = "EVENTLAKE_SIGNING_SECRET"
RETIRED_KEY_VARIABLE = "EVENTLAKE_SIGNING_RETIRED_SECRET"

WEBHOOK = "webhook"
EXPORT = "export"


@dataclass(frozen=True)
class SigningKeys:
    current: str = field(repr=False)
    retired: str = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> SigningKeys:
        """Load the keys from the Spark config or environment, and redact them from query plans."""
        existing_pattern = spark.conf.get("spark.sql.redaction.string.regex", None)
        if PADDED_KEY_PATTERN not in (existing_pattern or ""):
            pattern = (
                f"{existing_pattern}|{PADDED_KEY_PATTERN}"
                if existing_pattern
                else PADDED_KEY_PATTERN
            )
            spark.conf.set("spark.sql.redaction.string.regex", pattern)
        current = spark.conf.get(CURRENT_KEY_SETTING, None)
        retired = spark.conf.get(RETIRED_KEY_SETTING, None)
        if not current:
            current = os.getenv(CURRENT_KEY_VARIABLE)
            retired = os.getenv(RETIRED_KEY_VARIABLE)
        if not current:
            raise ValueError(
                f"Set {CURRENT_KEY_SETTING} or {CURRENT_KEY_VARIABLE} to the signing key"
            )
        return cls(current, retired or current)


def verify_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every callback and export file, distinguishing invalid from retired-key signatures."""
    lake = Lake(spark, data_dir)
    keys = SigningKeys.of(spark)
    payload = col("payload")
    signature = col("signature")
    signature_status = (
        when(payload.isNull(), "no_payload")
        .when(signature.isNull() | (signature == ""), "unsigned")
        .when(has_valid_signature(payload, signature, keys.current), "valid")
        .when(has_valid_signature(payload, signature, keys.retired), "retired_key")
        .otherwise("invalid")
    )
    all_payloads = to_callback_payloads(lake.read("webhook_deliveries")).unionByName(
        to_export_payloads(lake.read("export_files")), allowMissingColumns=True
    )
    return all_payloads.select(
        "source", "payload_id", signature_status.alias("verdict")
    )


def to_callback_payloads(deliveries: DataFrame) -> DataFrame:
    """Map webhook deliveries to the payload columns shared by both ingestion paths."""
    renamed = deliveries.withColumnsRenamed(
        {"delivery_id": "payload_id", "body": "payload"}
    )
    return renamed.withColumn("source", lit(WEBHOOK))


def to_export_payloads(files: DataFrame) -> DataFrame:
    """Map export files to the payload columns shared by both ingestion paths."""
    renamed = files.withColumnsRenamed({"file_id": "payload_id", "content": "payload"})
    return renamed.withColumn("source", lit(EXPORT))


def is_authentic(*keys: str) -> Column:
    return has_valid_signature(col("payload"), col("signature"), *keys)


def payload_rejection_reason(*keys: str) -> Column:
    """Return a payload's rejection reason, or null if it was signed with one of ``keys``."""
    return when(col("payload").isNull(), "no_payload").when(
        ~is_authentic(*keys), "bad_signature"
    )
