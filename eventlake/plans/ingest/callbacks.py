"""Decoding and validation of webhook callback bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
    when,
)

from eventlake.functions.json_fields import JsonField, with_json_object
from eventlake.functions.times import CALLBACK_TIME_PATTERN, parse_time
from eventlake.plans.ingest.signing import payload_rejection_reason

# The fields that a callback body is expected to have.
CALLBACK_FIELDS = (
    "id",
    "occurredAt",
    "leadId",
    "eventType",
    "campaignId",
    "variant",
    "scoreDelta",
    "detail",
)

TOPIC_PREFIX = "marketing."


def parse_callbacks(payloads: DataFrame) -> DataFrame:
    """Parse the body into ``_json``, which is null unless the body is a single JSON object."""
    return with_json_object(payloads, "payload", into="_json")


def decode_callbacks(payloads: DataFrame, *, or_quoted: bool = False) -> DataFrame:
    """Decode each body into the Bronze event columns, plus ``topic`` and ``errors``.

    A field that cannot be parsed as its type is set to null and listed in ``errors``. Set
    ``or_quoted`` to also accept quoted integers.
    """
    event_type = _json_field("eventType")
    decoded = parse_callbacks(payloads).withColumns(
        {
            "source_id": _json_field("id").integer(or_quoted=or_quoted),
            "event_timestamp": parse_time(
                _json_field("occurredAt").text(), CALLBACK_TIME_PATTERN
            ),
            "lead_id": _json_field("leadId").integer(or_quoted=or_quoted),
            "activity_type": event_type.text(),
            "campaign_id": _json_field("campaignId").integer(or_quoted=or_quoted),
            "variant": _json_field("variant").text(),
            "score_delta": _json_field("scoreDelta").integer(
                "int", or_quoted=or_quoted
            ),
            # The source renamed this field without notice.
            "detail": coalesce(
                _json_field("detail").text(), _json_field("details").text()
            ),
            "topic": concat(lit(TOPIC_PREFIX), nullif(event_type.string(), lit(""))),
        }
    )
    error_conditions = {
        "id": col("source_id").isNull(),
        "occurredAt": col("event_timestamp").isNull(),
        "eventType": event_type.string().isNull(),
        "leadId": col("lead_id").isNull() & _json_field("leadId").has_value(),
        "campaignId": col("campaign_id").isNull()
        & _json_field("campaignId").has_value(),
        "scoreDelta": col("score_delta").isNull()
        & _json_field("scoreDelta").has_value(),
    }
    invalid_fields = array(
        *[
            when(is_invalid, name).otherwise("")
            for name, is_invalid in error_conditions.items()
        ]
    )
    malformed = when(col("_json").isNull(), array(lit("malformed")))
    errors = coalesce(malformed, array_remove(invalid_fields, ""))
    return decoded.withColumn("errors", errors).drop("_json")


def validate_callbacks(
    payloads: DataFrame, *keys: str, or_quoted: bool = False
) -> DataFrame:
    """Decode callbacks and add the dead-letter ``reason``, which is null for valid deliveries."""
    first_error = get("errors", 0)
    decode_reason = when(first_error == "malformed", "malformed").when(
        first_error.isNotNull(), "bad_fields"
    )
    decoded = decode_callbacks(payloads, or_quoted=or_quoted)
    return decoded.withColumn(
        "reason", coalesce(payload_rejection_reason(*keys), decode_reason)
    )


def has_event_key() -> Column:
    """Check that a decoded record has the ID and timestamp that form the event key."""
    return col("source_id").isNotNull() & col("event_timestamp").isNotNull()


def _json_field(name: str) -> JsonField:
    return JsonField(col("_json"), name)
