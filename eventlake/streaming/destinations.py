"""Sinks for sending results to external systems."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json


@dataclass(frozen=True)
class StreamSink:
    """A sink for any format Spark can append to, such as ``kafka``, ``jdbc``, ``json`` or ``console``.

    Delivery is at-least-once: a batch that is retried after a failure is sent again.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()


def to_json_messages(
    df: DataFrame, key: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Serialize rows to JSON ``key`` and ``value`` columns for a keyed topic, keeping ``passthrough_cols``."""
    options = {"ignoreNullFields": "false"}
    return df.select(
        *passthrough_cols,
        to_json(struct(*key), options).alias("key"),
        to_json(struct(*df.columns), options).alias("value"),
    )
