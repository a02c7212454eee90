"""Read Kafka topics with the schema of the ``shop_messages`` table.

Requires the ``spark-sql-kafka-0-10`` package on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

_OFFSET_BITS = 48


def read_topics(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Stream the topics from the earliest offsets on the first run, then from the checkpoint."""
    reader = spark.readStream.format("kafka").options(
        **{"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics)},
        **{"startingOffsets": "earliest"} | options,
    )
    return records_to_messages(reader.load())


def records_to_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema.

    ``message_id`` packs the partition and offset, so it is unique per topic.
    """
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        "topic",
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )
