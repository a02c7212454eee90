"""Track when each customer's cumulative spend first reaches each threshold.

A late order can shift a threshold crossing, and a late refund can retract one. Orders are therefore
stored in a journal partitioned by hour, while the state store holds each user's hourly sums. These
sums identify the candidate hours for a crossing, usually just one, so a micro-batch reads only those
journal partitions, however late its orders are. It writes only the crossings that may have changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, when

from eventlake.functions.money import from_cents, to_cents
from eventlake.functions.times import HOUR, to_micros, time_bucket_index
from eventlake.operators.changelog import DELETE, INSERT
from eventlake.operators.crossings import (
    find_first_crossings,
    find_candidate_crossing_buckets,
)
from eventlake.operators.joins import skew_safe_lookup
from eventlake.operators.timelines import Timelines
from eventlake.plans.shop import metrics
from eventlake.session import cached, union_all
from eventlake.sources.lake import Lake
from eventlake.sources.layout import hourly_layout
from eventlake.sources.tables import Table
from eventlake.streaming.current import ChangelogTable, with_batch_id
from eventlake.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    is_batch_applied,
    write_each_result,
)

SPEND_THRESHOLDS = (500, 1000, 5000)


def stream_spend_thresholds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    thresholds: Sequence[int] = SPEND_THRESHOLDS,
) -> DataFrame:
    """Maintain the time at which each user's cumulative spend first reached each threshold."""
    if min(thresholds) <= 0:
        raise ValueError("Thresholds must be positive")
    lake = Lake(spark, data_dir, out_dir)
    result_table = ChangelogTable(
        lake, "shop/spend_thresholds", ["user_id", "threshold"]
    )
    changelog = result_table.changes()
    journal = lake.table("state/spend_thresholds", hourly_layout("event_time"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not is_batch_applied(journal, batch_id):
                journal.append(
                    _sum_spend_by_event_time(batch_df.dropna(subset="event_time")),
                    batch=batch_id,
                )
            crossings = _recompute_crossings(
                batch_df.dropna(subset="level"), journal, thresholds
            )
            changelog.append(with_batch_id(crossings, batch_id), batch=batch_id)

    orders = metrics.placed(lake.stream("shop_orders", **pace.options))
    spend = orders.select(
        "user_id", "event_time", to_cents("amount").alias("cents")
    ).dropna()
    threshold_cents = [100 * threshold for threshold in thresholds]
    candidates = find_candidate_crossing_buckets(
        spend,
        "user_id",
        time_bucket_index("event_time", HOUR),
        "cents",
        threshold_cents,
    )
    combined_df = union_all([candidates, spend])
    checkpoint = lake.checkpoint(result_table.name)
    write_each_result(
        combined_df,
        "append",
        changelog,
        write_batch,
        checkpoint,
        pace,
        result_table.publish,
    )
    return result_table.publish().read()


def _sum_spend_by_event_time(spend: DataFrame, *extra_keys: str) -> DataFrame:
    return spend.groupBy("user_id", "event_time", *extra_keys).agg(
        F.sum("cents").alias("cents")
    )


def _recompute_crossings(
    candidates: DataFrame, journal: Table, thresholds: Sequence[int]
) -> DataFrame:
    """Replay the candidate hours to recompute crossings, emitting a delete for any no longer found."""
    bucket_key = ["user_id", "slot"]
    threshold_cents = {str(threshold): 100 * threshold for threshold in thresholds}
    replay_buckets = (
        candidates.filter("is_possible").select(*bucket_key, "opening").distinct()
    )
    bucket_start = timestamp_micros(col("slot") * to_micros(HOUR))
    opening_balances = replay_buckets.select(
        *bucket_key, bucket_start.alias("event_time"), col("opening").alias("cents")
    )
    orders = journal.read(journal.layout.touched_by(opening_balances))
    orders = orders.withColumn("slot", journal.layout.number())

    spend = skew_safe_lookup(
        orders, replay_buckets, bucket_key, "left_semi"
    ).unionByName(opening_balances)
    timelines = Timelines(spend, bucket_key, ["event_time"])
    crossings = find_first_crossings(
        _sum_spend_by_event_time(spend, "slot"), timelines, "cents", threshold_cents
    )
    crossings = crossings.unpivot("user_id", list(threshold_cents), "threshold", "at")
    group_cols = ["user_id", col("threshold").cast("int").alias("threshold")]
    first_crossings = crossings.groupBy(group_cols).agg(F.min("at").alias("at"))
    affected_keys = candidates.select(
        "user_id", (col("level") / 100).cast("int").alias("threshold")
    )
    return (
        affected_keys.distinct()
        .join(first_crossings, affected_keys.columns, "left")
        .select(
            *affected_keys.columns,
            col("at.event_time").alias("crossed_at"),
            from_cents(col("at.level")).alias("spend_at_crossing"),
            when(col("at").isNull(), DELETE).otherwise(INSERT).alias("op"),
        )
    )
