"""Customer totals and spend segments, published as versioned snapshots on a schedule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    unix_micros,
    when,
)

from eventlake.functions.money import from_cents, sum_money, to_cents
from eventlake.functions.times import floor_div, timestamp_literal, to_micros
from eventlake.plans.shop.thresholds import SPEND_THRESHOLDS
from eventlake.session import cached
from eventlake.sources.lake import Lake
from eventlake.sources.layout import IntegerLayout
from eventlake.sources.tables import Table
from eventlake.streaming.restating import make_summary_merger
from eventlake.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    for_each_batch,
    is_batch_applied,
)

CUSTOMERS = "shop/customers"

_merge_customer_totals = make_summary_merger(
    ["user_id"], lifetime_orders=F.sum, cents=F.sum
)


@dataclass(frozen=True)
class PublishSchedule:
    """Cutoff times for snapshot versions.

    Version 1 covers rows received before ``first``, and each later version advances the cutoff by
    ``every``. If ``last`` is set, the only version after it is published when the input ends.
    """

    first: str
    every: timedelta
    last: str | None = None

    @property
    def n_versions(self) -> int:
        """Number of scheduled versions, or 0 if the schedule is unbounded."""
        if self.last is None:
            return 0
        first_cutoff, last_cutoff = map(datetime.fromisoformat, (self.first, self.last))
        return (last_cutoff - first_cutoff) // self.every + 1

    def version_of(self, time_col: str) -> Column:
        """Return the first version that includes a row, given its arrival time in ``time_col``."""
        elapsed_micros = unix_micros(time_col) - unix_micros(
            timestamp_literal(self.first)
        )
        version = greatest(floor_div(elapsed_micros, to_micros(self.every)) + 2, lit(1))
        return (
            least(version, lit(self.n_versions + 1)) if self.last else version
        ).cast("int")


def stream_customer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    first: str = "2025-03-14 21:00",
    every_minutes: int = 180,
    last: str | None = "2025-03-15 03:00",
    thresholds: Sequence[int] = SPEND_THRESHOLDS,
) -> DataFrame:
    """Publish scheduled snapshots of customer totals and segments, and report segment transitions.

    Orders are expected in ``received_at`` order. A version is published as soon as the stream passes
    its cutoff, and a final one when the input ends. Each version is committed atomically as one
    directory with a row per user. An order that arrives after its version was published is included
    in the next. A user's segment is the highest of the ``thresholds`` their spend reaches, or 0.
    """
    lake = Lake(spark, data_dir, out_dir)
    schedule = PublishSchedule(first, timedelta(minutes=every_minutes), last)
    customers_table = lake.table(CUSTOMERS)
    deltas_table = lake.table(f"changes/{CUSTOMERS}", IntegerLayout("version_no"))

    def publish_up_to(target_version: int) -> None:
        while customers_table.version.number < target_version:
            _publish_next_version(customers_table, deltas_table, thresholds)
        customers_table.list_folders()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(deltas_table, batch_id):
            version = greatest("version_no", lit(customers_table.version.number + 1))
            batch_totals = batch_df.groupBy(version.alias("version_no"), "user_id").agg(
                count_if("is_placed").alias("lifetime_orders"),
                F.sum("cents").alias("cents"),
            )
            with cached(batch_totals):
                high_water_mark = deltas_table.raised(
                    "reached", *deltas_table.layout.touched_by(batch_totals)
                )
                deltas_table.append(
                    batch_totals.filter("lifetime_orders > 0"),
                    batch=batch_id,
                    **high_water_mark,
                )
        publish_up_to(deltas_table.bookmark("reached", 1) - 1)

    # Orders with any other status are excluded from the totals but still advance the high-water mark.
    is_placed = col("status") == "placed"
    orders = lake.stream("shop_orders", **pace.options).select(
        schedule.version_of("received_at").alias("version_no"),
        "user_id",
        is_placed.alias("is_placed"),
        when(is_placed, to_cents("amount")).alias("cents"),
    )
    for_each_batch(orders, process_batch, lake.checkpoint(CUSTOMERS), pace)
    if pace.input_is_complete:
        publish_up_to(max(deltas_table.bookmark("reached", 1), schedule.n_versions + 1))
    empty_df = _with_segment(deltas_table.read(()), 0, thresholds)
    return segment_moves(
        customers_table.all_versions() if customers_table.exists else empty_df
    )


def segment_moves(snapshots: DataFrame) -> DataFrame:
    """Aggregate users, orders and spend by version, previous segment and current segment."""
    previous_segment = lag("segment").over(
        Window.partitionBy("user_id").orderBy("version_no")
    )
    transitions = snapshots.withColumn("previous_segment", previous_segment)
    return transitions.groupBy("version_no", "previous_segment", "segment").agg(
        count("*").alias("n_users"),
        F.sum("lifetime_orders").alias("lifetime_orders"),
        sum_money("lifetime_spend").alias("lifetime_spend"),
    )


def _publish_next_version(
    customers_table: Table, deltas_table: Table, thresholds: Sequence[int]
) -> None:
    next_version = customers_table.version.number + 1
    totals = deltas_table.read([next_version])
    if customers_table.exists:
        customers_table.list_folders()
        totals = totals.unionByName(customers_table.read().select(totals.columns))
    customers_table.overwrite(
        _with_segment(_merge_customer_totals(totals), next_version, thresholds)
    )


def _with_segment(
    totals: DataFrame, version: int, thresholds: Sequence[int]
) -> DataFrame:
    spend = coalesce(from_cents(col("cents")), lit(0.0))
    thresholds_met = [when(spend >= threshold, threshold) for threshold in thresholds]
    return totals.select(
        lit(version).alias("version_no"),
        "user_id",
        "lifetime_orders",
        spend.alias("lifetime_spend"),
        greatest(lit(0), *thresholds_met).alias("segment"),
        "cents",
    )
