"""Scheduled reporting refreshes: each mart syncs incrementally from Gold at its own interval."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventlake.functions.times import HOUR, MINUTE
from eventlake.plans.gold.engagement import draft_engagement
from eventlake.plans.gold.leads import draft_current_leads
from eventlake.plans.marts.campaigns import engagement_mart
from eventlake.plans.marts.counting import CountingMart
from eventlake.plans.marts.leads import lead_mart
from eventlake.session import run_concurrently, union_all
from eventlake.sources.lake import Lake
from eventlake.sources.tables import StagedWrite, publish


@dataclass(frozen=True)
class ScheduledMart:
    mart: Callable[[Lake], CountingMart]
    draft_gold: Callable[[Lake, str | None], list[StagedWrite]]
    every: timedelta


SCHEDULE = {
    "engagement": ScheduledMart(engagement_mart, draft_engagement, 15 * MINUTE),
    "leads": ScheduledMart(lead_mart, draft_current_leads, HOUR),
}


def sync_due_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: str | None = None,
) -> DataFrame:
    """Sync the marts that are due, and return the full sync log.

    Safe to call at any frequency. If ``now`` is given, a sync reads only rows ingested before it;
    otherwise it reads all rows. A failed sync leaves its mart unchanged and still due.
    """
    lake = Lake(spark, data_dir, out_dir)
    _sync_due(lake, now)
    return _read_sync_logs(lake)


def sync_marts_on_schedule(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = "2025-04-30 01:00",
    end: str = "2025-04-30 03:00",
) -> DataFrame:
    """Run the schedule from ``start`` through ``end``, then once more at the current time.

    Engagement is synced every 15 minutes and leads hourly. The returned log counts the mart rows
    that each sync inserted, updated and deleted. Only those rows are sent to the reporting system.
    """
    lake = Lake(spark, data_dir, out_dir)
    sync_time = _parse_utc(start)
    step = min(scheduled.every for scheduled in SCHEDULE.values())
    while sync_time <= _parse_utc(end):
        _sync_due(lake, sync_time.isoformat())
        sync_time += step
    _sync_due(lake, None)
    return _read_sync_logs(lake).drop("refreshed_at")


def _sync_due(lake: Lake, now: str | None) -> None:
    sync_time = _parse_utc(now) if now else datetime.now(timezone.utc)

    def sync_if_due(scheduled: ScheduledMart) -> None:
        mart = scheduled.mart(lake)
        interval_secs = scheduled.every.total_seconds()
        last_sync = mart.last_synced()
        if (
            last_sync is None
            or sync_time.timestamp() // interval_secs
            > last_sync.timestamp() // interval_secs
        ):
            publish(scheduled.draft_gold(lake, now))
            publish(mart.draft_sync(sync_time))

    run_concurrently(
        lake.spark, [partial(sync_if_due, scheduled) for scheduled in SCHEDULE.values()]
    )


def _read_sync_logs(lake: Lake) -> DataFrame:
    return union_all(
        scheduled.mart(lake).sync_log().read().select(lit(name).alias("mart"), "*")
        for name, scheduled in SCHEDULE.items()
    )


def _parse_utc(timestamp: str) -> datetime:
    parsed = datetime.fromisoformat(timestamp)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
