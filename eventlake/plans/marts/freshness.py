"""Freshness reporting and alerting for stale marts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros, when

from eventlake.functions.times import floor_div, timestamp_literal, to_micros
from eventlake.operators.joins import skew_safe_lookup
from eventlake.session import create_literal_df
from eventlake.sources.lake import Lake

MAX_AGE = timedelta(minutes=30)

# Log written by this library's own refreshes, with the same columns as ``mart_refreshes``.
REFRESH_LOG = "logs/mart_refreshes"
SUCCEEDED, FAILED = "succeeded", "failed"


def mart_freshness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: str = "2025-04-30 12:00:00",
    own_log: bool = False,
) -> DataFrame:
    """Report each mart's last successful refresh from the refresh log, and alert on stale marts.

    If ``own_log`` is set, use the log written by the jobs that share the output directory.
    """
    lake = Lake(spark, data_dir, out_dir)
    return report_freshness_from_log(
        lake, lake.output(REFRESH_LOG) if own_log else lake.read("mart_refreshes"), now
    )


def log_refreshes(lake: Lake, outcomes: Sequence[tuple[str, datetime, str]]) -> None:
    """Append the mart, end time and status of each refresh attempt to the refresh log."""
    if outcomes:
        lake.table(REFRESH_LOG).append(
            create_literal_df(lake.spark, ["mart", "refreshed_at", "status"], outcomes)
        )


def report_freshness_from_log(
    lake: Lake, log: DataFrame, now: str | None = None
) -> DataFrame:
    """Publish the freshness of every mart in ``log`` and its failure count since the last success.

    Entries with a null timestamp or one after ``now`` only add their mart to the report.
    """
    now = now or datetime.now(timezone.utc).isoformat()

    def timestamp_for_status(status: str) -> Column:
        is_match = (col("status") == status) & (
            col("refreshed_at") <= timestamp_literal(now)
        )
        return when(is_match, col("refreshed_at"))

    latest = log.groupBy("mart").agg(
        F.max(timestamp_for_status(SUCCEEDED)).alias("last_refreshed")
    )
    failures = (
        log.select("mart", timestamp_for_status(FAILED).alias("failed_at"))
        .dropna()
        .distinct()
    )
    is_recent = coalesce(col("failed_at") > col("last_refreshed"), lit(True))
    recent_failures = skew_safe_lookup(failures, latest, "mart").filter(is_recent)
    counts = recent_failures.groupBy("mart").agg(count("*").alias("n_failed_since"))
    report = (
        _with_age(latest, now)
        .join(counts, "mart", "left")
        .fillna({"n_failed_since": 0})
    )
    return _publish_with_alerts(lake, report, now)


def report_freshness(
    lake: Lake, refreshes: DataFrame, marts: Sequence[str], now: str
) -> DataFrame:
    """Publish the latest refresh as of ``now`` for each of the expected ``marts``.

    ``refreshes`` has ``mart`` and ``refreshed_at`` columns. A mart with no refresh is stale.
    """
    past_refreshes = refreshes.filter(col("refreshed_at") <= timestamp_literal(now))
    latest = past_refreshes.groupBy("mart").agg(
        F.max("refreshed_at").alias("last_refreshed")
    )
    expected = create_literal_df(lake.spark, ["mart"], [(mart,) for mart in marts])
    return _publish_with_alerts(
        lake, _with_age(expected.join(latest, "mart", "left"), now), now
    )


def _with_age(marts: DataFrame, now: str) -> DataFrame:
    age_micros = unix_micros(timestamp_literal(now)) - unix_micros("last_refreshed")
    return marts.withColumns(
        {
            "age_seconds": floor_div(age_micros, to_micros(timedelta(seconds=1))),
            "is_stale": coalesce(age_micros > to_micros(MAX_AGE), lit(True)),
        }
    )


def _publish_with_alerts(lake: Lake, report: DataFrame, now: str) -> DataFrame:
    report = lake.publish("marts/freshness", report)
    alerts = report.filter("is_stale").select("mart", "last_refreshed", "age_seconds")
    lake.table("alerts/stale_marts").append(
        alerts.withColumn("raised_at", timestamp_literal(now))
    )
    return report
