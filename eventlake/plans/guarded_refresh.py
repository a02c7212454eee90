"""Scheduled runs in which data quality expectations gate writes to Gold and downstream marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from eventlake.operators.expectations import Rule
from eventlake.plans.gold.activities import ACTIVITIES
from eventlake.plans.gold.campaigns import CAMPAIGNS
from eventlake.plans.gold.engagement import draft_engagement_from_gold
from eventlake.plans.gold.guards import (
    BLOCK,
    QUARANTINE,
    MERGE_TARGETS,
    ForeignKeyRule,
    guarded_merge,
)
from eventlake.plans.gold.leads import CURRENT_LEADS
from eventlake.plans.marts.campaigns import engagement_mart
from eventlake.plans.marts.leads import lead_mart
from eventlake.session import run_concurrently, union_all
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import TIMESTAMP, struct
from eventlake.sources.tables import publish

Rules = Mapping[str, Sequence[Rule | ForeignKeyRule]]

_IS_SEND = "activity_type = 'email_sent'"

RULES: Rules = {
    "leads": [Rule("email_has_at", "contains(email, '@')")],
    "campaigns": [Rule("campaign_not_future", "event_timestamp <= _ingested_at")],
    "activities": [
        ForeignKeyRule("lead_known", "lead_id", CURRENT_LEADS, "source_id"),
        ForeignKeyRule(
            "campaign_known", "campaign_id", CAMPAIGNS, "campaign_id", _IS_SEND
        ),
    ],
}

RUNS = (("2025-04-01", QUARANTINE), ("2025-04-30", BLOCK), (None, QUARANTINE))


def guard_gold_writes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: Sequence[tuple[str | None, str]] = RUNS,
    rules: Rules = RULES,
) -> DataFrame:
    """Merge leads, campaigns and activities into Gold subject to ``rules``, and report every write.

    Each entry in ``runs`` gives a Bronze ingestion time cutoff and whether a failing row is
    quarantined or blocks the write to its table. Quarantined rows are retried on every run, so an
    event is released once its lead has arrived. After each run the lead and engagement marts are
    refreshed from the published Gold tables.
    """
    lake = Lake(spark, data_dir, out_dir)
    log_table = lake.table("logs/guarded_writes")
    start_version = log_table.version.number
    for run_no, (until, on_failure) in enumerate(runs, start=1):
        report = _run_guarded_merges(lake, rules, on_failure, until)
        log_table.append(report.select(lit(run_no).alias("run_no"), "*"))
    return log_table.appended_since(start_version)


def _run_guarded_merges(
    lake: Lake, rules: Rules, on_failure: str, until: str | None
) -> DataFrame:
    def merge_table(name: str) -> DataFrame:
        result = guarded_merge(
            lake, MERGE_TARGETS[name], rules.get(name, ()), on_failure, until
        )
        return _read_published_or_empty(lake, MERGE_TARGETS[name].table).select(
            lit(name).alias("table_name"),
            lit(result.n_offered).cast("bigint").alias("n_offered"),
            lit(result.n_failed).cast("bigint").alias("n_failed"),
            lit(result.blocked).alias("blocked"),
            count("*").alias("n_gold"),
            F.max("event_timestamp").alias("newest_at"),
        )

    def merge_activities_and_refresh_mart() -> DataFrame:
        report = merge_table("activities")
        if lake.table(ACTIVITIES).exists:
            publish(draft_engagement_from_gold(lake))
            engagement_mart(lake).refresh()
        return report

    def refresh_lead_mart() -> None:
        if lake.table(CURRENT_LEADS).exists:
            lead_mart(lake).refresh()

    # Activities have foreign keys to the other two tables, so they are merged last.
    reports = run_concurrently(
        lake.spark, [partial(merge_table, name) for name in ("leads", "campaigns")]
    )
    activities_report, _ = run_concurrently(
        lake.spark, [merge_activities_and_refresh_mart, refresh_lead_mart]
    )
    return union_all([*reports, activities_report])


def _read_published_or_empty(lake: Lake, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing (e.g. first write blocked)."""
    table = lake.table(name)
    return (
        table.read()
        if table.exists
        else table.scan([], struct(event_timestamp=TIMESTAMP))
    )
