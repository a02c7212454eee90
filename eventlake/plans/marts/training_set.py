"""Daily point-in-time snapshots of leads, labelled with their conversion outcome."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, to_date

from eventlake.operators.daily import build_interval_deltas, build_daily_snapshots
from eventlake.plans.gold.events import (
    read_bronze_events,
    is_engagement,
    is_type,
    known_from_date,
    filter_lead_events,
    deduplicate_events,
)
from eventlake.session import union_all
from eventlake.sources.lake import Lake
from eventlake.sources.layout import daily_layout

RECENT_DAYS = 30
LABEL_DAYS = 30

# Aggregate function per column, applied within each day and then cumulatively across days.
_CUMULATIVE_AGGREGATES = {
    "snapshot": F.max,
    "engagements": F.sum,
    "engaged_on": F.max,
    "handovers": F.sum,
}


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: str = "2025-03-01",
    last_day: str = "2025-03-31",
) -> DataFrame:
    """Write a snapshot of every lead at the start of each day, labelled with whether it converted.

    Features use only rows whose event time and ingestion time both precede the snapshot, matching
    what a production model would have seen. A rerun overwrites only the requested days' partitions.
    """
    lake = Lake(spark, data_dir, out_dir)
    changes = _build_lead_changes(
        lake.bronze("leads_raw"), filter_lead_events(read_bronze_events(lake))
    )
    snapshots = _build_snapshots(
        changes, date.fromisoformat(first_day), date.fromisoformat(last_day)
    )
    table = lake.table("marts/training_set", daily_layout("snapshot_date"))
    partitions = range(
        table.layout.containing(first_day), table.layout.containing(last_day) + 1
    )
    return table.replace(partitions, snapshots).read()


def _build_lead_changes(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Return the changes per ``lead_id``, each effective from the start of its ``day``."""
    event_date = to_date("event_timestamp")

    statuses = leads.select(
        col("source_id").alias("lead_id"),
        known_from_date().alias("day"),
        struct("event_timestamp", "lead_status").alias("snapshot"),
    )
    engagements = deduplicate_events(
        events.filter(is_engagement()), "lead_id", "_ingested_at"
    ).select(
        "lead_id",
        build_interval_deltas(known_from_date(), event_date + RECENT_DAYS).alias(
            "day", "engagements"
        ),
        event_date.alias("engaged_on"),
    )
    handovers = events.filter(is_type("crm_sync")).select(
        "lead_id",
        build_interval_deltas(event_date - LABEL_DAYS + 1, event_date).alias(
            "day", "handovers"
        ),
    )
    return union_all([statuses, engagements, handovers])


def _build_snapshots(changes: DataFrame, first_day: date, last_day: date) -> DataFrame:
    snapshots = build_daily_snapshots(
        changes, "lead_id", _CUMULATIVE_AGGREGATES, first_day, last_day
    )
    known_leads = snapshots.filter(col("snapshot").isNotNull()).fillna(
        0, ["engagements", "handovers"]
    )
    return known_leads.withColumnRenamed("day", "snapshot_date").select(
        "snapshot_date",
        "lead_id",
        "snapshot.lead_status",
        col("engagements").alias("engagements_30d"),
        datediff("snapshot_date", "engaged_on").alias("days_since_last_engagement"),
        (col("handovers") > 0).alias("converted"),
    )
