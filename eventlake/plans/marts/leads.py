"""Reporting marts on leads and their activities."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from eventlake.functions.text import quoted
from eventlake.functions.times import timestamp_literal
from eventlake.operators.as_of import as_of_join, as_of_lookup
from eventlake.operators.joins import null_safe_join
from eventlake.plans.gold.dictionary import CODED_LEAD_FIELDS, canonicalize
from eventlake.plans.gold.events import (
    STAGES,
    read_bronze_events,
    filter_lead_events,
    stage,
)
from eventlake.plans.gold.leads import (
    CURRENT_LEADS,
    approve_columns,
    draft_current_leads,
)
from eventlake.plans.ingest.exports import load_lead_exports
from eventlake.plans.marts.counting import CountingMart
from eventlake.session import create_literal_df, union_all
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import RECORD_KEY
from eventlake.sources.tables import publish

REPORT_DATES = ("2025-02-01", "2025-03-01", "2025-04-01", "2025-05-01")


def refresh_lead_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_until: str = "2025-04-30",
) -> DataFrame:
    """Incrementally refresh the mart of lead counts per country, industry and status.

    The initial load uses the rows ingested before ``first_load_until``. After that, a changed lead
    is subtracted from its old group and added to its new one. Each refresh is logged with its time.
    """
    lake = Lake(spark, data_dir, out_dir)
    mart = lead_mart(lake)
    if not mart.table().exists:
        publish(draft_current_leads(lake, first_load_until))
        mart.refresh()
    publish(draft_current_leads(lake))
    return mart.refresh()


def promote_reviewed_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    approved: Sequence[str] = ("industry_code",),
) -> DataFrame:
    """Load lead exports, then promote the ``approved`` new columns to Gold and the lead mart.

    Columns pending review are listed in ``alerts/export_schema``. Approvals are persisted, so later
    merges also populate the column. Returns each lead with its approved columns and the mart's
    lead count for those values.
    """
    lake = Lake(spark, data_dir, out_dir)
    load_lead_exports(lake)
    publish(draft_current_leads(lake))
    lead_mart(lake).refresh()
    approve_columns(lake, approved)
    leads = lake.output(CURRENT_LEADS)
    mart = lead_mart(lake).refresh()

    values = struct(*map(quoted, approved)).alias("_values")
    group_counts = mart.groupBy(values).agg(F.sum("n_leads").alias("mart_leads"))
    joined = null_safe_join(
        leads.select(*RECORD_KEY, values), group_counts, ["_values"], "left"
    )
    return joined.select(*RECORD_KEY, "_values.*", "mart_leads")


def lead_funnel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dates: Sequence[str] = REPORT_DATES,
) -> DataFrame:
    """Publish the number of leads in each funnel stage at the start of each report date."""
    lake = Lake(spark, data_dir, out_dir)
    return lake.publish(
        "marts/lead_funnel", build_funnel_as_of(read_bronze_events(lake), dates)
    )


def build_funnel_as_of(
    events: DataFrame, dates: Sequence[str] = REPORT_DATES
) -> DataFrame:
    def stage_as_of(day: str) -> Column:
        max_stage = F.max(
            when(col("event_timestamp") < timestamp_literal(day), col("own_stage"))
        )
        return struct(
            lit(date.fromisoformat(day)).alias("as_of"), max_stage.alias("stage")
        )

    counts = (
        filter_lead_events(events)
        .withColumn("own_stage", stage())
        .groupBy("lead_id")
        .agg(array(*map(stage_as_of, dates)).alias("standings"))
        .select(inline("standings"))
        .groupBy("as_of", "stage")
        .agg(count("*").alias("n_leads"))
    )
    return build_funnel_rows(counts, dates)


def build_funnel_rows(counts: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Return one row per date and stage, with its lead count and share of that date's total."""
    key = ["as_of", "stage"]
    stages = range(max(STAGES.values()) + 1)
    grid = [(date.fromisoformat(day), stage_id) for day in dates for stage_id in stages]
    grid = create_literal_df(counts.sparkSession, key, grid)
    funnel = grid.join(counts, key, "left").fillna({"n_leads": 0})
    share = try_divide("n_leads", F.sum("n_leads").over(Window.partitionBy("as_of")))
    return funnel.withColumn("share", share)


def flatten_activities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every activity joined to its lead, campaign and program as of the event time."""
    lake = Lake(spark, data_dir, out_dir)
    time_col = "event_timestamp"

    def read_history(table: str, key: str, *columns: str) -> DataFrame:
        return lake.bronze(table).select(
            col("source_id").alias(key), time_col, *columns
        )

    activity_columns = [*RECORD_KEY, "activity_type", "lead_id", "campaign_id"]
    activities = lake.bronze("activities_raw").select(activity_columns)
    leads = read_history("leads_raw", "lead_id", "company", "lead_status")
    campaigns = read_history(
        "campaigns_raw", "campaign_id", "campaign_name", "program_id"
    )
    programs = read_history("programs_raw", "program_id", "program_name")

    key_distribution = union_all([activities, leads]).select("lead_id", *RECORD_KEY)
    flat = as_of_join(
        activities.distinct(),
        leads.distinct(),
        "lead_id",
        time_col,
        "lead",
        like=key_distribution,
    )
    flat = flat.select(*activity_columns, "lead.company", "lead.lead_status")
    flat = as_of_lookup(
        flat, campaigns.distinct(), "campaign_id", time_col, "campaign"
    ).select(*flat.columns, "campaign.campaign_name", "campaign.program_id")
    flat = as_of_lookup(
        flat, programs.distinct(), "program_id", time_col, "program"
    ).select(*flat.columns, "program.program_name")
    return lake.publish("marts/flat_activities", flat)


def lead_mart(lake: Lake) -> CountingMart:
    """Return the mart of current lead counts per country, industry, status and approved columns.

    A lead must be subtracted from the same group it was added to, so editing the data dictionary
    triggers a full recount.
    """
    dictionary = lake.read("data_dictionary")
    digest = dictionary.agg(bit_xor(xxhash64(*dictionary.columns))).first()[0]
    return CountingMart(
        lake,
        "marts/lead_counts",
        CURRENT_LEADS,
        key=[*CODED_LEAD_FIELDS, *lake.table(CURRENT_LEADS).bookmark("approved", [])],
        with_key=lambda leads: canonicalize(leads, dictionary, *CODED_LEAD_FIELDS),
        counts={"n_leads": lit(True)},
        definition=f"dictionary {digest}",
    )
