"""The Gold program and campaign tables, and the program > campaign > variant hierarchy."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat_ws,
    explode_outer,
    lit,
)

from eventlake.operators.expectations import validate_unique_key
from eventlake.plans.gold.records import current
from eventlake.session import run_concurrently
from eventlake.sources.bronze import Increment, next_increment
from eventlake.sources.lake import Lake
from eventlake.sources.tables import StagedWrite, publish

CAMPAIGNS = "gold/campaigns"
CAMPAIGN_FIELDS = (
    "event_timestamp",
    "program_id",
    "campaign_name",
    "variants",
    "control_variant",
)
PATH_SEPARATOR = " > "


def build_gold_campaigns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the current programs and campaigns, and return the variant hierarchy."""
    lake = Lake(spark, data_dir, out_dir)
    staged_writes = draft_campaigns(lake)
    if staged_writes:
        validate_unique_key(
            staged_writes[-1].read(), ["campaign_id", "variant"], nullable=["variant"]
        )
    publish(staged_writes)
    return lake.output("gold/campaign_variants")


def campaign_increment(lake: Lake, until: str | None) -> Increment:
    sources = [lake.bronze_table(name) for name in ("campaigns_raw", "programs_raw")]
    return next_increment(lake.table(CAMPAIGNS), *sources, until=until)


def draft_campaigns(lake: Lake, until: str | None = None) -> list[StagedWrite]:
    """Stage the merge of the entire next increment, if there is one."""
    increment = campaign_increment(lake, until)
    if increment.is_idle:
        return []
    return draft_snapshots(lake, increment.rows["campaigns_raw"], increment)


def draft_snapshots(
    lake: Lake, snapshots: DataFrame, increment: Increment
) -> list[StagedWrite]:
    """Stage the program, campaign and variant tables with the new snapshots applied.

    The tables are small, so they are rebuilt in full.
    """
    if lake.table(CAMPAIGNS).exists:
        existing_df = lake.output(CAMPAIGNS).withColumnRenamed(
            "campaign_id", "source_id"
        )
        snapshots = snapshots.unionByName(existing_df, allowMissingColumns=True)
    programs = increment.so_far("programs_raw")
    campaigns = get_current_campaigns(snapshots, programs)
    dfs_by_table = {
        "gold/programs": get_current_programs(programs),
        CAMPAIGNS: campaigns,
        "gold/campaign_variants": variants(campaigns),
    }
    write_tasks = [
        partial(lake.table(name).draft, df, **increment.bookmarks)
        for name, df in dfs_by_table.items()
    ]
    return run_concurrently(lake.spark, write_tasks)


def get_current_programs(programs: DataFrame) -> DataFrame:
    return current(programs, "program_name", "channel", id_as="program_id")


def get_current_campaigns(campaigns: DataFrame, programs: DataFrame) -> DataFrame:
    """Return the current record of each campaign, with its program name.

    ``is_orphan`` flags campaigns whose ``program_id`` is null or matches no program.
    """
    program_lookup_df = (
        get_current_programs(programs)
        .drop("channel")
        .withColumn("is_orphan", lit(False))
    )
    joined_df = current(campaigns, *CAMPAIGN_FIELDS, id_as="campaign_id").join(
        program_lookup_df, "program_id", "left"
    )
    return joined_df.fillna({"is_orphan": True})


def read_bronze_campaigns(lake: Lake) -> DataFrame:
    return get_current_campaigns(
        lake.bronze("campaigns_raw"), lake.bronze("programs_raw")
    )


def variants(campaigns: DataFrame) -> DataFrame:
    """Explode campaigns into one row per variant, keeping a single row for those with none."""
    variant_label = explode_outer(array_distinct(array_compact("variants")))
    is_control = (col("variant") == col("control_variant")).eqNullSafe(True)
    hierarchy_path = concat_ws(
        PATH_SEPARATOR, "program_name", "campaign_name", "variant"
    )
    return campaigns.withColumn("variant", variant_label).select(
        "campaign_id",
        "variant",
        "program_id",
        "program_name",
        "campaign_name",
        is_control.alias("is_control"),
        "is_orphan",
        hierarchy_path.alias("hierarchy_path"),
    )
