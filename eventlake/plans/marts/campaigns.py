"""Performance metrics and A/B tests for campaigns and their variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    grouping,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from eventlake.plans.gold.engagement import (
    ENGAGEMENT,
    draft_engagement,
    email_engagement,
)
from eventlake.plans.gold.records import current
from eventlake.plans.marts.counting import CountingMart
from eventlake.sources.lake import Lake
from eventlake.sources.layout import daily_layout
from eventlake.sources.tables import publish

ROLLUP_LEVELS = ("program_id", "campaign_id", "variant")
VARIANT_KEY = ["campaign_id", "variant"]


def campaign_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish sends, opens, clicks and their rates per variant, campaign, program and in total."""
    lake = Lake(spark, data_dir, out_dir)
    return lake.publish(
        "marts/campaign_performance", performance(*_build_inputs_from_bronze(lake))
    )


def performance(counts: DataFrame, campaigns: DataFrame) -> DataFrame:
    variants = counts.join(
        campaigns.select("campaign_id", "program_id"), "campaign_id", "left"
    )
    level = (
        when(grouping("variant") == 0, "variant")
        .when(grouping("campaign_id") == 0, "campaign")
        .when(grouping("program_id") == 0, "program")
        .otherwise("total")
    )
    totals = variants.rollup(*ROLLUP_LEVELS).agg(
        level.alias("hierarchy_level"),
        *[F.sum(name).alias(name) for name in ("sent", "opened", "clicked")],
    )
    return totals.select(
        "hierarchy_level",
        *ROLLUP_LEVELS,
        "sent",
        "opened",
        "clicked",
        (col("opened") / col("sent")).alias("open_rate"),
        (col("clicked") / col("sent")).alias("click_rate"),
    )


def ab_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each variant's click rate, with its lift and pooled z-score against the control."""
    return variant_tests(*_build_inputs_from_bronze(Lake(spark, data_dir, out_dir)))


def variant_tests(counts: DataFrame, campaigns: DataFrame) -> DataFrame:
    controls = campaigns.select("campaign_id", "control_variant")
    variants = counts.dropna(subset=VARIANT_KEY).join(controls, "campaign_id", "left")
    is_control = col("variant").eqNullSafe(col("control_variant"))
    campaign_window = Window.partitionBy("campaign_id")
    control_counts = F.max(when(is_control, struct("sent", "clicked"))).over(
        campaign_window
    )
    with_control = variants.withColumn("control", when(~is_control, control_counts))

    sent, clicked = col("sent"), col("clicked")
    control_sent = col("control.sent")
    control_clicked = col("control.clicked")
    rate = clicked / sent
    control_rate = control_clicked / control_sent
    pooled_rate = (clicked + control_clicked) / (sent + control_sent)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / sent + 1 / control_sent)
    )
    return with_control.select(
        "campaign_id",
        "variant",
        is_control.alias("is_control"),
        "sent",
        "clicked",
        rate.alias("click_rate"),
        (try_divide(rate, control_rate) - 1).alias("lift"),
        try_divide(rate - control_rate, standard_error).alias("z_score"),
    )


def refresh_engagement_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_load_cutoff: str = "2025-04-30",
) -> DataFrame:
    """Incrementally refresh the daily engagement mart with Gold changes from new email events.

    If the mart does not exist, it is bootstrapped from rows loaded before ``initial_load_cutoff``.
    Only days with changed counts are overwritten, and each refresh is logged with a timestamp.
    """
    lake = Lake(spark, data_dir, out_dir)
    mart = engagement_mart(lake)
    if not mart.table().exists:
        publish(draft_engagement(lake, initial_load_cutoff))
        mart.refresh()
    publish(draft_engagement(lake))
    return mart.refresh()


def engagement_mart(lake: Lake) -> CountingMart:
    """Return the mart of sent, opened and clicked counts per send date and campaign."""
    name = "marts/daily_engagement"
    key = ["send_date", "campaign_id"]
    layout = daily_layout("send_date")
    return CountingMart(
        lake, name, ENGAGEMENT, key, _with_send_date, _outcome_conditions(), layout
    )


def variant_mart(lake: Lake) -> CountingMart:
    """Return the mart of engagement counts per campaign and variant, used for rates and A/B tests."""
    name = "marts/variant_engagement"
    return CountingMart(
        lake, name, ENGAGEMENT, VARIANT_KEY, lambda sends: sends, _outcome_conditions()
    )


def daily_engagement(engagement: DataFrame) -> DataFrame:
    """Compute the daily engagement mart's rows directly from the given sends."""
    return (
        _with_send_date(engagement)
        .groupBy("send_date", "campaign_id")
        .agg(*_outcome_counts())
    )


def _with_send_date(engagement: DataFrame) -> DataFrame:
    return engagement.withColumn("send_date", to_date("sent_at"))


def _build_inputs_from_bronze(lake: Lake) -> Sequence[DataFrame]:
    """Build the variant counts and current campaigns from Bronze, for standalone report runs."""
    campaigns = current(
        lake.bronze("campaigns_raw"),
        "program_id",
        "control_variant",
        id_as="campaign_id",
    )
    sends = email_engagement(lake.bronze("email_events_raw"))
    return sends.groupBy(VARIANT_KEY).agg(*_outcome_counts()), campaigns


def _outcome_conditions() -> dict[str, Column]:
    return {
        "sent": lit(True),
        "opened": col("n_opens") > 0,
        "clicked": col("n_clicks") > 0,
    }


def _outcome_counts() -> list[Column]:
    return [
        count_if(condition).alias(name)
        for name, condition in _outcome_conditions().items()
    ]
