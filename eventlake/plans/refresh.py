"""End-to-end pipelines: merge Bronze increments into Gold, then build the marts from Gold only."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from eventlake.plans.gold.activities import activities_table, draft_activities
from eventlake.plans.gold.campaigns import draft_campaigns
from eventlake.plans.gold.engagement import SEND_KEY, draft_engagement, engagement_table
from eventlake.plans.gold.events import EVENT_KEY, is_type
from eventlake.plans.gold.journeys import draft_journeys
from eventlake.plans.gold.leads import draft_current_leads
from eventlake.plans.gold.persons import draft_persons
from eventlake.plans.ingest.webhooks import load_callbacks
from eventlake.plans.marts import campaigns, serving
from eventlake.plans.marts.following import SummaryRegistry
from eventlake.plans.marts.freshness import REFRESH_LOG, report_freshness_from_log
from eventlake.plans.steps import GOLD, MART, RetryPolicy, Step, checked_step, run_steps
from eventlake.session import run_concurrently, union_all
from eventlake.sources.lake import Lake
from eventlake.sources.layout import daily_layout
from eventlake.sources.tables import StagedWrite, publish
from eventlake.streaming.runner import CATCH_UP, TriggerConfig

SERVED_MARTS = (
    "variant_engagement",
    "campaign_performance",
    "lead_funnel",
    "ab_test",
    "lead_features",
    "person_context",
    "campaign_context",
)
CORE_CONTEXT_COLUMNS = (
    "person_id",
    "lead_ids",
    "n_events",
    "last_engagement_at",
    "n_sends",
    "n_clicked",
    "clicked_programs",
)


@dataclass(frozen=True)
class Mart:
    """A mart's staging function (``draft``), upstream tables (``reads``) and unique ``key``."""

    draft: Callable[[], Sequence[StagedWrite]]
    reads: Sequence[str]
    key: Sequence[str]


def run_scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str | None = None,
    strict: bool = False,
    constraints: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Refresh the Gold tables, then the marts, and return the per-table refresh log.

    A table is published only after its key is validated. A step that exhausts its retries records
    an alert and blocks its downstream marts; with ``strict``, an error is also raised.
    Features are computed at ``as_of`` (default: now). ``constraints`` maps tables, such as
    ``gold/leads``, to SQL check constraints enforced on all subsequent writes.
    """
    lake = Lake(spark, data_dir, out_dir, constraints)
    mart_phases = build_mart_phases(lake, ["daily_engagement", "lead_features"], as_of)
    return run_steps(lake, [*build_gold_phases(lake), *mart_phases], strict=strict)


def run_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    earlier_runs: Sequence[str] = ("2025-04-01", "2025-04-30"),
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Merge Bronze into Gold incrementally and return a person funnel snapshot for each run.

    Each timestamp in ``earlier_runs`` limits one run to the rows loaded before it. A final run
    processes all remaining rows.
    """
    lake = Lake(spark, data_dir, out_dir)
    funnels = []
    for run_no, until in enumerate([*earlier_runs, None], start=1):
        phases = [
            *build_gold_phases(lake, until),
            *build_mart_phases(lake, ["person_funnel"]),
        ]
        run_steps(lake, phases, retries, strict=True)
        funnels.append(
            lake.output("marts/person_funnel").select(lit(run_no).alias("run_no"), "*")
        )
    return union_all(funnels)


def serve_from_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Refresh Gold, then build the reports, features and agent context from Gold only.

    Returns the core columns of the person context mart.
    """
    lake = Lake(spark, data_dir, out_dir)
    run_steps(
        lake,
        [*build_gold_phases(lake), *build_mart_phases(lake, SERVED_MARTS, as_of)],
        strict=True,
    )
    return lake.output("marts/person_context").select(*CORE_CONTEXT_COLUMNS)


def stream_topics_to_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Stream callbacks through their topics, Bronze and Gold into the daily campaign mart.

    Each layer processes only upstream changes and checkpoints its own progress, so it catches up
    after a failure. Every refresh is logged, and freshness is reported from that log.
    """
    lake = Lake(spark, data_dir, out_dir)
    mart_step = checked_step(
        lake,
        MART,
        "campaign_days",
        partial(_draft_campaign_days, lake),
        key=["event_date", "campaign_id"],
        nullable=["campaign_id"],
        reads=["activities", "email_engagement"],
        counted=False,
    )

    def refresh(appended_only: bool) -> None:
        gold_steps = _build_event_steps(
            lake, counted=False, appended_only=appended_only
        )
        run_steps(lake, [gold_steps, [mart_step]], retries, strict=True)
        report_freshness_from_log(lake, lake.output(REFRESH_LOG))

    refresh(appended_only=False)
    load_callbacks(
        lake, trigger, partial(refresh, appended_only=True), needs_topic=True
    )
    return lake.output("marts/campaign_days")


def build_gold_phases(lake: Lake, until: str | None = None) -> list[list[Step]]:
    """Build the phases that merge rows loaded since the last run and before ``until`` into Gold."""

    def build_step(
        table: str, stage_fn: Callable[..., Sequence[StagedWrite]], *key: str
    ) -> Step:
        return checked_step(lake, GOLD, table, partial(stage_fn, lake, until), key)

    merge_steps = [
        build_step("leads", _draft_leads, "person_id"),
        build_step("campaigns", draft_campaigns, "campaign_id"),
        build_step("lead_journey", draft_journeys, "lead_id", "seq"),
        *_build_event_steps(lake, until=until),
    ]
    # The campaigns step also publishes the programs table, so this step only counts its rows.
    programs_step = Step(
        "programs", GOLD, lambda: lake.output("gold/programs").count(), ["campaigns"]
    )
    return [merge_steps, [programs_step]]


def build_mart_phases(
    lake: Lake, names: Sequence[str], as_of: str | None = None
) -> list[list[Step]]:
    """Build the phases that refresh the named marts from Gold.

    Every mart consumes Gold changes incrementally, either directly or through shared summaries.
    The campaign reports are derived from the per-variant counts. Features are computed at
    ``as_of`` (default: now).
    """
    summaries = SummaryRegistry(lake)
    feature_time = as_of or datetime.now(timezone.utc).isoformat()
    daily_mart = campaigns.engagement_mart(lake)
    variant_mart = campaigns.variant_mart(lake)
    event_deps = ["activities"]
    send_deps = ["email_engagement"]
    person_deps = ["leads", "activities"]

    def build_serving_mart(
        stage_fn: Callable[..., list[StagedWrite]], deps: Sequence[str], *key: str
    ) -> Mart:
        return Mart(partial(stage_fn, summaries), deps, key)

    def build_report_mart(
        name: str, build_report: Callable[..., DataFrame], *key: str
    ) -> Mart:
        def stage_report() -> list[StagedWrite]:
            report_df = build_report(
                lake.output(variant_mart.name), lake.output("gold/campaigns")
            )
            return [lake.table(f"marts/{name}").draft(report_df)]

        return Mart(stage_report, ["variant_engagement", "campaigns"], key)

    stage_features = partial(serving.draft_person_features, as_of=feature_time)
    base_marts = {
        "daily_engagement": Mart(daily_mart.draft_sync, send_deps, daily_mart.key),
        "variant_engagement": Mart(
            variant_mart.draft_sync, send_deps, variant_mart.key
        ),
        "lead_funnel": build_serving_mart(
            serving.draft_lead_funnel, event_deps, "as_of", "stage"
        ),
        "person_funnel": build_serving_mart(
            serving.draft_person_funnel, person_deps, "stage"
        ),
        "lead_features": build_serving_mart(stage_features, person_deps, "person_id"),
        "person_context": build_serving_mart(
            serving.draft_person_context,
            [*person_deps, *send_deps, "campaigns"],
            "person_id",
        ),
        "campaign_context": build_serving_mart(
            serving.draft_campaign_context,
            [*event_deps, *send_deps, "campaigns"],
            "campaign_id",
        ),
    }
    report_marts = {
        "campaign_performance": build_report_mart(
            "campaign_performance",
            campaigns.performance,
            "hierarchy_level",
            *campaigns.ROLLUP_LEVELS,
        ),
        "ab_test": build_report_mart(
            "ab_test", campaigns.variant_tests, *campaigns.VARIANT_KEY
        ),
    }

    # Sends with a null program, campaign or variant form their own groups, so allow null keys.
    build_step = partial(checked_step, lake, MART, nullable=campaigns.ROLLUP_LEVELS)
    return [
        [
            build_step(name, mart.draft, mart.key, reads=mart.reads)
            for name, mart in phase.items()
            if name in names
        ]
        for phase in (base_marts, report_marts)
    ]


def _draft_leads(lake: Lake, until: str | None) -> list[StagedWrite]:
    """Stage the persons merge while concurrently publishing each lead's current record."""
    merges = [
        lambda: draft_persons(lake, until),
        lambda: publish(draft_current_leads(lake, until)),
    ]
    return run_concurrently(lake.spark, merges)[0]


def _build_event_steps(
    lake: Lake, counted: bool = True, **increment_options
) -> list[Step]:
    stage_activities = partial(draft_activities, lake, **increment_options)
    stage_engagement = partial(draft_engagement, lake, **increment_options)
    return [
        checked_step(
            lake, GOLD, "activities", stage_activities, EVENT_KEY, counted=counted
        ),
        checked_step(
            lake, GOLD, "email_engagement", stage_engagement, SEND_KEY, counted=counted
        ),
    ]


def _draft_campaign_days(lake: Lake) -> list[StagedWrite]:
    """Stage sends, opens, clicks and form fills per campaign for the days that changed in Gold."""
    mart = lake.table("marts/campaign_days", daily_layout("event_date"))
    sources = {
        "activities": activities_table(lake),
        "engagement": engagement_table(lake),
    }
    changed_days = set().union(
        *[
            table.changed_since(mart.bookmark(name, 0))
            for name, table in sources.items()
        ]
    )
    if mart.exists and not changed_days:
        return []
    sends = campaigns.daily_engagement(sources["engagement"].read(changed_days))
    form_fills = (
        sources["activities"]
        .read(changed_days)
        .filter((col("origin") == "activity") & is_type("form_fill"))
    )
    form_fills = form_fills.select(
        to_date("event_timestamp").alias("send_date"),
        "campaign_id",
        lit(1).alias("form_fills"),
    )
    metric_cols = ["sent", "opened", "clicked", "form_fills"]
    daily = union_all([sends, form_fills]).groupBy(
        col("send_date").alias("event_date"), "campaign_id"
    )
    daily = daily.agg(*[F.sum(name).alias(name) for name in metric_cols]).fillna(
        0, metric_cols
    )
    source_versions = {name: table.version.number for name, table in sources.items()}
    return [mart.draft_replacement(changed_days, daily, **source_versions)]
