"""Jobs that train a model on one period and score the leads for the next.

Training features are computed one horizon before the cutoff and labels come from that horizon,
so no data at or after the cutoff can leak into a score. Outcomes after the cutoff are joined
only for evaluation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventlake.functions.times import timestamp_literal
from eventlake.plans.gold.events import (
    before,
    read_bronze_events,
    is_engagement,
    is_type,
)
from eventlake.plans.marts.live_features import read_event_streams, maintain_lead_totals
from eventlake.plans.models import training
from eventlake.plans.models.behaviour import (
    HORIZON,
    aggregate_behaviour,
    behaviour_aggregates,
    model_feature_exprs,
    subtract_horizon,
    with_outcome_label,
)
from eventlake.sources.lake import Lake
from eventlake.streaming.runner import CATCH_UP, TriggerConfig

CUTOFF = "2025-04-01"


def lead_propensity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Score each lead's probability of being handed to sales within 30 days of the cutoff."""
    lake = Lake(spark, data_dir, out_dir)
    events = read_bronze_events(lake)

    def build_examples(as_of: str) -> DataFrame:
        snapshots = before(lake.bronze("leads_raw"), as_of)
        leads = snapshots.select(col("source_id").alias("lead_id")).distinct()
        lead_totals = leads.join(aggregate_behaviour(events, as_of), "lead_id", "left")
        return with_outcome_label(
            lead_totals, _read_crm_syncs(lake), as_of, "converted"
        )

    return _train_and_score(
        lake, "lead_propensity", build_examples, "converted", cutoff
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Score the probability that a lead who engaged in the last 30 days will not in the next 30."""
    lake = Lake(spark, data_dir, out_dir)
    events = read_bronze_events(lake)

    def build_examples(as_of: str) -> DataFrame:
        is_engaged = col("last_engagement_at") >= timestamp_literal(as_of) - lit(
            HORIZON
        )
        engaged = aggregate_behaviour(events, as_of).filter(is_engaged)
        labelled = with_outcome_label(
            engaged, events.filter(is_engagement()), as_of, "stayed"
        )
        return labelled.withColumn("churned", ~col("stayed"))

    return _train_and_score(lake, "churn", build_examples, "churned", cutoff)


def stream_lead_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
    train_until: str = "2025-03-02",
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Maintain each lead's propensity score as of the cutoff, rescoring as its events arrive.

    The model is trained once, on rows before ``train_until``, and is reused after a restart.
    """
    lake = Lake(spark, data_dir, out_dir)
    model = training.load(lake, "live_propensity")
    if model is None:
        as_of = subtract_horizon(train_until)
        totals = aggregate_behaviour(read_bronze_events(lake), as_of)
        examples = with_outcome_label(totals, _read_crm_syncs(lake), as_of, "converted")
        features = model_feature_exprs(as_of)
        model = training.train(
            lake, "live_propensity", examples, "converted", features, as_of=as_of
        )

    events = before(read_event_streams(lake, trigger), cutoff)
    rescore = partial(model.score, inputs=model_feature_exprs(cutoff))
    scores = maintain_lead_totals(
        lake, "live_scores", events, behaviour_aggregates(cutoff), trigger, rescore
    )
    labelled = with_outcome_label(scores, _read_crm_syncs(lake), cutoff, "converted")
    return labelled.select("lead_id", "n_events", "converted", "score")


def _train_and_score(
    lake: Lake,
    name: str,
    build_examples: Callable[[str], DataFrame],
    label: str,
    cutoff: str,
) -> DataFrame:
    train_as_of = subtract_horizon(cutoff)
    features = model_feature_exprs(train_as_of)
    model = training.train(
        lake, name, build_examples(train_as_of), label, features, as_of=train_as_of
    )
    scored = model.score(build_examples(cutoff), model_feature_exprs(cutoff)).select(
        "lead_id", label, "score"
    )
    scores = lake.publish(f"marts/{name}_scores", scored)
    training.record_evaluation(lake, name, model, scores, label)
    return scores


def _read_crm_syncs(lake: Lake) -> DataFrame:
    return lake.bronze("activities_raw").filter(is_type("crm_sync"))
