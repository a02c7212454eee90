"""The daily model cycle: update Gold, extend the feature mart, retrain on it and score leads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventlake.plans.gold.activities import draft_activities
from eventlake.plans.gold.events import read_bronze_events
from eventlake.plans.gold.leads import draft_current_leads
from eventlake.plans.marts.feature_days import (
    RECENCY,
    get_partition_range,
    extend_feature_mart,
    with_conversions,
)
from eventlake.plans.models import training
from eventlake.plans.models.behaviour import HORIZON, feature_exprs_for_idle_time
from eventlake.session import cached, run_concurrently
from eventlake.sources.lake import Lake
from eventlake.sources.layout import daily_layout
from eventlake.sources.tables import publish

MODEL_NAME = "daily_propensity"
CURRENT_SCORES = "marts/current_lead_scores"


def train_from_feature_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[str] = ("2025-03-30", "2025-03-31", "2025-04-01"),
    first_day: str = "2025-02-01",
) -> DataFrame:
    """For each run date, extend the feature mart, retrain on that mart only, and publish scores.

    A run trains on all days whose 30-day label window has closed, using only data available at the
    start of the run date. Dates already processed are skipped. External consumers can read one row
    of features and score per lead from ``marts/current_lead_scores``. Returns the scores for
    ``run_dates`` along with each lead's actual conversion outcome (handover to sales).
    """
    lake = Lake(spark, data_dir, out_dir)
    history = lake.table("marts/daily_lead_scores", daily_layout("run_date"))
    for run_date in sorted(run_dates):
        if run_date > history.bookmark("through", ""):
            scores = _run_daily_cycle(
                lake, date.fromisoformat(first_day), date.fromisoformat(run_date)
            )
            history_rows = scores.select(
                "run_date", "lead_id", RECENCY, "n_examples", "score"
            )
            history.replace((), history_rows, through=run_date)
    scores = history.read(
        {history.layout.containing(run_date) for run_date in run_dates}
    )
    labelled = with_conversions(scores, read_bronze_events(lake), "run_date")
    return labelled.select(
        "run_date", "lead_id", RECENCY, "converted", "n_examples", "score"
    )


def _run_daily_cycle(lake: Lake, first_day: date, run_date: date) -> DataFrame:
    merges = [
        lambda: publish(draft_activities(lake, str(run_date))),
        lambda: publish(draft_current_leads(lake, str(run_date))),
    ]
    run_concurrently(lake.spark, merges)
    mart = extend_feature_mart(lake, first_day, run_date)
    last_labelled_day = run_date - HORIZON

    features = feature_exprs_for_idle_time(col(RECENCY) / HORIZON.days)
    metadata = {
        "run_date": run_date,
        "trained_from": first_day,
        "trained_through": last_labelled_day,
    }
    with cached(
        mart.read(get_partition_range(mart, first_day, last_labelled_day))
    ) as examples:
        model = training.train(
            lake, MODEL_NAME, examples, "converted", features, **metadata
        )
        # Labels for the run date are not available for a month, so record training-set metrics.
        training.record_evaluation(
            lake, MODEL_NAME, model, model.score(examples, features), "converted"
        )

    scored = model.score(
        mart.read(get_partition_range(mart, run_date, run_date)), features
    )
    scored = scored.withColumnRenamed("feature_date", "run_date")
    current_scores = lake.table(CURRENT_SCORES)
    current_scores.overwrite(
        scored.withColumn("n_examples", lit(model.n_examples).cast("bigint"))
    )
    current_scores.list_folders()
    return current_scores.read()
