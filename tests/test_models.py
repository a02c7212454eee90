"""Tests for out-of-time model performance and for data leakage past the cutoff."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eventlake.plans.gold.activities import draft_activities
from eventlake.plans.gold.events import read_bronze_events
from eventlake.plans.gold.leads import draft_current_leads
from eventlake.plans.marts.feature_days import extend_feature_mart
from eventlake.plans.models import daily_cycle, scores, training
from eventlake.plans.models.behaviour import aggregate_behaviour, model_feature_exprs
from eventlake.sources.lake import Lake
from eventlake.sources.tables import publish
from eventlake.streaming.runner import TriggerConfig
from tests.support import (
    assert_matches_sql,
    day,
    event,
    lead,
    read_published_rows,
    count_rows_per_file,
    collect_sorted,
)

EVENT_TABLES = ["activities_raw", "email_events_raw"]


def area_under_roc(scored_df, label_col: str) -> float:
    rows = collect_sorted(scored_df, label_col, "score")
    assert all(0 <= score <= 1 for _, score in rows)
    positives, negatives = [
        [score for label, score in rows if label is target_class]
        for target_class in (True, False)
    ]
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / (len(positives) * len(negatives))


@pytest.mark.parametrize(
    ("job", "model", "label", "labels", "least_area"),
    [
        (
            scores.lead_propensity,
            "lead_propensity",
            "converted",
            "propensity_labels",
            0.70,
        ),
        (scores.churn_prediction, "churn", "churned", "churn_labels", 0.60),
    ],
)
def test_scores_meet_minimum_auc_without_data_leakage(
    spark, larger_sample, tables, out, job, model, label, labels, least_area
):
    result = job(spark, larger_sample, out)
    assert_matches_sql(result.drop("score"), labels, larger_sample)
    auc = area_under_roc(result, label)
    assert auc >= least_area
    evaluation = (
        Lake(spark, larger_sample, out)
        .table(f"models/{model}/evaluations")
        .read()
        .first()
    )
    assert evaluation.area_under_roc == pytest.approx(auc, abs=0.005)

    # Dropping rows at or after the cutoff and duplicating the rest must not change the scores.
    for table_name in ["leads_raw", *EVENT_TABLES] * 2:
        arrow_table = pq.read_table(f"{larger_sample}/{table_name}.parquet")
        tables.add_arrow(
            table_name,
            arrow_table.filter(
                pc.less(
                    pc.strftime(arrow_table["event_timestamp"], "%Y-%m-%d"),
                    scores.CUTOFF,
                )
            ),
        )
    assert collect_sorted(
        job(spark, tables.path), "lead_id", "score"
    ) == collect_sorted(result, "lead_id", "score")


def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, larger_sample, tables, out
):
    for shard in range(2):
        tables.add_share(larger_sample, EVENT_TABLES, shard, of=2)
    result = scores.stream_lead_scoring(
        spark, tables.path, out, TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(result.drop("score"), "streamed_lead_labels", larger_sample)
    assert area_under_roc(result, "converted") >= 0.70

    lake = Lake(spark, tables.path, out)
    batch_scores_df = training.load(lake, "live_propensity").score(
        aggregate_behaviour(read_bronze_events(lake), scores.CUTOFF),
        model_feature_exprs(scores.CUTOFF),
    )
    assert dict(collect_sorted(result, "lead_id", "score")) == pytest.approx(
        dict(collect_sorted(batch_scores_df, "lead_id", "score")), abs=1e-6
    )


def test_lead_gets_default_score_without_training_data(spark, tables):
    tables.add("leads_raw", lead(1, day(80)))
    assert collect_sorted(scores.lead_propensity(spark, tables.path)) == [
        (1, False, 0.5)
    ]


def test_daily_cycle_trains_from_feature_mart_and_is_idempotent(
    spark, larger_sample, out
):
    result = daily_cycle.train_from_feature_mart(spark, larger_sample, out).cache()
    assert_matches_sql(result.drop("score"), "daily_scoring_rows", larger_sample)
    for run_date in ("2025-03-30", "2025-03-31", "2025-04-01"):
        assert (
            area_under_roc(result.filter(f"run_date = '{run_date}'"), "converted")
            >= 0.70
        )

    current_scores = read_published_rows(
        f"{out}/{daily_cycle.CURRENT_SCORES}", "lead_id", "score"
    )
    assert sorted(current_scores) == collect_sorted(
        result.filter(f"run_date = '{run_date}'"), "lead_id", "score"
    )
    lake = Lake(spark, larger_sample, out)
    assert len(lake.table("marts/lead_feature_days").version.touched) == 2
    assert lake.output("models/daily_propensity/evaluations").count() == 3
    assert len(list(Path(out, "models", "daily_propensity").glob("model-*"))) == 3

    row_counts_before = count_rows_per_file(out)
    daily_cycle.train_from_feature_mart(spark, larger_sample, out)
    assert count_rows_per_file(out) == row_counts_before


def test_feature_mart_is_point_in_time_correct_when_gold_has_newer_data(
    spark, tables, out
):
    tables.add("leads_raw", lead(1, day(0)), lead(2, day(0), _ingested_at=day(70)))
    tables.add(
        "activities_raw",
        event(1, day(1), "form_fill", _ingested_at=day(70.5)),
        event(2, day(40), "page_visit"),
        event(3, day(69), "crm_sync", _ingested_at=day(70.5)),
        event(4, day(71), "form_fill", _ingested_at=day(90)),
    )
    lake = Lake(spark, tables.path, out)
    publish(draft_activities(lake))
    publish(draft_current_leads(lake))
    for run_day in (70, 72):
        mart = extend_feature_mart(lake, day(40).date(), day(run_day).date())

    columns = [
        "lead_id",
        "days_since_last_engagement",
        "visits",
        "handovers",
        "converted",
    ]
    rows = collect_sorted(mart.read(), "feature_date", *columns)
    rows_by_day = {
        n: [row[1:] for row in rows if row[0] == day(n).date()]
        for n in (40, 41, 70, 71, 72)
    }
    assert rows_by_day == {
        40: [(1, None, 0, 0, False)],
        41: [(1, None, 1, 0, True)],
        70: [(1, None, 1, 0, None)],
        71: [(1, 70, 0, 1, None), (2, None, 0, 0, None)],
        72: [(1, 71, 0, 1, None), (2, None, 0, 0, None)],
    }
