"""Compare each deterministic batch job with its reference SQL query on the sample tables."""

import pytest

from eventlake.jobs import get_all_jobs
from tests.support import assert_matches_sql

JOBS = get_all_jobs()

# Jobs whose reference SQL query has the same name as the job.
JOBS_WITH_SAME_SQL_NAME = [
    "revenue_by_category",
    "pageviews_by_category",
    "cart_add_remove",
    "product_order_counts",
    "trending_products",
    "top_products",
    "unique_buyers",
    "cumulative_revenue",
    "lifetime_spend",
    "cart_conversion",
    "views_without_order",
    "user_sessions",
    "cart_conversion_rate",
    "purchase_funnel",
    "traffic_vs_conversion",
    "revenue_spikes",
    "cart_remove_ratio",
    "event_mix",
    "campaign_performance",
    "lead_funnel",
    "lead_context",
    "campaign_context",
]

SQL_NAME_BY_JOB = {name: name for name in JOBS_WITH_SAME_SQL_NAME} | {
    "backfill_shop_metrics": "hourly_products",
    "result_changelog": "best_seller_changes",
    "verify_signatures": "signature_verdicts",
    "validate_webhooks": "callback_errors",
    "dead_letter_report": "dead_letter_depths",
    "schema_drift_report": "callback_drift",
    "union_ingest_paths": "events_of_both_paths",
    "reconcile_ingest_paths": "path_reconciliation",
    "ingest_backlog": "topic_backlog",
    "resolve_identity_exact": "persons_by_contact",
    "match_leads_fuzzy": "fuzzy_matches",
    "build_gold_leads": "merged_persons",
    "canonicalize_leads": "canonical_leads",
    "build_gold_campaigns": "campaign_variants",
    "check_expectations": "expectation_report",
    "ab_test": "variant_tests",
    "build_feature_table": "lead_features",
    "build_training_set": "training_set",
    "enrich_leads": "enriched_leads",
    "investigate_anomalies": "anomaly_findings",
    "team_row_extract": "territory_extracts",
    "team_column_extract": "masked_extracts",
}

# Jobs that sort rows within each key and therefore have an alternative plan for skewed keys.
ORDER_DEPENDENT_JOBS = {
    "late_event_audit": "late_event_audit",
    "attribute_email_events": "attributed_events",
    "build_email_engagement": "email_engagement",
    "build_lead_journey": "lead_journey",
    "person_journey": "person_journey",
    "stage_durations": "stage_durations",
    "lead_score_crossings": "score_crossings",
    "build_company_history": "company_history",
    "merge_lead_history": "lead_history",
    "flatten_activities": "flat_activities",
    "rolling_features": "rolling_counts",
}


@pytest.mark.parametrize(("job", "name"), ORDER_DEPENDENT_JOBS.items())
def test_splitting_skewed_keys_preserves_results(spark, sample, sliced, job, name):
    assert_matches_sql(JOBS[job](spark, sample), name, sample)
