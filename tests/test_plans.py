"""Tests for query plan properties that matter at scale but are not visible in small results."""

import pytest
from pyspark.sql.functions import col, when

from eventlake.jobs import get_all_jobs
from eventlake.operators.joins import skew_safe_lookup
from eventlake.plans.gold.engagement import email_engagement
from eventlake.sources.bronze import next_increment
from eventlake.sources.lake import Lake


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "cart_conversion",
        "views_without_order",
        "purchase_funnel",
        "revenue_spikes",
        "cumulative_revenue",
        "user_sessions",
        "rolling_features",
        "union_ingest_paths",
        "dead_letter_report",
        "ab_test",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample, plan_of, job):
    plan = plan_of(get_all_jobs()[job](spark, sample))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoop", "EvalPython")
        if node in plan
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, plan_of):
    plan = plan_of(get_all_jobs()["revenue_by_category"](spark, sample))
    assert "EqualTo(status,placed)" in plan
    assert (
        "struct<category:string,amount:double,status:string,event_time:timestamp>"
        in plan
    )


def test_incremental_filter_is_pushed_down_to_scan(spark, sample, out, plan_of):
    lake = Lake(spark, sample, out)
    target = lake.table("target")
    leads = lake.bronze_table("leads_raw")
    target.overwrite(
        spark.range(1), **next_increment(target, leads, until="2025-04-01").bookmarks
    )
    assert "GreaterThan(_ingested_at," in plan_of(
        next_increment(target, leads).rows["leads_raw"]
    )


def test_payload_is_parsed_once_for_all_field_validations(spark, sample, plan_of):
    assert (
        plan_of(get_all_jobs()["union_ingest_paths"](spark, sample)).count("parseJson(")
        == 1
    )


def test_top_products_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert "Partial" in plan_of(
        get_all_jobs()["trending_products"](spark, sample), "simple"
    )


def test_engagement_scans_once_and_shuffles_twice(spark, sample, plan_of):
    plan = plan_of(
        email_engagement(Lake(spark, sample).read("email_events_raw")), "simple"
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


@pytest.fixture
def tiny_skew_limits(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_splits_skewed_partition(spark, tiny_skew_limits, plan_of, how):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    df = spark.range(0, 90_000, numPartitions=8).select(skewed_key.alias("key"), "id")
    joined_df = skew_safe_lookup(df, df.groupBy("key").count(), "key", how)
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df, "simple")
