"""Test generic operators against brute-force results on small random data with hot and null keys."""

import itertools
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from eventlake.operators import as_of, timelines
from eventlake.operators.changelog import build_changelog
from eventlake.operators.components import connected_components
from eventlake.operators.expectations import (
    ExpectationFailed,
    Rule,
    evaluate,
    validate_unique_key,
)
from eventlake.operators.intervals import flag_followed_by, interval_join
from eventlake.operators.near_match import find_one_edit_pairs
from eventlake.operators.ranking import compute_mean_and_median
from eventlake.operators.timelines import Timelines
from tests.support import at, collect_sorted


@pytest.fixture
def rng():
    return random.Random(7)


def random_timestamp(rng, range_seconds=3600):
    return at("1969-12-31 23:30") + timedelta(
        seconds=rng.randrange(0, range_seconds, 30)
    )


def random_skewed_key(rng):
    return rng.choice([1, 1, 1, 2, 3, rng.randrange(40), None])


@pytest.mark.parametrize("is_sliced", [False, True])
def test_running_window_functions(spark, rng, request, is_sliced):
    if is_sliced:
        request.getfixturevalue("sliced")
    rows = [
        (random_skewed_key(rng) or 0, n, rng.choice([None, None, rng.randrange(-9, 9)]))
        for n in range(400)
    ]
    df = spark.createDataFrame(rows, "key int, n int, value int")
    key_timelines = Timelines(df, ["key"], ["n"])
    value, n = col("value"), col("n")
    result = key_timelines.running(
        df,
        position=timelines.position(),
        total=timelines.total(value),
        highest=timelines.running_max(value),
        last_known=timelines.forward_fill(value),
        previous=timelines.previous(n),
        following=timelines.next_value(n),
    )

    expected = []
    for _, group in itertools.groupby(
        sorted(rows, key=lambda row: row[:2]), lambda row: row[0]
    ):
        group_rows = list(group)
        neighbours = [None, *[row[1] for row in group_rows], None]
        for index, row in enumerate(group_rows):
            non_null = [
                value for _, _, value in group_rows[: index + 1] if value is not None
            ]
            aggregates = (
                sum(non_null),
                max(non_null, default=None),
                non_null[-1] if non_null else None,
            )
            expected.append(
                (*row, index + 1, *aggregates, neighbours[index], neighbours[index + 2])
            )
    assert bool(key_timelines.cuts) == is_sliced
    assert collect_sorted(result) == expected


def test_hot_key_is_sliced_evenly_with_identical_timestamps(spark):
    df = spark.range(600_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key"),
        lit(0).alias("time"),
        "id",
    )
    key_timelines = Timelines(df, ["key"], ["time", "id"])
    slice_sizes_df = key_timelines.with_slice(df).groupBy("key", "_slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 200_000 / 4


def test_row_numbers_are_correct_with_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr(timelines, "ROWS_PER_DRAW", 1)
    monkeypatch.setattr(timelines, "SLICES_PER_PARTITION", 10_000)
    df = spark.range(80_000).withColumn("key", col("id") % 2)
    key_timelines = Timelines(df, ["key"], ["id"])
    numbered_df = key_timelines.running(df, position=timelines.position())
    assert len(key_timelines.cuts) > 4000
    assert numbered_df.filter("position != id div 2 + 1").count() == 0


@pytest.mark.parametrize(
    "plan", ["sorted", "sliced", "broadcast", "too large to broadcast"]
)
def test_as_of_joins(spark, rng, request, monkeypatch, plan):
    if plan == "sliced":
        request.getfixturevalue("sliced")
    if plan == "too large to broadcast":
        monkeypatch.setattr(as_of, "MAX_BROADCAST_BYTES", 10)
    versions = {
        (random_skewed_key(rng), random_timestamp(rng)): rng.choice([None, n])
        for n in range(80)
    }
    rows = [(n, random_skewed_key(rng), random_timestamp(rng)) for n in range(300)]
    join_fn = as_of.as_of_lookup if "broadcast" in plan else as_of.as_of_join
    result = join_fn(
        spark.createDataFrame(rows, "n int, key int, time timestamp"),
        spark.createDataFrame(
            [(*k, v) for k, v in versions.items()], "key int, time timestamp, value int"
        ),
        "key",
        "time",
        "version",
    )

    def get_version_as_of(key, ts):
        candidates = [
            t for k, t in versions if key is not None and k == key and t <= ts
        ]
        return (max(candidates), versions[key, max(candidates)]) if candidates else None

    assert collect_sorted(result, "n", "version") == [
        (n, get_version_as_of(key, ts)) for n, key, ts in rows
    ]


def test_interval_joins(spark, rng):
    max_gap = timedelta(minutes=4)
    left_rows = [
        (n, random_skewed_key(rng), rng.choice([None] + [random_timestamp(rng)] * 9))
        for n in range(200)
    ]
    right_rows = [(n, random_skewed_key(rng), random_timestamp(rng)) for n in range(60)]
    left_df = spark.createDataFrame(left_rows, "n int, key int, time timestamp")
    right_df = spark.createDataFrame(right_rows, "m int, key int, time timestamp")
    expected_pairs = [
        (n, m)
        for n, left_key, left_ts in left_rows
        for m, right_key, right_ts in right_rows
        if left_key is not None
        and left_key == right_key
        and left_ts
        and left_ts <= right_ts <= left_ts + max_gap
    ]

    assert (
        collect_sorted(
            interval_join(left_df, right_df, ["key"], "time", max_gap), "n", "m"
        )
        == expected_pairs
    )
    flagged_df = flag_followed_by(
        left_df,
        right_df,
        ["key"],
        "time",
        max_gap,
        any=lit(True),
        even=col("m") % 2 == 0,
    )
    assert collect_sorted(flagged_df, "n", "any", "even") == [
        (
            n,
            any(a == n for a, _ in expected_pairs),
            any(a == n and m % 2 == 0 for a, m in expected_pairs),
        )
        for n, *_ in left_rows
    ]


@pytest.fixture
def many_small_tasks(spark):
    """Force a small graph to span multiple tasks and Arrow batches."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)


def test_connected_components_on_long_chains_stars_and_random_edges(
    spark, rng, many_small_tasks
):
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *itertools.pairwise(chain),
        *[(2**62, n) for n in range(1000, 1200)],
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    rng.shuffle(edges)

    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    result = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint"), edges_in_memory=40
    )
    assert collect_sorted(result) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_connected_components_does_not_broadcast_edges(
    spark, many_small_tasks, broadcast_joins
):
    edges_df = spark.range(60).selectExpr("id", "id + 1")
    result = connected_components(edges_df, edges_in_memory=10)
    assert collect_sorted(result) == [(node, 0) for node in range(1, 61)]
    assert broadcast_joins == []


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(spark.createDataFrame([], "a bigint, b bigint")).count()
        == 0
    )


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_finds_pairs_at_edit_distance_one(spark, rng):
    rows = [
        (rng.choice("xy"), "".join(rng.choices("abé😀", k=rng.randrange(5))))
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        [*rows, ("x", None), (None, "a")], "block string, text string"
    )
    expected = {
        (block_a, a, b)
        for (block_a, a), (block_b, b) in itertools.product(rows, rows)
        if block_a == block_b and levenshtein(a, b) == 1
    }
    assert collect_sorted(find_one_edit_pairs(df, ["block"], "text")) == sorted(
        expected
    )


def test_exact_medians(spark, rng, sliced):
    groups = {
        size: [rng.randrange(30) for _ in range(size)] for size in (1, 2, 3, 4, 50, 201)
    }
    df = spark.createDataFrame(
        [(g, v) for g, values in groups.items() for v in values], "g int, value bigint"
    )
    assert collect_sorted(compute_mean_and_median(df, ["g"], "value")) == [
        (
            g,
            len(values),
            pytest.approx(statistics.mean(values)),
            statistics.median(values),
        )
        for g, values in groups.items()
    ]


def test_changelog_captures_inserts_updates_and_deletes(spark):
    before_df = spark.createDataFrame(
        [("a", 1), ("b", 2), (None, None), ("same", None)], "k string, v int"
    )
    after_df = spark.createDataFrame(
        [("a", 3), ("c", 4), (None, 5), ("same", None)], "k string, v int"
    )
    assert collect_sorted(build_changelog(before_df, after_df, ["k"])) == [
        (None, "+U", 5),
        (None, "-U", None),
        ("a", "+U", 3),
        ("a", "-U", 1),
        ("b", "-D", 2),
        ("c", "+I", 4),
    ]


def test_null_values_fail_applicable_rules(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "n int")
    rules = [
        Rule("all", col("n") > 0),
        Rule("some", col("n") > 0, applies=col("n") == 1),
    ]
    assert collect_sorted(evaluate(df, rules)) == [
        ("all", 3, 2, False),
        ("some", 1, 0, True),
    ]
    assert validate_unique_key(df, ["n"], nullable=["n"]) == 3
    for invalid_df in (df, df.dropna().union(df.dropna())):
        with pytest.raises(ExpectationFailed):
            validate_unique_key(invalid_df, ["n"])
