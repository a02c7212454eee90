from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pytest

from eventlake import llm
from eventlake.llm.mixing import (
    BLOCK_WORDS,
    MixConfig,
    mix_sources,
    assign_round_robin_weights,
)
from eventlake.llm.queries import source_mix
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def make_corpus(spark, doc_counts: dict, partitions: int = 3):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(i, random_text(10, i), None, source) for i, source in enumerate(sources)]
    return documents(spark, rows, partitions)


def weights(spark, **source_weights):
    rows = [(source, float(weight)) for source, weight in source_weights.items()]
    return spark.createDataFrame(rows, "source string, weight double")


def totals_by_source(shares) -> dict:
    totals = shares.groupBy("source", "target").sum("taken").collect()
    return {source: (pytest.approx(target), taken) for source, target, taken in totals}


def test_sample_mix_matches_reference_sql_sizes_and_meets_targets(spark, sample):
    result = source_mix(spark, sample).cache()
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    reference_sql = (
        Path(llm.__file__).with_name("sql").joinpath("source_sizes.sql").read_text()
    )
    sizes = result.select("doc_id", "size", "source_size").toArrow()
    assert_same_rows(sizes, connection.sql(reference_sql).to_arrow_table())
    assert result.filter("taken < 0 OR taken > 3 * size").count() == 0
    for _, target, taken in result.groupBy("source", "target").sum("taken").collect():
        assert abs(taken - target) < BLOCK_WORDS


@pytest.mark.parametrize("n_large", [0, 3000])
def test_sources_smaller_than_a_block_meet_their_targets(spark, n_large):
    docs = make_corpus(spark, {f"small {n}": 2 for n in range(60)} | {"large": n_large})
    grouped = (
        mix_sources(docs, assign_round_robin_weights(docs))
        .shares()
        .groupBy("source", "target")
    )
    for _, target, taken in grouped.sum("taken").collect():
        assert taken == pytest.approx(target, rel=0.01, abs=1)


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = make_corpus(spark, {"b": 1, None: 1, "é": 1, "B": 2, "a": 1})
    assert dict(assign_round_robin_weights(docs).collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = make_corpus(spark, {"a": 88, "b": 10, "c": 2})
    mix = mix_sources(docs, weights(spark, a=1, b=1, c=2), MixConfig(block_words=10))
    # c is capped first. Redistributing its excess raises b from 250 to 470, above its cap of 300.
    assert totals_by_source(mix.shares()) == {
        "a": (640, 640),
        "b": (300, 300),
        "c": (60, 60),
    }


def test_shard_quotas_match_sainte_lague_apportionment(spark):
    source_weights = {"a": 53, "b": 24, "c": 23}
    docs = make_corpus(spark, dict.fromkeys(source_weights, 10))
    mix = mix_sources(
        docs,
        weights(spark, **source_weights),
        MixConfig(block_words=10, blocks_per_shard=7),
    )
    allocated, expected = Counter(), Counter()
    for block_index in range(30):
        selected = max(
            source_weights,
            key=lambda source: source_weights[source] / (2 * allocated[source] + 1),
        )
        allocated[selected] += 1
        expected[block_index // 7, selected] += 1
    quotas = {
        (shard, source): blocks for shard, source, blocks in mix.quotas().collect()
    }
    assert quotas == expected
    assert [quotas[0, source] for source in source_weights] == [3, 2, 2]


def test_quotient_ties_are_broken_by_source_order(spark):
    docs = make_corpus(spark, {"a": 2, "b": 1})
    mix = mix_sources(docs, weights(spark, a=1, b=1), MixConfig(block_words=10))
    assert totals_by_source(mix.shares()) == {"a": (15, 20), "b": (15, 10)}


def test_texts_match_shares_and_depend_on_seed_not_partitioning(spark):
    def build_mix(partitions: int, seed: int):
        docs = make_corpus(spark, {"a": 40, "b": 8}, partitions)
        return mix_sources(
            docs, weights(spark, a=2, b=1), MixConfig(block_words=7, seed=seed)
        )

    mix = build_mix(3, 0)
    texts = sorted(mix.texts().collect())
    taken_by_doc = Counter()
    for row in texts:
        assert words(row.text) == words(random_text(10, row.doc_id))[: row.taken]
        taken_by_doc[row.doc_id] += row.taken
    assert taken_by_doc == Counter(
        dict(mix.shares().select("doc_id", "taken").collect())
    )
    assert any(row.taken < 10 for row in texts)
    assert (
        sorted(build_mix(1, 0).texts().collect())
        == texts
        != sorted(build_mix(3, 1).texts().collect())
    )


def test_handles_nulls_duplicates_long_texts_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, None, None, "a"),
        (None, "x " * 100_000, None, None),
        *[(2, "y z", None, "b")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    shares = mix_sources(
        docs, assign_round_robin_weights(docs), MixConfig(block_words=4)
    ).shares()
    assert shares.count() == 4
    assert totals_by_source(shares) == {
        "a": (0, 0),
        "b": (12, 12),
        None: (99_992, 99_992),
    }
    assert_preserves_conflicting_columns(shares, "size", "target")
    partially_weighted = mix_sources(
        docs, weights(spark, b=1), MixConfig(block_words=4)
    ).shares()
    assert totals_by_source(partially_weighted)[None] == (0, 0)
    empty_df = documents(spark, [])
    assert (
        mix_sources(empty_df, assign_round_robin_weights(empty_df)).texts().collect()
        == []
    )
