from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from eventlake.llm.linking import find_group_components
from eventlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from eventlake.llm.queries import near_duplicate_classes
from eventlake.session import materialize
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    collect_by_doc_id,
    documents,
    random_words,
    random_text,
    with_conflicting_columns,
    words,
)


def reference_components(nodes, is_linked) -> dict:
    roots = {node: node for node in nodes}
    for left, right in itertools.combinations(nodes, 2):
        if roots[left] != roots[right] and is_linked(left, right):
            low, high = sorted((roots[left], roots[right]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def assert_matches_brute_force(result, texts: dict, shingle_size: int) -> None:
    def build_shingles(tokens: list[str]) -> set:
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    shingles = {doc_id: build_shingles(words(text)) for doc_id, text in texts.items()}
    roots = reference_components(
        shingles,
        lambda a, b: shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b]),
    )
    expected = [
        (i, len(shingles[i]), roots[i], roots[i] == i) for i in sorted(shingles)
    ]
    assert sorted(map(tuple, result.collect())) == expected


def edited(base: list[str], n_edits: int, seed: int) -> list[str]:
    tokens, rng = list(base), random.Random(seed)
    for position in rng.sample(range(len(base)), n_edits):
        tokens[position] = f"edit{seed}"
    return tokens


def test_sample_matches_brute_force(spark, sample, sample_docs):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_docs}
    assert_matches_brute_force(near_duplicate_classes(spark, sample), texts, 4)


def test_lsh_bands_are_not_broadcast_despite_small_size_estimate(
    spark, tmp_path, band_plans
):
    texts = [random_text(150, 0), random_text(150, 1), random_text(150, 0) + " again"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_brute_force(
        near_duplicate_classes(spark, str(tmp_path)), dict(enumerate(texts)), 4
    )
    assert band_plans and not any("Broadcast" in plan for plan in band_plans)


def test_only_prefilter_is_broadcast_despite_small_size_estimates(
    spark, broadcast_joins
):
    base = random_words(120, 1)
    cluster = [" ".join(edited(base, 1 + seed % 4, seed)) for seed in range(20)]
    texts = cluster + cluster[:3]
    result = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_size=4)
    )
    assert_matches_brute_force(
        materialize(result, "classes"), dict(enumerate(texts)), 5
    )
    assert broadcast_joins and all("_sieve_word" in join for join in broadcast_joins)


def test_dropped_ids_are_not_broadcast(spark, broadcast_joins):
    docs = documents(
        spark,
        [random_text(150, 0), random_text(150, 1), random_text(150, 0) + " again"],
    )
    deduplicated = drop_near_duplicates(docs)
    broadcast_joins.clear()
    assert sorted(
        row.doc_id for row in materialize(deduplicated, "kept").collect()
    ) == [0, 1]
    assert broadcast_joins == []


@pytest.mark.parametrize("block_size", [4, 256])
def test_clusters_and_chains_near_threshold_match_brute_force(spark, block_size):
    base = random_words(120, 1)
    chain = [random_words(120, 2)]
    for seed in range(40):
        chain.append(edited(chain[-1], 1 + seed % 3, seed))
    cluster = [edited(base, 1 + seed % 4, seed) for seed in range(100, 170)]
    texts = [" ".join(tokens) for tokens in chain + cluster + cluster[:5]]
    random.Random(3).shuffle(texts)
    result = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_size=block_size)
    )
    assert_matches_brute_force(result, dict(enumerate(texts)), 5)


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(spark):
    first = random_words(13, 1)
    second = random_words(12, 2)
    long = random_words(60_000, 3)
    texts = [
        " ".join(tokens)
        for tokens in (
            first,
            first[:11],
            second,
            second[:10],
            long,
            edited(long, 99, 1),
        )
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Hi there",
        "hi\tTHERE",
        "there hi",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    result = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(words=4)
    ).cache()
    assert_matches_brute_force(result, dict(enumerate(texts)), 4)
    assert [collect_by_doc_id(result, "kept")[i] for i in (1, 3, 5)] == [
        False,
        True,
        False,
    ]


def test_pruning_tightens_with_more_hashes_and_keeps_true_matches():
    config = SimilarityConfig()
    min_match_ratios = [config.fewest_matches(n) / n for n in (32, 64, 160)]
    assert 0.3 < min_match_ratios[0] < min_match_ratios[1] < min_match_ratios[2] < 0.7
    assert SimilarityConfig(miss_probability=0.01).fewest_matches(
        160
    ) > config.fewest_matches(160)
    matches = np.random.default_rng(0).binomial(160, 0.8, 100_000)
    assert (matches < config.fewest_matches(160)).sum() <= 1


def test_finds_sparse_edges_in_large_group(spark):
    members = spark.range(90).selectExpr("id % 2 AS group", "id AS node", "1 AS weight")

    def make_edge_predicate(batch):
        nodes = batch["node"].to_numpy()
        return lambda left, right: (nodes[left] + nodes[right] == 88) | (
            nodes[left] * nodes[right] == 63
        )

    roots = dict(
        find_group_components(
            members, members.select("node"), make_edge_predicate, 5
        ).collect()
    )
    expected = reference_components(range(90), lambda a, b: a + b == 88 or a * b == 63)
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    text_a = random_text(30, 1)
    text_b = random_text(30, 2)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (6, text_a),
        (7, None),
        (8, text_b),
        (8, text_a),
        (9, text_b),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).cache()
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [0, 5, 7]
    assert_preserves_conflicting_columns(deduplicated)
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_hash_collisions_do_not_link_different_words(spark, monkeypatch):
    word = "".join("ab"[n.bit_count() % 2] for n in range(1024))
    colliding_word = word.translate(str.maketrans("ab", "ba"))
    docs = documents(spark, [word, colliding_word, f" {word.upper()}"])
    assert collect_by_doc_id(find_near_duplicates(docs), "component_id") == {
        0: 0,
        1: 1,
        2: 0,
    }
    monkeypatch.setattr("eventlake.llm.arrays.LONG_WORD", 10**6)
    assert collect_by_doc_id(find_near_duplicates(docs), "component_id") == {
        0: 0,
        1: 1,
        2: 0,
    }
