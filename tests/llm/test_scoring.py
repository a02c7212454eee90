from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from eventlake.llm.log_bilinear import (
    NOISE_SAMPLES,
    ROWS_PER_NOISE_DRAW,
    LogBilinearModel,
    build_contexts,
)
from eventlake.llm.queries import text_scores
from eventlake.llm.scoring import score_texts
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    random_words,
    with_conflicting_columns,
    words,
)


def assert_base_scores(rows, texts: dict, is_held_out) -> None:
    tokens = {doc_id: [*words(text), "<end of text>"] for doc_id, text in texts.items()}
    counts = Counter(
        t
        for doc_id, doc_tokens in tokens.items()
        if not is_held_out(doc_id)
        for t in doc_tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert len(rows) == len(texts)
    for row in rows:
        doc_tokens = tokens[row.doc_id]
        assert row.held_out == is_held_out(row.doc_id)
        assert (row.n_tokens, row.train_tokens) == (len(doc_tokens), counts.total())
        assert row.n_known == sum(token in counts for token in doc_tokens)
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in doc_tokens)
        )
        assert math.isfinite(row.score) and row.score < 0


def test_sample_base_scores_match_reference_and_model_beats_baseline(
    spark, sample, sample_docs
):
    rows = text_scores(spark, sample).collect()
    texts = {doc["doc_id"]: doc["text"] for doc in sample_docs}
    assert_base_scores(
        rows, texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_joined_and_broadcast_counts_match_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "É é E e x",
        "a b\x0bA " * 50_000,
        "w" * 500,
        "new b " + "w" * 500,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    scores = []
    for limit in (1, 1 << 21):
        rows = score_texts(
            docs, col("doc_id") == 6, max_frequent_tokens=limit
        ).collect()
        assert_base_scores(rows, dict(enumerate(texts)), lambda doc_id: doc_id == 6)
        scores.append([row.score for row in sorted(rows)])
    assert scores[0] == pytest.approx(scores[1])


def test_model_learns_word_order(spark):
    cycle, rng = random_words(40, 1), random.Random(2)
    texts = [" ".join((cycle * 9)[rng.randrange(40) :]) for _ in range(400)]
    texts += [" ".join(cycle), " ".join(rng.sample(cycle, 40))]
    scored = score_texts(documents(spark, texts), col("doc_id") >= 400).cache()
    base_scores = collect_by_doc_id(scored, "base_score")
    scores = collect_by_doc_id(scored, "score")
    assert base_scores[400] == pytest.approx(base_scores[401])
    assert scores[400] > base_scores[400] / 2 > base_scores[401] > scores[401]


def test_class_probabilities_sum_to_one():
    model = LogBilinearModel(np.arange(1, 6) / 15, width=2, dimensions=4, seed=0)
    classes = np.random.default_rng(0).integers(0, 5, 3000).astype(np.uint8)
    model.train(
        build_contexts(classes, np.array([0, 3000]), 2),
        classes,
        np.random.default_rng(1),
    )
    log_probs = model.log_probabilities(np.tile([3, 1], (5, 1)), np.arange(5))
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences_of_nce_objective():
    rng = np.random.default_rng(0)
    model = LogBilinearModel(np.full(6, 1 / 6), width=2, dimensions=3, seed=0)
    model.state = rng.normal(0, 0.5, len(model.state))
    contexts = rng.integers(0, 6, (ROWS_PER_NOISE_DRAW, 2))
    targets = rng.integers(0, 6, ROWS_PER_NOISE_DRAW)
    noise = rng.integers(0, 6, (1, NOISE_SAMPLES))

    def objective() -> float:
        inputs, positions, outputs, biases = model._weights()
        predicted = (
            inputs[contexts[:, 0]] @ positions[0]
            + inputs[contexts[:, 1]] @ positions[1]
        )
        logits = predicted @ outputs.T + biases - np.log(NOISE_SAMPLES)
        target_logits = logits[np.arange(ROWS_PER_NOISE_DRAW), targets]
        return (
            -np.logaddexp(0, -target_logits).sum()
            - np.logaddexp(0, logits[:, noise[0]]).sum()
        )

    for i, derivative in enumerate(model._gradient(contexts, targets, noise)):
        before = objective()
        model.state[i] += 1e-6
        assert (objective() - before) / 1e-6 == pytest.approx(derivative, abs=1e-2)
        model.state[i] -= 1e-6


def test_contexts_do_not_cross_document_boundaries():
    contexts = build_contexts(np.array([5, 6, 7, 8, 9]), np.array([0, 3, 5]), 2)
    assert contexts.tolist() == [[0, 0], [5, 0], [6, 5], [0, 0], [8, 0]]


def test_handles_duplicates_null_ids_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    rows = score_texts(docs, col("doc_id") > 5).collect()
    assert sorted((row.n_known, row.train_tokens) for row in rows) == [
        (2, 8),
        (3, 8),
        (3, 8),
    ]
    assert {row.n_known for row in score_texts(docs, lit(True)).collect()} == {0}
    assert score_texts(documents(spark, []), lit(False)).collect() == []


def test_scores_are_independent_of_partitioning(spark, sample, monkeypatch):
    monkeypatch.setattr("eventlake.llm.scoring.SHARD_TOKENS", 10_000)
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    single_partition_scores, multi_partition_scores = (
        dict(
            score_texts(docs.repartition(n), docs.doc_id % 9 == 0)[
                "doc_id", "score"
            ].collect()
        )
        for n in (1, 16)
    )
    assert single_partition_scores == pytest.approx(multi_partition_scores, rel=1e-6)


def test_token_counts_are_independent_of_number_of_classes(spark):
    texts = {1: "a b c a", 2: "b d e", 3: "a z"}
    docs = documents(spark, list(texts.items()))
    held_out = col("doc_id") == 3
    rows = score_texts(docs, held_out, word_classes=1, ending_classes=1).collect()
    assert_base_scores(rows, texts, lambda doc_id: doc_id == 3)
    with pytest.raises(ValueError, match="at most 256"):
        score_texts(docs, held_out, word_classes=200)
