from __future__ import annotations

from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, concat, lit

from eventlake.llm.fingerprints import (
    fingerprint_to_hex,
    subtract_paragraphs,
    fingerprint,
    fingerprint_documents,
    insert,
    fingerprint_similarity,
)
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    collect_by_doc_id,
    documents,
    random_words,
    with_conflicting_columns,
)


def compute_fingerprint_lanes(spark, texts) -> list[list[int]]:
    lanes_by_id = collect_by_doc_id(
        fingerprint_documents(documents(spark, texts)), "fingerprint"
    )
    return [lanes_by_id[i] for i in range(len(texts))]


def test_fingerprint_is_order_independent_sum_of_paragraphs(spark):
    a, b, repeated, shuffled, distinct, concatenated = compute_fingerprint_lanes(
        spark, ["a", "b", "a\nb\na", "b\n\na\na\n", "a\nb", "ab"]
    )
    assert len(a) == 256 and set(a) == {-1, 1}
    assert repeated == shuffled == [2 * x + y for x, y in zip(a, b)]
    assert repeated != distinct != concatenated


def test_sample_has_no_fingerprint_collisions(spark, sample, sample_docs):
    docs = fingerprint_documents(spark.read.parquet(f"{sample}/documents.parquet"))
    multisets = {
        tuple(sorted(filter(None, doc["text"].split("\n")))) for doc in sample_docs
    }
    assert docs.select("fingerprint").distinct().count() == len(multisets)


def test_incremental_updates_match_recomputation_including_lane_overflow(spark):
    docs = documents(spark, ["x\ny\nz", "y\n" * 32_767 + "z"])
    lanes = fingerprint(col("text"))
    added = lit("y\ny\nnew")
    recomputed = fingerprint(concat(added, lit("\n"), "text"))
    checks = docs.select(
        insert(lanes, added) == recomputed,
        subtract_paragraphs(recomputed, added) == lanes,
    )
    assert [tuple(row) for row in checks.collect()] == [(True, True)] * 2


@pytest.mark.parametrize("shared", [0, 25, 75, 100])
def test_similarity_approximates_fraction_of_shared_paragraphs(spark, shared):
    lines = random_words(200, 1)
    left, right = (
        fingerprint(lit("\n".join(lines[start : start + 100])))
        for start in (0, 100 - shared)
    )
    assert spark.range(1).select(fingerprint_similarity(left, right)).first()[
        0
    ] == pytest.approx(shared / 100, abs=0.15)


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    assert compute_fingerprint_lanes(spark, [None, "", "\n"]) == [[0] * 256] * 3
    empty = fingerprint(lit(""))
    non_empty = fingerprint(lit("a"))
    row = (
        spark.range(1)
        .select(
            fingerprint_similarity(empty, empty),
            fingerprint_similarity(empty, non_empty),
            fingerprint_to_hex(non_empty),
        )
        .first()
    )
    assert row[:2] == (1, 0)
    assert {row[2][i : i + 4] for i in range(0, 1024, 4)} == {"0001", "ffff"}
    result = fingerprint_documents(
        with_conflicting_columns(documents(spark, [(None, "a"), (None, "a")]))
    )
    assert (result.count(), result.distinct().count()) == (2, 1)
    assert_preserves_conflicting_columns(result)
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_fingerprints_match_reference_implementation(spark, sample_docs):
    def reference_fingerprint(text: str) -> list[int]:
        lanes = [0] * 256
        for paragraph, count in Counter(filter(None, text.split("\n"))).items():
            for hash_index in range(4):
                seed = xxhash.xxh64_intdigest(hash_index.to_bytes(4, "little"), seed=42)
                bits = xxhash.xxh64_intdigest(paragraph.encode(), seed=seed)
                for bit in range(64):
                    lanes[64 * hash_index + bit] += count if bits >> bit & 1 else -count
        return [(lane + 2**15) % 2**16 - 2**15 for lane in lanes]

    texts = [doc["text"] for doc in sample_docs] + ["", "wraps around\n" * 40_000]
    result = fingerprint_documents(documents(spark, texts)).select(
        "doc_id", "fingerprint"
    )
    assert dict(result.collect()) == dict(enumerate(map(reference_fingerprint, texts)))
