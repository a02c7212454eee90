from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm import repeats
from eventlake.llm.arrays import flatten_to_bytes
from eventlake.llm.queries import repeated_substrings
from eventlake.llm.repeats import (
    split_into_pieces,
    find_repeats_in_pieces,
    remove_repeated_substrings,
)
from eventlake.llm.suffix_array import compute_lcp_array, suffix_array
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    documents,
    random_text,
    with_conflicting_columns,
)


def reference_repeat_removal(
    texts: list[str | None], window: int
) -> list[tuple[bytes, list]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + window] for d in encoded for i in range(len(d) - window + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        results.append(
            (kept_bytes, [run.span() for run in re.finditer(b"\1+", repeat_mask)])
        )
    return results


def removal(docs, **kwargs) -> list[tuple[bytes, list]]:
    rows = (
        remove_repeated_substrings(docs, **kwargs).orderBy("doc_id", "text").collect()
    )
    return [(bytes(row.kept), [tuple(span) for span in row.spans]) for row in rows]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=80).map(bytes),
    st.integers(1, 90),
)
def test_suffix_array_is_sorted_and_lcp_array_is_exact(data, depth):
    array = np.frombuffer(data, np.uint8)
    order = suffix_array(array, depth)
    assert sorted(order) == list(range(len(data)))
    # Suffixes shorter than `depth` sort as if padded with zero bytes.
    padded = [data[start : start + depth].ljust(depth, b"\0") for start in order]
    assert padded == sorted(padded)
    prefixes = [data[start : start + depth] for start in order]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert compute_lcp_array(array, order, depth).tolist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, 97, 255]), st.booleans()), min_size=1))
def test_sparse_suffix_array_matches_full_suffix_order(flagged_bytes):
    data = bytes(byte for byte, _ in flagged_bytes)
    mask = np.array([flag for _, flag in flagged_bytes])
    order = suffix_array(np.frombuffer(data, np.uint8), len(data), mask)
    assert order.tolist() == sorted(
        np.flatnonzero(mask), key=lambda start: data[start:]
    )


def test_sample_matches_brute_force(spark, sample, sample_docs):
    report = {
        row.doc_id: tuple(row)[1:]
        for row in repeated_substrings(spark, sample).collect()
    }
    for doc, (kept_bytes, spans) in zip(
        sample_docs, reference_repeat_removal([d["text"] for d in sample_docs], 200)
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert report[doc["doc_id"]] == (
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        )


@pytest.mark.parametrize("max_pieces", [1, 2000])
def test_overlapping_repeats_match_brute_force(spark, max_pieces):
    rng = random.Random(1)
    parts = [random_text(rng.randint(1, 6), seed, "abé😀") for seed in range(12)] + [
        "\0",
        "a" * 31,
        "ab" * 17,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(150)]
    actual = removal(documents(spark, texts), window=30, max_pieces=max_pieces)
    assert actual == reference_repeat_removal(texts, 30)


def test_minimum_length_is_exact_and_matches_do_not_span_documents(spark):
    text_a, text_b, text_c = (random_text(60, seed)[:200] for seed in range(3))
    texts = [
        f"<{text_a}>",
        f"[{text_a}]",
        f"<{text_b[:199]}>",
        f"[{text_b[:199]}]",
        text_c,
        text_c[:99],
        text_c[99:],
    ]
    texts += ["x" * 200, "y" * 201]
    actual = removal(documents(spark, texts, partitions=1))
    assert actual == reference_repeat_removal(texts, 200)
    assert [len(spans) for _, spans in actual] == [1, 1, 0, 0, 0, 0, 0, 0, 1]


def test_long_texts_match_brute_force(spark):
    long_text = random_text(50_000, 1)
    texts = [
        long_text + "#" + long_text[100_000:290_000] + "#",
        "z" * 150_000,
        long_text[131_000:131_400],
    ]
    assert removal(documents(spark, texts)) == reference_repeat_removal(texts, 200)


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    text_a = random_text(50, 1)
    text_b = random_text(50, 2)
    rows = [
        (None, text_b),
        (1, None),
        (2, ""),
        (3, text_a),
        (3, text_a),
        (4, "a"),
        (4, f"b{text_b}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert removal(docs) == reference_repeat_removal([text for _, text in rows], 200)
    assert_preserves_conflicting_columns(
        remove_repeated_substrings(docs), "kept", "spans"
    )
    assert removal(documents(spark, [])) == []


@pytest.mark.parametrize("unit", ["=", "-+", "na na hey "])
def test_long_periodic_run_produces_few_pieces(unit):
    data, offsets = flatten_to_bytes(pa.array([unit * (1_000_000 // len(unit))]))
    assert (
        sum(len(pieces.starts) for pieces in split_into_pieces(data, offsets, 200, 80))
        < 30
    )


def test_interrupted_runs_and_heavily_duplicated_text_match_brute_force(spark):
    footer = random_text(12, 3)
    texts = [
        "ab" * 90 + "c" + "ab" * 14 + "d" + "abc" * 9,
        "q" * 29 + "r" + "q" * 29,
        "xyz" * 11,
    ]
    texts += [footer] * 300 + [
        f"{random_text(4, n)} {footer} {random_text(4, -n)}" for n in range(4, 200)
    ]
    assert removal(
        documents(spark, texts), window=30, max_pieces=100
    ) == reference_repeat_removal(texts, 30)


def test_duplicates_are_compared_bytewise_and_removed_only_via_suffix_array(
    monkeypatch,
):
    def get_matched_doc_ids() -> list[int]:
        return [
            doc_id
            for matches in find_repeats_in_pieces(batch, 4)
            for doc_id in matches["doc_id"].to_pylist()
        ]

    def stub_suffix_array(data: np.ndarray, *_) -> np.ndarray:
        captured_inputs.append(data.tobytes())
        return np.empty(0, np.int64)

    shared_fields = dict.fromkeys(["text_hash", "origin", "minimizer", "echo"], 0) | {
        "crowded": False
    }
    pieces = [b"abcd", b"abcd", b"abce", b"abcd"]
    captured_inputs = []
    batch = pa.RecordBatch.from_pylist(
        [{"doc_id": n, "data": data, **shared_fields} for n, data in enumerate(pieces)]
    )
    assert get_matched_doc_ids() == [0, 1, 3]
    monkeypatch.setattr(repeats, "suffix_array", stub_suffix_array)
    assert (get_matched_doc_ids(), captured_inputs) == ([], [b"abcdabceabcd"])
