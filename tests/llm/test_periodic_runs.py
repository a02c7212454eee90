"""Test periodic run detection against a brute-force scan of every period."""

import hashlib
import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm.automaton import ColouredPathForest
from eventlake.llm.periodic_runs import RunThreshold, find_periodic_runs, find_runs
from eventlake.llm.queries import build_run_report
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    documents,
    random_text,
    with_conflicting_columns,
)


def reference_periodic_runs(words, threshold=RunThreshold()) -> list[tuple]:
    period_by_span = {}
    for period in range(1, len(words) // threshold.repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(threshold.words, threshold.repeats * period):
                    period_by_span.setdefault((start, end - start), period)
                start = end - period + 1
    runs = [(*span, period) for span, period in period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def build_expected_report(words: list[bytes]) -> tuple:
    runs = reference_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = b" ".join(word for i, word in enumerate(words) if i not in dropped)
    runs_csv = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_fields,
        *[hashlib.sha256(text).hexdigest() for text in (runs_csv, collapsed)],
    )


def fibonacci(length: int) -> str:
    previous, word = "b", "a"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def repeats_of(pieces: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(st.builds(str.__mul__, pieces, st.integers(1, 5)), max_size=3).map(
        "".join
    )


NESTED_REPEATS = st.recursive(st.text("abc", max_size=4), repeats_of, max_leaves=8)


@settings(deadline=None, max_examples=1500)
@given(
    NESTED_REPEATS | st.text("ab", max_size=80), st.integers(1, 24), st.integers(2, 3)
)
def test_runs_match_brute_force(letters, min_words, min_repeats):
    letters = letters[:400]
    threshold = RunThreshold(min_words, min_repeats)
    assert find_runs(letters, threshold) == reference_periodic_runs(letters, threshold)


@pytest.mark.parametrize(
    "letters",
    [
        "a" * 30_000,
        fibonacci(30_000),
        "".join("a" * n + "b" for n in range(245)),
        "".join("a" * n + "b" for n in reversed(range(245))),
    ],
    ids=["one word", "fibonacci", "growing", "shrinking"],
)
def test_rotation_count_is_bounded_on_highly_repetitive_texts(monkeypatch, letters):
    assert find_runs(letters[:900], RunThreshold(2, 2)) == reference_periodic_runs(
        letters[:900], RunThreshold(2, 2)
    )
    original_rotate = ColouredPathForest._rotate
    rotations = []
    monkeypatch.setattr(
        ColouredPathForest,
        "_rotate",
        lambda *args: rotations.append(original_rotate(*args)),
    )
    assert find_runs(letters)
    # Each splay takes up to 3 * log2(n) rotations, amortised.
    assert len(rotations) < 3 * len(letters) * math.log2(len(letters))


def test_report_handles_edge_cases_and_threshold_boundaries(spark):
    texts = [
        None,
        "",
        " \t\n",
        "la " * 23,
        "before " + "la\x0b\r\n" * 24 + "after",
        "La la " * 12,
        "no\xa0break " * 24,
        (random_text(9, 1) + " ") * 3,
        " ".join(((random_text(9, 1) + " ") * 3).split()[:-1]),
        ("語 " * 30 + "end ") * 3,
        "a b " * 12 + "x " + "c d " * 12,
        "a b " * 13 + "a a b " * 9,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[5])]
    expected = [
        (doc_id, *build_expected_report((text or "").encode().split()))
        for doc_id, text in rows
    ]
    assert [row[1] for row in expected] == [0, 0, 0, 0, 1, 1, 1, 1, 0, 4, 2, 2, 1, 1]
    actual = build_run_report(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_long_text_is_fully_scanned_and_other_columns_are_preserved(spark):
    prefix = random_text(150_000, 1)
    unit = random_text(20_000, 2)
    docs = with_conflicting_columns(
        documents(spark, [" ".join([prefix, *[unit] * 3, "end"])])
    )
    result = find_periodic_runs(docs)
    (row,) = result.collect()
    assert row.runs == [(150_000, 60_000, 20_000)]
    assert row.collapsed == f"{prefix} {unit} end"
    assert_preserves_conflicting_columns(result, "runs")


def test_handles_empty_input_and_rejects_single_repeat_threshold(spark):
    assert build_run_report(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least twice"):
        RunThreshold(repeats=1)
