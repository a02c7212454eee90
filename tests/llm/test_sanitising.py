"""All addresses and numbers here are synthetic; the card numbers are public test numbers."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from eventlake.llm.queries import personal_data
from eventlake.llm.sanitising import count_co_occurrences, disclosing_terms, sanitise
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    collect_by_doc_id,
    documents,
    random_text,
    with_conflicting_columns,
)


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match: str) -> bool:
    doubled = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    ]
    return 12 <= len(doubled) <= 19 and sum(doubled) % 10 == 0


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
]


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def entity_spans(result) -> dict:
    return {
        doc_id: [(s.kind, s.start, s.end) for s in spans if s.kind != "term"]
        for doc_id, spans in collect_by_doc_id(result, "spans").items()
    }


def test_sample_report_matches_reference_patterns(spark, sample, sample_docs):
    report = {row.doc_id: row for row in personal_data(spark, sample).collect()}
    assert len(report) == len(sample_docs)
    for doc in sample_docs:
        spans, row = reference_spans(doc["text"]), report[doc["doc_id"]]
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span and "term" not in span
        ] == expected
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)


def test_adjacent_and_overlapping_spans_match_reference_patterns(spark):
    fragments = "a@b.c _ @ . - + 1 25 256 0007 ( ) é 😀 x 1.2.3.4 +1 4111111111111111 555-0100".split()
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=40)) for _ in range(300)
    ]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1", "+4111 1111 1117"]
    actual = entity_spans(sanitise(documents(spark, texts)))
    assert actual == {i: reference_spans(text) for i, text in enumerate(texts)}


def test_masks_entities_and_merges_overlapping_spans(spark):
    texts = [
        "😀 to ann@example.com, or 10.0.0.1!",
        "pay 4111 1111 1111 1111.",
        "1.2.3.4@example.org",
    ]
    filler = ["pay as you go"] * 9
    assert collect_by_doc_id(
        sanitise(documents(spark, texts + filler)).filter("doc_id < 3"), "text"
    ) == {
        0: "😀 to [EMAIL], or [IP]!",
        1: "pay [CARD].",
        2: "[EMAIL]",
    }


def make_sensitive_corpus() -> list[str]:
    filler = [
        f"the quiet {random_text(30, seed, 'abcdefgh')} writes" for seed in range(40)
    ]
    sensitive = [
        f"the {random_text(2, i)} Quillfeather Zygmunt writes ann@example.com"
        for i in range(90, 98)
    ]
    return [*filler, *sensitive, "Ask QUILLFEATHER about the weather."]


def test_replaces_disclosing_terms_across_the_corpus(spark):
    docs = documents(spark, make_sensitive_corpus())
    replacements = dict(disclosing_terms(docs).collect())
    assert set(replacements) == {"quillfeather", "zygmunt", "ann", "example", "com"}
    assert (replacements["quillfeather"], replacements["zygmunt"]) == (
        "qu*",
        "[REMOVED]",
    )
    texts = collect_by_doc_id(sanitise(docs), "text")
    assert texts[48] == "Ask qu* about the weather."
    assert "qu* [REMOVED] writes" in texts[40] and texts[40].endswith("[EMAIL]")
    assert texts[0] == make_sensitive_corpus()[0]


@pytest.mark.parametrize(
    ("copies", "gap"), [(1, ""), (9, ""), (1, "the quiet one\n" * 10)]
)
def test_generalises_name_in_one_distinct_text_at_any_distance_from_entity(
    spark, copies, gap
):
    filler = [f"the quiet one {random_text(30, seed)}" for seed in range(60)]
    texts = filler + [f"Quillfeather is {gap}at ann@example.com"] * copies
    sanitised = collect_by_doc_id(sanitise(documents(spark, texts)), "text")
    assert sanitised == dict(enumerate(filler + [f"qu* is {gap}at [EMAIL]"] * copies))


def test_disclosing_terms_match_brute_force(spark):
    rng, texts = random.Random(2), []
    for n in range(150):
        people = rng.sample(range(25), rng.choice([0, 0, 1, 1, 2, 6]))
        contacts = [
            f"{random_text(1, p).title()} {random_text(1, 50 + p)} p{p}@x.io"
            for p in people
        ]
        texts.append(
            " ".join(
                [random_text(40, n, "ab"), random_text(1, 100 + n).title(), *contacts]
            )
        )

    term_counts = Counter()
    co_occurrences = defaultdict(Counter)
    for text in texts:
        term_counts.update(terms := re.findall("[a-z]{3,}", text.lower()))
        for entity in re.findall(r"p\d+@", text):
            co_occurrences[entity].update(terms)
    lowercase_terms = set(re.findall(r"\b[a-z]{3,}", " ".join(texts)))
    expected = set()
    for counts in co_occurrences.values():
        information = math.log(term_counts.total() / counts.total())
        for term, joint_count in counts.items():
            is_significant = (
                joint_count > 2
                or term not in lowercase_terms
                and joint_count == term_counts[term]
            )
            if (
                is_significant
                and math.log(joint_count / term_counts[term]) + information
                >= 0.9 * information
            ):
                expected.add(term)
    assert {
        row.term for row in disclosing_terms(documents(spark, texts)).collect()
    } == expected
    assert expected >= {random_text(1, person) for person in range(25)}


def test_co_occurrence_rows_scale_linearly_for_directory_with_recurring_entries(spark):
    entries = spark.range(1, 2001)
    text_hash_expr = "explode(array(0, id)) AS text_hash"
    members = entries.selectExpr("id AS circle", text_hash_expr)
    term_counts = entries.selectExpr(text_hash_expr, "string(id) AS form", "1L AS uses")
    assert count_co_occurrences(members, term_counts).count() == 2 * 2000


def test_entity_in_every_document_yields_no_disclosing_terms(spark):
    texts = [f"{random_text(30, seed)}\nhelp@example.com" for seed in range(5)]
    assert disclosing_terms(documents(spark, texts)).count() == 0


def test_handles_very_long_texts_and_character_runs(spark):
    many_emails = "é mail ann@example.com now " * 5000
    texts = [
        many_emails,
        "a" * 300_000 + " @",
        "1 " * 200_000,
        "x@" + "a." * 100_000 + "a",
    ]
    actual = entity_spans(sanitise(documents(spark, texts)))
    assert actual == {
        0: reference_spans(many_emails),
        1: [],
        2: [],
        3: [("email", 0, 200_003)],
    }


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "at 1.1.1.1"),
        (3, "at 1.1.1.1"),
        (3, "none"),
    ]
    result = sanitise(with_conflicting_columns(documents(spark, rows)))
    assert sorted((row.doc_id or 0, str(row.text)) for row in result.collect()) == [
        (0, "[EMAIL]"),
        (1, "None"),
        (2, ""),
        (3, "at [IP]"),
        (3, "at [IP]"),
        (3, "none"),
    ]
    assert_preserves_conflicting_columns(result, "spans")
    assert sanitise(documents(spark, [])).collect() == []
