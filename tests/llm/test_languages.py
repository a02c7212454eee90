from __future__ import annotations

import re
from collections import Counter

import pytest

from eventlake.llm.languages import identify_languages, fit_language_profiles
from eventlake.llm.queries import predicted_languages
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    collect_by_doc_id,
    documents,
    random_text,
    with_conflicting_columns,
)

ALPHABETS = {"front": "abcdeé", "back": "tuvwxe", "greek": "αβγδε"}


def make_labelled_docs() -> list[tuple]:
    return [
        (i, random_text(80, i, ALPHABETS[lang]), lang)
        for i, lang in enumerate([*ALPHABETS] * 4)
    ]


def reference_profile(text: str, size: int) -> list[str]:
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngram_counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def test_accuracy_on_held_out_sample_documents(spark, sample, sample_docs):
    predictions = collect_by_doc_id(
        predicted_languages(spark, sample).filter("held_out"), "lang_pred"
    )
    is_correct = [
        predictions[doc["doc_id"]] == doc["lang"]
        for doc in sample_docs
        if doc["doc_id"] in predictions
    ]
    assert len(is_correct) > 20
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_distances_match_reference_out_of_place_measure(spark):
    ranks_by_lang = {}
    for lang in sorted(ALPHABETS):
        text = " ".join(
            text for _, text, label in make_labelled_docs() if label == lang
        )
        ranks_by_lang[lang] = {
            ngram: rank for rank, ngram in enumerate(reference_profile(text, 120))
        }
    texts = [random_text(seed + 1, 50 + seed, "abcEÉtuvα1.") for seed in range(30)]
    profiles = fit_language_profiles(documents(spark, make_labelled_docs()), size=120)
    for row in identify_languages(
        documents(spark, texts), profiles, document_size=40
    ).collect():
        doc_profile = reference_profile(row.text, 40)
        distances = {
            lang: sum(
                abs(ranks[ngram] - i) if ngram in ranks else 120
                for i, ngram in enumerate(doc_profile)
            )
            for lang, ranks in ranks_by_lang.items()
        }
        assert row.lang_pred == min(distances, key=distances.get)
        assert row.score == pytest.approx(
            1 - distances[row.lang_pred] / (120 * len(doc_profile))
        )


def test_long_text_is_classified_without_truncation(spark):
    text = (
        random_text(2000, 1, ALPHABETS["front"])
        + " "
        + random_text(90_000, 2, ALPHABETS["greek"])
    )
    profiles = fit_language_profiles(documents(spark, make_labelled_docs()))
    assert collect_by_doc_id(
        identify_languages(documents(spark, [text]), profiles), "lang_pred"
    ) == {0: "greek"}


def test_handles_nulls_ties_duplicates_conflicting_columns_and_empty_input(spark):
    training_rows = [
        (1, "same", "b"),
        (2, "same", "a"),
        (3, None, "c"),
        (4, "other", None),
        (5, "7", "d"),
    ]
    profiles = fit_language_profiles(documents(spark, training_rows))
    assert profiles.languages == ["a", "b"]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "Same"),
        (None, "Same"),
        (4, "字"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = identify_languages(docs, profiles)
    prediction_counts = Counter((row.lang_pred, row.score) for row in result.collect())
    assert prediction_counts == {("und", 0): 3, ("a", 1): 2, ("a", 0): 1}
    assert_preserves_conflicting_columns(result, "score")
    empty_profiles = fit_language_profiles(documents(spark, []))
    assert set(
        collect_by_doc_id(
            identify_languages(docs, empty_profiles), "lang_pred"
        ).values()
    ) == {"und"}
    assert identify_languages(documents(spark, []), profiles).collect() == []


def test_raises_when_max_languages_is_exceeded(spark):
    docs = documents(spark, [(1, "one", "a"), (2, "two", "b"), (3, "three", "c")])
    assert fit_language_profiles(docs, max_languages=3).languages == ["a", "b", "c"]
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_language_profiles(docs, max_languages=2)
