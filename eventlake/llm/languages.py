"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a language or a document. The distance between
two is how far out of place the document's n-grams are in the language's list.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, pandas_udf, pmod, xxhash64

from eventlake.llm.arrays import slice_batches
from eventlake.llm.corpus import with_row_key, restore_columns, get_shuffle_partitions
from eventlake.operators.ranking import collect_top_k, top_k_per_group

UNDETERMINED = "und"
WORD_SEPARATOR = ord(" ")
CODE_POINT_BITS = np.uint64(21)
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """The rank of each of the sorted ``grams`` in each language; ``size`` where it has none."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def fit_language_profiles(
    docs: DataFrame, size: int = 2000, max_languages: int = 1000
) -> LanguageProfiles:
    """The ``size`` most frequent n-grams of each ``lang``, counted over all of its texts.

    Rows without text or language teach nothing, and repeated rows count again. N-grams of equal
    frequency are ranked by length, then by code point.

    The profiles travel to every task, so more than ``max_languages`` labels raise ``ValueError``.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, n bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Shares of a language's n-grams are ranked first, so that only their leaders meet in one task.
    by_frequency = [desc("n"), asc("gram")]
    shares = totals.withColumn(
        "share", pmod(xxhash64("gram"), get_shuffle_partitions(docs))
    )
    leaders = top_k_per_group(shares, ["lang", "share"], by_frequency, size)
    profiles = collect_top_k(
        leaders, ["lang"], by_frequency, size, col("gram"), "grams"
    )
    found = dict(profiles.limit(max_languages + 1).collect())
    if len(found) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; is it the right column?"
        )

    languages = sorted(found)
    grams = np.unique(
        np.array([gram for top in found.values() for gram in top], np.uint64)
    )
    ranks = np.full((len(grams), len(languages)), size, np.min_scalar_type(size))
    for column, language in enumerate(languages):
        rows = np.searchsorted(grams, np.array(found[language], np.uint64))
        ranks[rows, column] = np.arange(len(rows))
    return LanguageProfiles(languages, grams, ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_size: int = 300
) -> DataFrame:
    """``docs`` with the nearest language as ``lang_pred`` and its likeness as ``score``.

    The whole text is counted, and its ``document_size`` most frequent n-grams are compared. The
    score is 1 less the distance as a share of the largest possible one. A text that is null or has
    no letter, and any text if no language was learned, gets ``und`` and 0. Of equally near
    languages the first by name wins. Every row is judged by its text alone.

    No rows give none, and other columns are carried along.
    """

    @pandas_udf("lang string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = _build_letter_table()
        for texts in batches:
            verdicts = [
                _find_nearest_language(
                    _top_ngrams(text, letters, document_size), profiles
                )
                for text in texts
            ]
            yield pd.DataFrame(verdicts, columns=["lang", "score"])

    # Marked as nondeterministic, it is not run a second time for a filter on its result.
    judged = with_row_key(docs).withColumn(
        "verdict", nearest.asNondeterministic()("text")
    )
    return restore_columns(
        judged, docs, lang_pred="verdict.lang", score="verdict.score"
    )


def _build_letter_table() -> np.ndarray:
    """Maps each letter to itself and every other code point to the gap between words."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalpha(points.view("U1")), points, np.uint32(WORD_SEPARATOR)
    )


def _count_ngrams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of the padded words, each packed in an integer, with counts."""
    points = letters[np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)]
    is_letter = points != WORD_SEPARATOR
    points = points.astype(np.uint64)
    pairs = points[:-1] << CODE_POINT_BITS | points[1:]
    triples = pairs[:-1] << CODE_POINT_BITS | points[2:]
    within_words = [
        points[is_letter],
        pairs[is_letter[:-1] | is_letter[1:]],
        triples[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(within_words), return_counts=True)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    letters = _build_letter_table()
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        for language, texts in batch.to_pandas().groupby("lang")["text"]:
            grams, counts = _count_ngrams(" ".join(texts), letters)
            languages = pa.repeat(language, len(grams))
            yield pa.record_batch(
                {"lang": languages, "gram": grams.view(np.int64), "n": counts}
            )


def _top_ngrams(text: str, letters: np.ndarray, size: int) -> np.ndarray:
    grams, counts = _count_ngrams(text, letters)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _find_nearest_language(
    profile: np.ndarray, profiles: LanguageProfiles
) -> tuple[str, float]:
    if not len(profile) or not profiles.languages:
        return UNDETERMINED, 0.0
    rows = np.searchsorted(profiles.grams, profile).clip(max=len(profiles.grams) - 1)
    ranks = profiles.ranks[rows].astype(np.int64)
    is_listed = (profiles.grams[rows] == profile)[:, None] & (ranks < profiles.size)
    shifts = np.abs(ranks - np.arange(len(profile))[:, None]).clip(max=profiles.size)
    distances = np.where(is_listed, shifts, profiles.size).sum(axis=0)
    best = distances.argmin()
    return profiles.languages[best], 1 - distances[best] / (
        profiles.size * len(profile)
    )
