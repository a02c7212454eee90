"""Build a training mix from raw documents in five sequential stages.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains ``documents.parquet`` and ``benchmark.parquet``. Every stage except the
last returns only the document columns. Each stage follows its underlying operator in handling null
texts, ids, languages and sources, ties, duplicate rows and empty tables, and never truncates text.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from eventlake.llm.corpus import read_table
from eventlake.llm.languages import (
    UNDETERMINED,
    identify_languages,
    fit_language_profiles,
)
from eventlake.llm.line_chunks import remove_repeated_chunks
from eventlake.llm.mixing import mix_sources, assign_round_robin_weights
from eventlake.llm.near_duplicates import drop_near_duplicates
from eventlake.llm.tiling import flag_contaminated
from eventlake.session import configure, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Prose in a profiled language scores about 0.9, even when only a few words long. Random letters and
# other languages in the same script score about 0.4, as they share its letters and many bigrams.
MIN_LANGUAGE_SCORE = 0.6

# A document that loses this fraction of its text, and more than a boilerplate notice or two, was a
# near duplicate. The next stage could no longer detect it as one from the remaining text.
NEAR_DUPLICATE_THRESHOLD = 0.8
NOTICE_CHARS = 300


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the labelled languages.

    A null ``lang`` is filled with the predicted language. If no document has a ``lang``, there are
    no profiles to compare against, so every text containing a letter is kept.
    """
    configure(spark)
    profiles = fit_language_profiles(docs)
    if not profiles.languages:
        return docs.select(DOCUMENT_COLUMNS).filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(docs.select(DOCUMENT_COLUMNS), profiles)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    labelled_df = scored_df.filter(is_known).withColumn(
        "lang", coalesce("lang", "lang_pred")
    )
    return labelled_df.select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, and drop documents this leaves blank or as fragments."""
    configure(spark)
    deduped_df = remove_repeated_chunks(
        docs.select(*DOCUMENT_COLUMNS, length("text").alias("had"))
    )
    removed_chars = col("had") - length("text")
    is_fragment = (removed_chars >= NEAR_DUPLICATE_THRESHOLD * col("had")) & (
        removed_chars > NOTICE_CHARS
    )
    deduped_df = deduped_df.filter(
        (col("n_removed") == 0) | (col("text").rlike(r"\S") & ~is_fragment)
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of five-word shingles)."""
    configure(spark)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    flagged_df = flag_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix.

    Returns one row per document and ``epoch``, with its ``taken`` word count and ``shard``.
    """
    configure(spark)
    mixed_df = mix_sources(
        docs.select(DOCUMENT_COLUMNS), assign_round_robin_weights(docs)
    ).texts()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    input_folder, output_folder = sys.argv[1:]
    run(SparkSession.builder.getOrCreate(), input_folder).write.parquet(output_folder)
