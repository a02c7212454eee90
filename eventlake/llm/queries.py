"""Queries that run each operator on a full input table and return a compact per-row report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
)

from eventlake.llm.corpus import is_held_out, read_table
from eventlake.llm.extraction import extract_main_text, infer_wrappers
from eventlake.llm.languages import identify_languages, fit_language_profiles
from eventlake.llm.line_chunks import remove_repeated_chunks
from eventlake.llm.mixing import mix_sources, assign_round_robin_weights
from eventlake.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from eventlake.llm.periodic_runs import Run, find_periodic_runs, get_strongest_run
from eventlake.llm.repeats import remove_repeated_substrings
from eventlake.llm.sanitising import PII_TYPES, TERM_KIND, sanitise
from eventlake.llm.scoring import score_texts
from eventlake.llm.tiling import flag_contaminated
from eventlake.llm.token_store import write_tokens
from eventlake.llm.tokenizing import Vocabulary
from eventlake.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from eventlake.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII entities in each document, and the terms that could reveal them.

    ``spans`` lists both as kind:start:end, and ``base_sha256`` is the hash of the entity spans
    only.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    entities = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return sanitise(_texts(spark, data_dir)).select(
        "doc_id",
        *[count_spans(pii_type.name) for pii_type in PII_TYPES],
        sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
        count_spans(TERM_KIND),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with round-robin weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    shares = mix_sources(docs, assign_round_robin_weights(docs)).shares()
    return shares.select("doc_id", "size", "source_size", "target", "taken", "source")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 90% of the documents."""
    return score_texts(_texts(spark, data_dir), held_out=is_held_out(10))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(_texts(spark, data_dir), benchmark).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of four-word shingles."""
    return find_near_duplicates(_texts(spark, data_dir), SimilarityConfig(words=4))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(_texts(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the rest."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    cleaned = remove_repeated_substrings(
        _texts(spark, data_dir).withColumn("n_bytes", n_bytes)
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(5)
    )
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text using wrappers inferred from all pages of its host."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, infer_wrappers(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid vector onto the top eight components, one row per vector and component.

    ``identity_error`` is computed over all whitened vectors. ``deviation`` is null if it overflows
    a bigint, which happens from a few million vectors on; ``exact_deviation`` still has the value.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(
        vectors, n_components=8, grid=QuantizationGrid(scale=1024, offset=100_000)
    )
    whitened = whiten(vectors, model)
    exploded = whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("i", "value")
    )
    return exploded.select(
        "vec_id",
        (col("i") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        col("value").alias("whitened"),
        lit(model.explained).cast("array<double>")[col("i")].alias("explained"),
        lit(identity_error(whitened, len(model.explained))).alias("identity_error"),
        col("deviation").alias("exact_deviation"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, then read them back and report their offsets and checksums.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    vocabulary = Vocabulary.from_file(path, END_ID)
    store = write_tokens(
        _texts(spark, data_dir), vocabulary, new_scratch_path(spark, "tokens")
    )
    stored_docs = store.documents(packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def build_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's highest-exponent run, with hashes of its runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", *[run[name] for name in Run._fields])

    annotated = find_periodic_runs(docs.select("doc_id", "text"))
    return annotated.withColumn("strongest", get_strongest_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
