"""Text scoring with a log-bilinear language model over the full corpus vocabulary.

A softmax over millions of words is too expensive, so token probabilities are factorised by class.
The neural model predicts the class: each of the most frequent words has its own, and other words
are grouped by their last two characters. Within a class, a word's probability is its additively
smoothed relative frequency. Every class except the single-word ones reserves one pseudocount for
out-of-vocabulary words.

The number of frequent words is bounded, so their counts are broadcast. All others are joined.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    shiftright,
    xxhash64,
)

from eventlake.llm.arrays import (
    IS_WORD_BYTE,
    to_binary_array,
    find_word_boundaries,
    flatten_to_bytes,
    lengths_to_offsets,
    slice_batches,
    sums,
)
from eventlake.llm.log_bilinear import LogBilinearModel, build_contexts
from eventlake.session import materialize

END_TOKEN = ""
SMOOTHING = 0.1
SUFFIX_CHARS = 2
SLICE_BYTES = 4 << 20
TRAINING_SLICE_SIZE = 1 << 19

# A token's class is stored in one byte.
MAX_CLASSES = 256

# A token is frequent if it is short and its relative frequency is at least 1 / MAX_FREQUENT_TOKENS,
# which bounds the number of frequent tokens.
MAX_FREQUENT_TOKENS = 1 << 21
MAX_FREQUENT_BYTES = 32

# Each document is trained on in one of four rounds of increasing size. The shard models are
# averaged after each round.
ROUND_ENDS = (1, 8, 24, 64)
SHARD_TOKENS = 1 << 21

ENCODED_SCHEMA = (
    "classes binary, n_frequent bigint, frequent_logs double, rare array<string>"
)


@dataclass(frozen=True)
class Lexicon:
    """Token classes with their total and distinct training counts; see the module docstring."""

    words: list[str]
    endings: list[str]
    tokens: np.ndarray
    distinct: np.ndarray

    def masses(self) -> np.ndarray:
        """Return each class's smoothed count, including the out-of-vocabulary pseudocount."""
        allows_oov = np.arange(len(self.tokens)) >= len(self.words)
        return self.tokens + SMOOTHING * np.maximum(self.distinct + allows_oov, 1)

    def classes(self, tokens: pa.Array) -> np.ndarray:
        word_ids = pc.index_in(tokens, pa.array(self.words, pa.string()))
        suffixes = pc.utf8_slice_codeunits(tokens, -SUFFIX_CHARS)
        suffix_ids = pc.index_in(
            suffixes, pa.array(self.endings, pa.string())
        ).fill_null(len(self.endings))
        return (
            pc.coalesce(word_ids, pc.add(suffix_ids, len(self.words)))
            .to_numpy()
            .astype(np.uint8)
        )


def score_texts(
    docs: DataFrame,
    held_out: Column,
    context_size: int = 3,
    embedding_dim: int = 16,
    seed: int = 0,
    max_frequent_tokens: int = MAX_FREQUENT_TOKENS,
    word_classes: int = 128,
    ending_classes: int = 128,
) -> DataFrame:
    """Train on the ``docs`` that are not ``held_out``, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. A null or
    empty text has only the end token. Every input row, including duplicates and rows without an
    id, produces one row of ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``. The scores are the text's log10
    probabilities under the smoothed unigram baseline and under the model, respectively. With no
    training rows, all tokens are out of vocabulary.

    Texts are never truncated, empty input gives empty output, and other columns are ignored.
    Frequency ties in class assignment are broken by code point order. The model does not depend on
    row order or partitioning.

    The end token and the most frequent words get ``word_classes`` single-word classes, and all
    other words share ``ending_classes`` suffix classes. Each must be at least 1, and their sum at
    most 256. They only control the granularity of the neural model; every word keeps its own count.
    """
    if (
        min(word_classes, ending_classes) < 1
        or word_classes + ending_classes > MAX_CLASSES
    ):
        raise ValueError(
            f"Words and endings need a class each, and at most {MAX_CLASSES} in all"
        )
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    counts = (
        texts.filter("NOT held_out")
        .select("text")
        .mapInArrow(_count_tokens, "token string, n bigint")
    )
    counts = materialize(
        counts.groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
    )
    lexicon = _build_lexicon(counts, word_classes, ending_classes)
    n_tokens = int(lexicon.tokens.sum())
    n_distinct = int(lexicon.distinct.sum())

    is_frequent = col("n") >= n_tokens / max_frequent_tokens
    frequent_counts = counts.filter(
        is_frequent & (octet_length("token") <= MAX_FREQUENT_BYTES)
    )
    encoded = _encode(texts, lexicon, frequent_counts.toArrow())
    encoded = materialize(
        encoded.withColumn("row", monotonically_increasing_id()), "encoded"
    )

    model = LogBilinearModel(
        lexicon.masses() / lexicon.masses().sum(), context_size, embedding_dim, seed
    )
    _train(model, encoded.filter("NOT held_out"), n_tokens, seed)

    rare_tokens = encoded.select("row", explode("rare").alias("token"))
    rare_tokens = rare_tokens.join(counts.hint("merge"), "token")
    rare_tokens = rare_tokens.groupBy("row").agg(
        count("*").alias("n_rare"),
        F.sum(log10(col("n") + SMOOTHING)).alias("rare_logs"),
    )
    scored = _score_classes(encoded.drop("rare"), model, lexicon).join(
        rare_tokens, "row", "left"
    )
    scored = scored.fillna(0, ["n_rare", "rare_logs"])

    n_known = col("n_frequent") + col("n_rare")
    oov_log_counts = (col("n_tokens") - n_known) * log10(lit(SMOOTHING))
    log_counts = col("frequent_logs") + col("rare_logs") + oov_log_counts
    log_normaliser = log10(lit(n_tokens + SMOOTHING * (n_distinct + 1)))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_normaliser).alias("base_score"),
        (log_counts + col("class_logs")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the tokens of all ``texts`` and the offsets that delimit each text."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    in_word = IS_WORD_BYTE[data]
    starts, ends, word_offsets = find_word_boundaries(in_word, offsets)
    lengths = np.insert(ends - starts, word_offsets[1:], len(END_TOKEN))
    tokens = to_binary_array(data[in_word], lengths_to_offsets(lengths)).view(
        pa.string()
    )
    return tokens.dictionary_encode(), word_offsets + np.arange(len(offsets))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        tokens, _ = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": tokens.dictionary, "n": np.bincount(tokens.indices)}
        )


def _build_lexicon(
    counts: DataFrame, word_classes: int, ending_classes: int
) -> Lexicon:
    # The end token comes first because its class also represents the start of a text.
    is_short = octet_length("token") <= MAX_FREQUENT_BYTES
    ranked = counts.filter(is_short).orderBy(
        col("token") != END_TOKEN, desc("n"), "token"
    )
    top_words = {END_TOKEN: 0} | dict(ranked.limit(word_classes).collect())

    other_words = counts.filter(~col("token").isin(list(top_words)))
    aggs = [coalesce(F.sum("n"), lit(0)).alias("n"), count("*")]
    suffix_counts = other_words.groupBy(
        right("token", lit(SUFFIX_CHARS)).alias("ending")
    ).agg(*aggs)
    top_suffixes = (
        suffix_counts.orderBy(desc("n"), "ending").limit(ending_classes - 1).collect()
    )
    top_suffix_counts = np.array([row[1:] for row in top_suffixes], np.int64).reshape(
        -1, 2
    )
    fallback_counts = np.array(other_words.agg(*aggs).first()) - top_suffix_counts.sum(
        axis=0
    )
    tokens, distinct = np.vstack(
        [
            [(n, min(n, 1)) for n in top_words.values()],
            top_suffix_counts,
            fallback_counts,
        ]
    ).T
    return Lexicon(
        list(top_words), [row.ending for row in top_suffixes], tokens, distinct
    )


def _encode(texts: DataFrame, lexicon: Lexicon, frequent_counts: pa.Table) -> DataFrame:
    """Encode each text as one class byte per token, frequent-token totals and its rare tokens."""
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(frequent_counts)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = broadcast_counts.value["token"].combine_chunks()
        log_counts = np.append(
            np.log10(broadcast_counts.value["n"].to_numpy() + SMOOTHING), 0
        )
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            tokens, offsets = _tokenize(batch["text"])
            codes = tokens.indices.to_numpy()
            vocab_ids = (
                pc.index_in(tokens.dictionary, vocab)
                .fill_null(len(vocab))
                .to_numpy()[codes]
            )
            rare_positions = np.flatnonzero(vocab_ids == len(vocab))
            rare_offsets = np.searchsorted(rare_positions, offsets).astype(np.int32)
            columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "classes": to_binary_array(
                    lexicon.classes(tokens.dictionary)[codes], offsets
                ),
                "n_frequent": np.diff(offsets - rare_offsets),
                "frequent_logs": sums(log_counts[vocab_ids], offsets),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, tokens.dictionary.take(codes[rare_positions])
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        encode_batches, f"doc_id bigint, held_out boolean, {ENCODED_SCHEMA}"
    )


def _train(
    model: LogBilinearModel, encoded: DataFrame, n_tokens: int, seed: int
) -> None:
    """Train ``model`` in place by parameter averaging.

    Training is deterministic: row hashes decide sharding and order, and averages use exact sums.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        local_model = copy.deepcopy(model)
        rng = np.random.default_rng(seed)
        n_seen = 0
        sorted_batches = shard.sort_by("draw").combine_chunks().to_batches()
        for batch in slice_batches(sorted_batches, "classes", TRAINING_SLICE_SIZE):
            classes, offsets = flatten_to_bytes(batch["classes"])
            local_model.train(
                build_contexts(classes, offsets, local_model.width), classes, rng
            )
            n_seen += len(classes)
        param_ids = np.arange(len(local_model.state))
        return pa.table(
            {
                "cell": param_ids,
                "value": local_model.state,
                "weight": np.full(len(param_ids), n_seen),
            }
        )

    hashed = encoded.select(
        "classes", xxhash64(lit(seed), "doc_id", "classes").alias("draw")
    )
    bucket = pmod("draw", ROUND_ENDS[-1])
    for start, end in zip((0, *ROUND_ENDS), ROUND_ENDS):
        n_shards = 1 + n_tokens * (end - start) // (ROUND_ENDS[-1] * SHARD_TOKENS)
        round_rows = hashed.filter((bucket >= start) & (bucket < end))
        shards = round_rows.groupBy(pmod(shiftright("draw", 16), n_shards))
        shard_params = shards.applyInArrow(
            train_shard, "cell bigint, value float, weight bigint"
        )
        weighted_sum = F.sum(
            col("value").cast("decimal(24,10)") * col("weight").cast("int")
        )
        weighted_mean = weighted_sum.cast("double") / F.sum("weight")
        averaged = (
            shard_params.groupBy("cell").agg(weighted_mean.alias("value")).toArrow()
        )
        model.state[averaged["cell"].to_numpy()] = averaged["value"].to_numpy()


def _score_classes(
    encoded: DataFrame, model: LogBilinearModel, lexicon: Lexicon
) -> DataFrame:
    """Replace ``classes`` with the token count and the sum of log10(class probability / mass)."""
    log_masses = np.log(lexicon.masses())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "classes", TRAINING_SLICE_SIZE):
            classes, offsets = flatten_to_bytes(batch["classes"])
            log_probs = model.log_probabilities(
                build_contexts(classes, offsets, model.width), classes
            )
            class_scores = sums(log_probs - log_masses[classes], offsets) / np.log(10)
            output = batch.drop_columns("classes")
            output = output.append_column("n_tokens", pa.array(np.diff(offsets)))
            yield output.append_column("class_logs", pa.array(class_scores))

    schema = (
        f"{encoded.drop('classes').schema.toDDL()}, n_tokens bigint, class_logs double"
    )
    return encoded.mapInArrow(score_batches, schema)
