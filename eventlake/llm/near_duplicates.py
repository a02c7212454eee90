"""MinHash near-duplicate detection with sequential Bayesian verification (BayesLSH-Lite).

Based on Satuluri and Parthasarathy, 2012. Documents whose signatures match on an LSH band are
candidate pairs. Their signatures are compared one batch of hashes at a time, and a pair is pruned
as soon as the posterior probability that it meets the threshold falls below ``miss_probability``.
The remaining pairs form connected components. Only the texts in those components are shuffled,
once, to verify the pairs by exact Jaccard similarity. Only a fixed-size Bloom filter is broadcast,
so no document table passes through the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    substring,
    xxhash64,
)

from eventlake.llm.arrays import (
    IS_WORD_BYTE,
    KarpRabin,
    to_binary_array,
    find_word_boundaries,
    flatten_to_bytes,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    hash_words,
)
from eventlake.llm.corpus import with_row_key, restore_columns, apply_bloom_filter
from eventlake.llm.linking import PairPredicate, components, find_group_components
from eventlake.operators.joins import skew_safe_lookup, disable_broadcast
from eventlake.session import materialize

SLICE_BYTES = 1 << 19

# Signatures store one byte per MinHash value, so different values collide with this probability.
RANDOM_MATCH_PROBABILITY = 1 / 256

# Number of shingles that adds one to a text's weight in its block.
SHINGLES_PER_WEIGHT = 2000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent``. With the default bands, LSH misses a pair at exactly 80 percent about three times
    in a million.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 5
    batch_size: int = 32
    miss_probability: float = 1e-6
    block_size: int = 256
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_size

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum matches a pair needs among ``n_compared`` hashes to avoid pruning.

        Under a uniform prior the match rate is Beta(m + 1, n - m + 1), whose mass above a rate is
        the probability of at most m successes in n + 1 trials at that rate.
        """
        rate = self.percent / 100 + (1 - self.percent / 100) * RANDOM_MATCH_PROBABILITY
        trials, posterior = n_compared + 1, 0.0
        for matches in range(n_compared):
            posterior += (
                math.comb(trials, matches)
                * rate**matches
                * (1 - rate) ** (trials - matches)
            )
            if posterior >= self.miss_probability:
                return matches
        return n_compared


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle, and a null or blank text matches nothing. ``component_id`` is the smallest
    id in the connected component, and that document is kept. Rows that share an id are treated as
    one document with the union of their matches. A row with a null id matches nothing and is kept.

    Texts of any length are compared in full, the threshold is inclusive, empty input yields empty
    output, and other columns are ignored.
    """
    texts = with_row_key(docs).select("doc_id", "text")
    sketches = materialize(_compute_sketches(texts, config), "sketches")

    # Collapse exact duplicates to their smallest id before searching for candidates.
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = valid_sketches.groupBy("digest", "signature", "n_shingles").agg(
        F.min("doc_id").alias("node")
    )
    nodes = materialize(nodes, "distinct-sketches")
    node_lookup = disable_broadcast(nodes.select("digest", "node"))
    doc_nodes = skew_safe_lookup(
        valid_sketches.select("digest", "doc_id"), node_lookup, "digest"
    )

    candidate_components = _find_candidate_components(
        nodes.select("node", "signature"), config
    )
    verified = _verify_components(candidate_components, nodes, texts, config)
    roots = components(
        doc_nodes.filter("doc_id != node").select("doc_id", "node").union(verified)
    )

    labeled = sketches.join(
        disable_broadcast(roots), col("doc_id") == col("node"), "left"
    )
    component_id = coalesce("root", "doc_id").alias("component_id")
    return labeled.select(
        "doc_id", "n_shingles", component_id, col("root").isNull().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove near duplicates from ``docs``, also deduplicating rows with the same id and text."""
    duplicate_ids = (
        find_near_duplicates(docs, config).filter("NOT kept").select("doc_id")
    )
    df = with_row_key(docs).join(
        disable_broadcast(duplicate_ids), "doc_id", "left_anti"
    )
    dedup_window = Window.partitionBy("doc_id", "text_hash").orderBy("text_hash")
    return restore_columns(
        df.withColumn("copy", row_number().over(dedup_window)).filter("copy = 1"), docs
    )


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the offsets delimiting them."""
    hashes, word_offsets = hash_words(pc.ascii_lower(texts), IS_WORD_BYTE)
    starts, ends, counts = _shingle_spans(word_offsets, shingle_size)
    return _to_sorted_sets(
        mix_hash64(KarpRabin(hashes).between(starts, ends)), lengths_to_offsets(counts)
    )


def build_exact_shingle_sets(
    texts: pa.Array, shingle_size: int, tiles: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``build_shingle_sets``, but return dictionary-encoded ids instead of hashes.

    Two shingles share an id only if they have identical words and belong to the same tile.
    """
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    in_word = IS_WORD_BYTE[data]
    word_starts, word_ends, word_offsets = find_word_boundaries(in_word, offsets)
    word_ids = _dictionary_codes(
        to_binary_array(data[in_word], lengths_to_offsets(word_ends - word_starts))
    )
    starts, ends, counts = _shingle_spans(word_offsets, shingle_size)
    positions = starts[:, None] + np.arange(shingle_size)
    shingle_words = np.where(
        positions < ends[:, None], word_ids.take(positions, mode="clip"), -1
    )
    keys = np.column_stack([np.repeat(_dictionary_codes(tiles), counts), shingle_words])
    shingles = to_binary_array(
        keys.ravel(), np.arange(len(keys) + 1) * (shingle_size + 1) * keys.itemsize
    )
    return _to_sorted_sets(
        _dictionary_codes(shingles).copy(), lengths_to_offsets(counts)
    )


def _dictionary_codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _shingle_spans(
    offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word index of every shingle, and the shingle count per text."""
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    starts = concat_ranges(offsets[:-1], counts)
    return starts, starts + np.repeat(np.minimum(n_words, shingle_size), counts), counts


def _to_sorted_sets(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in zip(offsets[:-1], offsets[1:]):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    rng = np.random.default_rng(config.seed)
    permutations = rng.integers(0, 1 << 32, config.n_hashes, np.uint32) | np.uint32(1)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            shingles, offsets = build_shingle_sets(batch["text"], config.words)
            sizes = np.diff(offsets)
            hashes32, set_starts = shingles.astype(np.uint32), offsets[:-1][sizes > 0]
            minhashes = np.zeros((len(sizes), len(permutations)), np.uint64)
            minhashes[sizes > 0] = np.column_stack(
                [
                    np.minimum.reduceat(hashes32 * factor, set_starts)
                    for factor in permutations
                ]
            )
            signatures = mix_hash64(minhashes).astype(np.uint8).ravel()
            data, byte_offsets = flatten_to_bytes(pc.ascii_lower(batch["text"]))
            digests = [
                hashlib.sha256(text).digest()
                for text in np.split(data, byte_offsets[1:-1])
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "signature": to_binary_array(
                    signatures, np.arange(len(offsets)) * len(permutations)
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, signature binary",
    )


def _find_candidate_components(
    signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the LSH candidate pairs that pass the Bayesian test."""
    band_size = config.band_size
    band = explode(sequence(lit(0), lit(config.bands - 1))).alias("band")
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_size + 1, band_size)
    )
    members = signatures.select("*", band).select(
        bucket.alias("group"), "node", lit(1).alias("weight")
    )
    return find_group_components(
        members,
        signatures,
        lambda batch: _make_bayesian_predicate(batch, config),
        config.block_size,
    )


def _verify_components(
    candidate_components: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the connected components of the candidates that meet the exact Jaccard threshold."""
    root_nodes = candidate_components.select(
        col("root").alias("node"), "root"
    ).distinct()
    members = candidate_components.union(root_nodes).withColumnRenamed("root", "group")
    candidate_texts = apply_bloom_filter(
        texts.withColumnRenamed("doc_id", "node"), members, ["node"]
    )
    member_sketches = nodes.join(disable_broadcast(members), "node")
    member_sketches = disable_broadcast(
        member_sketches.select("group", "node", "signature", "n_shingles")
    )
    payloads = materialize(
        candidate_texts.distinct().join(member_sketches, "node"), "family-texts"
    )
    weight = 1 + floor(col("n_shingles") / SHINGLES_PER_WEIGHT)
    return find_group_components(
        payloads.select("group", "node", weight.alias("weight")),
        payloads.select("node", "signature", "text"),
        lambda batch: _make_jaccard_predicate(batch, config),
        config.block_size,
    )


def _make_bayesian_predicate(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> PairPredicate:
    signatures = flatten_to_bytes(batch["signature"])[0].reshape(batch.num_rows, -1)
    chunks = np.split(
        signatures, range(config.batch_size, config.n_hashes, config.batch_size), 1
    )
    n_compared = np.cumsum([chunk.shape[1] for chunk in chunks])
    thresholds = [config.fewest_matches(int(count)) for count in n_compared]

    def passes_bayesian_test(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for chunk, min_matches in zip(chunks, thresholds):
            matches[active] += (chunk[left[active]] == chunk[right[active]]).sum(axis=1)
            active = active[matches[active] >= min_matches]
        return matches >= thresholds[-1]

    return passes_bayesian_test


def _make_jaccard_predicate(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> PairPredicate:
    passes_bayesian_test = _make_bayesian_predicate(batch, config)
    # Shingle ids are disjoint across tiles, so a single mask can hold one shingle set per tile.
    shingle_ids, offsets = build_exact_shingle_sets(
        batch["text"], config.words, batch["tile"]
    )
    sizes = np.diff(offsets)
    n_distinct = shingle_ids.max(initial=-1) + 1

    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = (
            passes_bayesian_test(left, right) & (sizes[left] > 0) & (sizes[right] > 0)
        )
        left, right = left[is_match], right[is_match]
        pivots = np.unique(left)
        in_pivot = np.zeros(n_distinct, bool)
        in_pivot[shingle_ids[concat_ranges(offsets[pivots], sizes[pivots])]] = True
        hits = in_pivot[shingle_ids[concat_ranges(offsets[right], sizes[right])]]
        n_common = np.add.reduceat(
            hits, lengths_to_offsets(sizes[right])[:-1], dtype=np.int64
        )
        is_match[is_match] = 100 * n_common >= config.percent * (
            sizes[left] + sizes[right] - n_common
        )
        return is_match

    return is_near_duplicate
