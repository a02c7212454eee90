"""Benchmark decontamination by greedy string tiling with running Karp-Rabin (Wise, 1993).

Documents and benchmark items are joined on seeds (hashed word n-grams). For each candidate pair
with enough shared seeds, the longest matches are marked greedily, using each word at most once.
Tiles may appear in any order, so a passage is detected even if its sentences were reordered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventlake.llm.arrays import (
    KarpRabin,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    hash_words,
)
from eventlake.llm.corpus import (
    ROW_KEY,
    BLOOM_FILTER_WORDS,
    with_row_key,
    restore_columns,
    apply_bloom_filter,
    build_bloom_filter,
)
from eventlake.operators.joins import skew_safe_lookup, null_safe_join
from eventlake.session import materialize

# Words consist of letters, digits and combining marks. In unspaced scripts, each character is a word.
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
IS_TOKEN_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
NO_WORD = 0
INITIAL_SEARCH_LENGTH = 16
ITEMS_PER_BUNDLE = 256
SLICE_BYTES = 1 << 20

# Seeds shared by more items than this count as template text. Affects performance, not results.
TEMPLATE_ITEM_THRESHOLD = 8

OVERLAP_SCHEMA = "coverage double, tiles array<struct<item_start: bigint, start: bigint, length: bigint>>"


class Tile(NamedTuple):
    """A match of ``length`` words, at ``item_start`` in the item and ``start`` in the text."""

    item_start: int
    start: int
    length: int


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile_length: int = 4,
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the best ``item_id`` and its ``coverage`` to ``docs``.

    Clean documents get a null ``item_id`` and coverage 0. Coverage ties are broken by the smallest
    id. Duplicate rows get the same result. See ``find_overlaps`` for the matching rules.

    Texts are never truncated, an empty benchmark flags nothing, empty input gives empty output, and
    other columns are preserved.
    """
    overlaps = find_overlaps(docs, benchmark, min_coverage, min_tile_length)
    best_match = F.min(struct((-col("coverage")).alias("gap"), "item_id"))
    doc_matches = overlaps.groupBy(ROW_KEY).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return restore_columns(
        null_safe_join(with_row_key(docs), doc_matches, ROW_KEY, "left"),
        docs,
        contaminated=col("n_items").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        item_id="best.item_id",
        coverage=coalesce(-col("best.gap"), lit(0.0)),
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile_length: int = 4,
) -> DataFrame:
    """Return distinct (document, ``item_id``) pairs whose ``tiles`` cover ``min_coverage`` of the item.

    Matching ignores case and punctuation. An item with fewer than ``min_tile_length`` words must
    match in full, and an item that is null or has no words never matches. Items are deduplicated by
    text, keeping the smallest id.
    """
    items = benchmark.filter(col("text").isNotNull()).groupBy("text")
    items = items.agg(F.min("item_id").alias("item_id")).withColumn(
        "item", xxhash64("text")
    )
    items = materialize(items, "benchmark-items")
    texts = with_row_key(docs).select(*ROW_KEY, "text")
    pairs = materialize(
        seeded_pairs(texts, items, min_coverage, min_tile_length), "seeded-pairs"
    )

    candidate_texts = apply_bloom_filter(texts, pairs, ROW_KEY).distinct()
    pairs = skew_safe_lookup(
        pairs, items.withColumnRenamed("text", "item_text"), "item", "inner"
    )
    bundles = null_safe_join(_bundle_items(pairs), candidate_texts, ROW_KEY, "inner")
    return _compute_overlaps(bundles, min_tile_length).filter(
        col("coverage") >= min_coverage
    )


def seeded_pairs(
    texts: DataFrame, items: DataFrame, min_coverage: float, width: int
) -> DataFrame:
    """Return candidate (row key, ``item``) pairs whose shared seeds could reach ``min_coverage``."""
    item_seeds = _select_join_seeds(_extract_item_seeds(items, width), min_coverage)
    item_seeds = materialize(item_seeds, "item-seeds")
    shared_seeds = _extract_text_seeds(texts, width, item_seeds).join(
        item_seeds, "seed"
    )

    # Every covered word is counted in "granted" or lies in a shared seed, so no true match is pruned.
    upper_bound = (col("granted") + F.sum("gain")) / col("n_words")
    pairs = shared_seeds.groupBy(*ROW_KEY, "item", "n_words", "granted").agg(
        upper_bound.alias("bound")
    )
    return pairs.filter(col("bound") >= min_coverage).select(*ROW_KEY, "item")


def find_greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Return the tiles of two word sequences, longest first, then by item and text position."""
    hashers = KarpRabin(item), KarpRabin(text)
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles, search_length = [], max(min_length, INITIAL_SEARCH_LENGTH)
    while True:
        (item_starts, item_hashes), (text_starts, text_hashes) = (
            _unmarked_windows(hasher, unmarked, search_length)
            for hasher, unmarked in zip(hashers, (item_unmarked, text_unmarked))
        )
        is_hit = np.isin(text_hashes, item_hashes)
        text_starts, text_hashes = text_starts[is_hit], text_hashes[is_hit]
        is_hit = np.isin(item_hashes, text_hashes)
        matches = [
            _find_longest_match(
                item_start,
                text_starts[text_hashes == item_hash],
                item,
                text,
                item_unmarked,
                text_unmarked,
            )
            for item_start, item_hash in zip(item_starts[is_hit], item_hashes[is_hit])
        ]
        matches = [match for match in matches if match.length >= search_length]
        if not matches:
            if search_length == min_length:
                return tiles
            search_length = max(min_length, search_length // 2)
        for match in sorted(matches, key=lambda match: (-match.length, match)):
            item_span = item_unmarked[
                match.item_start : match.item_start + match.length
            ]
            text_span = text_unmarked[match.start : match.start + match.length]
            if not (item_span.all() and text_span.all()):
                # The unmarked part of this match may be longer than the remaining matches, so rescan.
                break
            item_span[:] = text_span[:] = False
            tiles.append(match)


def _unmarked_windows(
    hasher: KarpRabin, unmarked: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    cumulative_marked = lengths_to_offsets(~unmarked)
    starts = np.flatnonzero(cumulative_marked[width:] == cumulative_marked[:-width])
    return starts, hasher.between(starts, starts + width)


def _find_longest_match(
    item_start: int,
    text_starts: np.ndarray,
    item: np.ndarray,
    text: np.ndarray,
    item_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
) -> Tile:
    """Return the longest unmarked match at ``item_start`` that cannot be extended to the left."""

    def is_match(item_position: int, text_positions: np.ndarray) -> np.ndarray:
        if not (0 <= item_position < len(item) and item_unmarked[item_position]):
            return np.zeros(len(text_positions), bool)
        clipped = text_positions.clip(0, len(text) - 1)
        return (
            (clipped == text_positions)
            & text_unmarked[clipped]
            & (text[clipped] == item[item_position])
        )

    text_starts = text_starts[~is_match(item_start - 1, text_starts - 1)]
    length = 0
    while len(
        extendable := text_starts[is_match(item_start + length, text_starts + length)]
    ):
        text_starts, length = extendable, length + 1
    return Tile(int(item_start), int(text_starts[0]) if length else 0, length)


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return hash_words(
        pc.replace_substring_regex(normalized, UNSPACED_SCRIPT_PATTERN, r" \0 "),
        IS_TOKEN_BYTE,
    )


def _extract_item_seeds(items: DataFrame, width: int) -> DataFrame:
    """Return a row per ``item`` and ``seed``, with ``n_words`` and the word range ``start`` to ``last``."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            words, offsets = _hash_normalized_words(batch["text"])
            n_words = np.diff(offsets)
            counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
            starts = concat_ranges(offsets[:-1], counts)
            row_indices = np.repeat(np.arange(len(counts)), counts)
            ends = starts + np.minimum(n_words, width)[row_indices]
            columns = {
                "item": batch["item"].take(row_indices),
                "n_words": n_words[row_indices],
                "seed": mix_hash64(KarpRabin(words).between(starts, ends)).view(
                    np.int64
                ),
                "start": starts - offsets[row_indices],
                "last": ends - 1 - offsets[row_indices],
            }
            yield pa.record_batch(columns)

    schema = "item bigint, n_words bigint, seed bigint, start bigint, last bigint"
    return items.select("item", "text").mapInArrow(extract_seeds, schema)


def _select_join_seeds(seeds: DataFrame, min_coverage: float) -> DataFrame:
    """Select each item's join seeds, with the number of words each can add to coverage (``gain``).

    Joining on a template shared by many items would pair all of them with every text containing it.
    Instead, template words are assumed to match and counted in ``granted``, most frequent first,
    while their share stays below ``min_coverage``. Any text that reaches the threshold must then
    match at least one other word, and so shares a seed with positive gain.
    """
    item_counts = seeds.groupBy("seed").agg(count_distinct("item").alias("items"))
    words = skew_safe_lookup(
        seeds, item_counts.filter(col("items") > TEMPLATE_ITEM_THRESHOLD), "seed"
    )
    words = words.withColumn("word", explode(sequence("start", "last")))

    item_window = Window.partitionBy("item")
    words = words.repartition("item")
    words = words.withColumn(
        "items", F.max("items").over(Window.partitionBy("item", "word"))
    )
    words = words.withColumn(
        "turn", dense_rank().over(item_window.orderBy(desc("items"), "word"))
    )
    is_assumed_match = col("items").isNotNull() & (
        col("turn") / col("n_words") < min_coverage
    )
    words = words.withColumn(
        "granted", F.max(when(is_assumed_match, col("turn"))).over(item_window)
    )

    remaining_words = words.filter(~is_assumed_match).fillna(0, "granted")
    return remaining_words.groupBy("item", "n_words", "granted", "seed").agg(
        count_distinct("word").alias("gain")
    )


def _extract_text_seeds(
    texts: DataFrame, width: int, item_seeds: DataFrame
) -> DataFrame:
    """Return each text's distinct seeds that pass a Bloom filter built from ``item_seeds``."""
    bitmap = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    filter_words = build_bloom_filter(item_seeds.select("seed")).toArrow()
    bitmap[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)
    # An item with fewer than ``width`` words forms a single, shorter seed.
    seed_widths = [
        n
        for (n,) in item_seeds.select(least("n_words", lit(width))).distinct().collect()
    ]

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            hashes, offsets = _hash_normalized_words(batch["text"])
            hasher = KarpRabin(hashes)
            for seed_width in seed_widths:
                starts = concat_ranges(
                    offsets[:-1], np.maximum(np.diff(offsets) - seed_width + 1, 0)
                )
                seeds = mix_hash64(hasher.windows(seed_width)[starts]).view(np.int64)
                is_hit = (
                    broadcast_bitmap.value[seeds >> 6 & BLOOM_FILTER_WORDS - 1]
                    >> (seeds & 63)
                    & 1
                    == 1
                )
                row_indices = np.searchsorted(offsets, starts[is_hit], "right") - 1
                distinct_hits = np.unique(
                    np.column_stack([row_indices, seeds[is_hit]]), axis=0
                )
                rows = batch.drop_columns("text").take(distinct_hits[:, 0])
                yield rows.append_column("seed", pa.array(distinct_hits[:, 1]))

    return texts.mapInArrow(
        extract_seeds, f"{texts.drop('text').schema.toDDL()}, seed bigint"
    )


def _bundle_items(pairs: DataFrame) -> DataFrame:
    """Group each text's candidate ``items`` into bounded lists, so the text is read once per list."""
    n_bundles = ceil(count("*") / ITEMS_PER_BUNDLE).alias("n_bundles")
    pairs = null_safe_join(
        pairs, pairs.groupBy(ROW_KEY).agg(n_bundles), ROW_KEY, "inner"
    )
    bundles = pairs.groupBy(*ROW_KEY, pmod("item", "n_bundles"))
    item_list = collect_list(struct("item_id", col("item_text").alias("text")))
    return bundles.agg(item_list.alias("items")).select(*ROW_KEY, "items")


def _find_item_tiles(
    items: list[np.ndarray], text: np.ndarray, min_length: int
) -> list[list[Tile]]:
    """Return each item's tiles, searching only the words of ``text`` that lie in a shared seed."""

    @cache
    def get_sorted_seeds(width: int) -> tuple[np.ndarray, np.ndarray]:
        seeds = KarpRabin(text).windows(width)
        starts = np.argsort(seeds)
        return seeds[starts], starts

    def find_tiles(item: np.ndarray) -> list[Tile]:
        width = min(min_length, len(item))
        seeds, starts = get_sorted_seeds(width)
        item_seeds = np.unique(KarpRabin(item).windows(width))
        left, right = (
            np.searchsorted(seeds, item_seeds, side) for side in ("left", "right")
        )
        positions = np.unique(
            starts[concat_ranges(left, right - left)][:, None] + np.arange(width)
        )
        # Replace each skipped range with a sentinel that matches no item word.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        tiles = find_greedy_tiles(
            item, np.insert(text[positions], gaps, NO_WORD), width
        )
        positions = np.insert(positions, gaps, 0)
        return [tile._replace(start=int(positions[tile.start])) for tile in tiles]

    return [find_tiles(item) for item in items]


def _compute_overlaps(bundles: DataFrame, min_length: int) -> DataFrame:
    tiles_type = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))

    def tokenize(texts: pa.Array) -> list[np.ndarray]:
        words, offsets = _hash_normalized_words(texts)
        return np.split(words, offsets[1:-1])

    def compute_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            flat_items = batch["items"].flatten()
            counts = batch["items"].value_lengths().to_numpy()
            items, bounds, tiles = (
                tokenize(flat_items.field("text")),
                lengths_to_offsets(counts),
                [],
            )
            for text, start, end in zip(tokenize(batch["text"]), bounds, bounds[1:]):
                tiles += _find_item_tiles(items[start:end], text, min_length)
            coverages = [
                sum(tile.length for tile in item_tiles) / len(item)
                for item_tiles, item in zip(tiles, items)
            ]
            rows = batch.select(ROW_KEY).take(np.repeat(np.arange(len(counts)), counts))
            rows = rows.append_column("item_id", flat_items.field("item_id"))
            rows = rows.append_column("coverage", pa.array(coverages))
            yield rows.append_column("tiles", pa.array(tiles, tiles_type))

    keys_df = bundles.select(*ROW_KEY, col("items")[0]["item_id"].alias("item_id"))
    return bundles.mapInArrow(
        compute_tiles, f"{keys_df.schema.toDDL()}, {OVERLAP_SCHEMA}"
    )
