"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source's documents are put in a seeded order and repeated up to ``max_epochs`` times, and the
resulting word stream is split into fixed-size blocks. Each block of the mix is a seat, awarded to
the source with the highest quotient: its target divided by 1, 3, 5 and so on as it wins seats.
Seats are assigned to shards in that order, so every shard has integer quotas proportional to the
overall mix. Each source then fills its quotas with the first blocks of its stream.

The default block size is too coarse for a source whose target spans only a few blocks, so its block
size is halved until the target spans enough. Its divisors scale by the same factor, so it is
allocated words at the same rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from eventlake.llm.corpus import (
    WORD_PATTERN,
    with_row_key,
    with_global_position,
    restore_columns,
    get_shuffle_partitions,
)
from eventlake.operators.joins import null_safe_join
from eventlake.session import materialize

SLOTS_PER_ROW = 4096
BLOCK_WORDS = 128
MIN_BLOCKS = 32


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources. ``budget`` is the mix size as a multiple of the corpus size.

    ``block_words`` forces one block size for all sources, however small their targets are.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int | None = None
    blocks_per_shard: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix that exposes shard quotas, per-document word counts and the sampled texts."""

    docs: DataFrame
    recipe: MixConfig
    seats: DataFrame
    placed: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` each ``source`` contributes to each ``shard``."""
        return self.seats.groupBy("shard", "source").agg(count("*").alias("blocks"))

    def shares(self) -> DataFrame:
        """Return the documents with ``size``, ``source_size``, ``target`` and words ``taken``."""
        words_taken = sum(
            self._taken_in(lit(epoch)) for epoch in range(self.recipe.max_epochs)
        )
        size_cols = {name: name for name in ("size", "source_size", "target")}
        return restore_columns(self.placed, self.docs, **size_cols, taken=words_taken)

    def texts(self) -> DataFrame:
        """Return one row per sampled document and ``epoch``, with ``taken`` and ``shard``.

        The document in which a source's last block ends is truncated at that point. Documents are
        never split across shards: each goes to the shard of the block containing its first word.
        """
        epochs = explode(sequence(lit(0), lit(self.recipe.max_epochs - 1)))
        df = self.placed.withColumn("epoch", epochs)
        block = floor(self._start_in(col("epoch")) / col("block_words"))
        df = df.withColumns({"taken": self._taken_in(col("epoch")), "block": block})
        block_shards = self.seats.select("source_key", "block", "shard")
        df = df.filter("taken > 0").join(block_shards, ["source_key", "block"])
        spaced_words = regexp_extract_all(
            "text", lit(rf"[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
        )
        truncated = array_join(F.slice(spaced_words, 1, col("taken").cast("int")), "")
        text = when(col("taken") < col("size"), truncated).otherwise(col("text"))
        return restore_columns(
            df, self.docs, text=text, epoch="epoch", taken="taken", shard="shard"
        )

    def _start_in(self, epoch: Column) -> Column:
        return epoch * col("source_size") + col("start")

    def _taken_in(self, epoch: Column) -> Column:
        remaining = col("blocks") * col("block_words") - self._start_in(epoch)
        return greatest(least(remaining, col("size")), lit(0))


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` in which each ``source`` is sampled in proportion to its ``weight``.

    Sizes are word counts, and a null text has size 0. Each target is capped at ``max_epochs`` times
    its source's size, and the excess is redistributed to the other sources by weight. Null is a
    valid source; a source without a positive weight contributes nothing. Duplicate rows count as
    separate documents. Tied quotients go to the source that sorts first. The result is
    deterministic for a given input and seed on any cluster.

    Very long texts are split into blocks like any other, empty input yields an empty mix, and other
    columns are passed through.
    """
    source = col("source").cast("string")
    df = with_row_key(docs, source=source, source_key=_null_safe_key(source))
    df = df.withColumns(
        {
            "size": regexp_count("text", lit(WORD_PATTERN)).cast("long"),
            "draw": xxhash64(lit(config.seed), "doc_id", "text_hash"),
        }
    )
    # Stripes are ranges of the seeded order. They spread a large source across partitions without
    # affecting the result.
    stripe_bits = (4 * get_shuffle_partitions(docs)).bit_length()
    df = df.withColumn("stripe", shiftright("draw", 64 - stripe_bits))
    stripes = df.groupBy("source", "source_key", "stripe").agg(
        F.sum("size").alias("words")
    )
    stripes = materialize(stripes, "stripes")

    source_sizes = stripes.groupBy("source", "source_key").agg(
        F.sum("words").alias("source_size")
    )
    targets = _compute_targets(source_sizes, weights, config).withColumn(
        "block_words", _choose_block_size(config)
    )
    allocations = _apportion_blocks(
        targets.withColumn("votes", col("target") / col("block_words")), config
    )
    block_counts = allocations.groupBy("source_key").agg(count("*").alias("blocks"))
    source_plan = (
        targets.drop("source")
        .join(block_counts, "source_key", "left")
        .fillna(0, "blocks")
    )

    stripe_start = _exclusive_running_sum(
        "words", Window.partitionBy("source_key").orderBy("stripe")
    )
    stripe_offsets = stripes.select(
        "source_key", "stripe", stripe_start.alias("stripe_start")
    )
    stripe_window = Window.partitionBy("source_key", "stripe").orderBy("draw", "doc_id")
    positioned = df.join(
        stripe_offsets.join(source_plan, "source_key"), ["source_key", "stripe"]
    )
    positioned = positioned.withColumn(
        "start", col("stripe_start") + _exclusive_running_sum("size", stripe_window)
    )
    return MixPlan(docs, config, allocations, positioned)


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``(source, weight)``, assigning the weights in ``cycle`` round-robin.

    Sources are ordered by code point, nulls last.
    """
    sources = docs.select(col("source").cast("string")).distinct()
    cycle_index = (col("position") % len(cycle)).cast("int")
    weight = array(*[lit(float(weight)) for weight in cycle])[cycle_index]
    return with_global_position(sources, asc_nulls_last("source")).select(
        "source", weight.alias("weight")
    )


def _null_safe_key(source: Column) -> Column:
    """Build a non-null join key, so a join and the window after it can share one shuffle."""
    return coalesce(concat(lit("="), source), lit("null"))


def _exclusive_running_sum(column: str, window: Window) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _compute_targets(
    source_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's ``target`` word count to ``source_sizes``."""
    source_weights = weights.filter("weight > 0").groupBy(
        col("source").cast("string").alias("source")
    )
    source_weights = source_weights.agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = null_safe_join(source_sizes, source_weights, ["source"], "left").fillna(
        0.0, "weight"
    )
    sources = materialize(sources, "sources")
    weight = col("weight")
    cap = col("source_size") * config.max_epochs

    # Water-filling: raise the level (words per unit of weight) until no more sources hit their cap.
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        corpus_words, capped_words, uncapped_weight = sources.select(
            coalesce(F.sum("source_size"), lit(0)),
            coalesce(F.sum(when(is_capped, cap)), lit(0)),
            coalesce(F.sum(when(~is_capped, weight)), lit(0.0)),
        ).first()
        next_level = (
            (corpus_words * config.budget - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(cap.cast("double"), weight * level)
            return sources.withColumn("target", target).drop("weight")
        level = next_level


def _choose_block_size(config: MixConfig) -> Column:
    if config.block_words:
        return lit(config.block_words)
    sizes = [BLOCK_WORDS >> shift for shift in range(BLOCK_WORDS.bit_length() - 1)]
    eligible_sizes = [when(col("target") >= MIN_BLOCKS * size, size) for size in sizes]
    return coalesce(*eligible_sizes, lit(1))


def _apportion_blocks(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return the source, ``block`` index and ``shard`` of every allocated block.

    The ``votes`` column of ``targets`` is each source's target measured in blocks.
    """
    n_blocks = round(
        targets.agg(F.sum(col("votes").cast("decimal(28,9)"))).first()[0] or 0
    )
    # Exclude blocks that would start beyond the source's target.
    last_block = ceil("votes") - 1
    range_starts = explode(
        sequence(lit(0).cast("long"), last_block, lit(SLOTS_PER_ROW).cast("long"))
    )
    ranges = targets.filter("target > 0").withColumn("first", range_starts)
    ranges = ranges.repartition(get_shuffle_partitions(targets), "source_key", "first")
    block = explode(
        sequence("first", least(col("first") + SLOTS_PER_ROW - 1, last_block))
    )
    candidates = ranges.select("source", "source_key", "votes", block.alias("block"))
    quotient = col("votes") / (2 * col("block") + 1)
    allocations = with_global_position(
        candidates, quotient.desc(), asc("source_key")
    ).filter(col("position") < n_blocks)
    shard = floor(col("position") / config.blocks_per_shard)
    return allocations.select("source", "source_key", "block", shard.alias("shard"))
