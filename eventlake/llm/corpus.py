"""Corpus loading, row keys, and distributed helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from eventlake.functions.text import quoted
from eventlake.session import configure, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so per-text results are joined back on this composite key.
ROW_KEY = ["doc_id", "text_hash"]

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 18

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
ROW_BITS = 33


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(folds: int) -> Column:
    """Flag one in ``folds`` documents as holdout by id checksum. Null ids are never held out."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % folds == 0, lit(False))


def carried(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``extra_cols``, plus the input columns aliased to ``carried_<i>`` to avoid clashes."""
    passthrough_cols = [
        col(quoted(name)).alias(f"carried_{i}") for i, name in enumerate(df.columns)
    ]
    return df.select(
        *[column.alias(name) for name, column in extra_cols.items()], *passthrough_cols
    )


def with_row_key(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``ROW_KEY``, ``text`` (null as empty), ``extra_cols`` and the passthrough columns."""
    text = coalesce(col("text").cast("string"), lit(""))
    doc_id = col("doc_id").cast("long")
    # The text is separate from its passthrough copy, which Spark prunes unless it is returned.
    return carried(
        docs, doc_id=doc_id, text_hash=xxhash64(text), text=text, **extra_cols
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, **results: Column | str
) -> DataFrame:
    """Restore the passthrough columns to their names in ``original_df`` and append ``results``.

    A result with the same name as an original column replaces it in place.
    """
    result_cols = {
        name: col(c) if isinstance(c, str) else c for name, c in results.items()
    }
    overrides = {
        name: result_cols.pop(name.lower(), None) for name in original_df.columns
    }
    columns = [
        (
            col(f"carried_{i}").alias(name)
            if result is None
            else result.alias(name.lower())
        )
        for i, (name, result) in enumerate(overrides.items())
    ]
    return df.select(
        *columns, *[column.alias(name) for name, column in result_cols.items()]
    )


def build_bloom_filter(hashes_df: DataFrame) -> DataFrame:
    """Build a Bloom filter from a single bigint hash column, as ``(word, bits)`` rows."""
    word, bit = _bloom_filter_position(col(hashes_df.columns[0]))
    return hashes_df.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most rows whose join key is not in ``keys_df``, without shuffling ``df``.

    Only a fixed-size bitmap is broadcast. The filter has no false negatives but allows false
    positives, so it must be followed by an exact join.
    """
    bloom_df = build_bloom_filter(keys_df.select(xxhash64(*on))).toDF(
        "_sieve_word", "_sieve_bits"
    )
    word, bit = _bloom_filter_position(xxhash64(*on))
    is_bit_set = (word == col("_sieve_word")) & (
        col("_sieve_bits").bitwiseAND(bit) != 0
    )
    return df.join(broadcast(bloom_df), is_bit_set, "left_semi")


def _bloom_filter_position(key_hash: Column) -> tuple[Column, Column]:
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftright(key_hash, 6).bitwiseAND(BLOOM_FILTER_WORDS - 1), bit


def with_global_position(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add a zero-based global row number, ``position``. ``order_by`` must have no ties.

    Range partitions are sorted in parallel; only their row counts go through a single task.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id()), "order"
    )
    indexed_df = indexed_df.withColumn("_range", shiftright("_place", ROW_BITS))
    cumulative_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, 0
    )
    counts_df = indexed_df.groupBy("_range").count()
    offsets_df = counts_df.select(
        "_range",
        (F.sum("count").over(cumulative_window) - col("count")).alias("_start"),
    )
    position = col("_start") + col("_place").bitwiseAND((1 << ROW_BITS) - 1)
    indexed_df = indexed_df.join(broadcast(offsets_df), "_range")
    return indexed_df.select(*df.columns, position.alias("position"))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
