"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)


def find_one_edit_pairs(
    df: DataFrame, blocking_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return ``(*blocking_cols, text_col, neighbour)`` for strings at Levenshtein distance 1.

    Strings are compared within a block, and each pair is returned in both directions. Two such
    strings become equal after deleting at most one character from each, so they share a deletion
    variant (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Strings are
    deduplicated first, so the number sharing a variant is at most length times alphabet size,
    regardless of block size or string frequency.
    """
    variants_df = with_deletion_variants(
        df.select(*blocking_cols, text_col).dropna().distinct(), text_col
    )

    # Nearly all variants belong to a single string, so drop those before collecting any sets.
    group_cols = ["_form", *blocking_cols]
    shared_variants_df = variants_df.withColumn(
        "_n", count("*").over(Window.partitionBy(group_cols))
    ).filter("_n > 1")
    candidates_df = shared_variants_df.groupBy(group_cols).agg(
        collect_set(text_col).alias("_texts")
    )
    pairs_df = candidates_df.withColumn(text_col, explode("_texts")).withColumn(
        "neighbour", explode("_texts")
    )
    is_one_edit = levenshtein(col(text_col), col("neighbour"), 1) == 1
    return (
        pairs_df.filter(is_one_edit)
        .select(*blocking_cols, text_col, "neighbour")
        .distinct()
    )


def with_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Emit a row for the original string and each one-character deletion, hashed as ``_form``."""
    text = col(text_col)
    position = col("_skipped")
    # Deleting the position past the end yields the original string.
    positions_df = df.withColumn(
        "_skipped", explode(sequence(lit(1), length(text) + 1))
    )
    variant = concat(left(text, position - 1), substr(text, position + 1))
    return positions_df.select(*df.columns, xxhash64(variant).alias("_form"))
