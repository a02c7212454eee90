"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for a DataFrame whose size Spark would underestimate.

    Size estimates ignore explodes and use compressed file sizes for stored data: 10 MB of IDs can
    take over 250 MB on the driver. The hint prevents either side of the join from being broadcast.
    """
    return df if df.isStreaming else df.hint("merge")


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to an aggregate grouped by the join key. Nulls never match.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. In a plain join the aggregate is already partitioned by the key and is not reshuffled,
    which leaves the hot key in one task. A null-safe join hashes its keys differently, forcing
    another shuffle of the aggregate.
    """
    key_cols = [on] if isinstance(on, str) else list(on)
    for name in key_cols:
        lookup_df = lookup_df.filter(col(name).isNotNull())
    return null_safe_join(df, lookup_df, key_cols, how)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``, which may be much larger.

    An anti join always shuffles or broadcasts its right side. Semi-joining that side to the
    incoming keys first lets Spark filter the large table without a shuffle when ``df`` is small.
    """
    key_cols = list(key_cols)
    existing_keys_df = (
        existing_df.select(key_cols)
        .join(df.select(key_cols), key_cols, "left_semi")
        .distinct()
    )
    return df.join(existing_keys_df, key_cols, "left_anti")
