"""Derive current records and SCD Type 2 histories from a log of snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, when

from eventlake.functions.text import quoted
from eventlake.operators.timelines import Timelines, next_value, position, previous


def newest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, using an aggregate to reduce hot keys before the shuffle."""
    return _select_row_per_key(df, key_cols, order_cols, max_by)


def earliest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key."""
    return _select_row_per_key(df, key_cols, order_cols, min_by)


def latest_non_null(col_name: str, *order_cols: str) -> Column:
    """Return an aggregate for a column's last non-null value, ordered by ``order_cols``."""
    return max_by(col_name, when(col(col_name).isNotNull(), struct(*order_cols)))


def build_scd2_history(
    snapshots: DataFrame, timelines: Timelines, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per run of unchanged ``tracked_cols``, valid in ``[valid_from, valid_to)``.

    ``timelines`` defines the key and the time column. Values are compared with null-safe equality.
    Snapshots with the same key and timestamp must be exact duplicates.
    """
    (time_col,) = timelines.order
    tracked_values = struct(*tracked_cols)
    deduplicated_df = snapshots.select(
        *timelines.key, time_col, *tracked_cols
    ).distinct()
    lagged_df = timelines.running(deduplicated_df, _before=previous(tracked_values))
    changes_df = lagged_df.filter(~tracked_values.eqNullSafe(col("_before"))).drop(
        "_before"
    )
    versions_df = timelines.running(
        timelines.settle(changes_df),
        valid_to=next_value(col(time_col)),
        version_no=position(),
    )
    return versions_df.select(
        *timelines.key,
        col(time_col).alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        col("version_no").cast("int"),
        *tracked_cols,
    )


def _select_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [quoted(name) for name in df.columns if name not in key_cols]
    selected_df = df.groupBy(*key_cols).agg(
        agg_func(struct(*value_cols), struct(*order_cols)).alias("_row")
    )
    return selected_df.select(*key_cols, "_row.*").select(*map(quoted, df.columns))
