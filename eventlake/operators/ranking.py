"""Top-k per group and exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    first,
    sort_array,
    struct,
)

from eventlake.operators.joins import null_safe_join
from eventlake.operators.timelines import Timelines, total
from eventlake.session import materialize


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Catalyst optimizes this into a limit on both sides of the shuffle, so each task outputs at most
    ``k`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def collect_top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    item: Column,
    output_col: str,
) -> DataFrame:
    """Collect ``item`` from the first ``k`` rows of each group into one ordered array per group."""
    top_k_df = top_k_per_group(df, group_cols, order_by, k, "_rank")
    ranked_items = sort_array(collect_list(struct("_rank", item.alias("item"))))
    return top_k_df.groupBy(*group_cols).agg(ranked_items["item"].alias(output_col))


def compute_mean_and_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact ``(*group_cols, n, mean, median)`` of an integer column.

    Spark's built-in ``median`` holds a group's distinct values in a single task's memory. This
    counts each value instead, and uses the cumulative count to find the one or two middle values.
    """
    counts_df = materialize(
        df.groupBy(*group_cols, value_col).agg(count("*").alias("_times")), "counts"
    )
    frequency = col("_times")
    cumulative_count = col("_reached")
    n = col("n")
    totals_df = counts_df.groupBy(*group_cols).agg(
        F.sum(frequency).alias("n"),
        F.sum(col(value_col).cast("decimal(19,0)") * frequency)
        .cast("double")
        .alias("_sum"),
    )
    cumulative_df = Timelines(counts_df, group_cols, [value_col]).running(
        counts_df, _reached=total(frequency)
    )
    is_middle = (2 * cumulative_count >= n) & (2 * (cumulative_count - frequency) <= n)
    middle_df = null_safe_join(cumulative_df, totals_df, group_cols, "inner").filter(
        is_middle
    )
    return middle_df.groupBy(*group_cols, "n").agg(
        (first("_sum") / n).alias("mean"), avg(value_col).alias("median")
    )
