"""Find when a running total first reaches a threshold."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlake.operators.timelines import Timelines, total


def find_first_crossings(
    df: DataFrame, timelines: Timelines, value_col: str, thresholds: Mapping[str, int]
) -> DataFrame:
    """Return one row per key with the final sum of ``value_col`` and a column per named threshold.

    Each threshold column is a struct holding the ordering columns of the first row whose running
    total is at or above the threshold, plus that total as ``level``. It is null if the threshold
    is never reached. Rows that tie in the ordering are summed together.
    """
    running_df = timelines.running(df, level=total(col(value_col)))
    crossing = struct(*timelines.order, "level")
    return running_df.groupBy(*timelines.key).agg(
        F.sum(value_col).alias(value_col),
        *[
            F.min(when(col("level") >= threshold, crossing)).alias(name)
            for name, threshold in thresholds.items()
        ],
    )


def find_candidate_crossing_buckets(
    changes_df: DataFrame,
    key_col: str,
    bucket: Column,
    value_col: str,
    thresholds: Sequence[int],
) -> DataFrame:
    """Find the time buckets to which new stream changes may have moved a first threshold crossing.

    Emits ``(key_col, level, slot, opening, is_possible)`` for each candidate bucket, where
    ``opening`` is the running total before that bucket. If there is no candidate, emits one row
    with ``is_possible`` false. The state holds two sums per bucket and string key, which are
    pre-aggregated before the shuffle.
    """
    output_cols = [key_col, "level", "slot", "opening", "is_possible"]

    # These functions are nested so that executors do not need this package installed.
    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by([key_col, "slot"], use_threads=False)
            sums = grouped.aggregate([("net", "sum"), ("gain", "sum")])
            yield from sums.select(
                [key_col, "slot", "net_sum", "gain_sum"]
            ).to_batches()

    def update_state(
        group_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ):
        new_sums = np.vstack(
            [batch[["slot", "net_sum", "gain_sum"]].to_numpy() for batch in batches]
        )
        stored_sums = np.frombuffer(state.get[0] if state.exists else b"").reshape(
            -1, 3
        )
        all_sums = np.vstack([stored_sums, new_sums])
        buckets, bucket_indices = np.unique(all_sums[:, 0], return_inverse=True)
        net, gains = (
            np.bincount(bucket_indices, all_sums[:, column]) for column in (1, 2)
        )
        state.update((np.column_stack([buckets, net, gains]).tobytes(),))

        opening_totals, rows = np.cumsum(net) - net, []
        for threshold in thresholds:
            is_below_threshold = np.maximum.accumulate(opening_totals) < threshold
            if (
                gains.sum() >= threshold
                and buckets[is_below_threshold][-1] >= new_sums[:, 0].min()
            ):
                candidate_indices = np.flatnonzero(
                    is_below_threshold & (opening_totals + gains >= threshold)
                )
                candidates = [
                    (*group_key, threshold, int(buckets[i]), opening_totals[i], True)
                    for i in candidate_indices
                ]
                rows += candidates or [(*group_key, threshold, 0, 0.0, False)]
        if rows:
            yield pd.DataFrame(rows, columns=output_cols)

    amounts_df = changes_df.select(
        key_col, bucket, value_col, greatest(value_col, lit(0.0))
    )
    partial_sums_df = amounts_df.toDF(key_col, "slot", "net", "gain").mapInArrow(
        pre_aggregate, f"{key_col} string, slot bigint, net_sum double, gain_sum double"
    )
    output_schema = f"{key_col} string, level bigint, slot bigint, opening double, is_possible boolean"
    return partial_sums_df.groupBy(key_col).applyInPandasWithState(
        update_state,
        output_schema,
        "sums binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
