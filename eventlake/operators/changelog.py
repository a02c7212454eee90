"""Changelogs for keyed results, between two snapshots or across streaming micro-batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, first, inline, lit, struct, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

INSERT = "+I"
DELETE = "-D"
RETRACT = "-U"
UPDATE = "+U"


def build_changelog(
    before_df: DataFrame, after_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Diff two snapshots, each with one row per key, into ``(*key_cols, op, *values)`` rows.

    A new key emits ``+I`` and a deleted key ``-D``. An updated row emits ``-U`` with its old
    values and ``+U`` with its new ones. Keys and values are compared null-safely.
    """
    values = struct(*[name for name in after_df.columns if name not in key_cols])
    combined_df = before_df.select(*key_cols, values.alias("old")).unionByName(
        after_df.select(*key_cols, values.alias("new")), allowMissingColumns=True
    )
    paired_df = combined_df.groupBy(*key_cols).agg(
        *[first(side, ignorenulls=True).alias(side) for side in ("old", "new")]
    )
    old, new = col("old"), col("new")

    def build_change(op: str, row: Column) -> Column:
        return struct(lit(op).alias("op"), row.alias("row"))

    changes = (
        when(old.isNull(), array(build_change(INSERT, new)))
        .when(new.isNull(), array(build_change(DELETE, old)))
        .when(old != new, array(build_change(RETRACT, old), build_change(UPDATE, new)))
    )
    return paired_df.select(*key_cols, inline(changes)).select(*key_cols, "op", "row.*")


def build_running_total_changelog(
    df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Emit ``(key_col, op, n_rows, total)`` rows for each micro-batch's changes to running totals.

    ``key_col`` must be a string column and ``value_col`` a double. The total is null until the
    first non-null value. Totals are kept in the state store, and rows are pre-aggregated before
    the shuffle, so hot keys do not cause skew.
    """
    state_schema = "n_rows bigint, n_values bigint, total double"
    state_cols = ["n_rows", "n_values", "total"]

    # These functions are nested so that executors do not need this package installed.
    def pre_aggregate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grouped = batch.groupby(key_col, dropna=False, sort=False)[value_col]
            yield grouped.agg(
                n_rows="size", n_values="count", total="sum"
            ).reset_index()

    def update_state(
        group_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ):
        previous = state.get if state.exists else None
        delta = sum(batch[state_cols].to_numpy().sum(axis=0) for batch in batches)
        n_rows, n_values, total = delta + previous if previous else delta
        current = (int(n_rows), int(n_values), float(total))
        state.update(current)
        changes = (
            [(RETRACT, *previous), (UPDATE, *current)]
            if previous
            else [(INSERT, *current)]
        )
        yield pd.DataFrame(
            [(*group_key, *change) for change in changes],
            columns=[key_col, "op", *state_cols],
        )

    partial_sums = (
        df.select(key_col, value_col)
        .mapInPandas(pre_aggregate, f"{key_col} string, {state_schema}")
        .groupBy(key_col)
    )
    output_schema = f"{key_col} string, op string, {state_schema}"
    changes_df = partial_sums.applyInPandasWithState(
        update_state, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
    total = when(col("n_values") > 0, col("total")).alias("total")
    return changes_df.select(key_col, "op", "n_rows", total)
