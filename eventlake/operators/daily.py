"""Build daily snapshots per key from dated deltas.

Instead of being exploded to every day, each event becomes one delta on the day it starts to count
and another on the day it stops. Aggregating by key and day leaves at most one row per day, even for
hot keys, and only the aggregated rows are forward-filled across the days in between.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
)


def build_interval_deltas(first_day: Column, last_day: Column) -> Column:
    """Emit +1 on ``first_day`` and -1 the day after ``last_day``. Empty intervals cancel out."""
    return inline(
        array(
            struct(first_day.alias("day"), lit(1).alias("step")),
            struct(
                greatest(first_day, last_day + 1).alias("day"), lit(-1).alias("step")
            ),
        )
    )


def build_daily_snapshots(
    deltas_df: DataFrame,
    key_col: str,
    measures: Mapping[str, Callable[[str], Column]],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return ``(day, key_col, *measures)`` for each day in the range, from each key's first delta.

    Each measure's aggregate function is applied within a day and then cumulatively across days.
    """
    in_range_df = deltas_df.filter(col("day") <= lit(last_day))
    daily_df = in_range_df.groupBy(
        key_col, greatest("day", lit(first_day)).alias("day")
    ).agg(*[agg_fn(name).alias(name) for name, agg_fn in measures.items()])
    cumulative_window = Window.partitionBy(key_col).orderBy("day")
    snapshots_df = daily_df.select(
        key_col,
        "day",
        coalesce(lead("day").over(cumulative_window) - 1, lit(last_day)).alias(
            "through"
        ),
        *[
            agg_fn(name).over(cumulative_window).alias(name)
            for name, agg_fn in measures.items()
        ],
    )
    return snapshots_df.select(
        explode(sequence("day", "through")).alias("day"), key_col, *measures
    )
