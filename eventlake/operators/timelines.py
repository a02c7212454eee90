"""Skew-resistant window functions over each key's timeline (its rows in sort order).

``Window.partitionBy(key)`` sorts all rows of a key in a single task. This module samples the input
to detect hot keys and range-partitions their timelines into slices. Each slice is a separate
window partition, and whatever it needs from other slices (a sum, a maximum, an adjacent row) comes
from one summary row per slice. Sampling affects only how the work is partitioned, never the
result. Without hot keys, the plan is a plain window.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    from_json,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from eventlake.session import cached, materialize

# Sample one in ROWS_PER_DRAW rows, then downsample to about MAX_SAMPLE_SIZE before collecting.
ROWS_PER_DRAW = 500
MAX_SAMPLE_SIZE = 200_000
# A slice is about a quarter of an average shuffle partition, with a minimum of roughly 8,000 rows.
MIN_DRAWS_PER_SLICE = 16
SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class TimelineFunction:
    """A window function that can be evaluated over a timeline one slice at a time.

    ``within`` evaluates it inside a slice, ``summary`` aggregates a slice (given each row's sort
    key), ``carried`` derives a slice's carry-over value from the summaries, and ``merge`` combines
    the in-slice and carry-over values.
    """

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = coalesce


def total(value: Column) -> TimelineFunction:
    """Return the running sum, including the current row and any rows tied with it."""
    return TimelineFunction(
        coalesce(value, lit(0)),
        within=lambda x, window: F.sum(x).over(window),
        summary=lambda x, _: F.sum(x),
        carried=lambda x, window: F.sum(x).over(_before(window)),
        merge=lambda in_slice, carry_over: in_slice + coalesce(carry_over, lit(0)),
    )


def position() -> TimelineFunction:
    """Return the 1-based row number within the timeline. The ordering must have no ties."""
    return total(lit(1))


def running_max(value: Column) -> TimelineFunction:
    """Return the maximum up to and including the current row."""
    return TimelineFunction(
        value,
        within=lambda x, window: F.max(x).over(window),
        summary=lambda x, _: F.max(x),
        carried=lambda x, window: F.max(x).over(_before(window)),
        merge=greatest,
    )


def forward_fill(value: Column) -> TimelineFunction:
    """Return the latest non-null value up to and including the current row."""
    return TimelineFunction(
        value,
        within=lambda x, window: last(x, ignorenulls=True).over(window),
        summary=lambda x, sort_key: max_by(x, when(x.isNotNull(), sort_key)),
        carried=lambda x, window: last(x, ignorenulls=True).over(_before(window)),
    )


def previous(value: Column) -> TimelineFunction:
    """Return the previous row's value, or null on the first row. ``value`` must not be null."""
    return TimelineFunction(value, within=_lag, summary=max_by, carried=_lag)


def next_value(value: Column) -> TimelineFunction:
    """Return the next row's value, or null on the last row. ``value`` must not be null."""
    return TimelineFunction(value, within=_lead, summary=min_by, carried=_lead)


class Timelines:
    """A window partitioned by ``key`` and sorted by ``order``, with hot keys split into slices.

    ``df`` is only sampled to find the split points, so pass the cheapest DataFrame with the same
    distribution, such as the input before deduplication. Order columns must be non-null timestamps
    or integers.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> None:
        self.key = list(key)
        self.order = list(order)
        numeric_order_cols = [
            (
                unix_micros(field.name)
                if isinstance(field.dataType, TimestampType)
                else col(field.name).cast("bigint")
            )
            for field in df.select(self.order).schema
        ]
        self._place = array(xxhash64(*self.key), *numeric_order_cols)
        self.cuts = _choose_split_points(
            _sample_positions(df.select(self._place)), _get_num_partitions(df)
        )

    def running(self, df: DataFrame, **columns: TimelineFunction) -> DataFrame:
        """Add one column to ``df`` for each timeline function."""
        if not self.cuts:
            window = Window.partitionBy(self.key).orderBy(self.order)
            return df.withColumns(
                {name: fn.within(fn.value, window) for name, fn in columns.items()}
            )

        sliced_df = self.with_slice(df)
        in_slice_window = Window.partitionBy(*self.key, "_slice").orderBy(self.order)
        in_slice_df = sliced_df.withColumns(
            {name: fn.within(fn.value, in_slice_window) for name, fn in columns.items()}
        )

        sort_key = struct(*self.order)
        summaries_df = (
            sliced_df.filter(self._is_hot())
            .groupBy(*self.key, "_slice")
            .agg(
                *[
                    fn.summary(fn.value, sort_key).alias(name)
                    for name, fn in columns.items()
                ]
            )
        )
        cross_slice_window = Window.partitionBy(self.key).orderBy("_slice")
        carry_over_cols = {
            f"_carried_{name}": fn.carried(col(name), cross_slice_window)
            for name, fn in columns.items()
        }
        carry_over_df = summaries_df.withColumns(carry_over_cols).drop(*columns)

        merged_cols = {
            name: fn.merge(col(name), col(f"_carried_{name}"))
            for name, fn in columns.items()
        }
        joined_df = in_slice_df.join(
            carry_over_df, [*self.key, "_slice"], "left"
        ).withColumns(merged_cols)
        return joined_df.select(
            *[name for name in df.columns if name not in columns], *columns
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize the result of ``running`` before another pass, if any timeline is sliced.

        A sliced pass reads its input twice, so each chained pass would otherwise double the work.
        """
        return materialize(df, "timelines") if self.cuts else df

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of split points up to the row for hot keys, otherwise 0."""
        # Pass split points as JSON so the optimizer sees one literal, not a tree of thousands.
        split_points = from_json(lit(json.dumps(self.cuts)), "array<array<bigint>>")
        strides = lit([2**bit for bit in reversed(range(len(self.cuts).bit_length()))])

        def binary_search(index: Column, stride: Column) -> Column:
            can_advance = try_element_at(split_points, index + stride) <= self._place
            return when(can_advance, index + stride).otherwise(index)

        slice_index = when(self._is_hot(), aggregate(strides, lit(0), binary_search))
        return df.withColumn("_slice", coalesce(slice_index, lit(0)))

    def _is_hot(self) -> Column:
        hashes_sql = ", ".join(
            f"{key_hash}L" for key_hash in sorted({point[0] for point in self.cuts})
        )
        key_sql = ", ".join(f"`{name}`" for name in self.key)
        return expr(f"xxhash64({key_sql}) IN ({hashes_sql})")


def _sample_positions(positions_df: DataFrame) -> list[tuple[int, ...]]:
    """Collect a uniform sample of up to about ``MAX_SAMPLE_SIZE`` positions in a single pass."""
    with cached(positions_df.sample(fraction=1 / ROWS_PER_DRAW, seed=0)) as sample_df:
        sample_size = sample_df.count()
        if sample_size < 2 * MIN_DRAWS_PER_SLICE:
            return []
        downsampled_df = sample_df.sample(
            fraction=min(MAX_SAMPLE_SIZE / sample_size, 1.0), seed=1
        )
        return [tuple(row_position) for (row_position,) in downsampled_df.collect()]


def _choose_split_points(
    samples: list[tuple[int, ...]], partitions: int
) -> list[tuple[int, ...]]:
    """Return evenly spaced split points for each key with enough samples for two or more slices."""
    step = max(MIN_DRAWS_PER_SLICE, len(samples) // (SLICES_PER_PARTITION * partitions))
    key_counts = Counter(sample[0] for sample in samples)
    hot_samples = sorted(
        sample for sample in samples if key_counts[sample[0]] >= 2 * step
    )
    split_points = {
        point
        for _, group in groupby(hot_samples, lambda sample: sample[0])
        for point in list(group)[step::step]
    }
    return sorted(split_points)


def _get_num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _lag(value: Column, window: WindowSpec) -> Column:
    return lag(value).over(window)


def _lead(value: Column, window: WindowSpec) -> Column:
    return lead(value).over(window)
