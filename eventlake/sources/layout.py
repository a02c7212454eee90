"""Table partition layouts: unpartitioned, by time period, or by an integer column."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date

from eventlake.functions.times import (
    DAY,
    HOUR,
    floor_timestamp,
    to_micros,
    time_bucket_index,
)


class PartitionLayout:
    """Maps rows to numbered partitions, each in a directory named after its partition columns."""

    def number(self) -> Column:
        raise NotImplementedError

    def folder_columns(self) -> dict[str, Column]:
        raise NotImplementedError

    def folder_of(self, partition: int) -> str:
        raise NotImplementedError

    def of_folder(self, partition_dir: str) -> int:
        raise NotImplementedError

    def touched_by(self, df: DataFrame) -> set[int]:
        return {
            partition for (partition,) in df.select(self.number()).distinct().collect()
        }

    def arrange(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition. The rebalance hint splits large partitions across tasks."""
        partition_cols = self.folder_columns()
        return (
            df.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .drop(*partition_cols)
        )

    def save(self, df: DataFrame, path: str, mode: str = "error") -> None:
        partition_cols = self.folder_columns()
        df.withColumns(partition_cols).write.mode(mode).partitionBy(
            *partition_cols
        ).parquet(path)


class UnpartitionedLayout(PartitionLayout):
    def folder_columns(self) -> dict[str, Column]:
        return {}

    def arrange(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class TimeLayout(PartitionLayout):
    """Partitions by the hour, day or week of a column. Periods are numbered from the epoch."""

    column: str
    length: timedelta

    def holds(self, periods: Collection[int]) -> Column:
        """Return a filter for rows in ``periods``, as range predicates that push down to Parquet."""
        ts_expr = f"CAST({self.column} AS TIMESTAMP)"
        period_micros = to_micros(self.length)
        period_set = set(periods)
        starts = sorted(period for period in period_set if period - 1 not in period_set)
        ends = sorted(
            period + 1 for period in period_set if period + 1 not in period_set
        )
        predicates = [
            f"{ts_expr} >= timestamp_micros({start * period_micros}) AND {ts_expr} < timestamp_micros({end * period_micros})"
            for start, end in zip(starts, ends, strict=True)
        ]
        return expr(" OR ".join(predicates) or "false")

    def around(
        self,
        periods: Collection[int],
        back: timedelta = timedelta(),
        ahead: timedelta = timedelta(),
    ) -> set[int]:
        """Expand ``periods`` to cover a lookback of ``back`` and a lookahead of ``ahead``."""
        offsets = range(
            -math.ceil(back / self.length), math.ceil(ahead / self.length) + 1
        )
        return {period + offset for period in periods for offset in offsets}

    def containing(self, timestamp: str) -> int:
        """Return the period containing a UTC timestamp such as ``2025-03-14 19:30``."""
        return int(np.datetime64(timestamp, "us").astype(int)) // to_micros(self.length)

    def number(self) -> Column:
        return time_bucket_index(col(self.column).cast("timestamp"), self.length)

    def folder_columns(self) -> dict[str, Column]:
        date_cols = {
            "date": to_date(
                floor_timestamp(col(self.column).cast("timestamp"), self.length)
            )
        }
        return (
            date_cols | {"hour": F.hour(self.column)}
            if self.length == HOUR
            else date_cols
        )

    def folder_of(self, partition: int) -> str:
        day, hour = divmod(partition * (self.length // HOUR), 24)
        date_dir = f"date={np.datetime64(day, 'D')}"
        return f"{date_dir}/hour={hour}" if self.length == HOUR else date_dir

    def of_folder(self, partition_dir: str) -> int:
        date, *hour = [part.split("=")[1] for part in partition_dir.split("/")]
        day = int(np.datetime64(date, "D").astype(int))
        return day * 24 + int(hour[0]) if hour else day // max(self.length.days, 1)


@dataclass(frozen=True)
class IntegerLayout(PartitionLayout):
    """Partitions by the value of an integer column."""

    column: str

    def number(self) -> Column:
        return col(self.column)

    def folder_columns(self) -> dict[str, Column]:
        return {"number": self.number()}

    def folder_of(self, partition: int) -> str:
        return f"number={partition}"

    def of_folder(self, partition_dir: str) -> int:
        return int(partition_dir.removeprefix("number="))


def daily_layout(column: str) -> TimeLayout:
    return TimeLayout(column, DAY)


def hourly_layout(column: str) -> TimeLayout:
    return TimeLayout(column, HOUR)
