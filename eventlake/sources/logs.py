"""Append-only Parquet logs, used for the landing zone and the dead-letter queue."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from eventlake.operators.joins import filter_new_keys
from eventlake.session import create_empty_df
from eventlake.sources.files import FileSystem
from eventlake.sources.layout import TimeLayout, daily_layout


class AppendOnlyLog:
    """A directory partitioned by day or hour, readable by any Parquet reader or file stream.

    Stored rows are immutable. Writes are idempotent: only new keys are appended, so retrying after
    a failure at any point neither loses nor duplicates rows. A key must always have the same
    timestamp, because only the incoming rows' date partitions are checked for existing keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        layout: TimeLayout,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.periods = layout
        self._files = FileSystem(spark, path)

    def read(self, *, with_folders: bool = False) -> DataFrame:
        """Read all rows. ``with_folders`` includes the ``date`` and ``hour`` partition columns."""
        partition_cols = self.periods.folder_columns()
        if self._day_folders():
            df = self.spark.read.schema(self.schema).parquet(self.path)
        else:
            df = create_empty_df(self.spark, self.schema).withColumns(partition_cols)
        return df if with_folders else df.drop(*partition_cols)

    def stream(self) -> DataFrame:
        """Read the log as a stream, with each row's source file in ``_file_path``."""
        self._files.make_folder(self.path)
        reader = self.spark.readStream.schema(self.schema)
        df = reader.parquet(self.path, recursiveFileLookup=True)
        return df.withColumn("_file_path", col("_metadata.file_path"))

    def append_new(self, df: DataFrame) -> None:
        """Append the rows of ``df`` (one per key) whose key is not already stored."""
        if self._day_folders():
            days = daily_layout(self.periods.column).touched_by(df)
            df = filter_new_keys(df, self._read_days(days), self.key)
        self.periods.save(self.periods.arrange(df), self.path, mode="append")

    def _read_days(self, days: Collection[int]) -> DataFrame:
        date_dirs = [
            name for name in self._day_folders() if self.periods.of_folder(name) in days
        ]
        if not date_dirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(
            *[f"{self.path}/{name}" for name in date_dirs], recursiveFileLookup=True
        )

    def _day_folders(self) -> list[str]:
        return [
            name for name in self._files.names(self.path) if name.startswith("date=")
        ]
