"""Tables that use Spark's native sorted bucketing to upsert without shuffling the stored rows."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, pmod, struct

from eventlake.functions.text import quoted
from eventlake.operators.joins import null_safe_join
from eventlake.session import cached, materialize
from eventlake.sources.layout import PartitionLayout
from eventlake.sources.tables import StagedWrite, Table, publish

BUCKET_COLUMN = "_bucket"


@dataclass(frozen=True)
class BucketLayout(PartitionLayout):
    """A layout with one partition directory per Spark bucket, so each can be replaced separately."""

    key: tuple[str, ...]
    count: int

    def number(self) -> Column:
        return pmod(F.hash(*self.key), self.count)

    def folder_columns(self) -> dict[str, Column]:
        return {BUCKET_COLUMN: self.number()}

    def folder_of(self, partition: int) -> str:
        return f"{BUCKET_COLUMN}={partition}"

    def of_folder(self, partition_dir: str) -> int:
        return int(partition_dir.removeprefix(f"{BUCKET_COLUMN}="))

    def save(self, df: DataFrame, path: str, mode: str = "error") -> None:
        writer = df.withColumns(self.folder_columns()).write.partitionBy(BUCKET_COLUMN)
        with _temporary_catalog_table(df.sparkSession) as table_name:
            bucketed_writer = writer.bucketBy(self.count, *self.key).sortBy(*self.key)
            bucketed_writer.saveAsTable(table_name, "parquet", mode, path=path)


class KeyedTable(Table):
    """A table bucketed by key. An upsert reads and rewrites only the buckets of the incoming keys.

    Only the incoming side is shuffled, to the tasks that read, join and rewrite each bucket.
    A key may have multiple rows. The number of buckets is fixed by the table's first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: BucketLayout, *more
    ) -> None:
        super().__init__(spark, path, buckets, *more)
        self.key = list(buckets.key)
        self.layout = BucketLayout(buckets.key, self.bookmark("buckets", buckets.count))
        self._lasting["buckets"] = self.layout.count

    def read_keys(self, keys: DataFrame, without: Sequence[str] = ()) -> DataFrame:
        """Read the rows whose key occurs in ``keys``, excluding the columns in ``without``."""
        with self._joined_with(keys, "left_semi") as (matched_df, _):
            return materialize(matched_df.drop(*without).hint("rebalance"), "keys")

    def upsert(self, df: DataFrame, **bookmarks) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys."""
        publish([self.draft_upsert(df, **bookmarks)])

    def draft_upsert(
        self, df: DataFrame, keys: DataFrame | None = None, **bookmarks
    ) -> StagedWrite:
        """Stage an upsert. If given, ``keys`` must hold all keys in ``df`` plus any to delete."""
        if not self.exists:
            return self.draft(df, **bookmarks)
        if keys is None:
            with cached(df):
                return self.draft_upsert(df, df, **bookmarks)
        with self._joined_with(keys, "left_anti") as (unchanged_df, buckets):
            # The two sides share no keys. Unlike a union, the join gives one sorted file per bucket.
            row_struct = struct(*map(quoted, unchanged_df.columns))
            incoming_df = self._dealt_to_buckets(
                df.select(*self.key, row_struct.alias("_new"))
            )
            joined_df = unchanged_df.select(*self.key, row_struct.alias("_kept")).join(
                incoming_df, self.key, "full"
            )
            merged_df = joined_df.select(
                coalesce("_new", "_kept").alias("_row")
            ).select("_row.*")
            return self._write(merged_df, buckets, bookmarks, is_arranged=True)

    @contextmanager
    def _joined_with(
        self, keys: DataFrame, how: str
    ) -> Iterator[tuple[DataFrame, set[int]]]:
        keys = keys.select(self.key)
        has_null = expr(" OR ".join(f"{name} IS NULL" for name in self.key))
        bucket_null_flags = (
            keys.select(self.layout.number(), has_null).distinct().collect()
        )
        buckets = {bucket for bucket, _ in bucket_null_flags}
        with self._bucketed(buckets) as stored_df:
            # Spark uses bucketing only for plain equality joins, in which null keys never match.
            if any(is_null for _, is_null in bucket_null_flags):
                yield null_safe_join(stored_df, keys, self.key, how), buckets
            else:
                joined_df = stored_df.join(
                    self._dealt_to_buckets(keys.distinct()), self.key, how
                )
                yield joined_df.to(stored_df.schema), buckets

    def _dealt_to_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by key to match the table's buckets.

        If ``df`` were hashed by key into more partitions, Spark would shuffle the stored rows.
        """
        return df.repartition(self.layout.count, *self.key).hint("merge")

    @contextmanager
    def _bucketed(self, buckets: Collection[int]) -> Iterator[DataFrame]:
        """Yield ``buckets`` as a temporary catalog table, so the optimizer can use the bucketing."""
        key_list = ", ".join(self.key)
        schema_ddl = self.read(()).schema.toNullable().toDDL()
        locations = self.folders(buckets)
        with _temporary_catalog_table(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}, {BUCKET_COLUMN} INT) USING parquet"
                f" PARTITIONED BY ({BUCKET_COLUMN}) CLUSTERED BY ({key_list}) SORTED BY ({key_list})"
                f" INTO {self.layout.count} BUCKETS LOCATION {self.path!r}"
            )
            partition_specs = [
                f"PARTITION ({location.split('/')[-2]}) LOCATION {location!r}"
                for location in locations
            ]
            if partition_specs:
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}"
                )
            yield self.spark.table(table_name).drop(BUCKET_COLUMN)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop its catalog entry on exit, leaving the data files.

    Spark reads and writes bucketed data only through its catalog.
    """
    table_name = f"eventlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
