"""Access to a job's input and output directories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake.session import configure, new_scratch_path
from eventlake.sources.bronze import BronzeTable
from eventlake.sources.files import FileSystem
from eventlake.sources.key_filter import KeyFilter
from eventlake.sources.keyed import BucketLayout, KeyedTable
from eventlake.sources.layout import PartitionLayout, TimeLayout, daily_layout
from eventlake.sources.logs import AppendOnlyLog
from eventlake.sources.schemas import PAYLOAD_TABLES, SCHEMAS
from eventlake.sources.tables import Table

BUCKETS_SETTING = "spark.eventlake.buckets"
DEFAULT_BUCKETS = 8

# Tables that must stay consistent commit atomically: each key uses the commit pointer of its value.
PUBLISHED_WITH = {
    "gold/lead_persons": "gold/leads",
    "gold/exact_persons": "gold/leads",
    "gold/learned_links": "gold/leads",
    "state/lead_records": "gold/leads",
    "state/lead_places": "gold/leads",
    "gold/campaigns": "gold/programs",
    "gold/campaign_variants": "gold/programs",
    "state/contact_holders": "gold/identity_map",
    "state/person_members": "gold/identity_map",
    "state/lead_history": "gold/lead_history",
    "state/lead_status_history": "gold/lead_status_history",
}

# Namespace for the closed versions of SCD Type 2 tables.
HISTORY_DIR = "past"

# A table named <namespace>/<parent> in one of these namespaces shares its parent's commit pointer.
AUXILIARY_DIRS = (
    HISTORY_DIR,
    "deltas",
    "deliveries",
    "filters",
    "journals",
    "quarantine",
    "syncs",
)


class Lake:
    """Reads ``<data_dir>/<table>.parquet`` (a file or directory) and writes under ``out_dir``.

    The input is read-only. Jobs that share an ``out_dir`` can use each other's tables and resume
    where they stopped. Without one, a job starts from a new path in the shared scratch directory.
    ``constraints`` maps table names to their constraints; see ``Table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        constraints: Mapping[str, Mapping[str, str]] | None = None,
    ) -> None:
        self.constraints = constraints or {}
        self.spark = configure(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self.out_dir = (
            str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark, "run")
        )

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self._spread(
            name, self.spark.read.schema(SCHEMAS[name]).parquet(self._input(name))
        )

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read an input table as a stream, starting from its earliest file."""
        # The file stream source accepts a directory or a glob, but not a single file path.
        is_file = self._is_one_file(name)
        path = f"{self.data_dir}/{{{name}.parquet}}" if is_file else self._input(name)
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**options)
        return self._spread(name, reader.parquet(path))

    def create_views(self, *names: str) -> None:
        """Register the named input tables (all by default) as temporary views for ``spark.sql``."""
        for name in names or SCHEMAS:
            self.read(name).createOrReplaceTempView(name)

    def bronze_table(self, name: str, approved: Sequence[str] = ()) -> BronzeTable:
        """Return a Bronze table with its declared columns plus ``approved`` columns added by loads."""
        loads_table = self.table(f"bronze/{name}", daily_layout("event_timestamp"))
        key_filter = KeyFilter(
            self.table(f"filters/bronze/{name}", daily_layout("day"))
        )
        return BronzeTable(name, self.read(name), loads_table, key_filter, approved)

    def bronze(self, name: str) -> DataFrame:
        """Read a Bronze table: the input rows plus the rows appended by the loaders."""
        return self.bronze_table(name).read()

    def bronze_stream(self, name: str, **options: str) -> DataFrame:
        """Read a Bronze table as a stream. A load's rows become visible once it is committed."""
        table_dir = self.path(f"bronze/{name}")
        schema = SCHEMAS[name]
        FileSystem(self.spark, table_dir).make_folder(table_dir)
        reader = self.spark.readStream.schema(schema).options(**options)
        appended_df = reader.parquet(table_dir, recursiveFileLookup=True)
        return self.stream(name, **options).select(schema.names).union(appended_df)

    def table(self, name: str, layout: PartitionLayout | None = None) -> Table:
        constraints = self.constraints.get(name.removeprefix(f"{HISTORY_DIR}/"))
        return Table(
            self.spark, self.path(name), layout, self._pointer(name), constraints
        )

    def keyed_table(self, name: str, *key: str) -> KeyedTable:
        layout = BucketLayout(
            key, int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        )
        constraints = self.constraints.get(name)
        return KeyedTable(
            self.spark, self.path(name), layout, self._pointer(name), constraints
        )

    def log(
        self, name: str, schema: StructType, key: Sequence[str], layout: TimeLayout
    ) -> AppendOnlyLog:
        return AppendOnlyLog(self.spark, self.path(name), schema, key, layout)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite a table with ``df`` and return the stored rows."""
        return self.table(name).overwrite(df).read()

    def output(self, name: str) -> DataFrame:
        """Read any table that a job has published, such as ``gold/leads``."""
        table = self.table(name)
        if table.bookmark(HISTORY_DIR):
            return table.read().unionByName(self.table(f"{HISTORY_DIR}/{name}").read())
        return table.read()

    def checkpoint(self, job: str) -> str:
        return self.path(f"checkpoints/{job}")

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _pointer(self, name: str) -> str:
        namespace, _, base_name = name.partition("/")
        owner = base_name if namespace in AUXILIARY_DIRS else name
        return self.path(PUBLISHED_WITH.get(owner, owner))

    def _input(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _is_one_file(self, name: str) -> bool:
        return FileSystem(self.spark, self.data_dir).is_file(self._input(name))

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition single-file payload tables so that they are decoded in parallel.

        Decoding costs far more than the shuffle, and a single file may be read by just one task.
        """
        if name in PAYLOAD_TABLES and self._is_one_file(name):
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, df.columns[0]
            )
        return df
