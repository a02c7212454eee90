"""Partitioned Parquet tables with atomic commits.

A write is staged in a hidden directory and committed by creating the next pointer file. If a run
fails before that, the last committed version is unaffected. The pointer also stores the job's
bookmarks (last micro-batch, source offset), so data and bookmarks are always consistent. The staged
partitions are then moved to ``<partition>/write=<number>``, by the next reader if the writer crashed.

A table is either append-only, where every write is visible, or updated by partition overwrite,
where each partition shows its latest write. Files are never deleted, and a table has a single writer.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake.operators.expectations import Rule, RuleMetrics
from eventlake.session import create_empty_df
from eventlake.sources.files import FileSystem
from eventlake.sources.layout import PartitionLayout, UnpartitionedLayout


@dataclass(frozen=True)
class TableVersion:
    """Table metadata stored in a commit pointer. Version 0 means the table was never written.

    Versions before ``first`` have been overwritten. ``touched`` lists only the partitions affected
    by this write, and ``previous`` is the version number of the preceding write.
    """

    number: int = 0
    previous: int = 0
    first: int = 0
    appends: bool = False
    levels: int = 0
    draft: str = ""
    touched: list[str] = field(default_factory=list)
    schema: dict | None = None
    bookmarks: dict = field(default_factory=dict)
    published_at: str | None = None


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are written but not yet committed, so they can be validated first."""

    table: Table
    name: str
    schema: StructType
    touched: list[str]
    bookmarks: dict
    overwrites: bool = False
    appends: bool = False

    def read(self) -> DataFrame:
        staging_dir = self.table.draft_folder(self.name)
        return self.table.scan(
            [f"{staging_dir}/{name}" for name in self.touched], self.schema
        )


def publish(staged_writes: Sequence[StagedWrite]) -> None:
    """Atomically commit the staged writes, if any. Their tables must share a commit pointer."""
    if staged_writes:
        staged_writes[0].table.commit(staged_writes)


class Table:
    """A versioned table at ``path``. Tables that must commit together share a ``pointer`` directory.

    ``constraints`` maps names to SQL conditions. They are checked as the rows are written, and a
    staged write that violates one raises ``ExpectationFailed``. Constraints are persisted with the
    table and apply to all later writes, from any job, until they are replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout | None = None,
        pointer: str | None = None,
        constraints: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout or UnpartitionedLayout()
        self._name = posixpath.relpath(path, pointer or path)
        self._pointers = f"{pointer or path}/_published"
        self._files = FileSystem(spark, path)
        self._last_pointer = self._find_last_pointer()
        self.version = TableVersion(
            **self._entries(self._last_pointer).get(self._name, {})
        )
        self._lasting = (
            {} if constraints is None else {"constraints": dict(constraints)}
        )
        self._move_into_place()

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    def bookmark(self, name: str, default=None):
        return self.version.bookmarks.get(name, default)

    def raised(self, name: str, *values: int | None) -> dict[str, int]:
        """Return a high-water mark bookmark: the max of the stored value and ``values``, if any."""
        candidates = [
            value for value in (self.bookmark(name), *values) if value is not None
        ]
        return {name: max(candidates)} if candidates else {}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version. With ``partitions``, other partitions are not listed or read."""
        return self.scan(self.folders(partitions))

    def folders(self, partitions: Collection[int] | None = None) -> list[str]:
        writes = self._writes(partitions)
        visible_writes = writes if self.version.appends else dict(writes).items()
        return [self._folder(*write) for write in visible_writes]

    def list_folders(self) -> None:
        """Write this version's directories to the ``_versions/<number>.txt`` manifest for external readers."""
        manifest_path = f"{self.path}/_versions/{self.version.number:08d}.txt"
        if self.exists and not self._files.exists(manifest_path):
            lines = [
                directory.removeprefix(f"{self.path}/") + "\n"
                for directory in self.folders()
            ]
            self._files.create_text(manifest_path, "".join(lines))

    def all_versions(self) -> DataFrame:
        """Read every version of a table that is fully overwritten on each write."""
        return self.scan([self._folder(*write) for write in self._stored_writes()])

    def appended_since(self, version_number: int) -> DataFrame:
        """Read the rows appended after ``version_number``."""
        return self.scan(
            [self._folder(*write) for write in self._writes_since(version_number)]
        )

    def appended_in(
        self, versions_by_partition: Mapping[int, Collection[int]]
    ) -> DataFrame:
        """Read the rows appended by the given versions of each partition."""
        writes = self._writes(versions_by_partition)
        parse_partition = self.layout.of_folder
        return self.scan(
            [
                self._folder(name, n)
                for name, n in writes
                if n in versions_by_partition[parse_partition(name)]
            ]
        )

    def partitions(self) -> set[int]:
        return {self.layout.of_folder(name) for name, _ in self._writes()}

    def changed_since(self, version_number: int) -> set[int]:
        """Return the partitions written or cleared after ``version_number``."""
        return {
            self.layout.of_folder(name)
            for name, _ in self._writes_since(version_number)
        }

    def overwrite(self, df: DataFrame, **bookmarks) -> Table:
        """Overwrite the entire table."""
        publish([self.draft(df, **bookmarks)])
        return self

    def replace(self, partitions: Collection[int], df: DataFrame, **bookmarks) -> Table:
        """Overwrite ``partitions``, and any other partitions present in ``df``, with ``df``."""
        publish([self.draft_replacement(partitions, df, **bookmarks)])
        return self

    def append(self, df: DataFrame, **bookmarks) -> Table:
        publish([self.draft_addition(df, **bookmarks)])
        return self

    def draft(self, df: DataFrame, **bookmarks) -> StagedWrite:
        return self._write(df, (), bookmarks, overwrites=True)

    def draft_replacement(
        self, partitions: Collection[int], df: DataFrame, **bookmarks
    ) -> StagedWrite:
        return self._write(df, partitions, bookmarks)

    def draft_addition(self, df: DataFrame, **bookmarks) -> StagedWrite:
        return self._write(df, (), bookmarks, appends=True)

    def draft_folder(self, write_id: str) -> str:
        return f"{self.path}/_drafts/{write_id}/rows"

    def scan(self, paths: Sequence[str], schema: StructType | None = None) -> DataFrame:
        if schema is None and not self.exists:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        schema = schema or StructType.fromJson(self.version.schema)
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, staged_writes: Sequence[StagedWrite]) -> None:
        """Create the next commit pointer. Fails if a concurrent writer has already created it."""
        version_number = self._last_pointer + 1
        now = datetime.now(timezone.utc).isoformat()
        versions = {
            staged.table: TableVersion(
                number=version_number,
                previous=staged.table.version.number,
                first=(
                    version_number if staged.overwrites else staged.table.version.first
                ),
                appends=staged.appends,
                levels=len(staged.table.layout.folder_columns()),
                draft=staged.name,
                touched=staged.touched,
                schema=staged.schema.jsonValue(),
                bookmarks=staged.table.version.bookmarks | staged.bookmarks,
                published_at=now,
            )
            for staged in staged_writes
        }
        entries = {table._name: asdict(version) for table, version in versions.items()}
        content = json.dumps(self._entries(self._last_pointer) | entries)
        self._files.create_text(self._pointer(version_number), content)
        for table, version in versions.items():
            table._last_pointer, table.version = version_number, version
            table._move_into_place()

    def _write(
        self,
        df: DataFrame,
        replaced_partitions: Collection[int],
        bookmarks: dict,
        is_arranged: bool = False,
        **mode_flags,
    ) -> StagedWrite:
        write_id = uuid.uuid4().hex
        bookmarks = self._lasting | bookmarks
        staging_dir = self.draft_folder(write_id)
        clustered_df = df if is_arranged else self.layout.arrange(df)
        if constraints := bookmarks.get("constraints", self.bookmark("constraints")):
            metrics = RuleMetrics(
                [Rule(*constraint) for constraint in constraints.items()]
            )
            self.layout.save(metrics.watch(clustered_df), staging_dir)
            metrics.require_no_failures()
        else:
            self.layout.save(clustered_df, staging_dir)
        partition_cols = list(self.layout.folder_columns())
        written_dirs = self._files.matches(
            staging_dir, "/".join(f"{column}=*" for column in partition_cols)
        )
        empty_dirs = {
            self.layout.folder_of(partition) for partition in replaced_partitions
        } - set(written_dirs)
        for partition_dir in empty_dirs:
            self._files.make_folder(f"{staging_dir}/{partition_dir}")
        return StagedWrite(
            self,
            write_id,
            df.schema,
            sorted({*written_dirs, *empty_dirs}),
            bookmarks,
            **mode_flags,
        )

    def _move_into_place(self) -> None:
        staging_dir = self.draft_folder(self.version.draft)
        if self.exists and not self._files.exists(f"{staging_dir}-moved"):
            for name in self.version.touched:
                self._files.move(
                    f"{staging_dir}/{name}", self._folder(name, self.version.number)
                )
            self._files.make_folder(f"{staging_dir}-moved")

    def _folder(self, partition_dir: str, version_number: int) -> str:
        return "/".join(
            filter(None, [self.path, partition_dir, f"write={version_number:08d}"])
        )

    def _writes(
        self, partitions: Collection[int] | None = None
    ) -> list[tuple[str, int]]:
        """Return (partition directory, version) pairs from the last full overwrite on, oldest first."""
        version = self.version
        if not version.levels and not version.appends:
            return [("", version.number)]
        return [
            write
            for write in self._stored_writes(partitions)
            if write[1] >= version.first
        ]

    def _writes_since(self, version_number: int) -> list[tuple[str, int]]:
        """Return the writes after ``version_number``.

        If only the latest write is needed, it comes from the pointer, which avoids a file listing.
        """
        version = self.version
        if version_number < version.previous:
            return [
                write for write in self._stored_writes() if write[1] > version_number
            ]
        return [
            (name, version.number)
            for name in version.touched
            if version_number < version.number
        ]

    def _stored_writes(
        self, partitions: Collection[int] | None = None
    ) -> list[tuple[str, int]]:
        if partitions is None:
            patterns = ["*=*/" * self.version.levels]
        else:
            patterns = [
                f"{self.layout.folder_of(partition)}/" for partition in partitions
            ]
        write_dirs = [
            name
            for pattern in patterns
            for name in self._files.matches(self.path, f"{pattern}write=*")
        ]
        writes = [
            (name.rpartition("/")[0], int(name.rpartition("=")[2]))
            for name in write_dirs
        ]
        return sorted(write for write in writes if write[1] <= self.version.number)

    def _entries(self, pointer: int) -> dict[str, dict]:
        return (
            json.loads(self._files.read_text(self._pointer(pointer))) if pointer else {}
        )

    def _pointer(self, version_number: int) -> str:
        return f"{self._pointers}/{version_number:08d}.json"

    def _find_last_pointer(self) -> int:
        """Find the latest pointer by exponential search. Numbers have no gaps, so no listing is needed."""
        last, step = 0, 1
        while self._files.exists(self._pointer(last + step)):
            last, step = last + step, 2 * step
        while step := step // 2:
            last += step * self._files.exists(self._pointer(last + step))
        return last
