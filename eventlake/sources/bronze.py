"""Bronze tables and incremental reads of the rows loaded since a previous run."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import StructType

from eventlake import __version__
from eventlake.functions.times import timestamp_from_micros, timestamp_literal
from eventlake.session import run_concurrently, create_empty_df
from eventlake.sources.key_filter import KeyFilter
from eventlake.sources.schemas import (
    ADDED_FIELDS,
    LINEAGE_SCHEMA,
    RECORD_KEY,
    SCHEMAS,
    TEXT,
    get_load_schema,
)
from eventlake.sources.tables import Table, publish


class BronzeTable:
    """An append-only table made up of base rows in the input directory and loads appended since.

    This is a zero-copy working table: the base rows (``given``) are read in place. Loads are
    partitioned by event day and may contain columns outside the declared schema. Readers see only
    the ``approved`` extra columns, as strings that are null in rows loaded without them.
    """

    def __init__(
        self,
        name: str,
        base_df: DataFrame,
        loads: Table,
        key_filter: KeyFilter,
        approved: Sequence[str] = (),
    ) -> None:
        self.name = name
        self.loads = loads
        self.loaded_keys = key_filter
        self.added = [
            column for column in approved if column not in SCHEMAS[name].names
        ]
        self.given = base_df.withColumns(
            {column: lit(None).cast(TEXT) for column in self.added}
        )

    def read(self) -> DataFrame:
        """Read all rows, with the declared and approved columns."""
        return self.with_loads(self.given)

    def with_loads(self, base_df: DataFrame, after_load: int = 0) -> DataFrame:
        """Union ``base_df`` with the loads after ``after_load``."""
        if self.loads.version.number <= after_load:
            return base_df
        return base_df.unionByName(self._approved(self.appended(after_load)))

    def with_loads_on(
        self, base_df: DataFrame, days: Collection[int] | None
    ) -> DataFrame:
        """Union ``base_df`` with the loaded rows for the given event days, or for all if None."""
        if not self.loads.exists:
            return base_df
        return base_df.unionByName(self._approved(self.loads.read(days)))

    def appended(self, after_load: int = 0) -> DataFrame:
        """Read the loads after ``after_load`` (all by default), including lineage columns."""
        if not self.loads.exists:
            return create_empty_df(
                self.loads.spark,
                StructType([*get_load_schema(self.name), *LINEAGE_SCHEMA]),
            )
        return self.loads.appended_since(after_load)

    def keys_near(self, records: DataFrame, days: Collection[int]) -> DataFrame:
        """Return a superset of the stored record keys that also occur in ``records``.

        ``days`` are the event days of ``records``. Base rows are pruned by file-level timestamp
        statistics, and loads by the Bloom filter.
        """
        base_keys = self.given.filter(self.loads.layout.holds(days)).select(*RECORD_KEY)
        if candidate_loads := self.loaded_keys.loads_to_search(records, days):
            return base_keys.union(
                self.loads.appended_in(candidate_loads).select(*RECORD_KEY)
            )
        return base_keys

    def append(self, df: DataFrame, loaded_at: datetime) -> None:
        """Atomically append one load, tagged with its ingestion time and the pipeline version."""
        lineage_columns = {
            "_ingested_at": lit(loaded_at),
            "_pipeline_version": lit(__version__),
        }
        writes = [
            partial(self.loads.draft_addition, df.withColumns(lineage_columns)),
            partial(self.loaded_keys.draft_addition, df, self.loads.version.number + 1),
        ]
        publish(run_concurrently(self.loads.spark, writes))

    def _approved(self, loaded_df: DataFrame) -> DataFrame:
        """Select the declared and approved columns, dropping all others."""
        added_columns = [
            col(ADDED_FIELDS)[column].alias(column) for column in self.added
        ]
        return loaded_df.select(*SCHEMAS[self.name].names, *added_columns)


@dataclass(frozen=True)
class Increment:
    """The Bronze rows that a target table has not processed yet, keyed by Bronze table name.

    Commit ``bookmarks`` together with the rows derived from the increment. ``is_idle`` is true if
    the target exists and nothing was loaded since its last write.
    """

    rows: Mapping[str, DataFrame]
    bookmarks: Mapping[str, int]
    is_idle: bool
    _histories: Mapping[str, Callable[[Collection[int] | None], DataFrame]]

    def so_far(self, name: str, days: Collection[int] | None = None) -> DataFrame:
        """Return the increment and all earlier rows. With ``days``, other event days are pruned."""
        return self._histories[name](days)


def next_increment(
    target: Table,
    *sources: BronzeTable,
    until: str | None = None,
    appended_only: bool = False,
) -> Increment:
    """Return the rows loaded since ``target`` was last written.

    Base rows are selected by load time, which unlike event time cannot miss late-arriving events.
    Appended rows are selected by load number. With ``until``, only base rows loaded before that
    time are included.
    """
    new_rows, history_readers, bookmarks = {}, {}, {}
    for source in sources:
        time_bookmark_key = f"{source.name}.read_until"
        load_bookmark_key = f"{source.name}.last_load"
        start = end = target.bookmark(time_bookmark_key)
        if not appended_only:
            end = _get_latest_load_time(source.given, start, until)
        if end != start:
            bookmarks[time_bookmark_key] = end
        new_rows[source.name] = _filter_by_load_time(source.given, start, end)

        last_load = target.bookmark(load_bookmark_key, 0)
        if until is None:
            if source.loads.version.number > last_load:
                bookmarks[load_bookmark_key] = source.loads.version.number
            new_rows[source.name] = source.with_loads(
                new_rows[source.name], after_load=last_load
            )
        history_readers[source.name] = partial(
            _read_history, source, end, until is None or last_load > 0
        )
    return Increment(
        new_rows, bookmarks, target.exists and not bookmarks, history_readers
    )


def _read_history(
    source: BronzeTable,
    through: int | None,
    with_loads: bool,
    days: Collection[int] | None,
) -> DataFrame:
    base_df = _filter_by_load_time(source.given, None, through)
    if days is not None:
        base_df = base_df.filter(source.loads.layout.holds(days))
    return source.with_loads_on(base_df, days) if with_loads else base_df


def _get_latest_load_time(
    df: DataFrame, after: int | None, until: str | None
) -> int | None:
    """Return the latest load time in microseconds, or ``after`` if nothing was loaded since."""
    loaded_at = col("_ingested_at")
    if after is not None:
        df = df.filter(loaded_at > timestamp_from_micros(after))
    if until is not None:
        df = df.filter(loaded_at < timestamp_literal(until))
    latest_micros = df.agg(unix_micros(F.max(loaded_at))).first()[0]
    return after if latest_micros is None else latest_micros


def _filter_by_load_time(
    df: DataFrame, after: int | None, through: int | None
) -> DataFrame:
    if through is None or through == after:
        return df.limit(0)
    df = df.filter(col("_ingested_at") <= timestamp_from_micros(through))
    return (
        df
        if after is None
        else df.filter(col("_ingested_at") > timestamp_from_micros(after))
    )
