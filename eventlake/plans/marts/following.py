"""Tables maintained incrementally from Gold changes, so scheduled runs do not rescan history."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlake.plans.gold.persons import PERSONS, PersonTables
from eventlake.session import run_concurrently, materialize, union_all
from eventlake.sources.deltas import ChangeFeed, get_deltas_table, signed_difference
from eventlake.sources.lake import Lake
from eventlake.sources.tables import StagedWrite, publish


@dataclass(frozen=True)
class Summary:
    """An incremental aggregate of ``source`` that reads each source row only once.

    ``parts`` maps signed source rows to partial aggregates, and ``merged`` combines those partials.
    A summary with a ``key`` upserts only the changed keys and emits signed deltas downstream. A
    summary without one is small and is overwritten in full.
    """

    name: str
    source: str | Summary | PersonSummary
    parts: Callable[[DataFrame], DataFrame]
    merged: Callable[[DataFrame], DataFrame]
    key: str | None = None

    @property
    def follows(self) -> Sequence[Summary | PersonSummary]:
        return [] if isinstance(self.source, str) else [self.source]

    def draft(self, lake: Lake) -> list[StagedWrite]:
        source_name = self.source if isinstance(self.source, str) else self.source.name
        table = (
            lake.keyed_table(self.name, self.key) if self.key else lake.table(self.name)
        )
        changes = ChangeFeed(lake, table, [source_name])
        if changes.is_idle:
            return []
        partials = self.parts(changes.of(source_name))
        if not changes.follows:
            return [table.draft(self.merged(partials), **changes.bookmarks)]
        if not self.key:
            return [
                table.draft(
                    self.merged(partials.unionByName(table.read())), **changes.bookmarks
                )
            ]
        before = table.read_keys(partials)
        after = self.merged(partials.unionByName(before))
        return _draft_restatement(lake, self.name, self.key, before, after, changes)


@dataclass(frozen=True)
class PersonSummary:
    """One row per person, recomputed when the person is re-resolved or one of its leads changes.

    ``build`` takes the persons, their ``(lead_id, person_id)`` mapping, and those leads' rows from
    each upstream summary in ``follows``. Columns listed in ``unused`` may be pruned from those
    rows. Changing ``definition`` triggers a full rebuild.
    """

    name: str
    follows: Sequence[Summary]
    build: Callable[..., DataFrame]
    definition: str = ""
    unused: Sequence[str] = ()

    def draft(self, lake: Lake) -> list[StagedWrite]:
        table = lake.keyed_table(self.name, "person_id")
        gold = PersonTables(lake)
        upstream_names = [summary.name for summary in self.follows]
        changes = ChangeFeed(lake, table, [PERSONS, *upstream_names], self.definition)
        if changes.is_idle:
            return []
        lead_persons = gold.lead_map.read().withColumnRenamed("source_id", "lead_id")
        if not changes.follows:
            rows = self.build(
                gold.people.read(), lead_persons, *map(lake.output, upstream_names)
            )
            return [table.draft(rows, **changes.bookmarks)]

        changed_leads = union_all(
            [changes.of(name).select("lead_id") for name in upstream_names]
        )
        changed = [
            lead_persons.join(changed_leads, "lead_id", "semi"),
            changes.of(PERSONS, gold.journal),
        ]
        person_ids = materialize(
            union_all(changed).select("person_id").distinct(), "persons"
        )
        members = materialize(
            lead_persons.join(person_ids, "person_id", "semi"), "members"
        )
        reads = [
            partial(keyed_table.read_keys, person_ids)
            for keyed_table in (table, gold.people)
        ]
        lead_tables = [lake.keyed_table(name, "lead_id") for name in upstream_names]
        reads += [
            partial(keyed_table.read_keys, members, self.unused)
            for keyed_table in lead_tables
        ]
        before, persons, *summaries = run_concurrently(lake.spark, reads)
        after = self.build(persons, members, *summaries)
        return _draft_restatement(lake, self.name, "person_id", before, after, changes)


class SummaryRegistry:
    """Summaries shared by a run's concurrent marts. The first mart to need one refreshes it."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._locks: dict[str, Lock] = {}

    def read(self, summary: Summary | PersonSummary) -> DataFrame:
        """Bring the summary up to date with Gold and return its rows."""
        with self._locks.setdefault(summary.name, Lock()):
            publish(self.draft(summary))
            return self.lake.output(summary.name)

    def draft(self, summary: Summary | PersonSummary) -> list[StagedWrite]:
        run_concurrently(
            self.lake.spark,
            [partial(self.read, upstream) for upstream in summary.follows],
        )
        return summary.draft(self.lake)


def merge_by_sum(
    key: Sequence[str], *sum_columns: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums by ``key`` and drops groups whose first sum is 0."""

    def merge(df: DataFrame) -> DataFrame:
        sums = df.groupBy(*key).agg(*[F.sum(name).alias(name) for name in sum_columns])
        return sums.filter(col(sum_columns[0]) != 0)

    return merge


def _draft_restatement(
    lake: Lake,
    name: str,
    key: str,
    before: DataFrame,
    after: DataFrame,
    changes: ChangeFeed,
) -> list[StagedWrite]:
    after = materialize(after, "restated")
    keys = after.select(key).union(before.select(key))
    writes = [
        partial(
            lake.keyed_table(name, key).draft_upsert, after, keys, **changes.bookmarks
        ),
        partial(
            get_deltas_table(lake, name).draft_addition,
            signed_difference(before, after),
        ),
    ]
    return run_concurrently(lake.spark, writes)
