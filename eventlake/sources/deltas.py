"""Change data feed for Gold tables: each merge's changes, published with it as signed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventlake.functions.text import quoted
from eventlake.sources.lake import Lake
from eventlake.sources.tables import Table

# 1 for an inserted row and -1 for a deleted row. An update produces one of each.
SIGN_COLUMN = "_sign"


class ChangeFeed:
    """The changes to ``sources`` since the ``target`` table was last written from them.

    Progress is tracked in ``bookmarks``, which are published with the target's rows so that no
    change is applied twice. ``follows`` is false, requiring a full refresh, once a source has been
    overwritten or the target's ``definition`` has changed.
    """

    def __init__(
        self, lake: Lake, target: Table, sources: Sequence[str], definition: str = ""
    ) -> None:
        self._lake = lake
        self._seen = target.bookmark("followed", {})
        self._tables = {name: lake.table(name) for name in sources}
        versions = {name: table.version.number for name, table in self._tables.items()}
        self.bookmarks = {"followed": versions, "definition": definition}
        self.follows = target.bookmark("definition") == definition and all(
            self._seen.get(name, -1) >= table.version.first
            for name, table in self._tables.items()
        )
        self.is_idle = self.follows and self._seen == versions

    def of(self, source: str, journal: Table | None = None) -> DataFrame:
        """Return the signed changes to ``source``, or the new entries in its ``journal``.

        If ``follows`` is false, return all of its rows as inserts.
        """
        table = self._tables[source]
        processed_version = self._seen.get(source)
        if not self.follows:
            return table.read().withColumn(SIGN_COLUMN, lit(1))
        if table.version.appends or processed_version == table.version.number:
            return table.appended_since(processed_version).withColumn(
                SIGN_COLUMN, lit(1)
            )
        return (journal or get_deltas_table(self._lake, source)).appended_since(
            processed_version
        )


def get_deltas_table(lake: Lake, name: str) -> Table:
    """Return the deltas table for ``name``, which shares that table's version numbers.

    An overwrite produces no deltas.
    """
    return lake.table(f"deltas/{name}")


def signed_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the signed symmetric difference of two DataFrames, each free of duplicates."""
    signed_rows = after.withColumn(SIGN_COLUMN, lit(1)).unionByName(
        before.withColumn(SIGN_COLUMN, lit(-1))
    )
    net_changes = signed_rows.groupBy(*map(quoted, after.columns)).agg(
        F.sum(SIGN_COLUMN).alias(SIGN_COLUMN)
    )
    return net_changes.filter(col(SIGN_COLUMN) != 0)


def added(deltas: DataFrame) -> DataFrame:
    return deltas.filter(col(SIGN_COLUMN) > 0).drop(SIGN_COLUMN)
