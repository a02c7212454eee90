"""The current state of leads, campaigns and programs, derived from their Bronze snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlake.functions.text import quoted
from eventlake.operators.snapshots import newest
from eventlake.sources.schemas import RECORD_KEY


def current(snapshots: DataFrame, *columns: str, id_as: str = "source_id") -> DataFrame:
    """Return the id and ``columns`` of each record's latest snapshot, preserving nulls."""
    projected = snapshots.select(*map(quoted, dict.fromkeys([*RECORD_KEY, *columns])))
    latest = newest(projected, ["source_id"], ["event_timestamp"])
    return latest.select("source_id", *map(quoted, columns)).withColumnRenamed(
        "source_id", id_as
    )
