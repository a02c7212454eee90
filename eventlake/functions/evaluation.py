"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown. Use only as a top-level ``select`` column.

    Catalyst pushes a filter down by inlining the expressions of the columns it references, so a
    parser would run again for each predicate. It never inlines through a generator.
    """
    return explode(array(value))
