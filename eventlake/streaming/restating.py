"""Incremental streaming aggregations that include all late events without unbounded state.

A watermark bounds the state store by dropping late events. These helpers drop nothing and use no
state store. Each micro-batch is pre-aggregated into mergeable summaries (counts, sums, sketches)
and merged into a time-partitioned table. Only the hours affected by the batch are read and
rewritten, which for a live stream means the current hour and any hours with late events.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame

from eventlake.session import cached
from eventlake.sources.tables import Table
from eventlake.streaming.runner import is_batch_applied

Transform = Callable[[DataFrame], DataFrame]


def make_summary_merger(
    key: Sequence[str], **measures: Callable[[str], Column]
) -> Transform:
    """Return a transform that merges summaries by key, using one aggregate function per measure."""
    return lambda df: df.groupBy(*key).agg(
        *[agg_func(name).alias(name) for name, agg_func in measures.items()]
    )


def merge_batch_summaries(
    table: Table, summaries: DataFrame, merge: Transform, batch_id: int, **bookmarks
) -> None:
    """Merge a micro-batch's summaries into ``table``, skipping a batch that was already applied."""
    if is_batch_applied(table, batch_id):
        return
    if not table.exists:
        table.overwrite(summaries, batch=batch_id, **bookmarks)
        return
    with cached(summaries):
        periods = table.layout.touched_by(summaries)
        merged_df = merge(table.read(periods).unionByName(summaries))
        table.replace(periods, merged_df, batch=batch_id, **bookmarks)


def find_stale_periods(result: Table, summaries: Table, lookahead: int = 0) -> set[int]:
    """Return the periods of ``result`` whose summaries have changed since it was last recomputed.

    A result period depends on the summaries of that period and the next ``lookahead`` periods.
    """
    changed_periods = summaries.changed_since(result.bookmark("summaries", 0))
    return {
        period - offset for period in changed_periods for offset in range(lookahead + 1)
    }


def read_summaries_for_periods(
    periods: Collection[int], summaries: Table, lookahead: int = 0
) -> DataFrame:
    """Read the summaries needed to compute the results for ``periods``."""
    return summaries.read(
        {period + offset for period in periods for offset in range(lookahead + 1)}
    )


def recompute_stale_periods(
    result: Table, summaries: Table, transform: Transform, lookahead: int = 0
) -> None:
    """Recompute the stale periods of ``result`` from the summaries."""
    periods = find_stale_periods(result, summaries, lookahead)
    if periods or not result.exists:
        df = transform(
            read_summaries_for_periods(periods, summaries, lookahead)
        ).filter(result.layout.holds(periods))
        result.replace(periods, df, summaries=summaries.version.number)
