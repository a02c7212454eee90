"""Connected components of group members under a pairwise predicate, without enumerating all pairs.

Each group is split into blocks, and each block is compared together with the group's anchor, its
smallest member. This connects a large cluster of near-duplicates in linear time. Only outliers, the
members outside their group's largest component, are then compared against every block. A pair is
tested only if its nodes are not yet connected, and each task returns a spanning forest, so
redundant edges are neither computed nor emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from eventlake.llm.arrays import concat_ranges, find_run_offsets, rebatch_by_key
from eventlake.operators.components import MAX_EDGES_IN_MEMORY, connected_components
from eventlake.operators.joins import skew_safe_lookup, disable_broadcast
from eventlake.session import materialize

# A predicate is built per record batch and returns a mask of the row index pairs that match. Within
# one call, all pairs from the same tile have the same left row.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
PairPredicateFactory = Callable[[pa.RecordBatch], PairPredicate]

BATCH_BYTES = 2 << 20


def find_group_components(
    members: DataFrame,
    payloads: DataFrame,
    predicate_factory: PairPredicateFactory,
    block_weight: int,
) -> DataFrame:
    """Return ``(node, root)`` for all but the smallest node of each component of matching pairs.

    ``members`` has ``group``, ``node`` and ``weight``; ``payloads`` has ``node`` and the columns
    that the predicate reads. ``block_weight`` is the approximate total weight of each block.
    """
    groups_df = members.groupBy("group").agg(
        count("*").alias("size"),
        F.min("node").alias("anchor"),
        _count_blocks(block_weight).alias("blocks"),
    )
    # A node can be in dozens of groups, but Spark estimates both join sides as if it were in one.
    groups_df = disable_broadcast(groups_df.filter("size > 1").drop("size"))
    blocked_df = skew_safe_lookup(members, groups_df, "group", "inner")
    blocked_df = materialize(
        blocked_df.withColumn("block", _assign_block("blocks")), "group-members"
    )

    multi_block_df = blocked_df.filter("blocks > 1")
    anchors_df = multi_block_df.select(
        "group", "block", col("anchor").alias("node")
    ).distinct()
    block_nodes_df = blocked_df.select("group", "block", "node").unionByName(anchors_df)
    tiles_df = _build_tile_rows(
        block_nodes_df, xxhash64("group", "block"), col("node"), asks=True, answers=True
    )
    roots_df = components(_find_spanning_edges(tiles_df, payloads, predicate_factory))
    if multi_block_df.isEmpty():
        return roots_df

    multi_block_df = multi_block_df.join(disable_broadcast(roots_df), "node", "left")
    multi_block_df = multi_block_df.withColumn("root", coalesce("root", "node"))
    component_sizes = multi_block_df.groupBy("group", "root").count()
    largest_df = component_sizes.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    outliers_df = skew_safe_lookup(
        multi_block_df, disable_broadcast(largest_df), "group"
    ).filter("root != main")
    outliers_df = materialize(outliers_df, "strays")
    if outliers_df.isEmpty():
        return roots_df

    probe_block_counts = disable_broadcast(
        outliers_df.groupBy("group").agg(_count_blocks(block_weight).alias("turns"))
    )
    probes_df = skew_safe_lookup(outliers_df, probe_block_counts, "group").withColumn(
        "turn", _assign_block("turns")
    )
    probes_df = probes_df.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    candidates_df = skew_safe_lookup(
        multi_block_df, probe_block_counts, "group", "inner"
    )
    candidates_df = candidates_df.withColumn(
        "turn", explode(sequence(lit(0), col("turns") - 1))
    )
    tile_id = xxhash64("group", "block", "turn")
    tiles_df = _build_tile_rows(
        probes_df, tile_id, col("root"), asks=True, answers=False
    ).unionByName(
        _build_tile_rows(candidates_df, tile_id, col("root"), asks=False, answers=True)
    )
    return components(
        _find_spanning_edges(tiles_df, payloads, predicate_factory).union(roots_df)
    )


def components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of ``edges`` in as few partitions as memory allows."""
    edges = materialize(edges, "links")
    return connected_components(
        edges.coalesce(edges.count() // MAX_EDGES_IN_MEMORY + 1)
    )


def _count_blocks(block_weight: int) -> Column:
    return least(ceil(F.sum("weight") / block_weight), count("*"))


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("group", "node"), block_count_col)


def _build_tile_rows(
    df: DataFrame, tile_id: Column, root: Column, asks: bool, answers: bool
) -> DataFrame:
    role_flags = [lit(asks).alias("asks"), lit(answers).alias("answers")]
    return df.select(tile_id.alias("tile"), "node", root.alias("root"), *role_flags)


def _find_spanning_edges(
    tiles_df: DataFrame, payloads: DataFrame, predicate_factory: PairPredicateFactory
) -> DataFrame:
    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", BATCH_BYTES):
            roots = batch["root"].to_numpy()
            for left, right in _find_tile_edges(batch, predicate_factory(batch)):
                yield pa.record_batch({"node": roots[left], "root": roots[right]})

    joined_df = tiles_df.join(payloads.hint("merge"), "node").repartition("tile")
    sorted_df = joined_df.sortWithinPartitions("tile", desc("asks"), "node")
    return sorted_df.mapInArrow(emit_edges, "node bigint, root bigint")


def _find_tile_edges(
    batch: pa.RecordBatch, predicate: PairPredicate
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs that merge components.

    Each probe row (``asks``) is compared with the later candidate rows (``answers``) in its tile.
    """
    offsets = find_run_offsets(batch["tile"].to_numpy())
    is_probe, is_candidate = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("asks", "answers")
    )
    tile_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    _, root_indices = np.unique(batch["root"].to_numpy(), return_inverse=True)
    _, first_rows, labels = np.unique(
        tile_indices * len(tile_indices) + root_indices,
        return_index=True,
        return_inverse=True,
    )
    labels = first_rows[labels]

    # Process all tiles in lockstep, one probe row at a time, until each is connected or exhausted.
    pivots, ends = offsets[:-1], offsets[1:]
    while len(pivots):
        pivots, ends = pivots[is_probe[pivots]], ends[is_probe[pivots]]
        left = np.repeat(pivots, ends - pivots - 1)
        right = concat_ranges(pivots + 1, ends - pivots - 1)
        needs_comparison = is_candidate[right] & (labels[left] != labels[right])
        left = left[needs_comparison]
        right = right[needs_comparison]
        is_match = predicate(left, right)
        if is_match.any():
            merged_labels, first_matches = np.unique(
                labels[right[is_match]], return_index=True
            )
            yield left[is_match][first_matches], right[is_match][first_matches]
            label_map = np.arange(len(labels))
            label_map[merged_labels] = labels[left[is_match][first_matches]]
            labels = label_map[labels]
        label_changes = np.cumsum(labels != np.roll(labels, 1))
        has_multiple_components = (
            label_changes[ends - 1] > label_changes[np.minimum(pivots + 1, ends - 1)]
        )
        pivots = pivots[has_multiple_components] + 1
        ends = ends[has_multiple_components]
