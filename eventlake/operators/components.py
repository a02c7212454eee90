"""Connected components of a graph with integer node IDs.

Each iteration links every node to its grandparent, then repartitions the edges by node and replaces
each partition's edges with stars centred on their smallest nodes. These are the large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), with
the latter extended to all edges in a partition. The edge count never grows, and a chain converges
in a number of iterations that is logarithmic in its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from eventlake.operators.joins import skew_safe_lookup, disable_broadcast
from eventlake.session import materialize

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges_df: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``(node, root)`` for every node except each component's root, its smallest node.

    ``edges_df`` must have two bigint columns. Direction, duplicates and self-loops are ignored.
    """
    src_col, dst_col = edges_df.columns
    links_df = edges_df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    # Contract before the first shuffle so that even high-degree nodes have few edges per partition.
    links_df = _contract_edges(
        links_df.filter(col("node") != col("root")), edges_in_memory
    )
    while True:
        links_df = materialize(
            _contract_edges(links_df.repartition("node"), edges_in_memory), "components"
        )
        if _is_star_forest(links_df):
            return links_df
        links_df = _link_to_grandparents(links_df)


def _link_to_grandparents(links_df: DataFrame) -> DataFrame:
    parents_df = links_df.groupBy(col("node").alias("_parent")).agg(
        F.min("root").alias("_above")
    )
    children_df = links_df.withColumnRenamed("root", "_parent")
    joined_df = skew_safe_lookup(children_df, disable_broadcast(parents_df), "_parent")
    return joined_df.select("node", coalesce("_above", "_parent").alias("root"))


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = array(
        struct(col("node").alias("id"), lit(True).alias("has_root")),
        struct(col("root").alias("id"), lit(False).alias("has_root")),
    )
    by_node = links_df.select(inline(endpoints)).groupBy("id")
    degrees_df = by_node.agg(
        count_if("has_root").alias("roots"), count("*").alias("edges")
    )
    return degrees_df.filter((col("roots") > 0) & (col("edges") > 1)).count() == 0


def _contract_edges(links_df: DataFrame, edges_in_memory: int) -> DataFrame:
    """Replace each partition's edges with stars, working in chunks to bound memory use."""

    # These functions are nested so that executors do not need this package installed.
    def build_stars(edges: np.ndarray) -> np.ndarray:
        ids, endpoints = np.unique(edges, return_inverse=True)
        endpoints = endpoints.reshape(edges.shape)
        root = np.arange(len(ids))
        while len(
            endpoints := endpoints[root[endpoints[:, 0]] != root[endpoints[:, 1]]]
        ):
            np.minimum.at(
                root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
            )
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
        return np.column_stack([ids, ids[root]])[root != np.arange(len(ids))]

    def to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"node": edges[:, 0], "root": edges[:, 1]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((0, 2), dtype=np.int64)]
        for batch in batches:
            buffer.append(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )
            if sum(map(len, buffer)) >= edges_in_memory:
                # Carry over the last node: its edges may continue in the next batch and must all
                # be contracted together.
                edges = np.concatenate(buffer)
                is_last_node = edges[:, 0] == edges[-1, 0]
                yield to_record_batch(build_stars(edges[~is_last_node]))
                buffer = [build_stars(edges[is_last_node])]
        yield to_record_batch(build_stars(np.concatenate(buffer)))

    # Sorting keeps the output deterministic when a task is retried after an executor is lost.
    sorted_df = links_df.sortWithinPartitions("node", "root")
    return sorted_df.mapInArrow(contract_partition, "node bigint, root bigint")
