"""Deduplication of repeated runs of lines using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk ends at each strict local maximum.
A boundary therefore depends on only four lines: a passage is chunked the same way wherever it
appears, and inserting a line affects only the adjacent chunks. Chunks average about three lines and
have at least two, unless the whole text is a single line.

Exact duplicate chunks are removed first. However, a short passage may contain no boundary, and the
ends of a long one share their chunks with unrelated lines. The remaining lines are therefore
compared in sliding windows of two non-blank lines, which extends each removal to the full passage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventlake.llm.corpus import (
    ROW_KEY,
    with_row_key,
    restore_columns,
    apply_bloom_filter,
)
from eventlake.llm.expressions import bind_once, index_range
from eventlake.operators.joins import skew_safe_lookup, null_safe_join
from eventlake.session import materialize, union_all

TWO_NONBLANK_LINES_PATTERN = r"\S[^\S\n]*+\n\s*+\S"


def remove_repeated_chunks(docs: DataFrame, extend: bool = True) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and add ``n_chunks`` and ``n_removed``.

    A run has at least two non-blank lines. Among byte-identical runs only the first is kept: the
    earliest one in the document with the smallest id, nulls last. The first occurrence of a line is
    never removed. Chunks are counted after splitting them at the boundaries of removed ranges. A
    text with all chunks removed becomes empty, and a null text stays null. Rows with the same id
    and text count as one document, so they get the same result and do not deduplicate each other.
    ``n_chunk_lines`` counts the lines removed as whole chunks, and ``n_window_lines`` the
    additional lines removed by the sliding-window pass when ``extend`` is set.

    Long texts are not truncated, empty input produces empty output, and other columns are preserved.
    """
    keyed_df = with_row_key(docs, has_text=col("text").isNotNull())
    duplicates_df = (
        _find_duplicate_lines(keyed_df, extend)
        .groupBy(ROW_KEY)
        .agg(
            collect_set("line").alias("removed"),
            size(collect_set(when(col("in_chunk"), col("line")))).alias("in_chunks"),
        )
    )
    marked_df = null_safe_join(keyed_df, duplicates_df, ROW_KEY, "left").fillna(
        0, "in_chunks"
    )
    marked_df = marked_df.withColumn("removed", coalesce("removed", array()))
    lines = split("text", "\n")

    removed_ends = transform("removed", lambda line: line + 1)
    boundaries = concat(
        array_except("removed", removed_ends), array_except(removed_ends, "removed")
    )
    marked_df = marked_df.withColumn(
        "ends",
        array_union(bind_once(lines, _chunk_end_offsets), array_remove(boundaries, 0)),
    )

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = array_except(index_range(size(all_lines)), "removed")
        return array_join(
            transform(remaining_indices, lambda index: all_lines[index]), "\n"
        )

    text = when(size("removed") == 0, col("text")).otherwise(
        bind_once(lines, join_remaining_lines)
    )
    return restore_columns(
        marked_df,
        docs,
        text=when(col("has_text"), text),
        n_chunks=size("ends").cast("long"),
        n_removed=size(array_intersect("ends", removed_ends)).cast("long"),
        n_chunk_lines=col("in_chunks").cast("long"),
        n_window_lines=(size("removed") - col("in_chunks")).cast("long"),
    )


def chunks(text: Column) -> Column:
    """Split ``text`` into content-defined chunks. Joining them with newlines restores the text."""
    return bind_once(split(text, "\n"), _chunk_runs)["run"]


def _build_run(lines: Column, start: Column, end: Column) -> Column:
    run_text = array_join(F.slice(lines, start + 1, end - start), "\n")
    return struct(start.alias("start"), end.alias("end"), run_text.alias("run"))


def _chunk_runs(lines: Column) -> Column:
    def split_at_offsets(ends: Column) -> Column:
        return transform(
            ends,
            lambda end, i: _build_run(lines, coalesce(get(ends, i - 1), lit(0)), end),
        )

    return bind_once(_chunk_end_offsets(lines), split_at_offsets)


def _window_runs(lines: Column) -> Column:
    """Return sliding windows of two non-blank lines, including any blank lines between them."""

    def build_windows(nonblank_indices: Column) -> Column:
        last_indices = F.slice(nonblank_indices, 2, size(nonblank_indices))
        return transform(
            last_indices,
            lambda last, i: _build_run(lines, nonblank_indices[i], last + 1),
        )

    return bind_once(
        F.filter(index_range(size(lines)), lambda i: lines[i].rlike(r"\S")),
        build_windows,
    )


def _chunk_end_offsets(lines: Column) -> Column:
    """Return the exclusive end offset of each chunk, in lines."""

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        # Cyclic polynomial hash (buzhash) over two lines: rotate the previous hash by one bit.
        def combine_with_previous(current_hash: Column, i: Column) -> Column:
            previous_hash = coalesce(get(line_hashes, i - 1), lit(0).cast("long"))
            rotated = shiftleft(previous_hash, 1).bitwiseOR(
                shiftrightunsigned(previous_hash, 63)
            )
            return rotated.bitwiseXOR(current_hash)

        return transform(line_hashes, combine_with_previous)

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            is_local_max = (hashes[i] > get(hashes, i - 1)) & (
                hashes[i] > get(hashes, i + 1)
            )
            return is_local_max & (i < size(hashes) - 2)

        boundary_indices = F.filter(index_range(size(hashes)), is_boundary)
        return concat(transform(boundary_indices, lambda i: i + 1), array(size(hashes)))

    return bind_once(
        bind_once(
            transform(lines, lambda line: xxhash64(line)), compute_rolling_hashes
        ),
        find_boundaries,
    )


def _find_duplicate_lines(keyed_df: DataFrame, extend: bool) -> DataFrame:
    """Return the row key, ``line`` index and ``in_chunk`` flag of each line to remove."""

    def explode_runs(split_fn: Callable[[Column], Column]) -> DataFrame:
        runs_df = keyed_df.select(
            *ROW_KEY, inline(bind_once(split("text", "\n"), split_fn))
        )
        return runs_df.withColumn("fingerprint", xxhash64("run"))

    chunks_df = explode_runs(_chunk_runs).filter(
        col("run").rlike(TWO_NONBLANK_LINES_PATTERN)
    )
    removed_df = materialize(
        _find_later_occurrences(chunks_df, chunks_df).withColumn("in_chunk", lit(True)),
        "lines",
    )
    if not extend:
        return removed_df
    windows_df = explode_runs(_window_runs)
    endpoint_line = explode(array("start", col("end") - 1)).alias("line")
    endpoints_df = windows_df.select(*ROW_KEY, "start", "fingerprint", endpoint_line)
    remaining_df = null_safe_join(
        endpoints_df, removed_df, [*ROW_KEY, "line"], "left_anti"
    ).drop("line")
    return union_all(
        [removed_df, _find_later_occurrences(windows_df, remaining_df.distinct())]
    )


def _find_later_occurrences(runs_df: DataFrame, eligible_df: DataFrame) -> DataFrame:
    """Return the lines of non-first occurrences of runs whose fingerprint repeats in ``eligible_df``."""
    # Shuffle only fingerprints for the full corpus, and run text only for repeated fingerprints.
    repeated_df = (
        eligible_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    repeated_df = materialize(repeated_df, "chunk-fingerprints")
    prefiltered_df = apply_bloom_filter(runs_df, repeated_df, ["fingerprint"])
    candidates_df = materialize(
        skew_safe_lookup(prefiltered_df, repeated_df, "fingerprint", "left_semi"),
        "chunks",
    )

    position = struct(col("doc_id").isNull().alias("no_id"), *ROW_KEY, "start", "end")
    first_seen_df = candidates_df.groupBy("fingerprint", "run").agg(
        F.min(position).alias("first")
    )
    duplicates_df = skew_safe_lookup(
        candidates_df, first_seen_df, ["fingerprint", "run"], "inner"
    )
    duplicates_df = duplicates_df.filter(position != col("first"))

    # A duplicate can overlap the first occurrence (e.g. three identical lines), which must stay intact.
    is_same_doc = struct(*ROW_KEY) == struct(
        *[col("first")[k].alias(k) for k in ROW_KEY]
    )
    start = greatest("start", when(is_same_doc, col("first.end")))
    return duplicates_df.select(
        *ROW_KEY, explode(sequence(start, col("end") - 1)).alias("line")
    )
