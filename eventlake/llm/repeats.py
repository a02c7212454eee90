"""Exact substring deduplication with suffix arrays (after Lee et al., 2022).

A suffix array over the whole corpus does not fit in one task, so the suffixes are partitioned
first. Every byte window has a minimizer, its substring with the smallest hash, and equal windows
have the same minimizer. Consecutive windows that share a minimizer form a piece (a super-k-mer).
Pieces whose minimizer occurs only once contain no repeats. The rest are partitioned by minimizer,
and the longest common prefixes (LCP) of adjacent suffixes identify the repeated windows. At most
two copies of each distinct piece are sorted, and the result applies to all copies. Hashes are used
only for partitioning: every removal is confirmed by the suffix sort.

A minimizer with too many pieces for one task is a hot key, and its pieces are never truncated.
They are partitioned by content and a salt, deduplicated within each task, and then repartitioned
by a longer minimizer, up to the full window length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    flatten,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from eventlake.llm.arrays import (
    KarpRabin,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    rebatch_by_key,
)
from eventlake.llm.corpus import (
    ROW_KEY,
    with_row_key,
    restore_columns,
    apply_bloom_filter,
)
from eventlake.llm.suffix_array import compute_lcp_array, suffix_array
from eventlake.operators.joins import null_safe_join
from eventlake.session import materialize

# Minimizer length at each recursion level, as a fraction of the window. Recursion stops once no hot
# keys remain. Each full-window level reduces the copies of a window by a factor of about 2,000.
MINIMIZER_LENGTH_RATIOS = (0.4, 0.93, 1.0, 1.0, 1.0, 1.0)
HOT_KEY_SALTS = 64
HOT_KEY_BUCKET_BITS = 11
MAX_BROADCAST_HOT_KEYS = 1 << 20
SCAN_CHUNK_BYTES = 1 << 17
SORT_BYTES = 1 << 18
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

# A string is a slice of a document's bytes, starting at byte offset ``origin``.
ROW_KEY_SCHEMA = "doc_id bigint, text_hash bigint"
PIECE_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, origin bigint, data binary, minimizer bigint, echo bigint"
)
MATCH_SCHEMA = f"{ROW_KEY_SCHEMA}, start bigint, end bigint, data binary"
RUN_COLUMNS = [*ROW_KEY, "start", "end"]
REMOVAL_SCHEMA = "kept binary, spans array<struct<start: bigint, end: bigint>>"


class Pieces(NamedTuple):
    """Byte ranges of pieces in a batch. Overlapping copies extend ``echoes`` bytes past the end."""

    minimizers: np.ndarray
    strings: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    echoes: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, max_pieces: int = 2000
) -> DataFrame:
    """Return ``docs`` with the remaining UTF-8 bytes (``kept``) and the removed ``spans``.

    A byte is removed if it lies in a substring of ``window`` bytes that also occurs at another
    position in any row, including its own. All occurrences are removed, so duplicate rows remove
    each other. Matches never cross rows, and null text is treated as empty. Spans are maximal, and
    may begin or end inside a multi-byte character. ``max_pieces`` limits the pieces per minimizer
    in one task and does not affect the result.

    Texts are never truncated, empty input gives empty output, and other columns are preserved.
    """
    rows = with_row_key(docs).withColumn("data", col("text").cast("binary"))
    strings = rows.select(*ROW_KEY, lit(0).cast("long").alias("origin"), "data")
    lengths = [max(1, round(ratio * window)) for ratio in MINIMIZER_LENGTH_RATIOS]
    runs = _find_repeated_runs(strings, window, lengths, max_pieces)
    runs_by_row = runs.groupBy(ROW_KEY).agg(
        collect_set(array("start", "end")).alias("runs")
    )

    @pandas_udf(REMOVAL_SCHEMA)
    def remove_ranges_udf(data: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_remove_ranges, data, runs), columns=["kept", "spans"])

    rows_with_runs = null_safe_join(rows, runs_by_row, ROW_KEY, "left")
    sorted_runs = flatten(array_sort(coalesce("runs", array())))
    result = rows_with_runs.withColumn(
        "removal", remove_ranges_udf("data", sorted_runs)
    )
    return restore_columns(result, docs, kept="removal.kept", spans="removal.spans")


def _remove_ranges(data: bytes, runs: np.ndarray) -> tuple[bytes, list[dict[str, int]]]:
    """Return ``data`` without ``runs`` (alternating starts and ends), and the merged spans."""
    if not len(runs):
        return data, []
    starts, max_ends = runs[0::2], np.maximum.accumulate(runs[1::2])
    is_span_start = np.append(True, starts[1:] > max_ends[:-1])
    starts, ends = (
        starts[is_span_start].tolist(),
        max_ends[np.roll(is_span_start, -1)].tolist(),
    )
    remaining = b"".join(
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    )
    return remaining, [{"start": start, "end": end} for start, end in zip(starts, ends)]


def _find_repeated_runs(
    strings: DataFrame, window: int, lengths: Sequence[int], max_pieces: int
) -> DataFrame:
    """Return the ``ROW_KEY``, ``start`` and ``end`` of byte ranges covered by repeated windows."""
    counts = (
        _extract_minimizers(strings, window, lengths[0]).groupBy("minimizer").count()
    )
    repeated_minimizers = materialize(counts.where("count > 1"), "minimizers")
    # Bloom filter false positives are harmless: they end up alone in their groups below.
    pieces = apply_bloom_filter(
        _extract_pieces(strings, window, lengths[0]), repeated_minimizers, ["minimizer"]
    )

    hot_keys = repeated_minimizers.where(col("count") > max_pieces)
    n_hot_keys = hot_keys.count() if len(lengths) > 1 else 0
    if not n_hot_keys:
        return _find_matches(pieces.withColumn("crowded", lit(False)), window).select(
            RUN_COLUMNS
        )
    if n_hot_keys <= MAX_BROADCAST_HOT_KEYS:
        hot_keys = broadcast(hot_keys)
    flagged = pieces.join(hot_keys, "minimizer", "left").withColumn(
        "crowded", isnotnull("count")
    )
    matches = materialize(_find_matches(flagged.drop("count"), window), "findings")
    deferred = matches.dropna(subset="data").select(
        *ROW_KEY, col("start").alias("origin"), "data"
    )
    runs = matches.where("data IS NULL").select(RUN_COLUMNS)
    return runs.unionByName(
        _find_repeated_runs(deferred, window, lengths[1:], max_pieces)
    )


def split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, window: int, minimizer_length: int
) -> Iterator[Pieces]:
    """Yield the pieces of the strings in ``data``, one chunk at a time."""
    # Windows that start in the last ``window - 1`` bytes of a string would cross into the next one.
    boundaries = np.union1d(offsets, offsets - window + 1)
    for base in range(0, len(data) - window + 1, SCAN_CHUNK_BYTES):
        hashes = KarpRabin(data[base : base + SCAN_CHUNK_BYTES + window - 1]).windows(
            minimizer_length
        )
        sort_keys = hashes & ~LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(sort_keys, window - minimizer_length + 1)
        chunk_boundaries = (
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(min_keys)]))
            ]
            - base
        )
        splits = np.union1d(find_run_offsets(min_keys), chunk_boundaries)
        minimizers = hashes[min_keys[splits[:-1]] & LOW_32_BITS_MASK].view(np.int64)
        starts = base + splits[:-1]
        ends = base + splits[1:] + window - 1
        string_ids = np.searchsorted(offsets, starts, "right") - 1
        valid = ends <= offsets[string_ids + 1]
        if valid.any():
            yield _collapse_periodic_pieces(
                data, minimizers[valid], string_ids[valid], starts[valid], ends[valid]
            )


def _collapse_periodic_pieces(
    data: np.ndarray,
    minimizers: np.ndarray,
    string_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Pieces:
    """Keep the first of a periodic run's identical pieces, recording the rest in ``echoes``."""
    steps = np.diff(starts)
    is_duplicate = (
        (np.diff(minimizers) == 0)
        & (np.diff(string_ids) == 0)
        & (np.diff(ends) == steps)
    )
    chunk = data[starts[0] : ends[-1]]
    for step in np.unique(steps[is_duplicate]):
        mismatches = lengths_to_offsets(chunk[step:] != chunk[:-step])
        indices = np.flatnonzero(is_duplicate & (steps == step))
        is_duplicate[indices] = (
            mismatches[ends[indices] - starts[0]]
            == mismatches[starts[indices] - starts[0]]
        )
    is_first = np.append(True, ~is_duplicate)
    is_last = np.append(~is_duplicate, True)
    extensions = ends[is_last] - ends[is_first]
    return Pieces(
        minimizers[is_first],
        string_ids[is_first],
        starts[is_first],
        ends[is_first],
        extensions,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_minimizers(
    strings: DataFrame, window: int, minimizer_length: int
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pieces in split_into_pieces(
                *flatten_to_bytes(batch["data"]), window, minimizer_length
            ):
                n_copies = 1 + (pieces.echoes > 0)
                yield pa.record_batch(
                    {"minimizer": np.repeat(pieces.minimizers, n_copies)}
                )

    return strings.select("data").mapInArrow(process_batches, "minimizer bigint")


def _extract_pieces(
    strings: DataFrame, window: int, minimizer_length: int
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["data"])
            raw_bytes, shifts = (
                data.tobytes(),
                batch["origin"].to_numpy() - offsets[:-1],
            )
            for pieces in split_into_pieces(data, offsets, window, minimizer_length):
                ranges = zip(pieces.starts.tolist(), pieces.ends.tolist())
                yield _build_keyed_batch(
                    batch,
                    pieces.strings,
                    origin=pieces.starts + shifts[pieces.strings],
                    data=pa.array(
                        [raw_bytes[start:end] for start, end in ranges], pa.binary()
                    ),
                    minimizer=pieces.minimizers,
                    echo=pieces.echoes,
                )

    return strings.mapInArrow(process_batches, PIECE_SCHEMA)


def _find_matches(pieces: DataFrame, window: int) -> DataFrame:
    """Return repeated ranges (null ``data``) and hot-key pieces deferred to the next level."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "lot", SORT_BYTES):
            yield from find_repeats_in_pieces(batch, window)

    salted_key = xxhash64("data", pmod(xxhash64(*ROW_KEY, "origin"), HOT_KEY_SALTS))
    keyed = pieces.withColumn(
        "lot", when(col("crowded"), salted_key).otherwise(col("minimizer"))
    )
    partitioned = keyed.repartition("lot").sortWithinPartitions("crowded", "lot")
    # Hot-key pieces are regrouped at the next level, so they can be split arbitrarily here.
    bucket = shiftright(monotonically_increasing_id(), HOT_KEY_BUCKET_BITS)
    bucketed = partitioned.withColumn(
        "lot", when(col("crowded"), bucket).otherwise(col("lot"))
    )
    return bucketed.mapInArrow(process_batches, MATCH_SCHEMA)


def find_repeats_in_pieces(
    batch: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort up to two copies of each distinct piece, and emit its repeats for every copy."""
    encoded = batch["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    origins = batch["origin"].to_numpy()
    extensions = batch["echo"].to_numpy()
    first_rows = np.unique(codes, return_index=True)[1]
    is_hot_key = batch["crowded"].to_numpy(zero_copy_only=False)[first_rows]
    group_ids = np.unique(
        batch["minimizer"].to_numpy()[first_rows], return_inverse=True
    )[1]
    shares_minimizer = (np.bincount(group_ids)[group_ids] > 1) & ~is_hot_key
    has_duplicate = np.bincount(codes, 1 + (extensions > 0)) > 1

    candidates = np.concatenate(
        [
            np.flatnonzero(shares_minimizer | has_duplicate),
            np.flatnonzero(has_duplicate),
        ]
    )
    if len(candidates):
        piece_ids, starts, ends = _find_repeated_ranges(
            *flatten_to_bytes(encoded.dictionary.take(candidates)), window
        )
        first_copy_ids = piece_ids[piece_ids < len(candidates) - has_duplicate.sum()]
        n_ranges = np.bincount(candidates[first_copy_ids], minlength=len(first_rows))
        range_ids = concat_ranges(lengths_to_offsets(n_ranges)[codes], n_ranges[codes])
        rows = np.repeat(np.arange(len(codes)), n_ranges[codes])
        start = origins[rows] + starts[range_ids]
        end = origins[rows] + ends[range_ids] + extensions[rows]
        yield _build_keyed_batch(
            batch, rows, start=start, end=end, data=pa.nulls(len(rows), pa.binary())
        )
    if len(rows := first_rows[is_hot_key]):
        end = pa.nulls(len(rows), pa.int64())
        yield _build_keyed_batch(
            batch, rows, start=origins[rows], end=end, data=batch["data"].take(rows)
        )


def _find_repeated_ranges(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece index, start and end of ranges whose windows match an adjacent suffix."""
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    suffixes = suffix_array(data, window, is_window_start)
    matches_next = compute_lcp_array(data, suffixes, window) == window
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes[:-1][matches_next]] = is_repeated[
        suffixes[1:][matches_next]
    ] = True
    positions = np.flatnonzero(is_repeated)
    if not len(positions):
        return positions, positions, positions
    piece_ids = np.searchsorted(offsets, positions, "right") - 1
    runs = find_run_offsets(positions - np.arange(len(positions)) + piece_ids)
    local_positions = positions - offsets[piece_ids]
    return (
        piece_ids[runs[:-1]],
        local_positions[runs[:-1]],
        local_positions[runs[1:] - 1] + window,
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch from the ``ROW_KEY`` of the selected rows and the given ``columns``."""
    return pa.record_batch(
        {**{name: batch[name].take(row_indices) for name in ROW_KEY}, **columns}
    )
