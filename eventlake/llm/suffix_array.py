"""Two-stage suffix array construction (Itoh and Tanaka, 1999) and LCP arrays, local to one task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from eventlake.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets


def suffix_array(
    data: np.ndarray, depth: int, mask: np.ndarray | None = None
) -> np.ndarray:
    """Return suffix start positions sorted by their first ``depth`` bytes, filtered by ``mask`` if given.

    Only S-type suffixes (those smaller than their successors) are sorted by comparison. They are
    placed at the end of the bucket for their first byte. L-type suffixes are then induced: an
    ascending scan of the buckets visits their successors first and in sorted order, so each one
    takes the next free slot in its own bucket.
    """
    if not len(data):
        return np.empty(0, np.int64)
    is_s_type = _classify_s_type_suffixes(data)
    mask = np.ones(len(data), bool) if mask is None else mask
    is_required = _include_inducing_suffixes(mask, is_s_type)
    s_suffixes = np.flatnonzero(is_required & is_s_type)
    is_induced = is_required & ~is_s_type
    prefixes = sliding_window_view(np.pad(data, (0, depth)), depth)[s_suffixes].view(
        f"V{depth}"
    )
    s_suffixes = s_suffixes[np.argsort(prefixes.ravel(), kind="stable")]

    bounds = lengths_to_offsets(np.bincount(data[is_required], minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    order = np.empty(bounds[-1], np.int64)
    order[
        np.arange(len(s_suffixes))
        + (bounds[1:] - np.cumsum(s_counts))[data[s_suffixes]]
    ] = s_suffixes

    bucket_heads = bounds[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        suffixes = successors[successors > 0] - 1
        suffixes = suffixes[is_induced[suffixes]]
        suffixes = suffixes[np.argsort(data[suffixes], kind="stable")]
        buckets = data[suffixes]
        counts = np.bincount(buckets, minlength=256)
        order[
            np.arange(len(suffixes))
            + (bucket_heads - lengths_to_offsets(counts)[:-1])[buckets]
        ] = suffixes
        bucket_heads[:] += counts

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bounds)):
        cursor = bounds[byte]
        # A run of this byte induces suffixes into the bucket currently being scanned.
        while cursor < bucket_heads[byte]:
            start, cursor = cursor, bucket_heads[byte]
            induce(order[start:cursor])
        induce(order[cursor : bounds[byte + 1]])
    return order[mask[order]]


def compute_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of adjacent suffixes in ``order``, capped at ``depth``."""
    prefixes = sliding_window_view(np.pad(data, (0, depth + 1)), depth + 1)[order]
    is_mismatch = prefixes[:-1] != prefixes[1:]
    is_mismatch[:, depth] = True
    return np.minimum(
        is_mismatch.argmax(axis=1), len(data) - np.maximum(order[:-1], order[1:])
    )


def _include_inducing_suffixes(mask: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend ``mask`` with the successors needed to induce each suffix, up to the first S-type one."""
    starts = np.flatnonzero(mask[:-1] & ~mask[1:] & ~is_s_type[:-1]) + 1
    stops = np.append(np.flatnonzero(is_s_type | mask), len(mask) - 1)
    is_required = mask.copy()
    is_required[
        concat_ranges(starts, stops[np.searchsorted(stops, starts)] + 1 - starts)
    ] = True
    return is_required


def _classify_s_type_suffixes(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal bytes shares one type; the last run is L-type."""
    offsets = find_run_offsets(data)
    values = data[offsets[:-1]]
    return np.repeat(np.append(values[:-1] < values[1:], False), np.diff(offsets))
