"""NumPy views of Arrow batches, and vectorized string hashing for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

HASH_BASE = 0x9E3779B97F4A7C15
# Long, regularly patterned words can collide under a polynomial hash modulo 2**64 for any base.
LONG_WORD = 64

IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``strings``, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each segment delimited by consecutive ``offsets``."""
    segment_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.bincount(segment_ids, values, len(offsets) - 1)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal ``values``."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``column`` to bound memory use."""
    for batch in batches:
        if batch.num_rows:
            boundaries = find_run_offsets(
                flatten_to_bytes(batch[column])[1][:-1] // target_bytes
            )
            for start, end in zip(boundaries[:-1], boundaries[1:]):
                yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``key`` to about ``target_bytes``, never splitting a key."""
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        key_starts = find_run_offsets(pending[key].to_numpy())[:-1]
        rows_per_batch = max(1, target_bytes * pending.num_rows // pending.nbytes)
        boundaries = key_starts[find_run_offsets(key_starts // rows_per_batch)[:-1]]
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            yield pending.slice(start, end - start)
        pending = pending.slice(boundaries[-1])
    if pending is not None:
        yield pending


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit ``values`` with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class KarpRabin:
    """Polynomial rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self.prefixes = np.zeros(len(values) + 1, np.uint64)
        powers = np.full(len(values), HASH_BASE, np.uint64).cumprod()
        np.cumsum(powers * values, out=self.prefixes[1:])
        self.inverses = np.full(len(values) + 1, pow(HASH_BASE, -1, 1 << 64), np.uint64)
        self.inverses[0] = 1
        self.inverses.cumprod(out=self.inverses)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.prefixes[ends] - self.prefixes[starts]) * self.inverses[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` values."""
        return (self.prefixes[width:] - self.prefixes[:-width]) * self.inverses[:-width]


def find_word_boundaries(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of the words in each text, and each text's offset into them."""
    is_boundary = np.ones(len(word_mask) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & word_mask)
    ends = np.flatnonzero(is_boundary[1:] & word_mask) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word in ``texts``, and the offsets that delimit the texts."""
    data, offsets = flatten_to_bytes(texts)
    starts, ends, word_offsets = find_word_boundaries(is_word_byte[data], offsets)
    lengths = (ends - starts).astype(np.uint64)
    hashes = mix_hash64(KarpRabin(data).between(starts, ends) + lengths)
    for i in np.flatnonzero(lengths > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes, word_offsets
