"""Static range asymmetric numeral systems (rANS; Duda, 2013), interleaved as in Giesen (2014).

A block's symbols are laid out in rows across ``LANES`` coders that share one stream of 32-bit
words. A checkpoint stores the coder states and the stream offset at the start of a span of rows,
plus the span's checksum, so each span can be decoded and verified independently. Encoding is
vectorized across blocks and decoding across spans, processing one row of each per step.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from eventlake.llm.arrays import lengths_to_offsets

LANES = 32
ROWS_PER_SPAN = 512
SYMBOLS_PER_SPAN = LANES * ROWS_PER_SPAN

# Normalized frequencies sum to 2**PRECISION_BITS.
PRECISION_BITS = 20
# Renormalization emits or reads one word to keep each state in [MIN_STATE, 2**63).
MIN_STATE = 1 << 31

WORD_DTYPE = np.dtype("<u4")
CHECKPOINT_DTYPE = np.dtype(
    [("states", "<u8", LANES), ("word", "<u4"), ("checksum", "<u4")]
)


class CorruptBlock(ValueError):
    """Raised when stored data fails an integrity check."""


class FrequencyTable:
    """Symbol frequencies shared by all blocks. A symbol's slot range is as wide as its frequency."""

    def __init__(self, widths: np.ndarray) -> None:
        self.widths = widths.astype(np.uint64)
        self.starts = np.cumsum(self.widths) - self.widths

    @classmethod
    def of(cls, symbols: np.ndarray) -> FrequencyTable:
        """Build a table with one slot per observed symbol and the rest by largest remainder."""
        counts = np.bincount(symbols)
        free_slots = (1 << PRECISION_BITS) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(
                f"A table has room for {1 << PRECISION_BITS} different symbols"
            )
        quotas, remainders = np.divmod(counts * free_slots, len(symbols))
        quotas[np.argsort(-remainders, kind="stable")[: free_slots - quotas.sum()]] += 1
        return cls(quotas + (counts > 0))

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        try:
            return cls(np.frombuffer(zlib.decompress(data), WORD_DTYPE))
        except zlib.error as error:
            raise CorruptBlock("The frequency table is damaged") from error

    def to_bytes(self) -> bytes:
        return zlib.compress(self.widths.astype(WORD_DTYPE).tobytes())


@dataclass(frozen=True)
class EncodedBlock:
    n_symbols: int
    checkpoints: np.ndarray
    words: np.ndarray

    def spans(self, start: int, end: int) -> EncodedBlock:
        """Return the spans in ``[start, end)`` as an independently decodable block."""
        n_symbols = (
            min(self.n_symbols, end * SYMBOLS_PER_SPAN) - start * SYMBOLS_PER_SPAN
        )
        return EncodedBlock(n_symbols, self.checkpoints[start:end], self.words)


def encode(blocks: Sequence[np.ndarray], table: FrequencyTable) -> list[EncodedBlock]:
    """Encode each block of symbols, from its last row to its first. Blocks must be non-empty."""
    n_rows = np.array([-(-len(symbols) // LANES) for symbols in blocks])
    row_offsets = lengths_to_offsets(n_rows)
    span_offsets = lengths_to_offsets(-(-n_rows // ROWS_PER_SPAN))
    padded = [np.pad(symbols, (0, -len(symbols) % LANES), "edge") for symbols in blocks]
    grid = np.concatenate(padded).astype(WORD_DTYPE, copy=False).reshape(-1, LANES)
    words = np.empty(grid.shape, WORD_DTYPE)
    is_emitted = np.empty(grid.shape, bool)
    checkpoints = np.zeros(span_offsets[-1], CHECKPOINT_DTYPE)

    order, active_counts = _order_by_length_desc(n_rows)
    states = np.full((len(blocks), LANES), MIN_STATE, np.uint64)
    for step in reversed(range(len(active_counts))):
        active_blocks = order[: active_counts[step]]
        rows = row_offsets[active_blocks] + step
        state = states[: len(active_blocks)]
        symbols = grid[rows].astype(np.intp)
        freqs = table.widths[symbols]
        words[rows], is_emitted[rows] = state, (
            needs_renorm := state >= freqs << (63 - PRECISION_BITS)
        )
        state >>= needs_renorm * np.uint64(32)
        quotients, remainders = np.divmod(state, freqs)
        state[:] = (quotients << PRECISION_BITS) + remainders + table.starts[symbols]
        if step % ROWS_PER_SPAN == 0:
            checkpoints["states"][
                span_offsets[active_blocks] + step // ROWS_PER_SPAN
            ] = state

    encoded = []
    for i, symbols in enumerate(blocks):
        rows = slice(*row_offsets[i : i + 2])
        block_checkpoints = checkpoints[span_offsets[i] : span_offsets[i + 1]]
        block_checkpoints["word"] = lengths_to_offsets(is_emitted[rows].sum(axis=1))[
            :-1:ROWS_PER_SPAN
        ]
        block_checkpoints["checksum"] = _span_checksums(
            grid[rows].ravel()[: len(symbols)]
        )
        encoded.append(
            EncodedBlock(len(symbols), block_checkpoints, words[rows][is_emitted[rows]])
        )
    return encoded


def decode(blocks: Sequence[EncodedBlock], table: FrequencyTable) -> list[np.ndarray]:
    """Decode each block into its symbols. Raises ``CorruptBlock`` if a span fails its checksum."""
    block_rows = [-(-block.n_symbols // LANES) for block in blocks]
    remaining_rows = np.concatenate(
        [np.arange(rows, 0, -ROWS_PER_SPAN) for rows in block_rows]
    )
    n_rows = np.minimum(remaining_rows, ROWS_PER_SPAN)
    order, active_counts = _order_by_length_desc(n_rows)
    row_offsets = lengths_to_offsets(n_rows)[order]
    states = np.concatenate([block.checkpoints["states"] for block in blocks])[order]
    word_offsets = lengths_to_offsets([len(block.words) for block in blocks])
    cursors = [
        offset + block.checkpoints["word"]
        for offset, block in zip(word_offsets, blocks)
    ]
    cursors = np.concatenate(cursors)[order]
    # Prepend one padding word so that each cursor points at the last word read.
    words = np.concatenate(
        [np.zeros(1, WORD_DTYPE), *[block.words for block in blocks]]
    )
    slot_to_symbol = np.repeat(
        np.arange(len(table.widths), dtype=WORD_DTYPE), table.widths.astype(np.intp)
    )

    grid = np.empty((n_rows.sum(), LANES), WORD_DTYPE)
    for step, n_active in enumerate(active_counts):
        state = states[:n_active]
        slots = state & ((1 << PRECISION_BITS) - 1)
        grid[row_offsets[:n_active] + step] = symbols = slot_to_symbol[
            slots.view(np.intp)
        ].astype(np.intp)
        state[:] = (
            table.widths[symbols] * (state >> PRECISION_BITS)
            + slots
            - table.starts[symbols]
        )
        needs_renorm = state < MIN_STATE
        read_positions = cursors[:n_active, None] + needs_renorm.cumsum(axis=1)
        np.copyto(
            state,
            state << 32 | words.take(read_positions, mode="clip"),
            where=needs_renorm,
        )
        cursors[:n_active] = read_positions[:, -1]

    starts = lengths_to_offsets(block_rows) * LANES
    decoded = [
        grid.ravel()[start : start + block.n_symbols]
        for start, block in zip(starts, blocks)
    ]
    for symbols, block in zip(decoded, blocks):
        if _span_checksums(symbols) != block.checkpoints["checksum"].tolist():
            raise CorruptBlock(
                "A span does not decode to the symbols that were written"
            )
    return decoded


def _order_by_length_desc(n_rows: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return indices sorted by descending length, and how many are still active at each step."""
    order = np.argsort(-n_rows, kind="stable")
    return order, np.searchsorted(-n_rows[order], -np.arange(n_rows.max())).tolist()


def _span_checksums(symbols: np.ndarray) -> list[int]:
    return [
        zlib.crc32(symbols[start : start + SYMBOLS_PER_SPAN])
        for start in range(0, len(symbols), SYMBOLS_PER_SPAN)
    ]
