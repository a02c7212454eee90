"""Array expressions that run in near-linear time in the length of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

SCAN_BLOCK = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per array element."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array from 0 to ``count`` - 1, which is empty if ``count`` is 0."""
    return F.slice(sequence(lit(0), count), 1, count)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of the int array ``values`` under ``combine``, with a leading 0.

    Appending to an array copies it, so blocks are scanned independently and then offset.
    """

    def scan(array: Column) -> Column:
        return aggregate(
            array,
            F.array(lit(0)),
            lambda acc, value: concat(
                acc, F.array(combine(element_at(acc, -1), value))
            ),
        )

    def scan_blocks(array: Column) -> Column:
        block_starts = sequence(lit(1), size(array) + 1, lit(SCAN_BLOCK))
        return transform(
            block_starts, lambda start: scan(F.slice(array, start, SCAN_BLOCK))
        )

    def apply_offsets(blocks: Column, offsets: Column) -> Column:
        def offset_block(block: Column, i: Column) -> Column:
            return transform(
                F.slice(block, 1, SCAN_BLOCK), lambda v: combine(offsets[i], v)
            )

        return flatten(transform(blocks, offset_block))

    def merge_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: element_at(block, -1))
        return bind_once(scan(totals), lambda offsets: apply_offsets(blocks, offsets))

    return bind_once(bind_once(values, scan_blocks), merge_blocks)


def cumulative_sums(values: Column) -> Column:
    return running(values, lambda total, value: total + value)
