"""Homomorphic multiset fingerprints of a text's paragraphs.

Each paragraph hashes to a vector of 256 lanes, each +1 or -1, and a fingerprint is the sum of those
vectors modulo 2**16. The sum is order-independent and can be updated incrementally: adding or
subtracting a paragraph's vector inserts or deletes it without reading the rest of the text. Because
the lanes are signs, the angle between two fingerprints also estimates the similarity of their
texts. The hash detects accidental changes; it is not cryptographically secure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    flatten,
    getbit,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    size,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from eventlake.llm.corpus import with_row_key, restore_columns
from eventlake.llm.expressions import bind_once

HASH_WORDS = 4
BITS_PER_WORD = 64
MODULUS = 1 << 16
HEX_DIGITS = 4


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed over each document's full text, however long.

    Rows are hashed independently, so duplicate rows get the same fingerprint. Null and empty texts
    get all-zero lanes. Empty input produces empty output, and other columns pass through.
    """
    return restore_columns(
        with_row_key(docs), docs, fingerprint=fingerprint(col("text"))
    )


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of ``text`` as an array of smallint lanes.

    Each non-empty line is a paragraph, and duplicates count once per occurrence. A text with no
    paragraphs, including null, has zero in every lane.
    """
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")

    def sum_signs(hashes: Column) -> Column:
        def compute_lane(bit: Column) -> Column:
            set_bit_count = aggregate(
                hashes, lit(0), lambda acc, h: acc + getbit(h, bit)
            )
            return _wrap_to_int16(2 * set_bit_count - size(hashes))

        return transform(lit(list(range(BITS_PER_WORD))), compute_lane)

    def compute_lanes(paragraph_array: Column) -> Column:
        def lanes_for_seed(seed: Column) -> Column:
            return bind_once(
                transform(paragraph_array, lambda p: xxhash64(seed, p)), sum_signs
            )

        return flatten(transform(lit(list(range(HASH_WORDS))), lanes_for_seed))

    return bind_once(paragraphs, compute_lanes)


def insert(lanes: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after inserting the text ``paragraphs`` anywhere as separate lines."""
    return zip_with(
        lanes, fingerprint(paragraphs), lambda a, b: _wrap_to_int16(a.cast("int") + b)
    )


def subtract_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after removing the lines of the text ``paragraphs``."""
    return zip_with(
        lanes, fingerprint(paragraphs), lambda a, b: _wrap_to_int16(a.cast("int") - b)
    )


def fingerprint_similarity(left_lanes: Column, right_lanes: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' paragraph counts, to about 0.06.

    Identical fingerprints score 1. An empty text scores 0 against any non-empty text.
    """

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    def cosine_similarity(left: Column, right: Column) -> Column:
        cosine = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
        clipped = least(greatest(cosine, lit(0.0)), lit(1.0))
        return when(left == right, 1.0).otherwise(clipped)

    return bind_once(
        left_lanes,
        lambda left: bind_once(
            right_lanes, lambda right: cosine_similarity(left, right)
        ),
    )


def fingerprint_to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as lowercase hex, four digits per lane."""
    digits = transform(
        lanes, lambda lane: lpad(F.hex(pmod(lane, MODULUS)), HEX_DIGITS, "0")
    )
    return lower(array_join(digits, ""))


def _wrap_to_int16(lane: Column) -> Column:
    return (pmod(lane + MODULUS // 2, MODULUS) - MODULUS // 2).cast("smallint")
