"""HMAC-SHA256 signatures (RFC 2104), built on Spark's ``sha2``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, sha2, translate, unhex

_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C

# Matches a padded key as it appears in a query plan.
PADDED_KEY_PATTERN = rf"0x[0-9A-F]{{{2 * _BLOCK_BYTES}}}"


def hmac_sha256(payload: Column, key: str) -> Column:
    """Return the lowercase hex HMAC of the UTF-8 bytes of ``payload``."""
    key_bytes = key.encode()
    if len(key_bytes) > _BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    padded_key = key_bytes.ljust(_BLOCK_BYTES, b"\0")

    def digest(pad: int, message: Column) -> Column:
        return sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), message), 256)

    return digest(_OUTER_PAD, unhex(digest(_INNER_PAD, payload.cast("binary"))))


def has_valid_signature(payload: Column, signature: Column, *keys: str) -> Column:
    """Check ``signature`` (case-insensitive) against the HMAC of ``payload`` for any of ``keys``."""
    expected = [hmac_sha256(payload, key) for key in keys]
    return coalesce(
        translate(signature, "ABCDEF", "abcdef").isin(*expected), lit(False)
    )
