"""Stable tokens in place of client addresses."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_BYTES = 64  # of SHA-256


def keyed_token(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of ``text`` in hex: equal for equal texts, and of no use without ``secret``.

    The secret's key blocks are literals of the query, so its plans and event
    logs must be kept as safe as the secret.
    """
    if not secret:
        raise ValueError("the secret is empty")
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    key = key.ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(x ^ pad for x in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)
