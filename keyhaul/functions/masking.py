"""Pseudonyms that hide a text but keep equal texts equal."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def pseudonym(text: str | Column, secret: str) -> Column:
    """The HMAC-SHA-256 of ``text`` under ``secret`` in hexadecimal; NULL for NULL.

    Equal texts give equal pseudonyms of one length; without the secret a
    pseudonym can be neither computed nor tested against a guessed text.
    The secret can be read from the query plan, so keep plans and event logs private.
    """
    text = F.col(text) if isinstance(text, str) else text
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
