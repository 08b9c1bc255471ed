"""Surrogate keys.

A key is a stable 64-bit value derived from the natural key: the parts are joined
by a vertical bar (dates as ``yyyy-MM-dd``), hashed with MD5, and the first 15 hex
digits read as a non-negative long. Equal natural keys give equal keys on every
run and every engine that has MD5. A NULL part gives a NULL key. With 60 bits a
collision becomes likely near a billion rows, so models keep joining on natural
ids; the key is for consumers that want one integer column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def surrogate_key(*parts: Column | str) -> Column:
    """Stable 64-bit key of one or more natural-key columns."""
    joined: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            joined.append(F.lit("|"))
        joined.append(_as_text(part))
    text = joined[0] if len(joined) == 1 else F.concat(*joined)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast(T.LongType())
