"""Latest-record deduplication of versioned feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "_ingested_at",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the most recently ingested whole row of every key.

    Rows are ranked by ``order`` descending, then by the ``tie_break`` columns
    (by default every other column in schema order), each descending with NULLs
    last, so the winner is the same on every run even when two versions share
    an ingestion time. NULL key values form one group, as in SQL ``PARTITION BY``.

    Written as ``row_number() = 1`` so that Spark applies a partial per-key
    limit before the shuffle: every map task sends at most one row per key, and
    a key that holds a large share of the input cannot overload one reducer.
    ``dropDuplicates`` would keep an arbitrary row and is not used.

    The window is also partitioned by a 64-bit hash of the key. It groups the
    same rows, but leads the sort with a well-spread number, so the sorter's
    prefix comparison settles almost every comparison even when ids share a
    long common prefix.
    """
    keys = list(keys)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c != order]
    ordering = [F.col(order).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]
    w = Window.partitionBy("_key_hash", *keys).orderBy(*ordering)
    ranked = df.withColumn("_key_hash", F.xxhash64(*keys)).withColumn("_version_rank", F.row_number().over(w))
    return ranked.where("_version_rank = 1").drop("_version_rank", "_key_hash")
