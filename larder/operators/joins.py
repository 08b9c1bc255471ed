"""Joins between facts and dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    columns: Sequence[str] | Mapping[str, str],
) -> DataFrame:
    """Left-join dimension attributes onto a fact by one natural key.

    Unmatched fact rows stay with NULL attributes, NULL keys never match, and a
    dimension key that occurs twice multiplies its fact rows (the join is not
    silently deduplicated). ``columns`` lists attributes, or maps attribute to
    output name.

    No broadcast is forced. Spark broadcasts the dimension when its estimated
    size is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
    execution re-checks the measured size after the dimension's own shuffle and
    switches to a broadcast join only under its threshold; above it the join
    stays a sort-merge join whose skewed fact partitions are split.
    """
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    selected = dim.select(F.col(key), *[F.col(src).alias(dst) for src, dst in mapping.items()])
    return fact.join(selected, on=key, how="left")
