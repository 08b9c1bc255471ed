"""Exact global ranks without funnelling all rows through one task.

A window without ``PARTITION BY`` sorts the whole table in a single task. Here
the distinct values are counted (a partially aggregated shuffle) and cut into
buckets at approximate quantiles of the values. A value's rank is the number of
rows in all lower buckets plus a running count inside its own bucket. Bucket
boundaries only balance the work, so approximation there never changes a rank.
The one broadcast holds one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_below(df: DataFrame, value: str, name: str, descending: bool = False, buckets: int = 64) -> DataFrame:
    """Add ``name`` = 1 + number of rows whose ``value`` comes strictly before this row's.

    Ascending by default (rank 1 is the smallest value), or descending; ties
    share a rank. Rows with a NULL value get a NULL rank.
    """
    return rank_columns(df, {name: (value, descending)}, buckets)


def rank_columns(df: DataFrame, ranks: dict[str, tuple[str, bool]], buckets: int = 64) -> DataFrame:
    """Add several ranks at once: ``{name: (value column, descending)}``.

    The bucket boundaries of every measure come from one aggregation pass; at
    most ``buckets - 1`` values per measure reach the driver, whatever the data
    size.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    sort_keys = {name: (-F.col(v)) if desc else F.col(v) for name, (v, desc) in ranks.items()}
    found = df.agg(*[F.percentile_approx(k, fractions, 1000).alias(n) for n, k in sort_keys.items()]).first()
    out = df
    for name, (value, _) in ranks.items():
        out = _attach_rank(out, F.col(value).isNotNull(), sort_keys[name], found[name] or [], name)
    return out


def _attach_rank(df: DataFrame, present: "F.Column", sort_key: "F.Column", bounds: list, name: str) -> DataFrame:
    hist = df.where(present).groupBy(sort_key.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    boundary_array = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<long>")
    bucketed = hist.withColumn("_bucket", F.size(F.filter(boundary_array, lambda b: b < F.col("_v"))))
    within = Window.partitionBy("_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    sizes = bucketed.groupBy("_bucket").agg(F.sum("_n").alias("_size"))
    lower = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(lower), F.lit(0)).alias("_offset"))
    ranks = local.join(F.broadcast(offsets), "_bucket").select(
        "_v", (F.col("_offset") + F.col("_before") + F.lit(1)).cast("long").alias(name)
    )
    return df.join(ranks, sort_key == F.col("_v"), "left").drop("_v")
