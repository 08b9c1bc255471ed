"""Previous and next row of the same key, without one window partition per key.

``lag`` and ``lead`` over ``Window.partitionBy(key)`` put every row of a key in
one task, so a key holding a large share of the rows would overload it. Here
rows are range partitioned on (key, order), so a large key spans several
partitions; partition numbers are frozen with a checkpoint, neighbours are
taken with windows per partition, and the first and last row of each partition
get their neighbour from the adjacent partition through a broadcast of one row
per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.config import ensure_checkpoint_dir


def with_neighbours(
    df: DataFrame,
    key: str,
    order: str,
    cols: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_prev_<c>`` and ``_next_<c>`` for each of ``cols`` (and for ``key`` itself).

    Rows are ordered by (``key``, ``order``); the previous row of the first row
    of a key and the next row of its last row carry another key, so callers
    compare ``_prev_<key>`` / ``_next_<key>`` with ``key``. ``order`` values must
    be unique within a key.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    carried = [key, order, *[c for c in cols if c not in (key, order)]]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, F.col(key).asc_nulls_first(), F.col(order).asc_nulls_first())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_part").orderBy(F.col(key).asc_nulls_first(), F.col(order).asc_nulls_first())
    local = ranged.withColumns(
        {
            **{f"_lp_{c}": F.lag(c).over(within) for c in carried},
            **{f"_ln_{c}": F.lead(c).over(within) for c in carried},
            "_first_in_part": F.row_number().over(within) == 1,
            "_last_in_part": F.row_number().over(within) == F.count(F.lit(1)).over(Window.partitionBy("_part")),
        }
    )
    ordering = F.struct(F.col(key).isNotNull(), F.col(key), F.col(order).isNotNull(), F.col(order))
    row = F.struct(*[F.col(c) for c in carried])
    edges = ranged.groupBy("_part").agg(
        F.max_by(row, ordering).alias("_last_row"), F.min_by(row, ordering).alias("_first_row")
    )
    # One row per partition: the last row of the partition before, the first row of the one after.
    before = edges.select((F.col("_part") + 1).alias("_part"), F.col("_last_row").alias("_before"))
    after = edges.select((F.col("_part") - 1).alias("_part"), F.col("_first_row").alias("_after"))
    joined = local.join(F.broadcast(before), "_part", "left").join(F.broadcast(after), "_part", "left")
    out = joined.withColumns(
        {
            **{
                f"_prev_{c}": F.when(F.col("_first_in_part"), F.col(f"_before.{c}")).otherwise(F.col(f"_lp_{c}"))
                for c in carried
            },
            **{
                f"_next_{c}": F.when(F.col("_last_in_part"), F.col(f"_after.{c}")).otherwise(F.col(f"_ln_{c}"))
                for c in carried
            },
        }
    )
    helper = ["_part", "_first_in_part", "_last_in_part", "_before", "_after"]
    helper += [f"_lp_{c}" for c in carried] + [f"_ln_{c}" for c in carried]
    return out.drop(*helper)
