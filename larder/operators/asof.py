"""Joining events to the version of their key that was valid at the time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.config import ensure_checkpoint_dir


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    columns: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Give each event the ``columns`` of its key's latest version at or before the event.

    Every event stays exactly once; without such a version, or with a NULL key or time, the columns are
    NULL. ``version_time`` values must be unique within a key.

    Events and versions are sorted into one timeline, over which the last version seen is carried on.
    The timeline is cut into ranges of (key, time), so a key with very many events spans several tasks,
    and each range starts with the last version before it: one row per range is broadcast.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    known = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull())
    timeline = known.select(
        F.col(key).alias("key"),
        F.col(version_time).alias("at"),
        F.lit(None).cast("long").alias("spread"),  # before the events of the same time
        F.struct(F.col(key).alias("key"), *columns).alias("version"),
        F.lit(None).cast(events.schema).alias("event"),
    ).unionByName(
        events.select(
            F.col(key).alias("key"),
            F.col(event_time).alias("at"),
            F.xxhash64(*events.columns).alias("spread"),
            F.struct(*events.columns).alias("event"),
        ),
        allowMissingColumns=True,
    )
    order = [F.col(c).asc_nulls_first() for c in ("key", "at", "spread")]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = timeline.repartitionByRange(n, *order).withColumn("part", F.spark_partition_id()).checkpoint()

    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = ranged.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("event IS NOT NULL")
    last = ranged.where("version IS NOT NULL").groupBy("part").agg(F.max_by("version", F.struct("key", "at")).alias("carried"))
    ranges = spark.range(n).select(F.col("id").cast("int").alias("part")).join(last, "part", "left")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    carried = ranges.select("part", F.last("carried", ignorenulls=True).over(before).alias("carried"))
    joined = seen.join(F.broadcast(carried), "part").withColumn("version", F.coalesce("version", "carried"))
    valid = (F.col("version.key") == F.col("key")) & F.col("at").isNotNull()
    return joined.select("event.*", *[F.when(valid, F.col(f"version.{c}")).alias(c) for c in columns])
