"""Sales beside opening hours, to tell quiet hours from closed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import utc_hour

_MICROS_PER_DAY = 86_400_000_000
HOUR = ["store_id", "day_of_week", "hour_of_day"]


def open_minutes(spans: DataFrame) -> DataFrame:
    """Minutes of each store, weekday and hour that at least one opening span covers.

    Each span counts from where all spans that opened before it have closed, so that what is left of
    them does not overlap. Spans without an end, or that close no later than they open, cover nothing.
    """
    earlier = (
        Window.partitionBy("store_id", "day_of_week")
        .orderBy("opens_minute", "closes_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    real = spans.where(F.col("closes_minute") > F.col("opens_minute"))
    begins = F.greatest("opens_minute", F.max("closes_minute").over(earlier))  # greatest() passes over NULL
    apart = real.withColumn("begins", begins).where(F.col("begins") < F.col("closes_minute"))
    hours = F.sequence(F.floor(F.col("begins") / 60), F.floor((F.col("closes_minute") - 1) / 60))
    cut = apart.withColumn("hour_of_day", F.explode(hours))
    within = F.least("closes_minute", (F.col("hour_of_day") + 1) * 60) - F.greatest("begins", F.col("hour_of_day") * 60)
    return cut.groupBy(*HOUR).agg(F.sum(within).alias("open_minutes"))


def store_quiet_hours(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """In-store baskets and revenue of every store, weekday and hour, beside the minutes it is open.

    Weekdays (Sunday is 1) and hours are UTC. Every store with opening hours has all 168 hours; sales in
    closed hours are kept.
    """
    stores = spans.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    days = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(7).cast("long")))
    hours = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long")))
    grid = stores.withColumn("day_of_week", days).withColumn("hour_of_day", hours)

    day = F.floor(F.unix_micros("transaction_timestamp") / _MICROS_PER_DAY)
    weekday = (F.pmod(day + 4, F.lit(7)) + 1).cast("long")  # the epoch began on a Thursday
    placed = lines.where(F.col("channel") == "in_store").withColumns(
        {"day_of_week": weekday, "hour_of_day": utc_hour("transaction_timestamp")}
    )
    sold = placed.groupBy(*HOUR).agg(
        F.count_distinct("transaction_id").alias("baskets"), F.sum("total_amount").cast("decimal(38,2)").alias("revenue")
    )
    joined = grid.join(open_minutes(spans), HOUR, "left").join(sold, HOUR, "left")
    return joined.na.fill(0, ["open_minutes", "baskets"]).withColumn(
        "revenue", F.coalesce("revenue", F.lit(0).cast("decimal(38,2)"))
    )
