"""Basket analytics: sizes, product affinity and basket value quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import exact_ratio, normalize_upper
from larder.operators import latest_per_key


def baskets(lines: DataFrame) -> DataFrame:
    """One row per transaction: its number of lines and its value."""
    return lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines_per_basket"),
        F.sum("total_amount").alias("basket_value"),
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Baskets per number of lines, their share and mean value."""
    per_size = baskets(lines).groupBy("lines_per_basket").agg(
        F.count(F.lit(1)).cast("long").alias("baskets"), F.sum("basket_value").alias("_value")
    )
    with_total = per_size.withColumn("_all", per_size.agg(F.sum("baskets")).scalar())
    return with_total.select(
        "lines_per_basket",
        "baskets",
        exact_ratio("baskets", "_all", times=100, digits=2, num_scale=0, den_scale=0).alias("share_pct"),
        exact_ratio("_value", "baskets", times=1, digits=2, den_scale=0).alias("avg_basket_value"),
    )


def product_pair_affinity(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_baskets`` baskets, with support,
    confidence and lift.

    A pair can only reach the threshold if both products do, so products below
    it are removed before the self-join on the basket id (the a-priori
    property); this prunes exactly and shrinks the pair expansion. Pair counts
    are partially aggregated before their shuffle.
    """
    items = lines.where(F.col("product_id").isNotNull()).select("transaction_id", "product_id").distinct()
    n_baskets = F.col("_n_baskets")
    item_counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = item_counts.where(F.col("n") >= min_baskets)
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("transaction_id", F.col("product_id").alias("product_a"))
    b = kept.select("transaction_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "transaction_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).cast("long").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    na = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    nb = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    scored = (
        pairs.join(na, "product_a")
        .join(nb, "product_b")
        .withColumn("_n_baskets", items.agg(F.count_distinct("transaction_id")).scalar())
    )
    n_ab = F.col("baskets").cast("double")
    total = n_baskets.cast("double")
    return scored.select(
        "product_a",
        "product_b",
        "baskets",
        (n_ab / total).alias("support"),
        (n_ab / F.col("n_a")).alias("confidence_ab"),
        (n_ab / F.col("n_b")).alias("confidence_ba"),
        (n_ab * total / (F.col("n_a").cast("double") * F.col("n_b").cast("double"))).alias("lift"),
    )


def store_regions(raw_stores: DataFrame) -> DataFrame:
    """Cleaned region of the latest delivery of every store id."""
    latest = latest_per_key(raw_stores.where(F.col("store_id").isNotNull()), ["store_id"])
    return latest.select("store_id", normalize_upper("region").alias("region"))


def approx_basket_value_quantiles(lines: DataFrame, raw_stores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile basket value per store region.

    Quantile summaries are built per task and merged, so a large region never
    needs its values gathered in one place; ``accuracy`` bounds the rank error
    at ``1 / accuracy`` of the region's baskets.
    """
    per_basket = lines.groupBy("transaction_id").agg(
        F.sum("total_amount").alias("basket_value"), F.max("store_id").alias("store_id")
    )
    with_region = per_basket.join(store_regions(raw_stores), "store_id", "left")
    agg = with_region.groupBy("region").agg(
        F.count(F.lit(1)).cast("long").alias("baskets"),
        F.percentile_approx(F.col("basket_value").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("region", "baskets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def basket_channel_switching(lines: DataFrame) -> DataFrame:
    """Customers whose main channel differs from that of the calendar month just before.

    The main channel of a month is the one with most baskets, on a tie the first by name.
    """
    known = lines.where("customer_id <> '' AND transaction_date IS NOT NULL AND channel IS NOT NULL")
    used = known.groupBy("customer_id", F.trunc("transaction_date", "month").alias("month"), "channel").agg(
        F.count_distinct("transaction_id").cast("long").alias("baskets")
    )
    main = used.groupBy("customer_id", "month").agg(
        F.min(F.struct((-F.col("baskets")).alias("fewer"), "channel", "baskets")).alias("main")
    )
    months = Window.partitionBy("customer_id").orderBy("month")
    paired = main.withColumns({"before": F.lag("main").over(months), "earlier": F.lag("month").over(months)})
    return paired.where(
        (F.add_months("earlier", 1) == F.col("month")) & (F.col("before.channel") != F.col("main.channel"))
    ).select(
        "customer_id",
        "month",
        F.col("before.channel").alias("from_channel"),
        F.col("main.channel").alias("to_channel"),
        F.col("before.baskets").alias("from_baskets"),
        F.col("main.baskets").alias("to_baskets"),
    )
