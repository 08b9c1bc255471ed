"""Stock analytics over the snapshot fact and silver stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import consecutive_runs
from larder.plans.reports import latest_snapshot


def days_of_stock_cover(inventory: DataFrame, lines: DataFrame, window_days: int = 28) -> DataFrame:
    """Days of stock left at the latest snapshot, at the last ``window_days`` days' sales rate.

    The latest date is a scalar subquery, so the sales filter is a plain range
    predicate; sales are aggregated per store and product before the join.
    """
    latest = inventory.agg(F.max("snapshot_date")).scalar()
    on_hand = inventory.where(F.col("snapshot_date") == latest).select("store_id", "product_id", "stock_on_hand")
    recent = lines.where(
        (F.col("transaction_date") >= F.date_sub(latest, window_days - 1)) & (F.col("transaction_date") <= latest)
    )
    units = recent.groupBy("store_id", "product_id").agg(F.sum("quantity").cast("long").alias("units_28d"))
    joined = on_hand.join(units, ["store_id", "product_id"], "left").withColumn(
        "units_28d", F.coalesce("units_28d", F.lit(0).cast("long"))
    )
    avg_daily = F.col("units_28d").cast("double") / F.lit(float(window_days))
    return joined.select(
        "store_id",
        "product_id",
        "stock_on_hand",
        "units_28d",
        avg_daily.alias("avg_daily_units"),
        F.when(F.col("units_28d") != 0, F.col("stock_on_hand").cast("double") / avg_daily).alias("days_of_cover"),
    )


def stockout_streaks(inventory_fact: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a store-product was out of stock."""
    latest = inventory_fact.agg(F.max("snapshot_date")).scalar()
    out = inventory_fact.where(
        F.col("snapshot_date").isNotNull() & (F.col("inventory_status") == "stockout")
    ).select("store_id", "product_id", "snapshot_date").distinct()
    runs = consecutive_runs(out, ["store_id", "product_id"], "snapshot_date")
    return runs.select(
        "store_id",
        "product_id",
        F.col("run_start").alias("streak_start"),
        F.col("run_end").alias("streak_end"),
        (F.datediff("run_end", "run_start") + 1).cast("int").alias("days"),
        (F.col("run_end") == latest).alias("ongoing"),
    )


def inventory_valuation(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock on hand per store at the latest snapshot, valued at cost and at list price."""
    held = latest_snapshot(inventory).where(F.col("stock_on_hand") > 0)
    priced = held.join(products.select("product_id", "unit_cost", "list_price"), "product_id", "left")
    qty = F.col("stock_on_hand").cast("decimal(20,0)")
    return priced.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.sum("stock_on_hand").cast("long").alias("units"),
        F.sum(qty * F.col("unit_cost")).cast("decimal(38,2)").alias("cost_value"),
        F.sum(qty * F.col("list_price")).cast("decimal(38,2)").alias("retail_value"),
        F.count_if(F.col("unit_cost").isNull()).cast("long").alias("pairs_without_cost"),
    )


def stock_turnover_by_category(stock: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold over average stock per first-level category and month.

    Average stock is all stock counted in the month over the number of days with a count. Products without
    a record or a category form one NULL group. Turnover is NULL unless the average is above zero.
    """
    categories = products.select("product_id", "category_l1")

    def monthly(rows: DataFrame, day: str, *totals: "F.Column") -> DataFrame:
        return rows.join(categories, "product_id", "left").groupBy("category_l1", F.trunc(day, "month").alias("month")).agg(*totals)

    counted = stock.where("snapshot_date IS NOT NULL AND stock_on_hand IS NOT NULL")
    average = F.sum("stock_on_hand").cast("double") / F.count_distinct("snapshot_date")
    held = monthly(counted, "snapshot_date", average.alias("avg_stock"))
    sold = monthly(lines, "transaction_date", F.sum("quantity").alias("sold")).toDF("category", "sale_month", "sold")
    same = held["category_l1"].eqNullSafe(sold["category"]) & (held["month"] == sold["sale_month"])
    units = F.coalesce("sold", F.lit(0)).cast("long")
    return held.join(sold, same, "left").select(
        "category_l1",
        "month",
        units.alias("units_sold"),
        "avg_stock",
        F.when(F.col("avg_stock") > 0, units / F.col("avg_stock")).alias("turnover"),
    )
