"""Gold models: the star schema (four dimensions, three facts).

Facts carry natural ids and are built from silver, not from the gold
dimensions. Each function returns a lazy DataFrame; storing (partitioning by
day, ordering rows within a day) is done by :mod:`larder.sources.sinks`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import DEFAULT_AS_OF, DEFAULT_RUN_TS
from larder.functions import (
    customer_segment,
    date_labels,
    day_of_week,
    days_between,
    exact_ratio,
    hierarchy_path,
    inventory_status,
    is_weekend,
    line_profit,
    sunday_week,
    surrogate_key,
    utc_hour,
)
from larder.operators import (
    attach_metrics,
    date_spine,
    enrich,
    first_last,
    mean_money,
    ratio_of_sums,
    share_of_rows,
    stamp_run,
)
from larder.sources.sinks import by_day

# Storage layout of each gold table: (date partition column or None, row order).
LAYOUTS: dict[str, tuple[str | None, tuple[str, ...]]] = {
    "dim_customer": (None, ("customer_id", "loyalty_tier")),
    "dim_product": (None, ("category_l1", "brand")),
    "dim_store": (None, ("region", "country_code")),
    "dim_date": (None, ()),
    "fct_sales": ("transaction_date", ("store_id", "product_id")),
    "fct_daily_sales": ("transaction_date", ("store_region", "store_id")),
    "fct_inventory": ("snapshot_date", ("store_id", "product_id")),
}


# Tables whose models already place each day's rows together.
PLACED = {"fct_sales"}


def identified(lines: DataFrame) -> DataFrame:
    """Lines of identified buyers: guests have a NULL or empty customer id."""
    c = F.col("customer_id")
    return lines.where(c.isNotNull() & (c != ""))


def customer_lifetime_metrics(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per identified customer: orders, revenue, mean line value, dates, recency, online share.

    One aggregation keyed by customer; the one exact distinct count is planned
    by Spark as a partial aggregation on (customer, transaction) before the
    shuffle, so a very active customer does not reach a reducer row by row.
    Means and shares are per line, not per order.
    """
    agg = identified(lines).groupBy("customer_id").agg(
        F.count_distinct("transaction_id").cast("long").alias("lifetime_orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("lifetime_revenue"),
        mean_money("total_amount").alias("avg_order_value"),
        *first_last("transaction_date", "first_purchase_date", "last_purchase_date"),
        share_of_rows(F.col("channel") == "online", digits=1).alias("online_pct"),
    )
    return agg.withColumn("days_since_last_purchase", days_between(as_of, "last_purchase_date")).select(
        "customer_id",
        "lifetime_orders",
        "lifetime_revenue",
        "avg_order_value",
        "first_purchase_date",
        "last_purchase_date",
        "days_since_last_purchase",
        "online_pct",
    )


# Metrics of customers without purchases: no orders or revenue, recency 9999.
NON_BUYER_DEFAULTS = {
    "lifetime_orders": 0,
    "lifetime_revenue": 0,
    "avg_order_value": 0,
    "days_since_last_purchase": 9999,
    "online_pct": 0,
}


def dim_customer(
    customers: DataFrame,
    lines: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Current customers with lifetime metrics and a fixed-threshold segment.

    Metrics are aggregated before the join. Non-buyers get zero orders and
    revenue, recency 9999 and NULL purchase dates; buyers absent from the
    customer feed do not appear.
    """
    metrics = customer_lifetime_metrics(lines, as_of)
    joined = attach_metrics(customers, metrics, "customer_id", NON_BUYER_DEFAULTS)
    return joined.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "city",
        "country_code",
        "loyalty_tier",
        "signup_date",
        "is_active",
        "activity_status",
        "days_since_signup",
        "lifetime_orders",
        "lifetime_revenue",
        "avg_order_value",
        "first_purchase_date",
        "last_purchase_date",
        "days_since_last_purchase",
        "online_pct",
        customer_segment("lifetime_revenue", "lifetime_orders", "days_since_last_purchase").alias("customer_segment"),
        F.lit(run_ts).alias("_updated_at"),
    )


def dim_product(products: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every current product, inactive ones included, with key and category path."""
    return products.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "product_name",
        "category_l1",
        "category_l2",
        "category_l3",
        hierarchy_path("category_l1", "category_l2", "category_l3").alias("category_path"),
        "brand",
        "supplier_id",
        "unit_cost",
        "list_price",
        "margin_pct",
        "price_tier",
        "is_active",
        "launch_date",
        F.lit(run_ts).alias("_updated_at"),
    )


def dim_store(stores: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Stores with key and geography; every delivered store row is kept."""
    return stores.select(
        surrogate_key("store_id").alias("store_key"),
        "store_id",
        "store_name",
        "store_type",
        "city",
        "country_code",
        "region",
        "square_footage",
        "open_date",
        "is_active",
        "years_open",
        F.lit(run_ts).alias("_updated_at"),
    )


def sale_calendar(transactions: DataFrame) -> DataFrame:
    """The calendar from 2020 to 2027, widened to whole years around every sale date.

    Only the smallest and largest sale date reach the driver.
    """
    first, last = transactions.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    start, end = dt.date(2020, 1, 1), dt.date(2027, 12, 31)
    if first is not None:
        start, end = min(start, dt.date(first.year, 1, 1)), max(end, dt.date(last.year, 12, 31))
    return dim_date(transactions.sparkSession, start, end)


def dim_date(
    spark: SparkSession,
    start: dt.date = dt.date(2020, 1, 1),
    end: dt.date = dt.date(2027, 12, 31),
) -> DataFrame:
    """Calendar from ``start`` to ``end``: keys, parts, Sunday weeks, names, weekend flag."""
    spine = date_spine(spark, start, end)
    d = F.col("date_day")
    labels = date_labels(d)
    return spine.select(
        d,
        labels["date_key"].alias("date_key"),
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        sunday_week(d).alias("week_of_year"),
        day_of_week(d).alias("day_of_week"),
        labels["month_name"].alias("month_name"),
        labels["day_name"].alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )


PRODUCT_ATTRIBUTES = ["product_name", "category_l1", "category_l2", "brand", "unit_cost", "price_tier"]
STORE_ATTRIBUTES = {
    "store_name": "store_name",
    "store_type": "store_type",
    "city": "store_city",
    "country_code": "store_country",
    "region": "store_region",
}


def fct_sales(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Line-item fact pre-joined with product and store attributes.

    Adds profit (NULL when cost is unknown), margin, calendar parts and the UTC
    hour. A store delivered twice yields two rows for each of its lines.
    """
    joined = enrich(enrich(lines, products, "product_id", PRODUCT_ATTRIBUTES), stores, "store_id", STORE_ATTRIBUTES)
    profit = line_profit("total_amount", "unit_cost", "quantity")
    d = F.col("transaction_date")
    return joined.select(
        surrogate_key("transaction_id", "product_id").alias("sale_key"),
        "transaction_id",
        "transaction_date",
        "transaction_timestamp",
        "store_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_amount",
        "tax_amount",
        "total_amount",
        "payment_method",
        "channel",
        "currency_code",
        "transaction_tier",
        *PRODUCT_ATTRIBUTES,
        profit.alias("gross_profit"),
        exact_ratio(profit, "total_amount", times=100, digits=2).alias("margin_pct"),
        *STORE_ATTRIBUTES.values(),
        F.year(d).cast("long").alias("txn_year"),
        F.month(d).cast("long").alias("txn_month"),
        day_of_week(d).alias("day_of_week"),
        utc_hour("transaction_timestamp").alias("hour_of_day"),
        is_weekend(d).alias("is_weekend"),
    )


# Attribute tables of up to this many rows are joined where the sale lines are.
SMALL_DIMENSION = 1_000_000


def fct_sales_by_day(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """The line-item fact with the rows of a day placed together, ready to be stored by day.

    The fact's rows are more than twice as wide as the lines they come from. With small dimensions
    the lines move to their days first and get their attributes there, so no wide row is shuffled.
    """
    if all(d.limit(SMALL_DIMENSION + 1).count() <= SMALL_DIMENSION for d in (products, stores)):
        return fct_sales(by_day(lines, "transaction_date"), F.broadcast(products), F.broadcast(stores))
    return by_day(fct_sales(lines, products, stores), "transaction_date")


def fct_daily_sales(sales: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Daily aggregate per date, store, region and channel, read from the line fact.

    Distinct transaction and customer counts are not additive across rows; ''
    counts as a customer here. Margin is recomputed from the sums, so a line
    with unknown cost adds revenue but no profit.

    The ids of a group are counted as sets. The stored fact keeps a day together, so a task hands on few
    rows for each group; counting two columns with ``count_distinct`` would first copy every line.
    """
    keys = ["transaction_date", "store_id", "store_region", "channel"]
    agg = sales.groupBy(*keys).agg(
        F.size(F.collect_set("transaction_id")).cast("long").alias("transaction_count"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.size(F.collect_set("customer_id")).cast("long").alias("unique_customers"),
        F.sum("total_amount").cast("decimal(38,2)").alias("gross_revenue"),
        F.sum("discount_amount").cast("decimal(38,2)").alias("total_discounts"),
        F.sum("gross_profit").cast("decimal(38,2)").alias("gross_profit"),
        mean_money("total_amount").alias("avg_transaction_value"),
        ratio_of_sums("gross_profit", "total_amount").alias("margin_pct"),
    )
    return stamp_run(agg, run_ts)


def fct_inventory(inventory: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Daily stock snapshot fact with a health status and key."""
    return inventory.select(
        surrogate_key("snapshot_date", "store_id", "product_id").alias("inventory_key"),
        "snapshot_date",
        "store_id",
        "product_id",
        "stock_on_hand",
        "stock_on_order",
        "reorder_point",
        "is_below_reorder_point",
        "is_stockout",
        "days_since_last_sale",
        inventory_status("is_stockout", "is_below_reorder_point", "stock_on_hand", "reorder_point").alias(
            "inventory_status"
        ),
        F.lit(run_ts).alias("_updated_at"),
    )
