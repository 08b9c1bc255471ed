"""Reports over the gold tables.

Every report aggregates first and only then applies windows, so windows run
over small aggregated rows (stores in a region, channels in a region, days of
one store) rather than over line items. Money shares and margins are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import exact_ratio, month_start, normalize_upper, week_start
from larder.operators import fill_calendar, trailing_sum


def _sum_money(col: str, name: str | None = None) -> "F.Column":
    return F.sum(col).cast("decimal(38,2)").alias(name or col)


def _count_lines(name: str = "lines") -> "F.Column":
    return F.count(F.lit(1)).cast("long").alias(name)


def _baskets(name: str = "baskets") -> "F.Column":
    return F.count_distinct("transaction_id").cast("long").alias(name)


def latest_snapshot(fact: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows on the greatest non-NULL snapshot date of the table.

    The date is a scalar subquery: Spark computes it once and uses it as a
    filter value, which also prunes date partitions of a stored table.
    """
    latest = fact.agg(F.max(date_col)).scalar()
    return fact.where(F.col(date_col) == latest)


# ---------------------------------------------------------------- sales fact


def revenue_by_region(sales: DataFrame) -> DataFrame:
    """Orders, revenue and profit in whole units, and margin, per store region."""
    agg = sales.groupBy("store_region").agg(
        _baskets("orders"), F.sum("total_amount").alias("_rev"), F.sum("gross_profit").alias("_profit")
    )
    return agg.select(
        "store_region",
        "orders",
        F.round("_rev", 0).cast("decimal(38,0)").alias("revenue"),
        F.round("_profit", 0).cast("decimal(38,0)").alias("profit"),
        exact_ratio("_profit", "_rev", times=100, digits=1).alias("margin_pct"),
    ).orderBy(F.desc("revenue"), F.asc_nulls_last("store_region"))


def revenue_by_currency(sales: DataFrame) -> DataFrame:
    """Revenue per store region and recorded currency; totals are never converted."""
    return sales.groupBy("store_region", "currency_code").agg(
        _count_lines(), _baskets(), _sum_money("total_amount", "revenue"), _sum_money("tax_amount", "tax")
    )


def channel_mix_by_region(sales: DataFrame) -> DataFrame:
    """Revenue split across channels within each store region."""
    agg = sales.groupBy("store_region", "channel").agg(_count_lines(), _sum_money("total_amount", "revenue"))
    region_total = F.sum("revenue").over(Window.partitionBy("store_region"))
    return agg.select(
        "store_region",
        "channel",
        "lines",
        "revenue",
        exact_ratio("revenue", region_total, times=100, digits=1).alias("revenue_share_pct"),
    )


def payment_method_mix(sales: DataFrame) -> DataFrame:
    """Lines, baskets and revenue per payment method, with its share of all lines.

    The share's denominator is a scalar subquery over the aggregated rows,
    computed once and used as a constant.
    """
    agg = sales.groupBy("payment_method").agg(_count_lines(), _baskets(), _sum_money("total_amount", "revenue"))
    with_total = agg.withColumn("_all_lines", agg.agg(F.sum("lines")).scalar())
    return with_total.select(
        "payment_method",
        "lines",
        "baskets",
        "revenue",
        exact_ratio("lines", "_all_lines", times=100, digits=1, num_scale=0, den_scale=0).alias("line_share_pct"),
    )


def price_tier_mix(sales: DataFrame) -> DataFrame:
    """Revenue, lines and units per product price tier crossed with sale-size tier."""
    return sales.groupBy("price_tier", "transaction_tier").agg(
        _count_lines(), _sum_money("total_amount", "revenue"), F.sum("quantity").cast("long").alias("units")
    )


def store_revenue_rank(sales: DataFrame) -> DataFrame:
    """Stores ranked by revenue within their region (ties share a rank), with share."""
    agg = sales.groupBy("store_region", "store_id").agg(_sum_money("total_amount", "revenue"), _baskets())
    region = Window.partitionBy("store_region")
    return agg.select(
        "store_region",
        "store_id",
        "revenue",
        "baskets",
        F.rank().over(region.orderBy(F.desc("revenue"))).cast("int").alias("region_rank"),
        exact_ratio("revenue", F.sum("revenue").over(region), times=100, digits=2).alias("revenue_share_pct"),
    )


def category_margin_report(sales: DataFrame) -> DataFrame:
    """Revenue, profit and margin per first- and second-level category."""
    agg = sales.groupBy("category_l1", "category_l2").agg(
        _count_lines(),
        F.sum("quantity").cast("long").alias("units"),
        _sum_money("total_amount", "revenue"),
        _sum_money("gross_profit", "profit"),
        F.count_if(F.col("unit_cost").isNull()).cast("long").alias("lines_without_cost"),
    )
    return agg.withColumn("margin_pct", exact_ratio("profit", "revenue", times=100, digits=2))


def hourly_sales_profile(sales: DataFrame) -> DataFrame:
    """Lines, baskets, units and revenue per region, weekday/weekend and UTC hour."""
    return sales.groupBy("store_region", "is_weekend", "hour_of_day").agg(
        _count_lines(), _baskets(), F.sum("quantity").cast("long").alias("units"), _sum_money("total_amount", "revenue")
    )


def top_products_per_store(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products by revenue in each store (ties broken by product id).

    Revenue is aggregated per store and product first; the ranking window is
    limited per store before its shuffle, so each task forwards at most
    ``top_n`` rows per store.
    """
    agg = (
        sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(_sum_money("total_amount", "revenue"), F.sum("quantity").cast("long").alias("units"))
    )
    w = Window.partitionBy("store_id").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)
    return ranked.select("store_id", "rank", "product_id", "revenue", "units")


def discount_impact_by_category(sales: DataFrame) -> DataFrame:
    """Discounted against full-price lines per top category: revenue, discount, margin."""
    agg = sales.groupBy("category_l1", (F.col("discount_amount") > 0).alias("discounted")).agg(
        _count_lines(),
        _sum_money("total_amount", "revenue"),
        _sum_money("discount_amount", "discounts"),
        _sum_money("gross_profit", "profit"),
    )
    return agg.withColumn("margin_pct", exact_ratio("profit", "revenue", times=100, digits=2))


def approx_daily_unique_customers(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct identified customers per day and region.

    Uses a mergeable HyperLogLog sketch: exact coupon counting while a group is
    small, a fixed-size sketch beyond; per-day sketches can be unioned for any
    date range without rereading lines.
    """
    c = F.col("customer_id")
    sketches = (
        sales.where(c.isNotNull() & (c != ""))
        .groupBy("transaction_date", "store_region")
        .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch"))
    )
    return sketches.select(
        "transaction_date", "store_region", F.hll_sketch_estimate("_sketch").cast("long").alias("approx_customers")
    )


# --------------------------------------------------------- daily aggregate


def _trend(daily: DataFrame, period: "F.Column", period_name: str, by: str) -> DataFrame:
    agg = daily.groupBy(period.alias(period_name), by).agg(
        _sum_money("gross_revenue"),
        _sum_money("total_discounts"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        _sum_money("gross_profit"),
    )
    return agg.withColumn("margin_pct", exact_ratio("gross_profit", "gross_revenue", times=100, digits=2))


TREND_GRAINS = ("week", "month", "quarter", "year")


def sales_trend(daily: DataFrame, grain: str, by: str) -> DataFrame:
    """Trend of the additive daily measures per period (``week`` starts on Sunday) and ``by``.

    Only sums are rolled up; the margin is recomputed from them, and distinct
    counts, which do not add up across days, are left out.
    """
    if grain not in TREND_GRAINS:
        raise ValueError(f"grain must be one of {TREND_GRAINS}")
    period = week_start("transaction_date") if grain == "week" else F.trunc("transaction_date", grain)
    return _trend(daily, period, f"{grain}_start", by)


def sales_trend_monthly(daily: DataFrame) -> DataFrame:
    """Monthly revenue, discount, unit and profit trend per region; margin from the sums."""
    return _trend(daily, month_start("transaction_date"), "month_start", "store_region")


def sales_trend_weekly_store(daily: DataFrame) -> DataFrame:
    """Weekly (Sunday-starting) revenue and profit trend per store."""
    return _trend(daily, week_start("transaction_date"), "week_start", "store_id")


def scan_recent(
    fact: DataFrame,
    days: int,
    as_of: dt.date,
    filters: dict[str, list] | None = None,
    date_col: str = "transaction_date",
) -> DataFrame:
    """Rows of a day-partitioned fact in ``[as_of - days, as_of)``, optionally for given key values.

    The day range is a plain predicate on the partition column, so only the
    partitions of those days are listed and read; key values are pushed into
    the Parquet scan.
    """
    d = F.col(date_col)
    cond = (d >= F.lit(as_of - dt.timedelta(days=days))) & (d < F.lit(as_of))
    for col, values in (filters or {}).items():
        cond = cond & F.col(col).isin(list(values))
    return fact.where(cond)


def month_over_month_growth(daily: DataFrame) -> DataFrame:
    """Monthly revenue per region against the calendar month just before it."""
    monthly = (
        daily.where(F.col("transaction_date").isNotNull())
        .groupBy("store_region", month_start("transaction_date").alias("month_start"))
        .agg(_sum_money("gross_revenue", "revenue"))
    )
    w = Window.partitionBy("store_region").orderBy("month_start")
    previous_is_adjacent = F.lag("month_start").over(w) == F.add_months("month_start", -1)
    prev = F.when(previous_is_adjacent, F.lag("revenue").over(w)).cast("decimal(38,2)")
    with_prev = monthly.withColumn("prev_revenue", prev)
    return with_prev.select(
        "store_region",
        "month_start",
        "revenue",
        "prev_revenue",
        exact_ratio(F.col("revenue") - F.col("prev_revenue"), "prev_revenue", times=100, digits=2).alias(
            "growth_pct"
        ),
    )


def rolling_7day_store_revenue(daily: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue per store and its trailing total, quiet days included as 0.00."""
    per_day = (
        daily.where(F.col("transaction_date").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id", "transaction_date")
        .agg(_sum_money("gross_revenue", "revenue"))
    )
    filled = fill_calendar(per_day, ["store_id"], "transaction_date", {})
    filled = filled.withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")))
    return filled.select(
        "store_id",
        "transaction_date",
        "revenue",
        trailing_sum("revenue", ["store_id"], "transaction_date", days).cast("decimal(38,2)").alias("revenue_7d"),
    )


def year_to_date_revenue(daily: DataFrame) -> DataFrame:
    """Cumulative revenue since 1 January per region for each sale day."""
    per_day = (
        daily.where(F.col("transaction_date").isNotNull())
        .groupBy("store_region", "transaction_date")
        .agg(_sum_money("gross_revenue", "revenue"))
    )
    w = (
        Window.partitionBy("store_region", F.year("transaction_date"))
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.withColumn("ytd_revenue", F.sum("revenue").over(w).cast("decimal(38,2)"))


# -------------------------------------------------------- customer dimension


def customer_segment_summary(customers: DataFrame) -> DataFrame:
    """Customer count and lifetime value per segment."""
    agg = customers.groupBy("customer_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col("lifetime_orders") > 0).cast("long").alias("buyers"),
        _sum_money("lifetime_revenue"),
        F.sum("lifetime_orders").alias("_orders"),
    )
    return agg.select(
        "customer_segment",
        "customers",
        "buyers",
        "lifetime_revenue",
        exact_ratio("lifetime_revenue", "customers", times=1, digits=2, den_scale=0).alias("revenue_per_customer"),
        exact_ratio("_orders", "customers", times=1, digits=2, num_scale=0, den_scale=0).alias("avg_orders"),
    )


def activity_vs_segment(customers: DataFrame) -> DataFrame:
    """Cross-tab of feed activity status against purchase-based segment."""
    return customers.groupBy("activity_status", "customer_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col("lifetime_orders") > 0).cast("long").alias("buyers"),
    )


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customers, buyers, active customers and lifetime revenue per country."""
    return customers.groupBy("country_code").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col("lifetime_orders") > 0).cast("long").alias("buyers"),
        F.count_if(F.col("activity_status") == "active").cast("long").alias("active_customers"),
        _sum_money("lifetime_revenue"),
    )


def loyalty_tier_performance(customers: DataFrame) -> DataFrame:
    """Buyers, orders, revenue and online share per loyalty tier."""
    buyer = F.col("lifetime_orders") > 0
    agg = customers.groupBy("loyalty_tier").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(buyer).cast("long").alias("buyers"),
        F.sum("lifetime_orders").cast("long").alias("orders"),
        _sum_money("lifetime_revenue", "revenue"),
        F.sum(F.when(buyer, F.col("online_pct"))).alias("_online_pct_sum"),
    )
    return agg.select(
        "loyalty_tier",
        "customers",
        "buyers",
        "orders",
        "revenue",
        exact_ratio("revenue", "buyers", times=1, digits=2, den_scale=0).alias("revenue_per_buyer"),
        exact_ratio("_online_pct_sum", "buyers", times=1, digits=1, num_scale=1, den_scale=0).alias(
            "avg_online_pct"
        ),
    )


# ----------------------------------------------------------- stock snapshots


def inventory_health(inventory: DataFrame) -> DataFrame:
    """Share of store-product pairs in each stock status at the latest snapshot."""
    agg = latest_snapshot(inventory).groupBy("inventory_status").agg(
        F.count(F.lit(1)).cast("long").alias("product_store_combos")
    )
    with_total = agg.withColumn("_all", agg.agg(F.sum("product_store_combos")).scalar())
    return with_total.select(
        "inventory_status",
        "product_store_combos",
        exact_ratio("product_store_combos", "_all", times=100, digits=1, num_scale=0, den_scale=0).alias("pct"),
    ).orderBy(F.desc("product_store_combos"), F.asc("inventory_status"))


def reorder_alerts(inventory: DataFrame) -> DataFrame:
    """Latest-snapshot pairs that are out of stock or below their reorder point."""
    return latest_snapshot(inventory).where(F.col("inventory_status").isin("stockout", "low_stock")).select(
        "snapshot_date",
        "store_id",
        "product_id",
        "stock_on_hand",
        "stock_on_order",
        "reorder_point",
        "days_since_last_sale",
        "inventory_status",
    )


def slow_moving_stock(inventory: DataFrame, idle_days: int = 90) -> DataFrame:
    """Stock held at the latest snapshot not sold for over ``idle_days`` days, or never."""
    days = F.col("days_since_last_sale")
    return (
        latest_snapshot(inventory)
        .where((F.col("stock_on_hand") > 0) & ((days > idle_days) | days.isNull()))
        .select("store_id", "product_id", "stock_on_hand", "days_since_last_sale", days.isNull().alias("never_sold"))
    )


# --------------------------------------------------------- supplier and peers


def supplier_margin_report(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit and margin per supplier, counting each sale line once.

    Read from silver lines joined to current products (not from the line fact,
    whose rows a reloaded store would multiply). Lines of unknown products or
    suppliers form the NULL supplier; lines with unknown cost add revenue but
    no profit.
    """
    priced = lines.join(products.select("product_id", "supplier_id", "unit_cost"), "product_id", "left")
    profit = (F.col("total_amount") - F.col("unit_cost") * F.col("quantity").cast("decimal(20,0)")).cast(
        "decimal(38,2)"
    )
    agg = priced.groupBy("supplier_id").agg(
        F.count_distinct("product_id").cast("long").alias("products_sold"),
        _count_lines(),
        F.sum("quantity").cast("long").alias("units"),
        _sum_money("total_amount", "revenue"),
        F.sum(profit).cast("decimal(38,2)").alias("profit"),
        F.count_if(F.col("unit_cost").isNull()).cast("long").alias("lines_without_cost"),
    )
    return agg.withColumn("margin_pct", exact_ratio("profit", "revenue", times=100, digits=2))


def store_peer_benchmark(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Each store's monthly revenue against the median of its peers (same type and region).

    Peers are the stores of the same type and region with sales in that month,
    the store itself included. The median is exact: the mean of the one or two
    middle revenues. Windows are per peer group and month, so each holds only
    that group's stores.
    """
    monthly = (
        lines.where(F.col("transaction_date").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id", month_start("transaction_date").alias("month_start"))
        .agg(_sum_money("total_amount", "revenue"))
    )
    joined = monthly.join(stores.select("store_id", "store_type", "region"), "store_id")
    peers = Window.partitionBy("store_type", "region", "month_start")
    ranked = joined.withColumns(
        {"_rn": F.row_number().over(peers.orderBy("revenue", "store_id")), "_n": F.count(F.lit(1)).over(peers)}
    )
    middle = (F.col("_rn") == F.floor((F.col("_n") + 1) / 2)) | (F.col("_rn") == F.floor(F.col("_n") / 2) + 1)
    median = (
        F.sum(F.when(middle, F.col("revenue"))).over(peers) / F.count(F.when(middle, F.lit(1))).over(peers)
    ).cast("decimal(38,3)")
    with_median = ranked.withColumn("peer_median", median)
    return with_median.select(
        "store_id",
        "month_start",
        "store_type",
        "region",
        "revenue",
        F.col("_n").cast("long").alias("peer_stores"),
        "peer_median",
        exact_ratio(
            F.col("revenue") - F.col("peer_median"), "peer_median", times=100, digits=2, num_scale=3, den_scale=3
        ).alias("vs_peer_pct"),
    )


# ------------------------------------------------------------------ currencies


def usable_rates(rates: DataFrame) -> DataFrame:
    """One positive rate per day and currency: the latest delivery, on a tie the greatest rate."""
    coded = rates.withColumn("currency_code", normalize_upper("currency_code"))
    newest = F.max(F.struct("_ingested_at", "usd_rate"))  # a NULL rate is the smallest
    return (
        coded.groupBy("rate_date", "currency_code")
        .agg(newest["usd_rate"].alias("usd_rate"))
        .where("usd_rate > 0 AND rate_date IS NOT NULL AND currency_code IS NOT NULL")
    )


def consolidated_revenue_usd(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue in US dollars per month and store region, each sale at the last rate known on its day.

    Sales are first added up per day, currency and region, and each rate is spread over the days
    it holds for, so that the two meet in an equality join of small tables.
    """
    keys = ["transaction_date", "currency_code", "store_region"]
    daily = sales.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    last = sales.agg(F.max("transaction_date")).scalar()
    until = F.lead("rate_date").over(Window.partitionBy("currency_code").orderBy("rate_date"))
    end = F.coalesce(F.date_sub(until, 1), F.greatest(last, F.col("rate_date")))
    spread = usable_rates(rates).where("currency_code <> 'USD'").withColumn("end", end)
    spread = spread.select("currency_code", "usd_rate", F.explode(F.sequence("rate_date", "end")).alias("transaction_date"))
    rate = F.when(F.col("currency_code") == "USD", F.lit(1).cast("decimal(18,8)")).otherwise(F.col("usd_rate"))
    rated = daily.join(spread, ["currency_code", "transaction_date"], "left").withColumn("rate", rate)
    value = F.col("amount").cast("decimal(19,2)") * F.col("rate")  # ten places: nothing is rounded yet
    return rated.groupBy(F.trunc("transaction_date", "month").alias("month"), "store_region").agg(
        F.sum("n").cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("unconverted_lines"),
        F.round(F.sum(value), 2).cast("decimal(38,2)").alias("revenue_usd"),
    )
