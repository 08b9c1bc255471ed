"""Runnable jobs: one function per published query, each ``(spark, root) -> DataFrame``.

``root`` is the folder where the raw feeds are landed as ``<table>.parquet``
(``raw_transactions``, ``raw_customers``, ``raw_products``, ``raw_stores``,
``raw_inventory``, ``pos_events``). Reports are returned lazily; Spark runs
them when the caller collects or writes the result. They read the warehouse's
stored gold tables, which are built first where the feeds have changed. Tables
keep their names (see :mod:`larder.sources.registry`); streams and single loads
write under a fresh folder of the session's shared root and return what they
stored, read back.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import larder
from larder.config import RunContext, ensure_checkpoint_dir, new_run_dir, shared_root
from larder.functions import exact_ratio
from larder.plans import baskets, customers, forecast, gold, governance, inventory, opening, quality, reports, restatement, silver, silver_views, warehouse
from larder.schemas import FEEDS
from larder.sources import bronze as bronze_io
from larder.sources.feeds import Feeds, files_mark, table_path
from larder.sources.registry import Registry, select_files
from larder.sources.sinks import read_table
from larder.streaming import customer_changes, pos

# The reporting date and run instant the landed feeds are described against.
CTX = RunContext()


class Models:
    """Lazily built silver and gold models over the feeds under one root."""

    def __init__(self, spark: SparkSession, root: str, ctx: RunContext = CTX):
        self.spark = spark
        self.feeds = Feeds(spark, root)
        self.ctx = ctx
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def transactions(self) -> DataFrame:
        return self._get("stg_transactions", lambda: silver.stg_transactions(self.feeds.transactions))

    @property
    def customers(self) -> DataFrame:
        return self._get("stg_customers", lambda: silver.stg_customers(self.feeds.customers, self.ctx.as_of))

    @property
    def products(self) -> DataFrame:
        return self._get("stg_products", lambda: silver.stg_products(self.feeds.products))

    @property
    def stores(self) -> DataFrame:
        return self._get("stg_stores", lambda: silver.stg_stores(self.feeds.stores, self.ctx.as_of))

    @property
    def stores_deduplicated(self) -> DataFrame:
        return self._get(
            "stg_stores_deduplicated", lambda: silver.stg_stores_deduplicated(self.feeds.stores, self.ctx.as_of)
        )

    @property
    def inventory(self) -> DataFrame:
        return self._get("stg_inventory", lambda: silver.stg_inventory(self.feeds.inventory))

    @property
    def latest_inventory(self) -> DataFrame:
        """Silver stock of the latest snapshot date only."""
        return self._get(
            "latest_inventory", lambda: silver.stg_inventory(silver.latest_stock_day(self.feeds.inventory))
        )

    @property
    def latest_inventory_fact(self) -> DataFrame:
        return self._get("latest_inventory_fact", lambda: gold.fct_inventory(self.latest_inventory, self.ctx.run_ts))

    def build(self, name: str) -> DataFrame:
        """A gold model computed anew; the daily aggregate reads the stored line fact."""
        run_ts = self.ctx.run_ts
        models = {
            "dim_customer": lambda: gold.dim_customer(self.customers, self.transactions, self.ctx.as_of, run_ts),
            "dim_product": lambda: gold.dim_product(self.products, run_ts),
            "dim_store": lambda: gold.dim_store(self.stores, run_ts),
            "dim_date": lambda: gold.sale_calendar(self.feeds.transactions),
            "fct_sales": lambda: gold.fct_sales_by_day(self.transactions, self.products, self.stores),
            "fct_daily_sales": lambda: gold.fct_daily_sales(self.sales, run_ts),
            "fct_inventory": lambda: gold.fct_inventory(self.inventory, run_ts),
        }
        return models[name]()

    @property
    def state(self) -> str:
        """What gold depends on: the landed files, the run's dates and the models' own code."""
        files = files_mark(self.spark, *[table_path(self.feeds.root, table) for table, _, _ in FEEDS.values()])
        return f"{files} {self.ctx.as_of} {self.ctx.run_ts} {_code_mark()}"

    def store(self, name: str, state: str | None = None) -> DataFrame:
        """Build a gold table and let its name stand for the new version; returns what was stored."""
        date_col, order_by = gold.LAYOUTS[name]
        registry, full = warehouse_registry(self.spark), f"retail_gold.{name}"
        query, rows = registry.write_version(full, self.build(name), order_by, date_col, name in gold.PLACED)
        registry.publish({full: query}, state or self._get("state", lambda: self.state))
        return rows

    def gold(self, name: str) -> DataFrame:
        """A stored gold table; it is built first if no version fits the feeds as they are now."""

        def found() -> DataFrame:
            state = self._get("state", lambda: self.state)
            query = warehouse_registry(self.spark).query(f"retail_gold.{name}", state)
            return self.spark.sql(query) if query else self.store(name, state)

        return self._get(name, found)

    @property
    def sales(self) -> DataFrame:
        return self.gold("fct_sales")

    @property
    def daily(self) -> DataFrame:
        return self.gold("fct_daily_sales")

    @property
    def inventory_fact(self) -> DataFrame:
        return self.gold("fct_inventory")

    @property
    def customer_dim(self) -> DataFrame:
        return self.gold("dim_customer")

    @property
    def product_dim(self) -> DataFrame:
        return self.gold("dim_product")


def warehouse_registry(spark: SparkSession) -> Registry:
    """The names of the session's shared warehouse."""
    return Registry(spark, f"{shared_root(spark)}/warehouse")


@functools.cache
def _code_mark() -> str:
    """A digest of the code that gold tables come from, so that a new release does not read old ones."""
    files = sorted(Path(larder.__file__).parent.glob("[fop]*/*.py"))
    return hashlib.sha256(b"".join(f.read_bytes() for f in files)).hexdigest()[:16]


def _replace(spark: SparkSession, name: str, df: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    """Replace a table of the warehouse; returns what was stored."""
    registry = warehouse_registry(spark)
    query, rows = registry.write_version(name, df, order_by)
    registry.publish({name: query})
    return rows


def _bronze_queries(root: str) -> dict[str, str]:
    return {f"retail_bronze.{table}": select_files(table_path(root, table)) for table, _, _ in FEEDS.values()}


# ------------------------------------------------------------------ silver views


def _silver(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Publish a silver view over the feeds landed in ``root``; it shows whatever they hold when it is read."""
    full = f"retail_silver.{name}"
    warehouse_registry(spark).publish(_bronze_queries(root) | {full: silver_views.queries(CTX.as_of)[full]})
    return spark.table(full)


def stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current valid sale lines as a view."""
    return _silver(spark, root, "stg_transactions")


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current customers as a view."""
    return _silver(spark, root, "stg_customers")


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current products as a view."""
    return _silver(spark, root, "stg_products")


def stg_stores(spark: SparkSession, root: str) -> DataFrame:
    """Publish every delivered store row as a view."""
    return _silver(spark, root, "stg_stores")


def stg_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current stock snapshots as a view."""
    return _silver(spark, root, "stg_inventory")


def stg_stores_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The corrected store view: latest delivery of each store only."""
    return Models(spark, root).stores_deduplicated


# ------------------------------------------------------------------ gold tables


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the customer dimension (ordered by customer id, loyalty tier)."""
    return Models(spark, root).store("dim_customer")


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the product dimension (ordered by category, brand)."""
    return Models(spark, root).store("dim_product")


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the store dimension (ordered by region, country)."""
    return Models(spark, root).store("dim_store")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the calendar: 2020-2027, widened to whole years around every sale date."""
    return Models(spark, root).store("dim_date")


def fct_sales(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the line-item fact, partitioned by sale date."""
    return Models(spark, root).store("fct_sales")


def fct_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the daily aggregate, partitioned by sale date."""
    return Models(spark, root).store("fct_daily_sales")


def fct_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the stock snapshot fact, partitioned by snapshot date."""
    return Models(spark, root).store("fct_inventory")


# ---------------------------------------------------------------- sales reports


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, profit and margin per store region, largest revenue first."""
    return reports.revenue_by_region(Models(spark, root).sales)


def revenue_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per store region and recorded currency."""
    return reports.revenue_by_currency(Models(spark, root).sales)


def consolidated_revenue_usd(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per region in US dollars at each day's exchange rate."""
    m = Models(spark, root)
    return reports.consolidated_revenue_usd(m.sales, m.feeds.table("fx_rates"))


def channel_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue split across channels within each region."""
    return reports.channel_mix_by_region(Models(spark, root).sales)


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Lines, baskets, revenue and line share per payment method."""
    return reports.payment_method_mix(Models(spark, root).sales)


def price_tier_mix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and lines per price tier and sale-size tier."""
    return reports.price_tier_mix(Models(spark, root).sales)


def store_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Stores ranked by revenue within their region."""
    return reports.store_revenue_rank(Models(spark, root).sales)


def category_margin_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profit and margin per category level 1 and 2."""
    return reports.category_margin_report(Models(spark, root).sales)


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales per region, weekday/weekend and UTC hour."""
    return reports.hourly_sales_profile(Models(spark, root).sales)


def top_products_per_store(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products by revenue in each store."""
    return reports.top_products_per_store(Models(spark, root).sales)


def discount_impact_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Discounted against full-price lines per top category."""
    return reports.discount_impact_by_category(Models(spark, root).sales)


def approx_daily_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct customers per day and region."""
    return reports.approx_daily_unique_customers(Models(spark, root).sales)


def store_sales_density(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per square foot and open year for every (deduplicated) store.

    Sale lines are counted from silver, so a store delivered twice does not
    count its lines twice.
    """
    m = Models(spark, root)
    per_store = m.transactions.groupBy("store_id").agg(
        F.sum("total_amount").alias("_revenue"), F.count_distinct("transaction_id").cast("long").alias("_baskets")
    )
    joined = m.stores_deduplicated.join(per_store, "store_id", "left")
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        "store_id",
        "store_type",
        "region",
        "square_footage",
        "years_open",
        revenue.alias("revenue"),
        F.coalesce("_baskets", F.lit(0).cast("long")).alias("baskets"),
        exact_ratio(revenue, "square_footage", times=1, digits=2, den_scale=0).alias("revenue_per_sqft"),
    )


def supplier_margin_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profit and margin per supplier."""
    m = Models(spark, root)
    return reports.supplier_margin_report(m.transactions, m.products)


def store_peer_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Monthly store revenue against the median of stores of the same type and region."""
    m = Models(spark, root)
    return reports.store_peer_benchmark(m.transactions, m.stores_deduplicated)


def scan_recent_sales(spark: SparkSession, root: str) -> DataFrame:
    """Last 30 days of the stored sales fact for stores S001 and S007.

    The fact is stored partitioned by day; the date range prunes partitions
    at planning time, so only those days' files are listed and read.
    """
    return reports.scan_recent(Models(spark, root).sales, 30, CTX.as_of, {"store_id": ["S001", "S007"]})


# ---------------------------------------------------------------- daily reports


def sales_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trend per region from the daily aggregate."""
    return reports.sales_trend_monthly(Models(spark, root).daily)


def sales_trend_weekly_store(spark: SparkSession, root: str) -> DataFrame:
    """Weekly (Sunday) trend per store from the daily aggregate."""
    return reports.sales_trend_weekly_store(Models(spark, root).daily)


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per region against the previous calendar month."""
    return reports.month_over_month_growth(Models(spark, root).daily)


def rolling_7day_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily store revenue with a trailing seven-day total, quiet days included."""
    return reports.rolling_7day_store_revenue(Models(spark, root).daily)


def year_to_date_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue since 1 January per region and sale day."""
    return reports.year_to_date_revenue(Models(spark, root).daily)


def store_quiet_hours(spark: SparkSession, root: str) -> DataFrame:
    """In-store sales of every weekday and hour beside the store's opening time."""
    m = Models(spark, root)
    return opening.store_quiet_hours(m.transactions, m.feeds.table("store_opening_hours"))


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue as known at each month's closing and today."""
    return restatement.month_close_restatement(Feeds(spark, root).transactions)


def forecast_store_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Expected baskets of every store for each day of December 2024, from what was loaded before."""
    first_day, last_day = dt.date(2024, 12, 1), dt.date(2024, 12, 31)
    midnight = int(dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc).timestamp())
    loaded = Feeds(spark, root).transactions.where(F.col("_ingested_at") < F.timestamp_seconds(F.lit(midnight)))
    ensure_checkpoint_dir(spark)
    return forecast.forecast_store_baskets(spark, silver.stg_transactions(loaded), first_day, last_day)


# ------------------------------------------------------------- customer reports


def customer_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers and lifetime value per segment."""
    return reports.customer_segment_summary(Models(spark, root).customer_dim)


def activity_vs_segment(spark: SparkSession, root: str) -> DataFrame:
    """Activity status against purchase segment."""
    return reports.activity_vs_segment(Models(spark, root).customer_dim)


def customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Customers, buyers and revenue per country."""
    return reports.customers_by_country(Models(spark, root).customer_dim)


def loyalty_tier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Purchase behaviour per loyalty tier."""
    return reports.loyalty_tier_performance(Models(spark, root).customer_dim)


def rfm_quintile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores for every buyer."""
    return customers.rfm_quintile_scores(Models(spark, root).customer_dim)


def customer_first_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention per first-purchase cohort."""
    return customers.customer_first_purchase_cohorts(Models(spark, root).transactions)


def new_vs_returning_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """First-time and returning buyers per sale day."""
    return customers.new_vs_returning_customers_daily(Models(spark, root).transactions)


def customer_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the type 2 history of customer attributes."""
    history = customers.customer_scd2_history(Feeds(spark, root).customers)
    return _replace(spark, "retail_gold.customer_scd2_history", history, ("customer_id", "valid_from"))


def customer_state_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines with the customer attributes that were valid when they were sold."""
    m = Models(spark, root)
    return customers.customer_state_at_sale(m.transactions, customers.customer_scd2_history(m.feeds.customers))


def mask_pii_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension with pseudonymised names and e-mails.

    Set ``spark.larder.pseudonym.secret``; without it anybody can recompute a guessed name's pseudonym.
    """
    secret = spark.conf.get("spark.larder.pseudonym.secret", "")
    return governance.mask_pii_customers(Models(spark, root).customer_dim, secret)


# ---------------------------------------------------------------- stock reports


def inventory_health(spark: SparkSession, root: str) -> DataFrame:
    """Share of store-product pairs per stock status at the latest snapshot."""
    return reports.inventory_health(Models(spark, root).latest_inventory_fact)


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Latest-snapshot pairs out of stock or below their reorder point."""
    return reports.reorder_alerts(Models(spark, root).latest_inventory_fact)


def slow_moving_stock(spark: SparkSession, root: str) -> DataFrame:
    """Latest-snapshot stock unsold for over ninety days or never sold."""
    return reports.slow_moving_stock(Models(spark, root).latest_inventory_fact)


def stockout_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive stockout days per store and product."""
    return inventory.stockout_streaks(Models(spark, root).inventory_fact)


def days_of_stock_cover(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock left at the last four weeks' sales rate."""
    m = Models(spark, root)
    return inventory.days_of_stock_cover(m.latest_inventory, m.transactions)


def stock_turnover_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Units sold over average stock per category and month, earlier snapshots included."""
    m = Models(spark, root)
    stock = silver.stg_inventory(m.feeds.inventory.unionByName(m.feeds.table("raw_inventory_history")))
    return inventory.stock_turnover_by_category(stock, m.transactions, m.products)


def inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Stock value per store at cost and list price at the latest snapshot."""
    m = Models(spark, root)
    return inventory.inventory_valuation(m.latest_inventory, m.products)


# ---------------------------------------------------------------- basket reports


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Baskets per number of lines with share and mean value."""
    return baskets.basket_size_distribution(Models(spark, root).transactions)


def basket_channel_switching(spark: SparkSession, root: str) -> DataFrame:
    """Customers who moved to another main channel from one month to the next."""
    return baskets.basket_channel_switching(Models(spark, root).transactions)


def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together, with support, confidence and lift."""
    return baskets.product_pair_affinity(Models(spark, root).transactions)


def approx_basket_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile basket value per region."""
    m = Models(spark, root)
    return baskets.approx_basket_value_quantiles(m.transactions, m.feeds.stores)


# ------------------------------------------------------------ quality and audits


def run_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """The five post-build checks over freshly built gold tables."""
    m = Models(spark, root)
    return quality.run_quality_suite(m.sales, m.customer_dim, m.product_dim, CTX.run_ts)


def log_quality_results(spark: SparkSession, root: str) -> DataFrame:
    """Run the suite for two consecutive run dates, appending both to a new history."""
    m = Models(spark, root)
    history = f"{new_run_dir(spark, 'quality_history')}/test_results"
    result = None
    for run_ts in (CTX.run_ts, CTX.run_ts + dt.timedelta(days=1)):
        result = quality.log_quality_results(quality.run_quality_suite(m.sales, m.customer_dim, m.product_dim, run_ts), history)
    return result


def check_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines whose store, product or customer has no current record."""
    m = Models(spark, root)
    return quality.check_orphan_keys(m.transactions, m.stores, m.products, m.customers)


def check_duplicate_store_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stores delivered more than once and the sale lines they affect."""
    m = Models(spark, root)
    return quality.check_duplicate_store_rows(m.stores, m.transactions)


def check_sales_after_store_close(spark: SparkSession, root: str) -> DataFrame:
    """Stores with sales dated after closing or before opening."""
    m = Models(spark, root)
    return quality.check_sales_after_store_close(m.transactions, m.stores_deduplicated)


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    feeds = Feeds(spark, root)
    return {table: feeds.table(table) for table, _, _ in FEEDS.values()}


def profile_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of every raw feed."""
    return quality.profile_raw_feeds(_raw_tables(spark, root))


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Recency and repetition of the loads of every feed and source."""
    return quality.feed_freshness(_raw_tables(spark, root), CTX.run_ts)


def late_arriving_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Sale dates that received lines loaded over two days late."""
    return quality.late_arriving_partitions(Feeds(spark, root).transactions)


def transaction_corrections_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines delivered in several distinct versions, with the final one."""
    return quality.transaction_corrections_audit(Feeds(spark, root).transactions)


def quarantine_invalid_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the latest line versions silver rejects, with reasons."""
    rejected = quality.quarantine_invalid_transactions(Feeds(spark, root).transactions)
    return _replace(spark, "retail_silver.quarantine_invalid_transactions", rejected, ("transaction_id", "product_id"))


# -------------------------------------------------------------------- governance


def scan_pii(spark: SparkSession, root: str) -> DataFrame:
    """Counts of e-mail, phone and address look-alikes per customer feed column."""
    return governance.scan_pii(Feeds(spark, root).customers)


def tag_columns(spark: SparkSession, root: str) -> DataFrame:
    """Tag personal columns of the customer tables and list the tags."""
    m = Models(spark, root)
    return governance.list_tags(
        {
            "raw_customers": governance.tag_columns(m.feeds.customers),
            "stg_customers": governance.tag_columns(m.customers),
            "dim_customer": governance.tag_columns(m.customer_dim),
        }
    )


# ---------------------------------------------------------- loads and refreshes


def load_bronze_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Land each raw feed as one batch into a new bronze layer; one count row per feed."""
    layer = bronze_io.Bronze(f"{new_run_dir(spark, 'bronze')}/bronze")
    rows = [bronze_io.load_bronze(spark, layer, feed, table_path(root, table)) for feed, (table, _, _) in FEEDS.items()]
    schema = "feed string, rows_read bigint, rows_appended bigint, rows_quarantined bigint"
    return spark.createDataFrame([tuple(r[c] for c in bronze_io.LOAD_RESULT_COLUMNS) for r in rows], schema)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Replace the warehouse's silver views and gold tables and run the checks on them."""
    registry = warehouse_registry(spark)
    registry.publish(_bronze_queries(root))
    return warehouse.refresh_warehouse(registry, CTX, Models(spark, root).state)


# --------------------------------------------------------------------- streaming


def _messages(spark: SparkSession, root: str) -> tuple[str, str | None]:
    return pos.message_source(spark, table_path(root, "pos_events"))


def stream_pos_events_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Stream the message log into a new bronze folder; returns the landed rows."""
    base = new_run_dir(spark, "pos_stream")
    folder, name = _messages(spark, root)
    pos.stream_to_bronze(spark, folder, f"{base}/bronze", f"{base}/quarantine", f"{base}/_checkpoints", name)
    columns = ["log_offset", "message_id", *pos.SALE_LINE_COLUMNS, "_ingested_at", "_source_system"]
    return read_table(spark, f"{base}/bronze", columns)


def stream_dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """Exactly-once view of the message stream."""
    base = new_run_dir(spark, "pos_dedup")
    folder, name = _messages(spark, root)
    return pos.stream_dedup_messages(spark, folder, f"{base}/messages", f"{base}/_checkpoint", name)


def stream_hourly_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running revenue per store and sale hour from the message stream."""
    base = new_run_dir(spark, "pos_hourly")
    folder, name = _messages(spark, root)
    return pos.stream_hourly_store_revenue(spark, folder, f"{base}/hourly", f"{base}/_checkpoint", name)


def stream_store_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the latest sale seen on the message stream and how far publishing lags it."""
    base = new_run_dir(spark, "pos_freshness")
    folder, name = _messages(spark, root)
    return pos.stream_store_freshness(spark, folder, f"{base}/freshness", f"{base}/_checkpoint", name)


def silver_from_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current valid sale lines built from the streamed bronze."""
    streamed = stream_pos_events_to_bronze(spark, root)
    return silver.stg_transactions(streamed.drop("log_offset", "message_id"))


def apply_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """The loyalty database's current customers, from the stream of its changes."""
    folder, name = pos.message_source(spark, table_path(root, "customer_changes"))
    return customer_changes.apply_customer_changes(spark, folder, name, new_run_dir(spark, "customer_changes"))
