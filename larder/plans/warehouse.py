"""Whole-warehouse operations: full refresh, incremental fact refresh, customer merge."""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import RunContext, ensure_checkpoint_dir
from larder.functions import activity_status, days_between
from larder.operators import latest_per_key
from larder.plans import gold, silver, silver_views
from larder.plans.quality import RESULT_COLUMNS, run_quality_suite
from larder.sources.registry import Registry, bucketed, select_files
from larder.sources.sinks import append_rows, by_day, layout, write_table

SILVER_VIEWS = ("stg_transactions", "stg_customers", "stg_products", "stg_stores", "stg_inventory")
GOLD_TABLES = ("dim_customer", "dim_product", "dim_store", "dim_date", "fct_sales", "fct_daily_sales", "fct_inventory")
HISTORY = "retail_data_quality.test_results"


# Large bronze tables are stored in buckets of these columns, which belong to the keys of their silver views.
BRONZE_BUCKETS = {
    "raw_transactions": ["transaction_id"],
    "raw_customers": ["customer_id"],
    "raw_inventory": ["store_id", "product_id"],
}
# A bucket is read by one task: as many as a shuffle has partitions when a table is first filled, at least this many.
LEAST_BUCKETS = 64


def append_bronze(registry: Registry, rows: Mapping[str, DataFrame]) -> None:
    """Append newly landed rows to the stored bronze tables; views over them show the rows at once.

    All versions of a key share a bucket. Rows are dealt to buckets once, when they land, and every
    later search for the latest versions finds them together instead of moving the whole table again.
    """
    published = {}
    for table, df in rows.items():
        name = f"retail_bronze.{table}"
        folder, known = registry.folder(name), registry.query(name)
        # Catalogs of several warehouses can meet in a session, so the table's name tells its folder.
        stored = f"{name}_{zlib.crc32(folder.encode()):08x}"
        if table not in BRONZE_BUCKETS or known == select_files(folder):
            df.write.mode("append").parquet(folder)
            published |= {} if known else {name: select_files(folder)}
            continue
        keys = BRONZE_BUCKETS[table]
        buckets = max(LEAST_BUCKETS, int(registry.spark.conf.get("spark.sql.shuffle.partitions")))
        definition = {stored: registry.query(stored) or bucketed(folder, df.schema, keys, buckets)}
        registry.define(definition)
        # Lines of a sale are alike, so they take less room on their way side by side. Spark drops a sort
        # that another one follows, unless the rows are counted in between.
        placed = df.select(*registry.spark.table(stored).columns).sortWithinPartitions(*keys)
        counted = placed.observe(f"landed in {table}", F.count(F.lit(1)).alias("rows"))
        counted.repartition(buckets, *keys).write.insertInto(stored)
        published |= {} if known else definition | {name: f"SELECT * FROM {stored}"}
    registry.publish(published)


def refresh_warehouse(registry: Registry, ctx: RunContext, state: str = "") -> DataFrame:
    """Publish the silver views over bronze, replace the gold tables, then run and log the quality checks.

    The registry must have names for the bronze tables. New gold tables are written beside the current
    ones and checked, and only then do all names pass on to them together: if a write or the suite fails,
    readers keep the previous tables. The daily aggregate is read from the stored line fact. Returns this
    run's quality results, which also go to the end of the test history. ``state`` says what the tables
    were built from (see :meth:`Registry.query`).
    """
    spark = registry.spark
    queries = silver_views.queries(ctx.as_of)
    # A new session does not know the views yet, even if they are published.
    if any(registry.query(name) != query or not spark.catalog.tableExists(name) for name, query in queries.items()):
        registry.publish(queries)
    views = {name: spark.table(f"retail_silver.{name}") for name in SILVER_VIEWS}
    stored: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        date_col, order_by = gold.LAYOUTS[name]
        full = f"retail_gold.{name}"
        stored[full], rows = registry.write_version(full, df, order_by, date_col, name in gold.PLACED)
        return rows

    # The deduplicated sale lines feed both the customer dimension and the line fact.
    ensure_checkpoint_dir(spark)
    lines = views["stg_transactions"].checkpoint()
    customers = write("dim_customer", gold.dim_customer(views["stg_customers"], lines, ctx.as_of, ctx.run_ts))
    sales = write("fct_sales", gold.fct_sales_by_day(lines, views["stg_products"], views["stg_stores"]))
    products = write("dim_product", gold.dim_product(views["stg_products"], ctx.run_ts))
    write("dim_store", gold.dim_store(views["stg_stores"], ctx.run_ts))
    write("dim_date", gold.sale_calendar(spark.table("retail_bronze.raw_transactions")))
    write("fct_daily_sales", gold.fct_daily_sales(sales, ctx.run_ts))
    write("fct_inventory", gold.fct_inventory(views["stg_inventory"], ctx.run_ts))

    suite = run_quality_suite(sales, customers, products, ctx.run_ts)
    results = spark.createDataFrame(suite.collect(), suite.schema).select(*RESULT_COLUMNS)  # one row for each check
    history = registry.folder(HISTORY)
    append_rows(results, history)
    registry.publish(stored | {HISTORY: select_files(history, RESULT_COLUMNS)}, state)
    return results


def table_totals(registry: Registry) -> list[tuple[str, int, Decimal | None]]:
    """Rows and revenue of every silver, gold and quality table that the registry names, one total for each.

    Revenue is NULL where a table has no such column or no rows.
    """
    totals = []
    for name in registry.attach():
        table = registry.spark.table(name)
        money = next((c for c in ("total_amount", "gross_revenue", "lifetime_revenue") if c in table.columns), None)
        revenue = F.sum(money).cast("decimal(38,2)") if money else F.lit(None)
        if not name.startswith("retail_bronze."):
            totals.append((name, *table.agg(F.count(F.lit(1)), revenue).first()))
    return totals


# ------------------------------------------------------------ incremental fact


@dataclass
class PartitionRefresh:
    """What an incremental refresh rewrote."""

    rewritten_dates: list[dt.date | None] = field(default_factory=list)
    full_rebuild: bool = False


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> "F.Column":
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def refresh_sales_partitions(
    spark: SparkSession,
    table_path: str,
    raw_transactions: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    since: dt.datetime,
    dimensions_changed: bool,
) -> PartitionRefresh:
    """Rewrite only the sale-date partitions of a stored ``fct_sales`` that new loads can change.

    New loads are raw rows ingested at or after ``since``. Their line keys are
    the affected lines; a day is rewritten when it held one of them before or
    holds one after. The new content of such a day is its stored rows of
    unaffected lines plus the rebuilt affected lines, so only the new bronze
    rows and the affected days are read. When a dimension changed
    every day is rewritten. Days left empty (the NULL day too) are overwritten
    with nothing.
    """
    keys = silver.TRANSACTION_KEY
    stored = spark.read.parquet(table_path)
    columns = [c for c in stored.columns if c != "transaction_date"]
    columns.insert(1, "transaction_date")
    stored = stored.select(*columns)

    ensure_checkpoint_dir(spark)
    if dimensions_changed:
        lines = silver.stg_transactions(raw_transactions).checkpoint()
        present = {r[0] for r in lines.select("transaction_date").distinct().collect()}
        dates = list(present | {r[0] for r in stored.select("transaction_date").distinct().collect()})
        _overwrite_days(spark, table_path, gold.fct_sales_by_day(lines, products, stores), dates, present)
        return PartitionRefresh(sorted(dates, key=lambda d: (d is None, d)), full_rebuild=True)

    # The latest version of an affected line is always a new row, so older bronze rows need not be read.
    new_raw = raw_transactions.where(F.col("_ingested_at") >= F.lit(since))
    new_keys = new_raw.select(*keys).distinct()
    rebuilt_lines = gold.fct_sales(silver.stg_transactions(new_raw).checkpoint(), products, stores)

    held = stored.join(new_keys, _null_safe_keys(stored, new_keys, keys), "left_semi").select("transaction_date")
    days = held.union(rebuilt_lines.select("transaction_date")).distinct()
    dates = [r[0] for r in days.collect()]
    if not dates:
        return PartitionRefresh([])

    day_set = [d for d in dates if d is not None]
    in_days = F.col("transaction_date").isin(day_set) if day_set else F.lit(False)
    if None in dates:
        in_days = in_days | F.col("transaction_date").isNull()
    kept = stored.where(in_days).join(new_keys, _null_safe_keys(stored, new_keys, keys), "left_anti")
    new_content = kept.unionByName(rebuilt_lines.where(in_days))
    # Materialise before overwriting: the new content reads the partitions it replaces.
    staged = by_day(new_content, "transaction_date").checkpoint(eager=True)
    present = {r[0] for r in staged.select("transaction_date").distinct().collect()}
    _overwrite_days(spark, table_path, staged, dates, present)
    return PartitionRefresh(sorted(dates, key=lambda d: (d is None, d)))


def _overwrite_days(spark: SparkSession, table_path: str, content: DataFrame, dates: list, present: set) -> None:
    """Replace exactly the given day partitions of a table with ``content``, placed by day; it has the days ``present``."""
    _, order_by = gold.LAYOUTS["fct_sales"]
    (
        layout(content, order_by, "transaction_date", placed=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("transaction_date")
        .parquet(table_path)
    )
    emptied = [d for d in dates if d not in present]
    if not emptied:
        return
    view = "_larder_sales_partitions"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} USING parquet OPTIONS (path '{table_path}')")
    value_columns = [c for c in content.columns if c != "transaction_date"]
    empty_select = ", ".join(
        f"CAST(NULL AS {content.schema[c].dataType.simpleString()}) AS `{c}`" for c in value_columns
    )
    for d in emptied:
        day = "NULL" if d is None else f"DATE'{d.isoformat()}'"
        spark.sql(
            f"INSERT OVERWRITE TABLE {view} PARTITION (transaction_date = {day}) "
            f"SELECT {empty_select} FROM range(1) WHERE false"
        )
    spark.catalog.dropTempView(view)


# ------------------------------------------------------------- customer merge

RAW_VERSION = "_raw_version"
# Customers are stored in this many parts by a hash of their id; a merge rewrites only parts that change.
CUSTOMER_PARTS = 64


def _customer_rows(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Cleaned rows of the latest version of each customer, beside that version, whose order decides later merges."""
    winners = latest_per_key(raw.where(F.col("customer_id").isNotNull()), ["customer_id"])
    others = [c for c in raw.columns if c not in ("customer_id", "_ingested_at")]
    version = winners.select("customer_id", F.struct("_ingested_at", *others).alias(RAW_VERSION))
    part = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_PARTS)).cast("int")
    return silver.stg_customers(winners, as_of).join(version, "customer_id").withColumn("part", part)


def _write_customer_parts(rows: DataFrame, path: str) -> None:
    """Replace exactly the parts that ``rows`` has."""
    placed = rows.repartition("part").sortWithinPartitions("part", "customer_id")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


def write_current_customers(raw_customers: DataFrame, path: str, as_of: dt.date) -> None:
    """Store the current-customer table for the first time."""
    _write_customer_parts(_customer_rows(raw_customers, as_of), path)


def read_current_customers(spark: SparkSession, path: str, as_of: dt.date) -> DataFrame:
    """The stored customers with the columns of ``stg_customers``, their day counts and status as of ``as_of``."""
    stored = spark.read.parquet(path)
    idle = days_between(as_of, "last_activity_date")
    dated = {
        "days_since_signup": days_between(as_of, "signup_date"),
        "days_since_last_activity": idle,
        "activity_status": activity_status(idle),
    }
    return stored.drop(RAW_VERSION, "part").withColumns(dated)


def merge_customer_updates(incoming_raw: DataFrame, path: str, as_of: dt.date) -> int:
    """Merge new customer versions into the stored table; returns how many customers changed.

    A version replaces the stored row of its customer if it wins under the silver latest-version rule;
    new customers are added and none is deleted. Only parts with such a customer are written again, so
    merging the same batch twice writes nothing the second time.
    """
    spark = incoming_raw.sparkSession
    stored = spark.read.parquet(path)
    held = stored.select("customer_id", F.col(RAW_VERSION).alias("held"))
    ensure_checkpoint_dir(spark)
    arrived = _customer_rows(incoming_raw, as_of).join(held, "customer_id", "left")
    wins = F.col("held").isNull() | (F.col(RAW_VERSION) > F.col("held"))  # NULL is the smallest value in a struct
    changed = arrived.where(wins).drop("held").checkpoint()
    parts = [row["part"] for row in changed.select("part").distinct().collect()]
    if parts:
        kept = stored.where(F.col("part").isin(parts)).join(changed.select("customer_id"), "customer_id", "left_anti")
        _write_customer_parts(kept.unionByName(changed).checkpoint(), path)  # it reads the files that it replaces
    return changed.count()


def write_sales_fact(path: str, sales: DataFrame, placed: bool = False) -> None:
    """Store a sales fact by day, ordered by store and product within a day; ``placed`` rows are not moved again."""
    date_col, order_by = gold.LAYOUTS["fct_sales"]
    write_table(sales, path, order_by, date_col, placed=placed)
