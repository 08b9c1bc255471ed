"""Refreshes, incremental partitions, merges and bronze loads keep their promises."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from larder.config import RunContext
from larder.plans import gold, silver, silver_views, warehouse
from larder.schemas import FEEDS
from larder.sources import bronze as bronze_io
from larder.sources.feeds import Feeds, table_path
from larder.sources.registry import Registry, select_files
from larder.sources.sinks import read_table
from tests.conftest import data_folder
from tests.plan_text import plan_text

CTX = RunContext()


def _raw(spark, folder):
    feeds = Feeds(spark, data_folder(folder))
    return {table: feeds.table(table) for table, _, _ in FEEDS.values()}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _registry(spark, scratch) -> Registry:
    """A new warehouse whose bronze is the smallest sample."""
    registry = Registry(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch))
    warehouse.append_bronze(registry, _raw(spark, "sf0.001"))
    return registry


def test_two_refreshes_give_equal_gold_and_two_result_sets(spark, scratch):
    registry = _registry(spark, scratch)
    gold_now = []
    for _ in range(2):
        assert warehouse.refresh_warehouse(registry, CTX).count() == 5
        gold_now.append({name: _rows(spark.table(f"retail_gold.{name}")) for name in warehouse.GOLD_TABLES})
    assert gold_now[0] == gold_now[1]
    assert spark.table(warehouse.HISTORY).count() == 10


@pytest.mark.parametrize("broken", ["feed", "suite"])
def test_failed_refresh_leaves_previous_tables(spark, scratch, monkeypatch, broken):
    registry = _registry(spark, scratch)
    warehouse.refresh_warehouse(registry, CTX)
    before = {name: registry.query(f"retail_gold.{name}") for name in warehouse.GOLD_TABLES}
    if broken == "feed":
        rows = _raw(spark, "sf0.001")["raw_inventory"].columns
        bad = ", ".join("bigint(raise_error('unreadable')) AS stock_on_hand" if c == "stock_on_hand" else c for c in rows)
        folder = registry.folder("retail_bronze.raw_inventory")
        registry.publish({"retail_bronze.raw_inventory": f"SELECT {bad} FROM parquet.`{folder}`"})
    else:
        monkeypatch.setattr(warehouse, "run_quality_suite", lambda *_: spark.sql("SELECT raise_error('the suite fails')"))
    with pytest.raises(Exception, match="unreadable|suite fails"):
        warehouse.refresh_warehouse(registry, CTX)
    assert {name: registry.query(f"retail_gold.{name}") for name in warehouse.GOLD_TABLES} == before
    assert spark.table("retail_gold.fct_sales").count() > 0 and spark.table(warehouse.HISTORY).count() == 5


def test_refresh_finds_published_views_in_a_new_session(spark, scratch, monkeypatch):
    registry = Registry(spark, tempfile.mkdtemp(prefix="views-", dir=scratch))
    registry.publish({f"retail_bronze.{t}": select_files(table_path(data_folder("odd"), t)) for t, _, _ in FEEDS.values()})
    registry.publish(silver_views.queries(CTX.as_of))
    spark.sql("DROP VIEW retail_silver.stg_transactions")  # as in a session that has not seen it
    monkeypatch.setattr(gold, "dim_customer", lambda *_: spark.sql("SELECT raise_error('views were found')"))
    with pytest.raises(Exception, match="views were found"):
        warehouse.refresh_warehouse(registry, CTX)


@pytest.mark.parametrize("plain", [False, True])
def test_latest_rows_of_appended_bronze_are_found_without_a_shuffle(spark, scratch, plain):
    registry = Registry(spark, tempfile.mkdtemp(prefix="buckets-", dir=scratch))
    raw = _raw(spark, "odd")
    if plain:  # a warehouse whose bronze was stored without buckets goes on as it is
        folders = {f"retail_bronze.{table}": registry.folder(f"retail_bronze.{table}") for table in raw}
        for table, df in raw.items():
            df.limit(0).write.parquet(folders[f"retail_bronze.{table}"])
        registry.publish({name: select_files(folder) for name, folder in folders.items()})
    first = F.xxhash64("_ingested_at", "_source_system") % 2 == 0
    for rows in (first, ~first):
        warehouse.append_bronze(registry, {table: df.where(rows) for table, df in raw.items()})
        registry.publish(silver_views.queries(CTX.as_of))
    models = {
        "stg_transactions": silver.stg_transactions(raw["raw_transactions"]),
        "stg_customers": silver.stg_customers(raw["raw_customers"], CTX.as_of),
        "stg_inventory": silver.stg_inventory(raw["raw_inventory"]),
    }
    for name, model in models.items():
        found = spark.table(f"retail_silver.{name}")
        assert ("Exchange" in plan_text(found, "simple")) == plain, name
        assert _rows(found) == _rows(model), name


def test_daily_sales_do_not_copy_each_line_to_count_ids(spark):
    rows = [("t1", "c1"), ("t1", "c1"), ("t2", ""), ("t3", None), ("t3", "c1")]
    sales = spark.createDataFrame(rows, "transaction_id string, customer_id string").selectExpr(
        "*", "DATE'2024-05-01' AS transaction_date", "'s' AS store_id", "'r' AS store_region", "'web' AS channel",
        "1L AS quantity", "2.00BD AS total_amount", "0.00BD AS discount_amount", "1.00BD AS gross_profit",
    )
    daily = gold.fct_daily_sales(sales)
    assert "Expand" not in plan_text(daily, "simple")
    row = daily.first()
    assert (row["transaction_count"], row["unique_customers"], row["units_sold"]) == (3, 2, 5)


def test_sale_lines_move_to_their_days_before_they_get_attributes(spark, monkeypatch):
    feeds = Feeds(spark, data_folder("odd"))
    models = silver.stg_transactions(feeds.transactions), silver.stg_products(feeds.products), silver.stg_stores(feeds.stores)
    placed = gold.fct_sales_by_day(*models)
    plan = plan_text(placed, "simple")  # what runs first comes last
    assert plan.count("REBALANCE_PARTITIONS") == 1 and plan.rindex("LeftOuter") < plan.index("REBALANCE_PARTITIONS")
    expected = _rows(gold.fct_sales(*models))
    assert _rows(placed) == expected
    monkeypatch.setattr(gold, "SMALL_DIMENSION", 1)
    assert _rows(gold.fct_sales_by_day(*models)) == expected


def _files_by_day(path):
    out = {}
    for entry in os.listdir(path):
        if entry.startswith("transaction_date="):
            out[entry] = sorted(os.listdir(os.path.join(path, entry)))
    return out


def test_incremental_refresh_equals_full_rebuild_and_keeps_other_days(spark, scratch):
    feeds = Feeds(spark, data_folder("odd"))
    cutoff = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    before = F.col("_ingested_at") < F.lit(cutoff)
    path = tempfile.mkdtemp(prefix="incr-", dir=scratch) + "/fct_sales"
    products, stores = silver.stg_products(feeds.products), silver.stg_stores(feeds.stores)
    warehouse.write_sales_fact(path, gold.fct_sales(silver.stg_transactions(feeds.transactions.where(before)), products, stores))
    files_before = _files_by_day(path)
    outcome = warehouse.refresh_sales_partitions(spark, path, feeds.transactions, products, stores, cutoff, False)
    files_after = _files_by_day(path)
    rewritten = {f"transaction_date={d}" for d in outcome.rewritten_dates if d is not None}
    assert rewritten and len(rewritten) < len(files_before)
    for day, files in files_before.items():
        if day not in rewritten and "__HIVE_DEFAULT_PARTITION__" not in day:
            assert files_after.get(day) == files, day
    full = gold.fct_sales(silver.stg_transactions(feeds.transactions), products, stores)
    stored = read_table(spark, path, full.columns)
    assert _rows(stored) == _rows(full)


def test_incremental_refresh_reads_only_new_bronze_rows(spark, scratch):
    feeds = Feeds(spark, data_folder("odd"))
    cutoff = dt.datetime(2024, 12, 15, tzinfo=dt.timezone.utc)
    raw = feeds.transactions.where("transaction_date >= '2024-12-01'").checkpoint()
    older = F.col("_ingested_at") < F.lit(cutoff)
    path = tempfile.mkdtemp(prefix="incr-", dir=scratch) + "/fct_sales"
    products, stores = silver.stg_products(feeds.products), silver.stg_stores(feeds.stores)
    warehouse.write_sales_fact(path, gold.fct_sales(silver.stg_transactions(raw.where(older)), products, stores))
    unreadable = F.when(older, F.raise_error(F.lit("an older row is read"))).otherwise(F.col("payment_method"))
    landed = raw.withColumn("payment_method", unreadable)
    assert warehouse.refresh_sales_partitions(spark, path, landed, products, stores, cutoff, False).rewritten_dates
    full = gold.fct_sales(silver.stg_transactions(raw), products, stores)
    assert _rows(read_table(spark, path, full.columns)) == _rows(full)


def _part_files(path):
    return {part: sorted(os.listdir(os.path.join(path, part))) for part in os.listdir(path) if part.startswith("part=")}


def test_merge_equals_rebuild_and_a_rerun_writes_nothing(spark, scratch):
    raw = Feeds(spark, data_folder("odd")).customers
    cutoff = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    before = F.col("_ingested_at") < F.lit(cutoff)
    path = tempfile.mkdtemp(prefix="merge-", dir=scratch) + "/customers"
    warehouse.write_current_customers(raw.where(before), path, CTX.as_of)
    assert warehouse.merge_customer_updates(raw.where(~before), path, CTX.as_of) > 0
    files = _part_files(path)
    assert warehouse.merge_customer_updates(raw.where(~before), path, CTX.as_of) == 0
    assert warehouse.merge_customer_updates(raw.where(before), path, CTX.as_of) == 0  # older versions lose
    assert _part_files(path) == files
    later = CTX.as_of + dt.timedelta(days=40)
    for as_of in (CTX.as_of, later):
        rebuilt = silver.stg_customers(raw, as_of)
        assert _rows(warehouse.read_current_customers(spark, path, as_of).select(*rebuilt.columns)) == _rows(rebuilt)

    newest = raw.where("customer_id IS NOT NULL").limit(1).withColumn("_ingested_at", F.lit(dt.datetime(2030, 1, 1)))
    assert warehouse.merge_customer_updates(newest, path, CTX.as_of) == 1
    assert sum(files[part] != now for part, now in _part_files(path).items()) == 1


def test_bronze_reload_appends_nothing(spark, scratch):
    layer = bronze_io.Bronze(tempfile.mkdtemp(prefix="bronze-", dir=scratch))
    path = table_path(data_folder("sf0.001"), "raw_stores")
    first = bronze_io.load_bronze(spark, layer, "stores", path)
    again = bronze_io.load_bronze(spark, layer, "stores", path)
    assert first["rows_read"] == first["rows_appended"] + first["rows_quarantined"] == 54
    assert again["rows_appended"] == 0
    assert bronze_io.read_bronze(spark, layer, "stores").count() == 54


def test_malformed_landed_rows_are_quarantined(spark, scratch):
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    # made-up store rows for the test: one line has text where a number belongs, one lacks its load time
    lines = [
        "store_id,store_name,store_type,address,city,state_province,country_code,region,timezone,square_footage,"
        "open_date,close_date,is_active,manager_name,_ingested_at,_source_system",
        'S1,One,standard,1 Way,Town,ST,GB,EMEA,UTC,1000,2020-01-01,\\N,true,Ann,2024-01-01T00:00:00Z,pos',
        'S2,Two,standard,2 Way,Town,ST,GB,EMEA,UTC,lots,2020-01-01,\\N,true,Bob,2024-01-01T00:00:00Z,pos',
        'S3,"",outlet,3 Way,Town,ST,GB,EMEA,UTC,900,2020-01-01,\\N,true,Cy,\\N,pos',
    ]
    with open(os.path.join(folder, "stores.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    layer = bronze_io.Bronze(tempfile.mkdtemp(prefix="bronze-csv-", dir=scratch))
    result = bronze_io.load_bronze(spark, layer, "stores", folder, fmt="csv")
    assert (result["rows_read"], result["rows_appended"], result["rows_quarantined"]) == (3, 1, 2)
    kept = bronze_io.read_bronze(spark, layer, "stores").collect()
    assert [r["store_id"] for r in kept] == ["S1"]


def test_a_load_that_dies_before_its_entry_lands_rows_once(spark, scratch, monkeypatch):
    layer = bronze_io.Bronze(tempfile.mkdtemp(prefix="bronze-crash-", dir=scratch))
    path = table_path(data_folder("sf0.001"), "raw_stores")
    with monkeypatch.context() as broken:
        broken.setattr(bronze_io, "MANIFEST_DDL", "no such type")
        broken.setattr(bronze_io, "manifest", lambda spark, _: spark.createDataFrame([], "feed string, batch_id string"))
        with pytest.raises(Exception):
            bronze_io.load_bronze(spark, layer, "stores", path)
    assert len(os.listdir(layer.table("stores"))) == 1  # its rows are there, but no entry lists them
    assert [bronze_io.load_bronze(spark, layer, "stores", path)["rows_appended"] for _ in range(2)] == [54, 0]
    landed = Feeds(spark, data_folder("sf0.001")).stores
    assert _rows(bronze_io.read_bronze(spark, layer, "stores")) == _rows(landed)


def test_misfit_parquet_rows_are_quarantined(spark, scratch):
    folder = tempfile.mkdtemp(prefix="landed-parquet-", dir=scratch)
    stores = Feeds(spark, data_folder("sf0.001")).stores
    # made up for the test: text where a number belongs
    text = F.when(F.col("store_id") == "S001", F.lit("lots")).otherwise(F.col("square_footage").cast("string"))
    stores.withColumn("square_footage", text).write.parquet(f"{folder}/stores")
    layer = bronze_io.Bronze(f"{folder}/bronze")
    found = bronze_io.load_bronze(spark, layer, "stores", f"{folder}/stores")
    bad = stores.where("store_id = 'S001'").count()
    assert (found["rows_read"], found["rows_appended"], found["rows_quarantined"]) == (54, 54 - bad, bad)
    kept = bronze_io.read_bronze(spark, layer, "stores")
    assert kept.dtypes == stores.dtypes and _rows(kept) == _rows(stores.where("store_id IS DISTINCT FROM 'S001'"))
    assert all('"square_footage":"lots"' in r["_delivered"] for r in bronze_io.read_quarantine(spark, layer, "stores").collect())
