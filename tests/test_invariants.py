"""Properties that hold for any bronze: repeats, input order and additivity."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.plans import gold, jobs, silver
from larder.sources.feeds import Feeds
from tests.conftest import data_folder


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_redelivering_every_row_changes_no_silver_or_gold_value(spark):
    feeds = Feeds(spark, data_folder("odd"))
    twice = {name: feeds.table(name).unionByName(feeds.table(name)) for name in
             ("raw_transactions", "raw_customers", "raw_products", "raw_inventory")}
    lines = silver.stg_transactions(feeds.transactions)
    lines2 = silver.stg_transactions(twice["raw_transactions"])
    assert _sorted_rows(lines) == _sorted_rows(lines2)
    customers = silver.stg_customers(feeds.customers)
    customers2 = silver.stg_customers(twice["raw_customers"])
    dim = gold.dim_customer(customers, lines)
    dim2 = gold.dim_customer(customers2, lines2)
    assert _sorted_rows(dim) == _sorted_rows(dim2)
    inv = gold.fct_inventory(silver.stg_inventory(feeds.inventory))
    inv2 = gold.fct_inventory(silver.stg_inventory(twice["raw_inventory"]))
    assert _sorted_rows(inv) == _sorted_rows(inv2)


def test_input_order_does_not_matter(spark):
    raw = Feeds(spark, data_folder("odd")).transactions
    shuffled = raw.orderBy(F.rand(17)).repartition(5)
    assert _sorted_rows(silver.stg_transactions(raw)) == _sorted_rows(silver.stg_transactions(shuffled))


def test_daily_revenue_adds_up_to_line_revenue(spark):
    m = jobs.Models(spark, data_folder("sf0.001"))
    lines = m.sales.agg(F.sum("total_amount"), F.sum("quantity"), F.count(F.lit(1))).first()
    daily = m.daily.agg(F.sum("gross_revenue"), F.sum("units_sold")).first()
    assert lines[0] == daily[0] and lines[1] == daily[1]


def test_reloaded_store_doubles_its_sales_rows(spark):
    m = jobs.Models(spark, data_folder("odd"))
    repeated = m.stores.groupBy("store_id").count().where("count > 1").select("store_id")
    doubled = m.sales.join(repeated, "store_id", "left_semi").count()
    base = m.transactions.join(repeated, "store_id", "left_semi").count()
    per_store = m.stores.join(repeated, "store_id", "left_semi").groupBy("store_id").count()
    expected = (
        m.transactions.join(per_store, "store_id").agg(F.sum("count")).first()[0]
    )
    assert doubled == expected and doubled > base
