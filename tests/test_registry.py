"""Names outlive their session, and silver views follow bronze without being touched."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest

from larder.config import RunContext
from larder.plans import silver, silver_views
from larder.schemas import FEEDS
from larder.sources.feeds import Feeds, table_path
from larder.sources.registry import Registry, select_files
from tests.conftest import data_folder

AS_OF = RunContext().as_of
# What the views of a bronze layer must equal.
MODELS = {
    "stg_transactions": lambda feeds: silver.stg_transactions(feeds.transactions),
    "stg_customers": lambda feeds: silver.stg_customers(feeds.customers, AS_OF),
    "stg_products": lambda feeds: silver.stg_products(feeds.products),
    "stg_stores": lambda feeds: silver.stg_stores(feeds.stores, AS_OF),
    "stg_inventory": lambda feeds: silver.stg_inventory(feeds.inventory),
}


def publish_bronze(registry: Registry, folder: str) -> None:
    registry.publish({f"retail_bronze.{t}": select_files(table_path(folder, t)) for t, _, _ in FEEDS.values()})


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_silver_views_equal_the_models(spark, scratch, folder):
    registry = Registry(spark, tempfile.mkdtemp(prefix="names-", dir=scratch))
    publish_bronze(registry, data_folder(folder))
    registry.publish(silver_views.queries(AS_OF))
    for name, model in MODELS.items():
        found, expected = spark.table(f"retail_silver.{name}"), model(Feeds(spark, data_folder(folder)))
        assert found.dtypes == expected.dtypes, name
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty(), name


def test_views_show_rows_that_plain_spark_appends(spark, scratch):
    root = tempfile.mkdtemp(prefix="append-", dir=scratch)
    feeds = Feeds(spark, data_folder("sf0.001"))
    tables = [t for t, _, _ in FEEDS.values()]
    for table in tables:
        feeds.table(table).limit(0).write.parquet(table_path(root, table))
    registry = Registry(spark, f"{root}/warehouse")
    publish_bronze(registry, root)
    registry.publish(silver_views.queries(AS_OF))
    assert [spark.table(f"retail_silver.{name}").count() for name in MODELS] == [0] * 5
    for table in tables:
        feeds.table(table).write.mode("append").parquet(table_path(root, table))
    for name, model in MODELS.items():
        assert spark.table(f"retail_silver.{name}").count() == model(feeds).count() > 0


def test_a_new_session_finds_every_name(spark, scratch):
    registry = Registry(spark, tempfile.mkdtemp(prefix="later-", dir=scratch))
    first, _ = registry.write_version("retail_gold.numbers", spark.range(3))
    registry.publish({"retail_gold.numbers": first}, "one")
    registry.publish({"retail_gold.numbers": registry.write_version("retail_gold.numbers", spark.range(7))[0]})
    assert spark.table("retail_gold.numbers").count() == 7 and registry.query("retail_gold.numbers", "one") == first
    later = f"""
from larder import build_session
from larder.sources.registry import Registry
spark = build_session(master="local[1]", extra={{"spark.sql.warehouse.dir": {scratch + "/later"!r}}})
print("found", Registry(spark, {registry.root!r}).attach(), spark.table("retail_gold.numbers").count())
"""
    env = os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    said = subprocess.run([sys.executable, "-c", later], env=env, cwd=os.getcwd(), capture_output=True, text=True, timeout=120)
    assert "found ['retail_gold.numbers'] 7" in said.stdout, said.stderr[-2000:]


@pytest.mark.parametrize("rows", [[], [(None, 1)]])
def test_day_tables_without_days_keep_their_types(spark, scratch, rows):
    registry = Registry(spark, tempfile.mkdtemp(prefix="days-", dir=scratch))
    df = spark.createDataFrame(rows, "day date, n int")
    _, stored = registry.write_version("retail_gold.days", df, date_col="day")
    assert stored.dtypes == df.dtypes and stored.collect() == df.collect()
