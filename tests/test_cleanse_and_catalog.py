"""Projection, keys, casts, defaults, aggregate helpers, trends, table scans and load stamping."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators import (
    attach_metrics,
    cast_columns,
    distinct_counts,
    fill_defaults,
    group_totals,
    mean_money,
    project_contract,
    ratio_of_sums,
    require_keys,
    share_of_rows,
    stamp_run,
)
from larder.plans import jobs, reports
from larder.sources import bronze as bronze_io
from larder.sources.catalog import scan_table
from larder.sources.registry import Registry
from tests.conftest import data_folder

UTC = dt.timezone.utc


def test_project_contract_passes_lineage_through(spark):
    df = spark.createDataFrame([("a", 1, "src")], "x string, y int, _source_system string")
    out = project_contract(df, {"name": "x", "twice": F.col("y") * 2})
    assert out.columns == ["name", "twice", "_source_system"]
    assert tuple(out.first()) == ("a", 2, "src")


def test_require_keys_drops_null_keys_but_keeps_empty_strings(spark):
    df = spark.createDataFrame([("a", "1"), (None, "2"), ("", "3"), ("b", None)], "k string, j string")
    assert sorted(r["k"] for r in require_keys(df, ["k", "j"]).collect()) == ["", "a"]


def test_cast_columns_rounds_fractions_before_integer_casts(spark):
    df = spark.createDataFrame([(2.5, "12.345"), (-2.5, "7")], "q double, m string")
    out = cast_columns(df, {"q": "bigint", "m": "decimal(18,2)"}).collect()
    assert [(r["q"], r["m"]) for r in out] == [(3, Decimal("12.35")), (-3, Decimal("7.00"))]


def test_fill_defaults_and_attach_metrics(spark):
    dim = spark.createDataFrame([("C1",), ("C2",)], "customer_id string")
    metrics = spark.createDataFrame([("C1", 3, 7), ("C9", 1, 1)], "customer_id string, orders long, recency long")
    out = {r["customer_id"]: (r["orders"], r["recency"]) for r in attach_metrics(
        dim, metrics, "customer_id", {"orders": 0, "recency": 9999}).collect()}
    assert out == {"C1": (3, 7), "C2": (0, 9999)}
    df = spark.createDataFrame([(None, None)], "p string, n decimal(18,2)")
    assert tuple(fill_defaults(df, {"p": "unknown", "n": 0}).first()) == ("unknown", Decimal("0.00"))


def test_aggregate_helpers_match_brute_force(spark):
    rows = [("a", "T1", Decimal("10.00"), "online"), ("a", "T1", Decimal("30.00"), "in_store"),
            ("a", "T2", Decimal("5.01"), None), ("b", "T3", Decimal("1.00"), "online")]
    df = spark.createDataFrame(rows, "k string, t string, v decimal(18,2), c string")
    out = {r["k"]: r for r in df.groupBy("k").agg(
        mean_money("v").alias("mean"), share_of_rows(F.col("c") == "online").alias("share"),
        ratio_of_sums("v", "v").alias("self_ratio")).collect()}
    assert out["a"]["mean"] == Decimal("15.00") and out["a"]["share"] == Decimal("33.3")
    assert out["b"]["self_ratio"] == Decimal("100.00")
    totals = {r["k"]: (r["v"], r["rows"]) for r in group_totals(df, ["k"], ["v"]).collect()}
    assert totals == {"a": (Decimal("45.01"), 3), "b": (Decimal("1.00"), 1)}
    assert {r["k"]: r["distinct_t"] for r in distinct_counts(df, ["k"], ["t"]).collect()} == {"a": 2, "b": 1}


def test_stamp_run(spark):
    ts = dt.datetime(2025, 1, 1, tzinfo=UTC)
    out = stamp_run(spark.createDataFrame([(1,)], "x int"), ts).select(F.unix_micros("_updated_at")).first()[0]
    assert out == int(ts.timestamp() * 1_000_000)


def test_generic_trend_equals_the_monthly_report(spark):
    daily = jobs.Models(spark, data_folder("sf0.001")).daily
    generic = reports.sales_trend(daily, "month", "store_region").withColumnRenamed("month_start", "m")
    monthly = reports.sales_trend_monthly(daily).withColumnRenamed("month_start", "m")
    assert sorted(map(tuple, generic.collect()), key=repr) == sorted(map(tuple, monthly.collect()), key=repr)
    with pytest.raises(ValueError):
        reports.sales_trend(daily, "fortnight", "store_id")


def test_scan_table_finds_published_names(spark, scratch):
    registry = Registry(spark, tempfile.mkdtemp(prefix="catalog-", dir=scratch))
    registry.publish({"retail_gold.t_stored": registry.write_version("retail_gold.t_stored", spark.range(1, 2))[0]})
    assert scan_table(spark, "gold", "t_stored").first()["id"] == 1
    assert scan_table(spark, "gold", "t_stored", registry.root).first()["id"] == 1
    for root in (None, registry.root):
        with pytest.raises(LookupError):
            scan_table(spark, "gold", "t_missing", root)


def test_landed_files_without_lineage_are_stamped(spark, scratch):
    folder = tempfile.mkdtemp(prefix="landed-json-", dir=scratch)
    # made-up product rows for the test, landed without lineage columns
    with open(os.path.join(folder, "products.json"), "w") as fh:
        fh.write('{"product_id": "P1", "product_name": "Tea", "unit_cost": 1.5}\n')
        fh.write('{"product_id": "P2", "product_name": "Jam"}\n')
        fh.write('{"product_id": "P3", "unit_cost": \n')
    layer = bronze_io.Bronze(tempfile.mkdtemp(prefix="bronze-json-", dir=scratch))
    loaded_at = dt.datetime(2025, 1, 2, tzinfo=UTC)
    result = bronze_io.load_bronze(spark, layer, "products", folder, fmt="json", loaded_at=loaded_at, source="erp")
    assert (result["rows_read"], result["rows_appended"], result["rows_quarantined"]) == (3, 2, 1)
    rows = bronze_io.read_bronze(spark, layer, "products").select("product_id", "_source_system").collect()
    assert sorted(tuple(r) for r in rows) == [("P1", "erp"), ("P2", "erp")]
