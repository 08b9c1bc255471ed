"""Plan shapes that the design relies on, read from ``explain``."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.config import new_run_dir
from larder.operators.neighbours import with_neighbours
from larder.plans import jobs, reports
from larder.sources.sinks import publish_clustered, publish_partitioned
from tests.conftest import data_folder
from tests.plan_text import plan_text


def test_deduplication_limits_each_key_before_the_shuffle(spark):
    plan = plan_text(jobs.stg_transactions(spark, data_folder("sf0.001")))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and partial < plan.index("Exchange")


def test_key_filter_reaches_the_scan_but_validation_stays_above_the_window(spark):
    plan = plan_text(jobs.stg_transactions(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan
    assert "GreaterThanOrEqual(total_amount" not in plan


def test_recent_sales_read_only_their_day_partitions(spark):
    m = jobs.Models(spark, data_folder("sf0.001"))
    stored = publish_partitioned(m.sales, new_run_dir(spark, "plan_test") + "/fct_sales", "transaction_date", ("store_id",))
    recent = reports.scan_recent(stored, 30, dt.date(2025, 1, 1), {"store_id": ["S001", "S007"]})
    plan = plan_text(recent)
    assert "PartitionFilters: [isnotnull(transaction_date" in plan
    assert "transaction_date#" in plan and ">= 2024-12-02" in plan
    assert "PushedFilters: [In(store_id, [S001,S007])]" in plan


def test_reports_read_only_the_columns_they_need(spark):
    plan = plan_text(jobs.revenue_by_region(spark, data_folder("sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema: ")]  # of the stored fact alone
    assert scans == ["ReadSchema: struct<transaction_id:string,total_amount:decimal(18,2),gross_profit:decimal(38,2),store_region:string>"]
    assert "Join" not in plan and "Window" not in plan


def test_neighbour_windows_run_per_range_partition_not_per_key(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 1, 3)], "k string, t int, v int")
    plan = plan_text(with_neighbours(df, "k", "t", ["v"], partitions=2))
    assert "hashpartitioning(_part" in plan
    assert "hashpartitioning(k#" not in plan


def test_files_of_a_large_day_hold_separate_store_ranges(spark):
    rows = spark.range(20_000).selectExpr(
        "id", "if(id % 10 = 0, date'2024-01-01', date'2024-01-02') AS day", "concat('S', lpad(hash(id) % 50 + 50, 3, '0')) AS store_id"
    )
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # so that this small table gets several files
    try:
        stored = publish_clustered(rows, new_run_dir(spark, "clustered") + "/sales", ["store_id"], "day")
    finally:
        spark.conf.set(setting, before)
    assert sorted(stored.collect()) == sorted(rows.collect())
    files = stored.where("day = '2024-01-02'").groupBy(F.input_file_name()).agg(F.min("store_id"), F.max("store_id"))
    ranges = sorted((low, high) for _, low, high in files.collect())
    assert len(ranges) > 1 and all(one[1] < other[0] for one, other in zip(ranges, ranges[1:]))
