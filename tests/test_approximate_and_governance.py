"""Queries without exact SQL: approximate answers against brute force, and governance properties."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from larder.plans import baskets, governance, jobs, reports
from tests.conftest import data_folder


def test_approximate_daily_customers_stay_within_bounds(spark):
    m = jobs.Models(spark, data_folder("sf0.01"))
    approx = {(r[0], r[1]): r[2] for r in reports.approx_daily_unique_customers(m.sales).collect()}
    c = F.col("customer_id")
    exact = {
        (r[0], r[1]): r[2]
        for r in m.sales.where(c.isNotNull() & (c != ""))
        .groupBy("transaction_date", "store_region")
        .agg(F.count_distinct("customer_id"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert all(approx[k] == v for k, v in exact.items() if v < 100)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approximate_daily_customers_never_drop_when_rows_are_added(spark):
    m = jobs.Models(spark, data_folder("sf0.001"))
    half = m.sales.where(F.col("transaction_id") < "TXN0005")
    before = {(r[0], r[1]): r[2] for r in reports.approx_daily_unique_customers(half).collect()}
    after = {(r[0], r[1]): r[2] for r in reports.approx_daily_unique_customers(m.sales).collect()}
    assert all(after[k] >= v for k, v in before.items())


def test_basket_value_quantiles_have_ranks_near_their_targets(spark):
    m = jobs.Models(spark, data_folder("sf0.01"))
    result = {r["region"]: r for r in baskets.approx_basket_value_quantiles(m.transactions, m.feeds.stores).collect()}
    per_basket = (
        m.transactions.groupBy("transaction_id")
        .agg(F.sum("total_amount").alias("v"), F.max("store_id").alias("store_id"))
        .join(baskets.store_regions(m.feeds.stores), "store_id", "left")
        .select("region", F.col("v").cast("double").alias("v"))
        .collect()
    )
    values = defaultdict(list)
    for region, v in per_basket:
        values[region].append(v)
    assert result.keys() == values.keys()
    for region, vs in values.items():
        vs.sort()
        n = len(vs)
        assert result[region]["baskets"] == n
        for q, target in (("p50", 0.5), ("p90", 0.9)):
            value = result[region][q]
            lo = sum(x < value for x in vs)
            hi = sum(x <= value for x in vs)
            # some rank of the chosen value lies within 1% of n of the target rank
            assert lo - 0.01 * n <= target * n <= hi + 0.01 * n, (region, q)


def test_pseudonyms_are_stable_distinct_and_hide_the_input(spark):
    # made-up customer rows for the test
    rows = [
        ("C1", "Ann", "Lee", "ann@example.com"),
        ("C2", "Ann", "Lee", "ann.lee@example.com"),
        ("C3", None, "Kim", None),
        ("C4", "Bo", "Ann", "bo@example.org"),
    ]
    df = spark.createDataFrame(rows, "customer_id string, first_name string, last_name string, email string")
    once = {r["customer_id"]: r for r in governance.mask_pii_customers(df).collect()}
    again = {r["customer_id"]: r for r in governance.mask_pii_customers(df).collect()}
    assert once == again
    assert once["C1"]["first_name"] == once["C2"]["first_name"]
    assert once["C1"]["email"] != once["C2"]["email"]
    assert once["C3"]["first_name"] is None and once["C3"]["email"] is None
    for original in rows:
        masked = once[original[0]]
        for i, col in ((1, "first_name"), (2, "last_name"), (3, "email")):
            if original[i] is not None:
                assert original[i] not in masked[col]


def test_masked_dimension_keeps_every_other_column(spark):
    m = jobs.Models(spark, data_folder("sf0.001"))
    masked = governance.mask_pii_customers(m.customer_dim)
    other = [c for c in m.customer_dim.columns if c not in ("first_name", "last_name", "email")]
    assert sorted(map(tuple, masked.select(*other).collect())) == sorted(map(tuple, m.customer_dim.select(*other).collect()))


def test_tags_travel_in_the_schema_and_are_listed(spark):
    m = jobs.Models(spark, data_folder("sf0.001"))
    tagged = governance.tag_columns(m.customers)
    assert tagged.schema["email"].metadata["classification"] == "pii.email"
    assert "classification" not in tagged.schema["customer_id"].metadata
    listed = governance.list_tags({"stg_customers": tagged}).collect()
    assert {r["column_name"] for r in listed} == set(governance.CUSTOMER_TAGS)
    emails = next(r for r in listed if r["column_name"] == "email")
    assert emails["non_null_values"] == m.customers.where(F.col("email").isNotNull()).count()
