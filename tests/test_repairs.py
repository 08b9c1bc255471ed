"""Cases that once gave wrong or missing rows: part files, stray dates, extreme ratios, reruns."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from larder.functions.money import exact_ratio
from larder.plans import governance, jobs
from larder.schemas import POS_EVENTS
from tests.conftest import data_folder


def _event(offset: int, payload: str):
    when = dt.datetime(2024, 12, 5, 12, tzinfo=dt.timezone.utc)
    return (offset, f"m{offset}", when, "S001", 1, "test", payload)


def _sale(**fields) -> str:
    """A made-up sale line as the point of sale would send it."""
    sale = {
        "transaction_id": "T1", "transaction_timestamp": "2024-12-05T10:00:00Z", "store_id": "S001",
        "product_id": "P1", "quantity": 1, "total_amount": "5.00",
    }
    return json.dumps(sale | fields)


def test_streams_read_a_table_of_many_files(spark, scratch):
    whole = data_folder("sf0.001")
    split = tempfile.mkdtemp(prefix="parts-", dir=scratch)
    events = spark.read.schema(POS_EVENTS).parquet(f"{whole}/pos_events.parquet")
    events.repartition(3).write.parquet(f"{split}/pos_events.parquet")
    for job in (jobs.stream_dedup_messages, jobs.stream_hourly_store_revenue):
        rows = [sorted(map(tuple, job(spark, folder).collect()), key=repr) for folder in (whole, split)]
        assert rows[0] and rows[0] == rows[1]


def test_a_ratio_that_does_not_fit_is_null(spark):
    row = spark.sql("select cast(0.01 as decimal(18,2)) a, cast(100000 as decimal(18,2)) b").select(
        exact_ratio("b", "a", times=100, digits=2), exact_ratio("a", "b", times=100, digits=2)
    )
    assert tuple(row.first()) == (None, Decimal("0.00"))


def test_personal_data_patterns_and_masks(spark):
    # names and addresses are made up for the test
    df = spark.createDataFrame([("jo hn@x.org",), ("12 Élan Street",), (" @x.org",)], "c string")
    assert tuple(governance.scan_pii(df).first())[1:] == (3, 1, 0, 1)
    short = spark.createDataFrame([("u",), ("_",), ("masked",), ("g",), ("0",), ("first",)], "c string")
    for plain, masked in short.select("c", governance.pseudonym(F.col("c"))).collect():
        assert plain not in masked
