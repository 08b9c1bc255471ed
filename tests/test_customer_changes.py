"""The customer table does not depend on how its change log is cut into batches."""

from __future__ import annotations

import tempfile

from larder.plans import jobs
from larder.streaming.customer_changes import apply_customer_changes
from tests.conftest import data_folder


def test_batches_and_restarts_do_not_change_the_table(spark, scratch):
    base = tempfile.mkdtemp(prefix="changes-", dir=scratch)
    folder = data_folder("sf0.001")
    changes = spark.read.parquet(f"{folder}/customer_changes.parquet")
    expected = sorted(map(tuple, jobs.apply_customer_changes(spark, folder).collect()))
    late_first = changes.orderBy("commit_seq", ascending=False)
    late_first.repartition(2).write.parquet(f"{base}/in")
    apply_customer_changes(spark, f"{base}/in", None, f"{base}/table", max_files_per_trigger=1)
    changes.limit(20).write.mode("append").parquet(f"{base}/in")  # redeliveries
    again = apply_customer_changes(spark, f"{base}/in", None, f"{base}/table", max_files_per_trigger=1)
    assert expected and sorted(map(tuple, again.collect())) == expected
