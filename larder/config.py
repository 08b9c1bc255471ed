"""Run parameters, session construction and the shared working folder.

Every model that depends on "today" takes it from a :class:`RunContext`, never
from the clock inside an expression, so that a rebuild over the same bronze is
reproducible and two models of one run agree on the date.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

UTC = dt.timezone.utc

# The reporting date the retail feeds are described against.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=UTC)


@dataclass(frozen=True)
class RunContext:
    """The date (``as_of``) and instant (``run_ts``) one warehouse run is built for."""

    as_of: dt.date = DEFAULT_AS_OF
    run_ts: dt.datetime = DEFAULT_RUN_TS

    @classmethod
    def now(cls) -> "RunContext":
        ts = dt.datetime.now(tz=UTC).replace(microsecond=0)
        return cls(as_of=ts.date(), run_ts=ts)


# Session settings the engine is designed around. Adaptive execution re-plans
# joins and partition counts from measured shuffle sizes; the UI stays off.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(16 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Tasks that list a table's day folders; the default starts one for each folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Shuffle settings sized to the input, for large clusters.

    Adaptive execution starts from enough shuffle partitions that each holds
    about ``target_partition_bytes`` of the input, then coalesces small ones
    and splits skewed ones, so partitions fit executor memory without spilling.
    The count is capped at 100,000: beyond that the bookkeeping of every map
    task writing to every reducer costs more than larger partitions do.
    """
    partitions = min(100_000, max(200, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 2),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.files.maxRecordsPerFile": "20000000",
    }


def build_session(
    app: str = "larder",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for tables, stream checkpoints and lineage cuts.

    Taken from ``spark.larder.warehouse`` when set, else from the cluster's
    ``spark.checkpoint.dir``. Only when neither is configured (a local session)
    does it fall back to the session's SQL warehouse folder and register a
    checkpoint folder beneath it.
    """
    root = spark.conf.get("spark.larder.warehouse", None)
    if root:
        return root.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/larder"
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/larder"
    spark.sparkContext.setCheckpointDir(base + "/checkpoints")
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: keep the cluster's folder if set."""
    if not _checkpoint_dir(spark):
        shared_root(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never share or reuse folders."""
    stamp = dt.datetime.now(tz=UTC).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
