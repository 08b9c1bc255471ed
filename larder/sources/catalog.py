"""Reading a table of a warehouse layer by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources.registry import Registry

LAYERS = ("bronze", "silver", "gold", "data_quality")


def scan_table(spark: SparkSession, layer: str, name: str, root: str | None = None) -> DataFrame:
    """A table or view of a layer by its name, as it is in the warehouse under ``root``.

    Without a ``root`` the session must know the name already.
    """
    if layer not in LAYERS:
        raise ValueError(f"layer must be one of {LAYERS}")
    full = f"retail_{layer}.{name}"
    known = full in Registry(spark, root).attach() if root else spark.catalog.tableExists(full)
    if not known:
        raise LookupError(f"the warehouse has no table or view {full}")
    return spark.table(full)
