"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``root``. Each round takes the smallest label among a node's neighbours
    and then that label's own label, so long chains shrink by doubling. Minima are combined
    before the shuffle, and a node with very many links is only joined, never gathered.
    """
    both = freeze(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = freeze(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("root")))
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "root"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        hooked = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        onward = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = freeze(hooked.join(onward, "root").select("node", "old", F.least("root", "next").alias("root")))
        labels = moved.select("node", "root")
        if moved.where("root <> old").isEmpty():
            return labels
