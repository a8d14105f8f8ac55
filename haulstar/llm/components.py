"""Connected components of a graph that no single machine has to hold.

Alternates two steps until nothing changes: every node hands its smallest
neighbour to its larger neighbours, then to its smaller ones. The number of
rounds grows with the logarithm of the longest path. Each round is stored in
the shared checkpoint folder, which cuts the lineage and survives lost
executors. A node with very many links is only ever met by sums and by joins
that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.session import ensure_checkpoint_dir


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in the links (a, b), which are longs; a component is its smallest node."""
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before, now = None, _signature(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()
        before, now = now, _signature(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
