"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm.storage import stored


def _towards_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (all, or only those above it) to its smallest neighbour."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    joined = links.join(least, "node")
    if larger_only:
        return joined.where("other > node").select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
    moved = joined.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(least.withColumnRenamed("least", "other"))


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``component``) of every linked ``node``.

    ``links`` holds undirected pairs (node, other) of orderable ids.  Large-star and
    small-star steps alternate until every node links straight to its minimum; the
    number of steps grows with the logarithm of the largest component.  Each step is
    an aggregate and a join over links alone.
    """
    links = stored(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                   .where("node <> other").distinct(), "component-links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = _towards_minimum(_towards_minimum(both, True), False)
        links = stored(links.where("node <> other").distinct(), "component-links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("other").alias("component")).unionByName(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        state = now
