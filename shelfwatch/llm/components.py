"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import checkpoint_dir


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (those larger than it, or all of an edge set that
    points to smaller nodes) to the smallest node around it. The smallest is
    aggregated first and joined back, so a hub's neighbours never meet in one task."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    near = edges.join(least, F.col("a") == F.col("k"))
    if larger_only:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return near.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                         F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (its first two columns), where the
    component is the smallest node that links lead to.

    The number of passes grows with the logarithm of the graph's size, not with the
    length of its chains. Each pass is checkpointed to the shared folder.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()

    def state(e: DataFrame):
        return e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both, larger_only=True).where("a > b").distinct()
        edges = _to_smallest(large, larger_only=False).where("a > b").distinct().checkpoint()
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
