"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges`` (``a``, ``b``) but the smallest of each component.

    ``component`` is the smallest id that can be reached.  Each round links
    the larger neighbours of a vertex, then the smaller ones, to the smallest
    vertex around it.  The rounds grow with the logarithm of the longest path,
    and no vertex ever gathers its neighbours in one row.
    """
    larger_first = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = saved(edges.filter("a <> b").select(*larger_first).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        linked = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = linked.groupBy("a").agg(F.min("b").alias("m"))
        joined = linked.join(lowest, "a")
        pairs = joined.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(pairs.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "edges")
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = found
