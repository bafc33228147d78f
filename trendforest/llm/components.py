"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.config import written


def connected_components(edges: DataFrame, max_steps: int = 60) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps that hang each node's neighbours on its smallest one until nothing
    changes; the number of steps grows with the logarithm of the longest chain.  Minima are
    combined before the shuffle, and the join back to a node with very many neighbours can be
    split by adaptive execution.  Each step's edges are written to shared storage.  Self
    loops and repeated edges are harmless; an empty table gives an empty result.
    """
    hi, lo = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = written(edges.select(hi, lo).filter("a <> b").distinct(), "edges")
    mark = _fingerprint(now)
    for _ in range(max_steps):
        if mark[0] == 0:
            break
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.filter("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        )
        now = written(smaller.select("e.a", "e.b").filter("a <> b").distinct(), "edges")
        before, mark = mark, _fingerprint(now)
        if mark == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_steps} steps")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes, to see whether a step changed anything."""
    h = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h)).first())
