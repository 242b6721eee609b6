"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavekit.llm.lineage import saved


TASK_LINKS = 1 << 17


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest one, then its smaller neighbours. The table
    never grows, and a hot node's links shrink to one each. Each pass is
    checkpointed, so a lost executor repeats one pass at most. It is cut into as
    many parts as its links need, since many small files take more disk than
    the links in them.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
        parts = now[0] // TASK_LINKS + 1
        both = edges.coalesce(parts).select(F.inline(F.expr("array(struct(a, b), struct(b AS a, a AS b))")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").coalesce(parts).distinct().coalesce(parts)
        # Small star: a node's smaller neighbours, and the node, all point at the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        edges = saved(small.where("a <> b").coalesce(parts).distinct().coalesce(parts))
    roots = edges.select(F.col("b").alias("node")).distinct().coalesce(parts)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
