"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver.llm.rows import stored


def components(edges: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``edges(a, b)``: ``root`` is the smallest id that edges lead to, itself included.

    Two steps alternate until every id points straight at its root (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014).  In the first,
    an id hands its larger neighbours to its smallest one; in the second, its
    smaller ones.  Each step keeps at most as many edges as there were, and
    halves long chains, so a few rounds suffice.  Edges are written in each
    round; nothing but their number and a checksum reaches the driver.
    """
    links = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = summary(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(small_star(large_star(both)), "links")
        now = summary(links)
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def large_star(both: DataFrame) -> DataFrame:
    """``both`` has every edge in both directions; each id links its larger neighbours to the least of all."""
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    """``links`` point at smaller ids; each id links itself and its neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
