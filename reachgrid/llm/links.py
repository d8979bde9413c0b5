"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachgrid.llm.scratch import Scratch


def components(scratch: Scratch, links: DataFrame, name: str) -> DataFrame:
    """Smallest reachable member of every node: columns node and root.

    ``links`` has columns a and b (64-bit); nodes without a link are absent. Each
    round ties every node's larger neighbours, then its smaller ones, to its
    smallest neighbour, until the links are stars around the roots. Rounds grow
    with the logarithm of a component's size. Neighbours are never gathered: a
    node with many is one more key of a grouped minimum and a join.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, seen, turn = scratch.table(edges, f"{name}_0"), None, 0
    while True:
        stats = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if stats == seen or not stats[0]:
            break
        seen, turn = stats, turn + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = scratch.table(smaller.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).where("a != b").distinct(), f"{name}_{turn}")
        scratch.drop(f"{name}_{turn - 1}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
