"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.session import cut_lineage

#: Rows of a table of links that one task reads, if there are enough for all cores.
TASK_LINKS = 500_000


def settled(links: DataFrame) -> DataFrame:
    """``links`` materialised, and read by no more tasks than their number needs.

    Many passes go over such a table, and each task of a pass leaves files behind.
    """
    links = cut_lineage(links)
    return links.coalesce(max(links.sparkSession.sparkContext.defaultParallelism, -(-links.count() // TASK_LINKS)))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node reachable from it.

    ``links`` has two columns ``a`` and ``b`` of node ids; direction and repeats don't matter. Returns
    ``node`` and ``component``. Each pass links all larger neighbours of a node, then all smaller ones,
    to the smallest neighbour, so that the graph becomes a set of stars in a number of passes that
    grows with the logarithm of the longest chain.
    """
    links = settled(_downward(links))
    while not _are_stars(links):
        both = links.union(links.select("b", "a")).toDF("a", "b")
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        links = settled(_downward(large.join(lowest, "a").select("b", "m").union(lowest)))
    return links.union(links.select("b", "b").distinct()).toDF("node", "component")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link down, to a node that has none."""
    chained = links.join(links.select(F.col("b").alias("a")), "a", "left_semi").select("a")
    return chained.union(links.groupBy("a").count().where("count > 1").select("a")).isEmpty()


def _downward(links: DataFrame) -> DataFrame:
    a, b = links.columns
    return links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
