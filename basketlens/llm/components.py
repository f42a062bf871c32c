"""Connected components of a graph whose links need not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import saved


def _smallest(links: DataFrame) -> DataFrame:
    """For each node ``a``, the smallest of it and its neighbours. Saved, so that the join
    that follows reads plain rows on both sides and Spark can split a node of many links."""
    return saved(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))


def _links(pairs: DataFrame) -> DataFrame:
    """Distinct links, each from its larger to its smaller node."""
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                        F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """Tells whether links have changed: their number and a sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node that it is linked to over any path.

    ``links`` has two columns of ids; a row with a null or with the same id twice links
    nothing. In turns, every node hangs its larger neighbours, then its smaller ones, on
    the smallest node it knows, until nothing moves. The links never grow in number, and
    the turns only with the logarithm of the longest path. No links give no rows.
    """
    links = saved(_links(links.toDF("a", "b")))
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _links(both.join(_smallest(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")))
        links = saved(links)
        links = saved(_links(links.join(_smallest(links), "a").select(
            F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), "b"),
                                          F.struct(F.col("b").alias("node"), "b"))).alias("x")
                        ).select("x.node", F.col("x.b").alias("component")).distinct()
