"""Connected components of a link table, as Spark joins and groupings.

Alternates two steps until the links no longer change: each node passes its
smallest neighbour to its larger neighbours, then to its smaller ones. Every
component ends as a star around its smallest node after about as many rounds as
the logarithm of its size. A node with very many links costs a combined minimum
and a join that adaptive execution may split, never a collected list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One step over links (a, b); ``larger`` says which neighbours move to the smallest one."""
    if larger:
        pairs = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = pairs.join(lowest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = lowest.select("a", F.col("low").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(own)
    return moved.where("a <> b")


def _settled(links: DataFrame) -> bool:
    """Whether each node either points to one smaller node or is pointed to."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), (F.col("a") < F.col("b")).alias("wrong")).union(
        links.select("b", F.lit(0), F.lit(False))
    )
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.count("*").alias("all"), F.max("wrong").alias("wrong"))
    return nodes.where("wrong or out > 1 or (out = 1 and all > 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    ``links`` holds two long columns ``a`` and ``b``, in either order; repeats and
    self-links do no harm. Returns (``node``, ``component``) for every node but the
    smallest of each component, which is its own.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    while not _settled(links):
        links = materialize(_star(_star(links, larger=True), larger=False).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
