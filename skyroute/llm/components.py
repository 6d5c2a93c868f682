"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import save_scratch
from .skew import with_group_values


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang all larger neighbours of each node, then the rest, on the smallest neighbour."""
    both = links.union(links.select("b", "a"))
    large = with_group_values(both, "a", F.col("b"), least=(F.min("b"), F.min))
    large = large.where("b > a").select("b", F.least("a", "least").alias("least")).where("b != least").distinct()
    small = with_group_values(large, "b", F.col("least"), m=(F.min("least"), F.min))
    small = small.select(F.explode(F.array("least", "b")).alias("a"), F.col("m").alias("b")).where("a != b")
    return small.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every document with a link in ``links`` (a, b): the smallest id that it reaches.

    Links count in both directions; links of a document to itself are ignored. Each round makes every
    neighbourhood a star around a smaller id, until nothing changes; the number of rounds grows with
    the logarithm of the longest chain. No round gathers a node's links in one task.
    """
    links = save_scratch(links.toDF("a", "b").where("a != b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).collect()[0]
        if now == state or not now[0]:
            break
        state = now
        links = save_scratch(_stars(links), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
