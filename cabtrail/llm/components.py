"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.session import work_dir


def _neighbour_minimum(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or its other) neighbours to the smallest node around it."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        linked = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return linked.where("a != b").distinct()


def _stored(links: DataFrame) -> DataFrame:
    """The links, written and read back. A step uses its links many times, and its plan
    would otherwise hold a copy of all that they came from each time."""
    folder = work_dir(links.sparkSession, "links")
    links.write.parquet(folder)
    return links.sparkSession.read.parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has numeric columns ``a`` and ``b``, in any direction, repeated or not.
    Returns ``node, component`` for every node with a link to another node. Links are
    drawn toward smaller neighbours until only stars are left, in a number of steps
    that grows with the logarithm of the longest path. A node's neighbours are never
    gathered, only their minimum.
    """
    links, before = _stored(links.where("a != b").distinct()), None
    while True:
        links = _stored(_neighbour_minimum(_neighbour_minimum(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
