"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.session import ensure_checkpoint_dir


class UnionFind(dict):
    """Groups of values seen by one task; a group's root is its smallest value."""

    def root(self, x: int) -> int:
        while (up := self.setdefault(x, x)) != x:
            self[x] = x = self[up]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self[max(a, b)] = min(a, b)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node can reach, as (node, component).

    ``links`` holds undirected links in two long columns ``a`` and ``b``.
    Nodes without a link to another node do not appear. Each round links
    the larger, then the smaller neighbours of every node to its smallest
    one, until each component is a star around its smallest node; this takes
    a number of rounds that grows with the logarithm of the longest path.
    Every step is a minimum per key or a join that splits hot keys.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (state := _state(stars)) != before:
        before = state
        stars = _small_star(_large_star(stars)).distinct().checkpoint()
    return stars.select("node", F.col("to").alias("component")).union(
        stars.select("to", "to").distinct()
    )


def _state(stars: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "to").cast("decimal(38,0)")
    return tuple(stars.agg(F.count("*"), F.sum(mixed)).first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("to", "node"))
    lowest = both.groupBy("node").agg(F.min("to").alias("low"))
    return (
        both.join(lowest, "node")
        .where("to > node")
        .select(F.col("to").alias("node"), F.least("node", "low").alias("to"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    lowest = stars.groupBy("node").agg(F.min("to").alias("low"))
    moved = stars.join(lowest, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
    return lowest.select("node", F.col("low").alias("to")).union(moved)
