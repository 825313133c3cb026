"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tillwatch.llm.text import stored


def union_find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the edges of one task into sets; one edge from each node to the smallest of its set remains."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for frame in frames:
        for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [(x, r) for x in list(parent) if (r := root(x)) != x]
    yield pd.DataFrame(nodes, columns=["a", "b"], dtype="int64")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``: the component is its smallest node.

    Each task first joins its own edges by union-find. Then stars are moved to
    smaller centres, all edges at once, until nothing changes; this takes about
    as many rounds as the logarithm of the longest chain.
    """
    edges = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
                   .mapInPandas(union_find, "a long, b long").distinct(), "components")
    seen = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen:
        seen = state
        both = edges.union(edges.select("b", "a"))
        centre = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(lowest.select("a", "m")).distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
