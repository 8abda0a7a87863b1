"""Groups of linked items: exact connected components of an edge table, on any number of rows.

``near_groups`` finds the groups inside one small block of items in memory; the near-duplicate
operators use it to turn a block into at most one edge per item instead of all of its pairs.
``connected_components`` joins such edges into whole groups across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormkit.llm.common import join_split, staged


def near_groups(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For items 0..n-1, the smallest item of each item's group.

    ``near(item, others)`` tells which of ``others`` are linked to ``item``. Items leave the search
    as soon as they are reached, so a dense block costs far fewer than n * n comparisons.
    """
    label = np.arange(n)
    rest = np.arange(n)
    while rest.size:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and rest.size:
            hit = near(frontier.pop(), rest)
            reached = rest[hit]
            label[reached] = root
            frontier.extend(reached)
            rest = rest[~hit]
    return label


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``, both long).

    ``component`` is the smallest node reachable, itself included. Nodes without an edge to
    another node are absent; so is everything for an empty table.

    Each round turns the graph into flatter stars: first every node's larger neighbours are linked
    to its smallest one, then its smaller neighbours. The number of rounds grows with the logarithm
    of the longest chain, and each round keeps at most as many edges as before. Minima are
    pre-aggregated before the shuffle and the joins can be split, so one huge group stays spread
    over many tasks.
    """
    a, b = F.col("a"), F.col("b")
    current = staged(edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                     "edges")
    print_of = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = print_of(current)
    while before[0]:
        both = current.unionByName(current.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        large = join_split(both, lowest, "a", "inner").filter(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = join_split(large, lowest, "a", "inner")
        small = (joined.select(F.explode(F.array(F.struct(a, F.col("m").alias("b")),
                                                 F.struct(b.alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").filter(a != b).distinct())
        current = staged(small, "edges")
        after = print_of(current)
        if after == before:
            break
        before = after
    return current.select(a.alias("node"), b.alias("component")).unionByName(
        current.select(b.alias("node"), b.alias("component")).distinct())
