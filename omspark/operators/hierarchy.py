"""Walking a parent hierarchy stored as (node, parent) rows.

The walk uses pointer doubling. A jump table holds, for every node, its
ancestor exactly ``2^k`` levels up; each round extends every pair found so
far through that jump, keeps the smallest depth per pair, and squares the jump.
Rounds grow with the logarithm of the deepest chain, not its length. Along a
walk the smallest depths of distinct ancestors are contiguous, so a round that
adds no pair ends the walk, cycles included. Each round's results are
checkpointed, so no round's plan carries the joins of the rounds before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.sources.storage import cut_lineage


def ancestors(
    edges: DataFrame,
    node: str = "employeeid",
    parent: str = "managerid",
    ancestor: str = "ancestorid",
) -> DataFrame:
    """Every node paired with each direct and indirect ancestor, and the depth.

    The walk stops at a NULL parent, at a parent with no row of its own (that
    parent is still reported) and at a node that is its own parent. A node is
    never its own ancestor, and on a cycle each ancestor keeps its smallest
    depth. Returns ``(node, ancestor, depth)``.
    """
    links = edges.where(F.col(parent).isNotNull() & (F.col(parent) != F.col(node))).select(
        F.col(node).alias("__from"), F.col(parent).alias("__to")
    )
    jump = cut_lineage(links)
    pairs = cut_lineage(
        links.select(
            F.col("__from").alias(node), F.col("__to").alias(ancestor), F.lit(1).alias("depth")
        )
    )
    known = pairs.count()
    reach = 1
    while known:
        through = pairs.select(
            F.col(node).alias("__to"), F.col(ancestor), F.col("depth").alias("__rest")
        )
        extended = (
            jump.join(through, "__to")
            .select(
                F.col("__from").alias(node),
                F.col(ancestor),
                (F.col("__rest") + F.lit(reach)).alias("depth"),
            )
            .where(F.col(ancestor) != F.col(node))
        )
        merged = cut_lineage(
            pairs.unionByName(extended).groupBy(node, ancestor).agg(F.min("depth").alias("depth"))
        )
        found = merged.count()
        pairs = merged
        if found == known:
            break
        known = found
        doubled = jump.alias("a").join(jump.alias("b"), F.col("a.__to") == F.col("b.__from"))
        jump = cut_lineage(doubled.select(F.col("a.__from").alias("__from"), F.col("b.__to").alias("__to")))
        reach *= 2
    return pairs.select(node, ancestor, F.col("depth").cast("int").alias("depth"))
