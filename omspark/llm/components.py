"""Connected components of a graph given as links, entirely in Spark joins.

Alternates two steps until nothing changes: every node hands its larger
neighbours to its smallest one, then every node joins the smallest of its
smaller neighbours. The links end as stars around each component's smallest
node. A round reads and writes at most as many links as the one before it.
The smallest neighbours are written before they are joined, since Spark splits
a node with very many links over several tasks only where a join reads both
sides straight from a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.llm.frames import written


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low")), F.bit_xor("node")).first())


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two bigint columns, in either order and repeated at will;
    rows with a null or with two equal ends link nothing. Returns ``node`` and
    ``component`` for each node that is not the smallest of its component.
    """
    a, b = links.columns
    state = written(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col("node") != F.col("low"))
        .distinct(),
        "links",
    )
    before = _summary(state)
    while before[0]:
        ends = state.select(F.col("node").alias("end"), F.col("low").alias("near")).union(
            state.select("low", "low")
        )
        smallest = written(ends.groupBy("end").agg(F.min("near").alias("least")), "smallest_neighbours")
        handed = state.join(smallest, state["low"] == smallest["end"]).select(
            "node", F.col("least").alias("low")
        )
        lowest = written(handed.groupBy(F.col("node").alias("end")).agg(F.min("low").alias("least")), "smallest_neighbours")
        joined = handed.join(lowest, handed["node"] == lowest["end"])
        state = written(
            joined.select(F.col("low").alias("node"), F.col("least").alias("low"))
            .where(F.col("node") != F.col("low"))
            .union(lowest.select("end", "least"))
            .distinct(),
            "links",
        )
        now = _summary(state)
        if now == before:
            break
        before = now
    return state.select("node", F.col("low").alias("component"))
