"""Next and previous values within a key's ordered rows, safe for hot keys.

A window ``partitionBy(key).orderBy(order)`` sends every row of one key to one
task, so a key holding a large share of the rows overloads that task. Here the
rows are range-partitioned on ``(key, order)`` instead: Spark samples the
bounds, so a hot key's rows are split across several partitions by their
order value. ``lead``/``lag`` run inside each range partition, and the rows at
a partition edge take their neighbour from a small table holding the first and
last row of every partition (one row per partition, broadcast). The tagged rows
are checkpointed once, because the sampled bounds could differ between two
evaluations of the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omspark.sources.storage import cut_lineage

_PID = "__pid"


def adjacent_value(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str,
    direction: str = "next",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the next (or previous) row of the same ``key`` by ``order``.

    NULL for a key's last (or first) row. ``(key, order)`` must be unique and
    ``order`` non-NULL. ``partitions`` defaults to ``spark.sql.shuffle.partitions``.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Partition ids come from sampled range bounds; materialise them once so
    # the edge table and the rows agree on which partition each row is in.
    tagged = cut_lineage(
        df.repartitionByRange(n, F.col(key), F.col(order)).withColumn(_PID, F.spark_partition_id())
    )
    within = Window.partitionBy(_PID).orderBy(F.col(key), F.col(order))
    step = F.lead if direction == "next" else F.lag
    neighbour_key = step(F.col(key)).over(within)
    local = F.when(neighbour_key == F.col(key), step(F.col(value)).over(within))
    at_edge = neighbour_key.isNull()

    packed = F.struct(F.col(key).alias("k"), F.col(order).alias("o"), F.col(value).alias("v"))
    edge_row = F.min(packed) if direction == "next" else F.max(packed)
    edges = tagged.groupBy(_PID).agg(edge_row.alias("edge"))
    across = Window.orderBy(_PID)
    edges = edges.select(_PID, step(F.col("edge")).over(across).alias("neighbour"))

    with_local = tagged.select(*df.columns, _PID, local.alias("__local"), at_edge.alias("__edge"))
    joined = with_local.join(F.broadcast(edges), _PID, "left")
    from_edge = F.when(F.col("neighbour.k") == F.col(key), F.col("neighbour.v"))
    return joined.select(
        *df.columns,
        F.when(F.col("__edge"), from_edge).otherwise(F.col("__local")).alias(out),
    )
