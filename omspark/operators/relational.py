"""Relational building blocks used across the models.

Every operator here is a plain DataFrame transformation. Reductions are
written as aggregations so Spark combines rows map-side before the shuffle:
a key holding a third of all rows costs one partial aggregate per task, not
one oversized group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
"""Most rows a task should get, on average, when rows of a known number are spread."""


def latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep, for each ``key``, the row with the greatest ``order_by`` value.

    Written as ``row_number() = 1`` over ``key``: Spark plans a partial
    window-group limit before the shuffle, so every task keeps only the newest
    row per key and repeated versions or re-deliveries of one key never cross
    the network together. Rows tied on ``(key, order_by)`` must be identical
    copies (as change extracts deliver them); any one of them is kept. Rows
    whose ``order_by`` is NULL lose to any dated row.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_by).desc_nulls_last())
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Collapse rows that repeat ``key`` (identical re-deliveries) to one row.

    ``dropDuplicates`` on a key plans as an aggregate with a partial step.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def one_per_key_in_order(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """:func:`one_per_key` for rows that already lie together by some of the ``key``.

    There ``dropDuplicates`` would hold every row twice, in the tables of its
    partial and its final step. A sort holds each row once and can spill.
    """
    in_order = Window.partitionBy(*key).orderBy(key[-1])
    return df.withColumn("__copy", F.row_number().over(in_order)).where("__copy = 1").drop("__copy")


def spread_by(df: DataFrame, *columns: str, rows: int = 0) -> DataFrame:
    """Bring equal values of ``columns`` together, in all of the session's shuffle partitions.

    Without a number, adaptive execution merges partitions until one task holds
    64 MB of compressed rows, which can take over a gigabyte to sort or aggregate.
    Given the number of ``rows``, a large table gets more partitions, one for every
    ``ROWS_PER_TASK`` rows, so that a task's memory does not grow with the table.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, ceil(rows / ROWS_PER_TASK)), *columns)


def first_by_order(df: DataFrame, column: str) -> DataFrame:
    """The smallest ``column`` value (ascending, NULLs last) as a one-row frame."""
    return nth_by_order(df, column, 0)


def nth_by_order(df: DataFrame, column: str, offset: int) -> DataFrame:
    """Skip ``offset`` sorted rows (duplicates included) and take the next value.

    Ascending binary order with NULLs last. Plans as a top-k
    (``TakeOrderedAndProject``): each task keeps ``offset + 1`` rows, so no
    global sort happens. Empty when there are not enough rows.
    """
    ordered = df.select(column).orderBy(F.col(column).asc_nulls_last())
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(1)


def where_equals_scalar(df: DataFrame, column: str, one_value: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` equals an uncorrelated one-value subquery.

    No row or a NULL value keeps nothing; more than one row fails the query.
    The subquery runs once; its value is not pulled to the Python side.
    """
    return df.where(F.col(column) == one_value.scalar())


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, list(frames))


def union_distinct(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name and remove duplicate rows."""
    return union_all(frames).distinct()


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Largest ``measure`` first (NULL first, as in a descending SQL sort), ties by ``key``."""
    return df.orderBy(F.col(measure).desc_nulls_first(), F.col(key).asc())


def row_count(df: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name`` and ``record_count`` (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit(name).alias("table_name"), F.col("record_count")
    )


def pivot_sums(
    df: DataFrame,
    key: str,
    category: str,
    values: Sequence[str],
    measure: str,
    suffix: str = "_amount",
    total: str | None = "total_amount",
) -> DataFrame:
    """One conditional sum of ``measure`` per listed ``category`` value, plus a total.

    A value with no row gives NULL, not 0; unlisted values count only in the
    total. One aggregate pass; the category comparison is exact.
    """
    cat = F.col(category)
    aggs: list[Column] = [
        F.sum(F.when(cat == F.lit(v), F.col(measure))).alias(f"{v}{suffix}") for v in values
    ]
    if total:
        aggs.append(F.sum(measure).alias(total))
    return df.groupBy(key).agg(*aggs)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in column ``rank``.

    The limit plans as a per-task top-k, so only ``k`` rows per task move; the
    numbering then runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank, *[c for c in df.columns])
