"""Type-2 history of order versions with validity intervals.

Each distinct ``(orderid, updatedat)`` is a version valid from its
``updatedat`` until the next version of the same order. A merge recomputes
validity only for orders that received new versions and appends the rows that
differ, so merging the same extract again, or after a stop, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omspark.operators.changes import append_changes, current_rows, last_batch
from omspark.operators.relational import one_per_key
from omspark.operators.sequence import adjacent_value
from omspark.sources.storage import cut_lineage

HISTORY_COLUMNS: tuple[str, ...] = (
    "orderid",
    "valid_from",
    "valid_to",
    "is_current",
    "orderdate",
    "customerid",
    "storeid",
    "employeeid",
    "status",
)
_VERSION_COLUMNS = ("orderid", "valid_from", "orderdate", "customerid", "storeid", "employeeid", "status")


def order_versions(order_headers: DataFrame) -> DataFrame:
    """Distinct order versions, ``updatedat`` renamed ``valid_from``."""
    return one_per_key(order_headers, ["orderid", "updatedat"]).select(
        "orderid",
        F.col("updatedat").alias("valid_from"),
        "orderdate",
        "customerid",
        "storeid",
        "employeeid",
        "status",
    )


def close_versions(versions: DataFrame) -> DataFrame:
    """Add ``valid_to`` (next version's start) and ``is_current`` per order.

    The next version is found by :func:`adjacent_value`, which range-partitions
    on ``(orderid, valid_from)``, so an order with very many versions is spread
    over several tasks instead of filling one.
    """
    closed = adjacent_value(versions, "orderid", "valid_from", "valid_from", "valid_to", "next")
    return closed.select(
        "orderid",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[c for c in versions.columns if c not in ("orderid", "valid_from")],
    )


def status_history(order_headers: DataFrame) -> DataFrame:
    """The full history of an extract, without a stored snapshot."""
    return close_versions(order_versions(order_headers)).select(*HISTORY_COLUMNS)


def merge_status_history(spark: SparkSession, path: str, order_headers: DataFrame) -> DataFrame:
    """Merge an order change extract into the snapshot at ``path``; return it."""
    versions = order_versions(order_headers)
    key = ["orderid", "valid_from"]
    last = last_batch(spark, path)
    if last is None:
        append_changes(close_versions(versions), path, 0)
    else:
        stored = current_rows(spark, path, key)
        new = cut_lineage(versions.join(stored, key, "left_anti"))
        if not new.isEmpty():
            known = current_rows(spark, path, key, among=new.select("orderid").distinct())
            closed = close_versions(known.select(*_VERSION_COLUMNS).unionByName(new))
            before = known.select(*key, F.col("valid_to").alias("before"))
            same = before["before"].eqNullSafe(closed["valid_to"])
            changed = closed.join(before, [closed[k] == before[k] for k in key] + [same], "left_anti")
            append_changes(changed, path, last + 1)
    return current_rows(spark, path, key).select(*HISTORY_COLUMNS)
