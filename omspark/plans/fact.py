"""Silver layer: the order fact and the order lines behind it.

A line belongs to the fact when its ``orderid`` is a current order and its
``productid`` is a known product. The fact's ``ordercount`` counts those
*lines*, not orders, and cancelled or unlabelled orders still count: the
published reports are defined that way.

Plan shape: lines are joined to products and summed per ``orderid`` first
(partial aggregation, one row per order leaves each task), and only then joined
to the one-row-per-order headers. Because current orders are unique per
``orderid``, summing before the join gives the same rows as joining first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS: tuple[str, ...] = (
    "orderid",
    "orderdate",
    "customerid",
    "statuscd",
    "statusdesc",
    "updatedat",
    "ordercount",
    "revenue",
    "cost",
)


def line_totals_per_order(orderitems_stg: DataFrame, products_stg: DataFrame) -> DataFrame:
    """Per ``orderid``: priced line count, revenue and supplier cost."""
    priced = orderitems_stg.where(F.col("orderid").isNotNull()).join(
        products_stg.select("productid", "supplierprice"), "productid"
    )
    return priced.groupBy("orderid").agg(
        F.count("orderid").alias("ordercount"),
        F.sum("totalprice").alias("revenue"),
        F.sum(F.col("quantity") * F.col("supplierprice")).alias("cost"),
    )


def orders_fact(
    orders_stg: DataFrame,
    orderitems_stg: DataFrame,
    products_stg: DataFrame,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per current order with priced lines: line count, revenue, cost.

    ``orders_stg`` is one row per order; ``keep`` carries extra order columns
    (``storeid``, ``employeeid``) so store and employee reports need no second
    join back to the orders.
    """
    totals = line_totals_per_order(orderitems_stg, products_stg)
    return orders_stg.join(totals, "orderid").select(*FACT_COLUMNS, *keep)


def fact_lines(
    orders: DataFrame, orderitems_stg: DataFrame, products_stg: DataFrame
) -> DataFrame:
    """Lines behind the fact, with their product's columns attached.

    ``orders`` supplies the current order ids, e.g. the distinct ids of the
    change extract (a semi join: one row per line).
    Adds ``linecost`` = quantity x supplierprice.
    """
    return (
        orderitems_stg.where(F.col("orderid").isNotNull())
        .join(products_stg.drop("updatedat"), "productid")
        .join(orders.select("orderid"), "orderid", "left_semi")
        .withColumn("linecost", F.col("quantity") * F.col("supplierprice"))
    )


def with_order_keys(fact: DataFrame, orders: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Attach order columns (e.g. ``storeid``) to fact rows that lack them."""
    missing = [k for k in keys if k not in fact.columns]
    if not missing:
        return fact
    return fact.join(orders.select("orderid", *missing), "orderid")
