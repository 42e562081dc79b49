"""Bronze layer: row-level staging of the raw extracts.

Orders arrive as a change extract (one row per order version) and order lines
may be re-delivered; staging reduces both to one row per key before anything
joins them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.functions.expressions import full_name, line_amount, status_decode
from omspark.operators.relational import latest_per_key, one_per_key, one_per_key_in_order, spread_by


def current_orders(order_headers: DataFrame) -> DataFrame:
    """Latest version (greatest ``updatedat``) of every order, all seven columns."""
    return latest_per_key(order_headers, "orderid", "updatedat")


def distinct_lines(orderitems: DataFrame) -> DataFrame:
    """One row per ``orderitemid``; re-delivered copies are identical."""
    return one_per_key(orderitems, "orderitemid")


def customers_stg(customers: DataFrame) -> DataFrame:
    """All customer columns plus ``customername`` (first, space, last; NULL as empty)."""
    return customers.withColumn("customername", full_name("firstname", "lastname"))


def lines_by_order(orderitems: DataFrame) -> DataFrame:
    """Lines that name an order, one row per ``orderitemid``, laid out by order.

    Copies of a line name the same order, so the one shuffle that brings an
    order's lines together also serves to drop copies and to sum per order. The
    lines are counted first, to size that shuffle; Parquet files hold their counts.
    """
    named = orderitems.where(F.col("orderid").isNotNull())
    laid_out = spread_by(named, "orderid", rows=orderitems.count())
    return one_per_key_in_order(laid_out, ["orderid", "orderitemid"])


def orders_stg(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current orders with ``status`` renamed ``statuscd`` and its label added.

    ``orders`` must already be one row per order (see :func:`current_orders`).
    The employee is dropped unless listed in ``keep``.
    """
    return orders.select(
        "orderid",
        "orderdate",
        "customerid",
        "storeid",
        F.col("status").alias("statuscd"),
        status_decode("status").alias("statusdesc"),
        "updatedat",
        *keep,
    )


def orderitems_stg(lines: DataFrame) -> DataFrame:
    """Distinct order lines with ``totalprice`` = quantity x unitprice, exact."""
    return lines.select(
        "orderitemid",
        "orderid",
        "quantity",
        "unitprice",
        "productid",
        line_amount("unitprice", "quantity").alias("totalprice"),
        "updatedat",
    )


def products_stg(products: DataFrame) -> DataFrame:
    """The seven product columns, unchanged."""
    return products.select(
        "productid", "name", "category", "retailprice", "supplierprice", "supplierid", "updatedat"
    )
