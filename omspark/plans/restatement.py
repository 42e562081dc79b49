"""How far a month's revenue has moved since the month was closed.

A month closes when the next one begins. What was known then are the order
versions and lines with an earlier change stamp; late orders, lines and status
changes restate the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.functions.expressions import month_start
from omspark.plans.customers import money_sum

CANCELLED = "03"


def closing_fact(order_headers: DataFrame, orderitems_stg: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with priced lines as known when their month closed: ``month``, ``statuscd``, ``revenue``."""
    versions = order_headers.where(F.col("orderid").isNotNull())
    months = (
        versions.where(F.col("orderdate").isNotNull())
        .select("orderid", month_start("orderdate").alias("month"))
        .distinct()
        .withColumn("closed", F.add_months("month", 1).cast("timestamp_ntz"))
    )
    known = (
        versions.join(months, "orderid")
        .where(F.col("updatedat") < F.col("closed"))
        .groupBy("orderid", "month", "closed")
        .agg(F.max_by(F.struct("orderdate", "status"), "updatedat").alias("latest"))
        .where(month_start("latest.orderdate") == F.col("month"))
        .select("orderid", "month", "closed", F.col("latest.status").alias("statuscd"))
    )
    lines = orderitems_stg.join(products.select("productid"), "productid").select("orderid", "totalprice", "updatedat")
    return (
        known.join(lines, "orderid")
        .where(F.col("updatedat") < F.col("closed"))
        .groupBy("orderid", "month", "statuscd")
        .agg(F.sum("totalprice").alias("revenue"))
    )


def monthly_restatement(closing: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders, cancelled orders and revenue per month, at closing and at present."""
    present = fact.where(F.col("orderdate").isNotNull()).withColumn("month", month_start("orderdate"))
    at = lambda df, name: df.select(
        "month",
        *[F.lit(int(k == name)).alias(k) for k in ("closing", "present")],
        F.when(F.col("statuscd") == CANCELLED, 1).otherwise(0).alias("cancelled"),
        *[(F.col("revenue") if k == name else F.lit(None).cast("decimal(31,2)")).alias(f"{k}_revenue")
          for k in ("closing", "present")],
    )
    return (
        at(closing, "closing")
        .unionByName(at(present, "present"))
        .groupBy("month")
        .agg(
            F.sum("closing").alias("closing_orders"),
            F.sum("present").alias("present_orders"),
            F.sum(F.col("closing") * F.col("cancelled")).alias("closing_cancelled"),
            F.sum(F.col("present") * F.col("cancelled")).alias("present_cancelled"),
            money_sum("closing_revenue").alias("closing_revenue"),
            money_sum("present_revenue").alias("present_revenue"),
        )
        .withColumn("restated", (F.col("present_revenue") - F.col("closing_revenue")).cast("decimal(38,2)"))
    )
