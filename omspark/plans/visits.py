"""Visits to the web shop, and what comes of them.

A visit is a run of one visitor's clicks in which no click comes more than half
an hour after the one before. Clicks within the same half hour of the clock
always belong together, so they are summed first. That leaves at most 48 rows a
day even for a terminal that thousands share, and only these are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omspark.operators.relational import one_per_key

GAP_SECONDS = 1800
VISIT = ("visitorid", "session_start")


def gap_after(moment: Column) -> Column:
    """The last moment at which a click still continues a visit that was at ``moment`` before."""
    return moment + F.expr(f"INTERVAL '{GAP_SECONDS}' SECOND")


def _half_hour(moment: str) -> Column:
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(moment))
    return F.floor(since / F.lit(GAP_SECONDS * 1_000_000.0))


def partial_visits(clicks: DataFrame) -> DataFrame:
    """Visits cut at every half hour, from clicks that each occur once.

    ``latest_customer`` is the last click with a customer, ``orderids`` are the
    distinct orders named.
    """
    signed_in = F.when(F.col("customerid").isNotNull(), F.struct("created_at", "click_id", "customerid"))
    return clicks.groupBy("visitorid", _half_hour("created_at").alias("half_hour")).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.count("*").alias("clicks"),
        F.max(signed_in).alias("latest_customer"),
        F.collect_set("orderid").alias("orderids"),
    ).drop("half_hour")


def _visit_start() -> Column:
    """Start of the visit that a part belongs to, over parts of visits in order."""
    in_order = Window.partitionBy("visitorid").orderBy("session_start")
    ended = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return F.when(ended.isNull() | (F.col("session_start") > gap_after(ended)), F.col("session_start"))


def _with_visit_start(parts: DataFrame, name: str) -> DataFrame:
    in_order = Window.partitionBy("visitorid").orderBy("session_start").rowsBetween(Window.unboundedPreceding, 0)
    return parts.withColumn(name, _visit_start()).withColumn(name, F.max(name).over(in_order))


def join_visits(parts: DataFrame) -> DataFrame:
    """Whole visits from parts of visits, which may overlap."""
    return (
        _with_visit_start(parts, "visit")
        .groupBy("visitorid", "visit")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("clicks").alias("clicks"),
            F.max("latest_customer").alias("latest_customer"),
            F.array_distinct(F.flatten(F.collect_list("orderids"))).alias("orderids"),
        )
        .withColumnRenamed("visit", "session_start")
    )


def visit_report(visits: DataFrame) -> DataFrame:
    """One row per visit: start, end, clicks, customer and number of orders."""
    return visits.select(
        *VISIT,
        "session_end",
        "clicks",
        F.col("latest_customer.customerid").alias("customerid"),
        F.size("orderids").cast("long").alias("orders"),
    )


def clicks_of_visits(clicks: DataFrame) -> DataFrame:
    """Every click once, with the start of its visit, the visit's first view, and its type in plain form.

    Types are compared without outer spaces and in lower case.
    """
    half_hour = _half_hour("created_at").alias("half_hour")
    plain = one_per_key(clicks, "click_id").select(
        "visitorid", "productid", "orderid", "created_at", F.lower(F.trim("event_type")).alias("type"), half_hour
    )
    parts = plain.groupBy("visitorid", "half_hour").agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.min(F.when(F.col("type") == "view", F.col("created_at"))).alias("viewed"),
    )
    visits = _with_visit_start(parts, "visit").select(
        "visitorid",
        "half_hour",
        F.col("visit").alias("session_start"),
        F.min("viewed").over(Window.partitionBy("visitorid", "visit")).alias("first_view"),
    )
    return plain.join(visits, ["visitorid", "half_hour"]).drop("half_hour")


def conversion_funnel(clicks: DataFrame, fact: DataFrame) -> DataFrame:
    """Visits per month that viewed, then filled the cart, then bought, and what their orders brought.

    Each step must come no earlier than the one before; equal times are in order.
    An order counts once a month; orders without a fact don't count.
    """
    of_visits = clicks_of_visits(clicks).withColumn("month", F.trunc("session_start", "month"))
    kind, moment = F.col("type"), F.col("created_at")
    in_cart = F.min(F.when((kind == "add_to_cart") & (moment >= F.col("first_view")), moment))
    bought = F.max(F.when(kind == "purchase", moment))
    visits = of_visits.groupBy("month", *VISIT).agg(
        F.min("first_view").alias("first_view"),
        in_cart.alias("in_cart"),
        (bought >= in_cart).alias("purchased"),
        F.collect_set(F.when(kind == "purchase", F.col("orderid"))).alias("orderids"),
    )
    steps = visits.groupBy("month").agg(
        F.count("*").alias("sessions"),
        F.count("first_view").alias("viewed"),
        F.count("in_cart").alias("carted"),
        F.count_if("purchased").alias("purchased"),
    )
    orders = visits.where("purchased").select("month", F.explode("orderids").alias("orderid")).distinct()
    sales = (
        orders.join(fact.select("orderid", "revenue"), "orderid")
        .groupBy("month")
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    return steps.join(sales, "month", "left").select(
        *steps.columns,
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def product_conversion(clicks: DataFrame, fact_lines: DataFrame, products: DataFrame) -> DataFrame:
    """For each product the visits that looked at it, and those of them that put it in the cart and bought it."""
    of_visits = clicks_of_visits(clicks)
    flags = lambda kind: [(F.lit(kind) == k).alias(k) for k in ("looked", "carted", "bought")]
    kind = F.when(F.col("type").isin("view", "click"), "looked").when(F.col("type") == "add_to_cart", "carted")
    seen = of_visits.where("productid IS NOT NULL").withColumn("kind", kind).where("kind IS NOT NULL")
    bought = (
        of_visits.where("type = 'purchase' AND orderid IS NOT NULL")
        .select(*VISIT, "orderid")
        .distinct()
        .join(fact_lines.select("orderid", "productid").distinct(), "orderid")
    )
    per_visit = (
        seen.select(*VISIT, "productid", *[(F.col("kind") == k).alias(k) for k in ("looked", "carted", "bought")])
        .union(bought.select(*VISIT, "productid", *flags("bought")))
        .groupBy(*VISIT, "productid")
        .agg(*[F.max(k).alias(k) for k in ("looked", "carted", "bought")])
        .where("looked")
    )
    counts = per_visit.groupBy("productid").agg(
        F.count("*").alias("looked"), F.count_if("carted").alias("carted"), F.count_if("bought").alias("bought")
    )
    return counts.join(products.select("productid", "name"), "productid", "left").select(
        "productid", "name", "looked", "carted", "bought", (F.col("bought") / F.col("looked")).alias("conversion")
    )
