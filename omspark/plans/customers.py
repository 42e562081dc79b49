"""Reports for the marketing team: who buys again, who buys most, and where customers live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omspark.functions.expressions import month_start, trim_spaces
from omspark.sources.storage import cut_lineage

MONEY_TOTAL = T.DecimalType(38, 2)


def money_sum(amount: str) -> Column:
    """Sum of an amount, NULLs skipped; 0.00 when nothing is left."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def cohort_retention(orders: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Customers of each first-order month that order again in later months, and their revenue.

    ``orders`` has one row per order, ``order_totals`` the revenue of orders with
    priced lines. Orders are summed per customer and month first, so the window
    over a customer sees at most one row a month.
    """
    monthly = (
        orders.where(F.col("customerid").isNotNull() & F.col("orderdate").isNotNull())
        .join(order_totals.select("orderid", "revenue"), "orderid", "left")
        .groupBy("customerid", month_start("orderdate").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customerid")))
    )
    since = F.months_between("month", "cohort").cast("int")
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return (
        monthly.groupBy("cohort", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), money_sum("revenue").alias("revenue"))
        .withColumn("cohort_size", size)
        .select(
            "cohort",
            "months_since",
            "cohort_size",
            "customers",
            (F.col("customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def quintile_score(df: DataFrame, measure: str) -> Column:
    """Score 5 (best fifth) to 1 of a measure among the rows of ``df``; equal values score the same.

    A row's score is 5 less the whole part of five times the share of rows with a
    greater value; NULL counts as less than any value. Distinct values are ranked
    in ranges spread over the cluster, and only the least value of each score
    comes back.
    """
    spark = df.sparkSession
    rows, known = df.agg(F.count(F.lit(1)), F.count(measure)).first()
    if not rows:
        return F.lit(None).cast("int")
    order = F.col(measure).desc()
    counts = df.where(F.col(measure).isNotNull()).groupBy(measure).agg(F.count(F.lit(1)).alias("held"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Bounds are sampled: store the rows, so that every later step sees the same ranges.
    ranged = cut_lineage(counts.repartitionByRange(ranges, order).withColumn("range", F.spark_partition_id()))
    earlier = lambda window: F.coalesce(
        F.sum("held").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ahead = (
        ranged.groupBy("range")
        .agg(F.sum("held").alias("held"))
        .select("range", earlier(Window.orderBy("range")).alias("ahead"))
    )
    better = F.col("ahead") + earlier(Window.partitionBy("range").orderBy(order))
    least = (
        ranged.join(F.broadcast(ahead), "range")
        .select(measure, (5 - F.floor(better * 5 / rows)).alias("score"))
        .groupBy("score")
        .agg(F.min(measure).alias("least"))
        .collect()
    )
    score = F.when(F.col(measure).isNull(), 5 - known * 5 // rows)
    for r in sorted(least, key=lambda r: -r["score"]):
        score = score.when(F.col(measure) >= F.lit(r["least"]), r["score"])
    return score.cast("int")


def rfm_segments(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers with fact orders, scored by last order date, number of orders and revenue."""
    buyers = cut_lineage(
        fact.where(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(
            F.max("orderdate").alias("last_order"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
        .join(customers.select("customerid"), "customerid", "left_semi")
    )
    return buyers.select(
        "*",
        quintile_score(buyers, "last_order").alias("recency"),
        quintile_score(buyers, "orders").alias("frequency"),
        quintile_score(buyers, "revenue").alias("monetary"),
    )


def clean_zipcode(zipcode: str) -> Column:
    """Zip code without its extension and outer spaces, zeros restored up to five characters; NULL if blank."""
    code = trim_spaces(F.substring_index(zipcode, "-", 1))
    return F.when(F.length(code) >= 5, code).when(F.length(code) > 0, F.lpad(code, 5, "0"))


def zipcode_coverage(customers: DataFrame, stores: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers, stores and customer revenue per cleaned zip code."""
    spent = fact.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(F.sum("revenue").alias("revenue"))
    homes = customers.join(spent, "customerid", "left").select(
        clean_zipcode("zipcode").alias("zipcode"), F.lit(1).alias("customer"), F.lit(0).alias("store"), "revenue"
    )
    shops = stores.select(
        clean_zipcode("zipcode").alias("zipcode"), F.lit(0), F.lit(1), F.lit(None).cast(MONEY_TOTAL)
    )
    return (
        homes.union(shops)
        .where(F.col("zipcode").isNotNull())
        .groupBy("zipcode")
        .agg(
            F.sum("customer").alias("customers"),
            F.sum("store").alias("stores"),
            money_sum("revenue").alias("revenue"),
        )
    )
