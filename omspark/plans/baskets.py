"""Products that are often bought in one order.

A pair can only be frequent if both of its products are, so rare products are
left out before pairs are formed. The largest baskets, one fewer than a frequent
pair needs, can't make a pair frequent by themselves: their pairs are never
formed, but looked up for the pairs found in all other baskets. A basket that
holds the whole range thus costs no more than one row per product.

Pairs are counted where the rarer product's orders meet, so that a product found
in most orders doesn't bring all of them to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.operators.relational import spread_by
from omspark.sources.storage import cut_lineage

PART_PRODUCTS = 1000
"""Products of one basket that one task pairs with the others; larger baskets are split."""


def products_bought_together(fact_lines: DataFrame, min_orders: int = 10) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, with both products' orders and the lift.

    The lift tells how many times more often the pair occurs than it would if
    both products were bought independently.
    """
    items = cut_lineage(fact_lines.select("orderid", "productid").distinct())
    baskets = items.select("orderid").distinct().agg(F.count("*")).scalar()
    sold = items.groupBy("productid").agg(F.count("*").alias("product_orders")).where(F.col("product_orders") >= min_orders)
    kept = items.join(sold, "productid")
    products, size = F.col("products"), F.size("products")
    rarest_first = F.sort_array(F.collect_list(F.struct("product_orders", "productid")))
    shared_orders = cut_lineage(
        kept.groupBy("orderid").agg(rarest_first.getField("productid").alias("products")).where(size > 1)
    )
    largest = cut_lineage(
        shared_orders.select("orderid", size.alias("size")).orderBy(F.desc("size"), "orderid").limit(max(min_orders - 1, 0))
    ).select("orderid")

    others = shared_orders.join(F.broadcast(largest), "orderid", "left_anti")
    start = F.explode(F.sequence(F.lit(0), size - 1, F.lit(PART_PRODUCTS))).alias("start")
    split = spread_by(others.where(size > PART_PRODUCTS).select("orderid", "products", start), "orderid", "start")
    parts = others.where(size <= PART_PRODUCTS).select("products", F.lit(0).alias("start")).union(split.select("products", "start"))
    first = F.posexplode(F.slice(products, F.col("start") + 1, F.lit(PART_PRODUCTS))).alias("place", "productid")
    partners = parts.select("products", "start", first).select(
        "productid", F.slice(products, F.col("start") + F.col("place") + 2, size).alias("partners")
    )
    pairs = (
        spread_by(partners.where(F.size("partners") > 0), "productid")
        .select("productid", F.explode("partners").alias("partner"))
        .groupBy("productid", "partner")
        .agg(F.count("*").alias("others"))
        .select(F.least("productid", "partner").alias("productid"), F.greatest("productid", "partner").alias("other_productid"), "others")
    )
    held = (
        shared_orders.join(F.broadcast(largest), "orderid", "left_semi")
        .select("orderid", F.explode("products").alias("productid"))
        .groupBy("productid")
        .agg(F.collect_set("orderid").alias("held"))
    )
    # Most pairs are rare whatever the largest baskets hold, and go no further.
    most = held.select("productid", F.size("held").alias("most"))
    other_most = most.select(F.col("productid").alias("other_productid"), F.col("most").alias("other_most"))
    in_both = F.least(F.coalesce("most", F.lit(0)), F.coalesce("other_most", F.lit(0)))
    pairs = (
        pairs.join(F.broadcast(most), "productid", "left")
        .join(F.broadcast(other_most), "other_productid", "left")
        .where(F.col("others") + in_both >= min_orders)
    )
    known = sold.join(held, "productid", "left")
    second = known.select(
        F.col("productid").alias("other_productid"), F.col("product_orders").alias("other_orders"), F.col("held").alias("other_held")
    )
    none = F.array().cast("array<bigint>")
    shared = F.size(F.array_intersect(F.coalesce("held", none), F.coalesce("other_held", none)))
    return (
        pairs.join(known, "productid")
        .join(second, "other_productid")
        .withColumn("orders", F.col("others") + shared)
        .where(F.col("orders") >= min_orders)
        .select(
            "productid",
            "other_productid",
            "orders",
            "product_orders",
            "other_orders",
            (F.col("orders") * baskets.cast("double") / (F.col("product_orders") * F.col("other_orders"))).alias("lift"),
        )
    )
