"""Gold layer and analyses: reports over the order fact and its lines.

Every report aggregates the fact (or its lines) by its own key *before*
joining dimension rows, so each join sees one row per key and a hot key
(the guest-checkout customer, the flagship store, the best-selling product)
is reduced map-side rather than shipped whole to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omspark.functions.expressions import month_start, to_celsius
from omspark.operators.relational import (
    nth_by_order,
    pivot_sums,
    row_count,
    sort_by_measure,
    top_k,
    union_all,
    where_equals_scalar,
)
from omspark.operators.sequence import adjacent_value

MONEY_TOTAL = T.DecimalType(38, 2)
PAYMENT_METHODS: tuple[str, ...] = ("bank_transfer", "credit_card", "gift_card")
"""Payment methods that get their own column in the payment pivot."""


def _sum_per(df: DataFrame, keys: Sequence[str], **measures: Column) -> DataFrame:
    return df.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])


# --- customers -------------------------------------------------------------


def customer_revenue(fact: DataFrame, customers_stg: DataFrame) -> DataFrame:
    """Revenue and summed line counts per customer (facts with unknown customers drop)."""
    per_customer = _sum_per(
        fact.where(F.col("customerid").isNotNull()),
        ["customerid"],
        ordercount=F.sum("ordercount"),
        revenue=F.sum("revenue"),
    )
    return customers_stg.select("customerid", "customername").join(per_customer, "customerid")


def top_customers_by_revenue(customer_revenue_df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest non-NULL revenue, ranked 1..k."""
    ranked = top_k(
        customer_revenue_df.where(F.col("revenue").isNotNull()).select(
            "customerid", "customername", "revenue"
        ),
        [F.col("revenue").desc(), F.col("customerid").asc()],
        k,
    )
    return ranked


def customer_order_counts(orders: DataFrame, customers_stg: DataFrame) -> DataFrame:
    """True order count per customer (orders without lines included), largest first."""
    per_customer = (
        orders.where(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(F.count(F.lit(1)).alias("no_of_orders"))
    )
    joined = customers_stg.select("customerid", "customername").join(per_customer, "customerid")
    return joined.orderBy(F.col("no_of_orders").desc(), F.col("customerid").asc())


def customer_revenue_direct(
    orders: DataFrame, orderitems_stg: DataFrame, customers_stg: DataFrame
) -> DataFrame:
    """Customer revenue from orders and lines only; lines of unknown products count.

    ``no_of_orders`` counts joined lines. Revenue descending, NULL first.
    """
    per_order = (
        orderitems_stg.where(F.col("orderid").isNotNull())
        .groupBy("orderid")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("quantity") * F.col("unitprice")).alias("amount"),
        )
    )
    per_customer = (
        orders.where(F.col("customerid").isNotNull())
        .select("orderid", "customerid")
        .join(per_order, "orderid")
        .groupBy("customerid")
        .agg(
            F.sum("lines").alias("no_of_orders"),
            F.sum("amount").cast(T.DecimalType(31, 2)).alias("revenue"),
        )
    )
    joined = customers_stg.select("customerid", "customername").join(per_customer, "customerid")
    return sort_by_measure(joined, "revenue", "customerid")


def customer_first_last_order(orders: DataFrame) -> DataFrame:
    """Orders, first and latest order date per non-NULL customer id."""
    return (
        orders.where(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("orderdate").alias("first_order"),
            F.max("orderdate").alias("last_order"),
        )
    )


def customers_without_orders(customers_stg: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Customers whose id appears in no order version."""
    ordering = order_headers.where(F.col("customerid").isNotNull()).select("customerid").distinct()
    return customers_stg.join(ordering, "customerid", "left_anti").select(
        "customerid", "customername"
    )


def approx_distinct_customers_monthly(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++).

    Each month keeps a fixed-size sketch per task, so the cost does not grow
    with the number of customers; ``rsd`` is the relative standard deviation.
    """
    return (
        orders.where(F.col("orderdate").isNotNull() & F.col("customerid").isNotNull())
        .groupBy(month_start("orderdate").alias("month"))
        .agg(F.approx_count_distinct("customerid", rsd).alias("customers"))
    )


# --- states and daily profit ----------------------------------------------


def profit_fact(fact: DataFrame) -> DataFrame:
    """Daily revenue and cost over all fact orders."""
    return _sum_per(
        fact, ["orderdate"], total_revenue=F.sum("revenue"), total_cost=F.sum("cost")
    )


def total_profit(daily: DataFrame) -> DataFrame:
    """Add ``total_profit`` = revenue - cost to a daily revenue/cost frame."""
    return daily.withColumn(
        "total_profit", (F.col("total_revenue") - F.col("total_cost")).cast(MONEY_TOTAL)
    )


def profit_by_state(fact: DataFrame, customers_stg: DataFrame, state: DataFrame) -> DataFrame:
    """Daily revenue and cost of facts whose customer lives in ``state``.

    ``state`` is a one-row, one-column query result; no row or NULL gives an
    empty result and more than one row fails. The state filter runs on the
    customers before they meet the fact (a semi join).
    """
    in_state = where_equals_scalar(customers_stg.select("customerid", "state"), "state", state)
    return profit_fact(fact.join(in_state.select("customerid"), "customerid", "left_semi"))


def nth_state(customers: DataFrame, offset: int) -> DataFrame:
    """State of the customer row at ``offset`` in binary state order, NULLs last."""
    return nth_by_order(customers, "state", offset)


def profit_by_state_all(fact: DataFrame, customers_stg: DataFrame) -> DataFrame:
    """Daily revenue and cost for every non-NULL customer state at once."""
    states = customers_stg.where(F.col("state").isNotNull()).select("customerid", "state")
    daily = _sum_per(
        fact.where(F.col("customerid").isNotNull()),
        ["customerid", "orderdate"],
        revenue=F.sum("revenue"),
        cost=F.sum("cost"),
    )
    return _sum_per(
        daily.join(states, "customerid"),
        ["state", "orderdate"],
        total_revenue=F.sum("revenue").cast(MONEY_TOTAL),
        total_cost=F.sum("cost").cast(MONEY_TOTAL),
    )


def state_revenue(fact: DataFrame, customers_stg: DataFrame) -> DataFrame:
    """Fact orders, buying customers, revenue and cost per customer state."""
    per_customer = _sum_per(
        fact.where(F.col("customerid").isNotNull()),
        ["customerid"],
        orders=F.count(F.lit(1)),
        revenue=F.sum("revenue"),
        cost=F.sum("cost"),
    )
    joined = customers_stg.select("customerid", "state").join(per_customer, "customerid")
    return _sum_per(
        joined,
        ["state"],
        orders=F.sum("orders"),
        customers=F.count(F.lit(1)),
        revenue=F.sum("revenue").cast(MONEY_TOTAL),
        cost=F.sum("cost").cast(MONEY_TOTAL),
    )


# --- stores and employees ---------------------------------------------------


def store_performance(fact_with_store: DataFrame, salestargets: DataFrame) -> DataFrame:
    """Store revenue against target, the target counted once per fact order.

    Summing the target over joined fact rows equals target x fact orders, so
    the fact is reduced to one row per store before meeting the seed.
    """
    per_store = _sum_per(
        fact_with_store.where(F.col("storeid").isNotNull()),
        ["storeid"],
        actualsales=F.sum("revenue"),
        orders=F.count(F.lit(1)),
    )
    return per_store.join(salestargets, "storeid").select(
        "storeid",
        "actualsales",
        (F.col("salestarget") * F.col("orders")).alias("targetsales"),
    )


def store_revenue(fact_with_store: DataFrame) -> DataFrame:
    """Revenue per store id (NULL and unknown stores kept)."""
    return _sum_per(fact_with_store, ["storeid"], totalrevenue=F.sum("revenue"))


def store_target_attainment(fact_with_store: DataFrame, salestargets: DataFrame) -> DataFrame:
    """Each target row with its store's fact revenue and the share of target reached."""
    per_store = _sum_per(
        fact_with_store.where(F.col("storeid").isNotNull()),
        ["storeid"],
        revenue=F.sum("revenue"),
    )
    joined = salestargets.join(per_store, "storeid", "left")
    actual = F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL)
    return joined.select(
        "storeid",
        actual.alias("actualsales"),
        "salestarget",
        F.when(
            F.col("salestarget") != 0, actual.cast("double") / F.col("salestarget").cast("double")
        ).alias("attainment"),
    )


def monthly_store_revenue(fact_with_store: DataFrame) -> DataFrame:
    """Fact orders and revenue per store and calendar month."""
    return _sum_per(
        fact_with_store.withColumn("month", month_start("orderdate")),
        ["storeid", "month"],
        orders=F.count(F.lit(1)),
        revenue=F.sum("revenue"),
    )


def order_revenue_quantiles(
    fact_with_store: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Exact order count and approximate p50/p90/p99 of order revenue per store.

    ``percentile_approx`` merges fixed-size sketches, so a store holding a large
    share of orders costs no more memory than a small one. Rank error is at
    most ``1 / accuracy`` of the store's order count.
    """
    money = T.DecimalType(31, 2)
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        fact_with_store.where(F.col("revenue").isNotNull())
        .groupBy("storeid")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "storeid",
            "orders",
            F.col("q")[0].cast(money).alias("p50"),
            F.col("q")[1].cast(money).alias("p90"),
            F.col("q")[2].cast(money).alias("p99"),
        )
    )


def employee_sales(fact_with_employee: DataFrame, employees: DataFrame) -> DataFrame:
    """Fact orders and revenue per non-NULL employee id, with the job title."""
    per_employee = _sum_per(
        fact_with_employee.where(F.col("employeeid").isNotNull()),
        ["employeeid"],
        orders=F.count(F.lit(1)),
        revenue=F.sum("revenue"),
    )
    return per_employee.join(
        employees.select("employeeid", "jobtitle"), "employeeid", "left"
    ).select("employeeid", "jobtitle", "orders", "revenue")


# --- products, categories, suppliers ---------------------------------------


def category_revenue(fact_lines: DataFrame) -> DataFrame:
    """Lines, units, revenue and supplier cost of fact lines per product category."""
    return _sum_per(
        fact_lines,
        ["category"],
        lines=F.count(F.lit(1)),
        units=F.sum("quantity"),
        revenue=F.sum("totalprice"),
        cost=F.sum("linecost"),
    )


def supplier_cost(fact_lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Units and purchase cost of sold products per supplier id (unknown kept)."""
    per_supplier = _sum_per(
        fact_lines, ["supplierid"], units=F.sum("quantity"), cost=F.sum("linecost")
    )
    return per_supplier.join(
        suppliers.select("supplierid", "suppliername"), "supplierid", "left"
    ).select("supplierid", "suppliername", "units", "cost")


def units_per_product(fact_lines: DataFrame) -> DataFrame:
    return _sum_per(
        fact_lines,
        ["productid"],
        units=F.sum("quantity"),
        revenue=F.sum("totalprice"),
    )


def loss_making_products(products: DataFrame, fact_lines: DataFrame) -> DataFrame:
    """Products priced below their supplier price, with units sold (0 when none)."""
    losing = products.where(F.col("supplierprice") > F.col("retailprice"))
    units = units_per_product(fact_lines).select("productid", "units")
    return losing.join(units, "productid", "left").select(
        "productid",
        "name",
        "retailprice",
        "supplierprice",
        (F.col("retailprice") - F.col("supplierprice")).alias("margin"),
        F.coalesce(F.col("units"), F.lit(0).cast("bigint")).alias("units_sold"),
    )


def product_sales_ranking(fact_lines: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-selling products by units (NULL last, ties by id), ranked."""
    ranked = top_k(
        units_per_product(fact_lines),
        [F.col("units").desc_nulls_last(), F.col("productid").asc()],
        k,
    )
    return ranked.join(products.select("productid", "name"), "productid", "left").select(
        F.col("rank").cast("int").alias("rank"), "productid", "name", "units", "revenue"
    )


# --- orders ------------------------------------------------------------------


def loss_making_orders(fact: DataFrame) -> DataFrame:
    """Fact orders whose supplier cost exceeds their revenue."""
    return fact.where(F.col("cost") > F.col("revenue")).select(
        "orderid", "orderdate", "revenue", "cost", (F.col("cost") - F.col("revenue")).alias("loss")
    )


def order_status_summary(fact: DataFrame) -> DataFrame:
    """Fact orders, lines and revenue per status code and label."""
    return _sum_per(
        fact,
        ["statuscd", "statusdesc"],
        orders=F.count(F.lit(1)),
        lines=F.sum("ordercount"),
        revenue=F.sum("revenue"),
    )


def orders_without_lines(orders: DataFrame, orderitems: DataFrame) -> DataFrame:
    """Current orders whose id matches no order line at all."""
    with_lines = orderitems.where(F.col("orderid").isNotNull()).select("orderid")
    return orders.join(with_lines, "orderid", "left_anti").select(
        "orderid", "orderdate", "customerid", "storeid", "status"
    )


def order_lines_wide(
    orders: DataFrame,
    orderitems_stg: DataFrame,
    products_stg: DataFrame,
    customers_stg: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Each fact line with its order, customer, store and product attributes.

    ``orders`` is the staged current orders. Unknown customers and stores keep
    their lines (left joins); unknown products and orders drop them.
    """
    lines = (
        orderitems_stg.where(F.col("orderid").isNotNull())
        .join(products_stg.select("productid", "name", "category", "supplierprice"), "productid")
        .join(
            orders.select("orderid", "orderdate", "statuscd", "statusdesc", "customerid", "storeid"),
            "orderid",
        )
    )
    return (
        lines.join(customers_stg.select("customerid", "customername", "state"), "customerid", "left")
        .join(stores.select("storeid", "storename"), "storeid", "left")
        .select(
            "orderitemid",
            "orderid",
            "orderdate",
            "statuscd",
            "statusdesc",
            "customerid",
            "customername",
            "state",
            "storeid",
            "storename",
            "productid",
            "name",
            "category",
            "quantity",
            "unitprice",
            "totalprice",
            (F.col("quantity") * F.col("supplierprice")).alias("linecost"),
        )
    )


# --- payments, shipping, climate -----------------------------------------------


def payment_pivot(payments: DataFrame, methods: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
    """Per order: one summed amount column per listed method, plus the total."""
    return pivot_sums(payments, "order_id", "payment_method", methods, "amount")


def payment_reconciliation(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments received against fact revenue per order: unpaid, overpaid, orphan."""
    paid = payments.groupBy("order_id").agg(
        F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments")
    )
    revenue = fact.select(F.col("orderid").alias("order_id"), "revenue")
    joined = revenue.join(paid, "order_id", "full")
    return joined.select(
        "order_id",
        "revenue",
        "paid",
        F.coalesce(F.col("payments"), F.lit(0).cast("bigint")).alias("payments"),
        (F.col("paid") - F.col("revenue")).alias("difference"),
    )


def online_order_shipping_lag(online_orders: DataFrame) -> DataFrame:
    """Number of shipped online orders per day count between order and shipment."""
    return (
        online_orders.where(F.col("ship_date").isNotNull())
        .groupBy(F.datediff("ship_date", "order_date").cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def city_temperature_celsius(city_temperature: DataFrame, places: int = 1) -> DataFrame:
    """Each climate row plus its average temperature in Celsius."""
    return city_temperature.withColumn(
        "avg_tmp_celsius",
        to_celsius("avg_tmp_fahrenheit", places).cast(T.DecimalType(12, places)),
    )


def table_row_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(table_name, record_count)`` row per table."""
    return union_all(row_count(df, name.lower()) for name, df in tables.items())


def order_status_transitions(order_headers: DataFrame) -> DataFrame:
    """Number of order version changes per (previous status, next status).

    Versions are the distinct ``(orderid, updatedat)`` rows. The previous
    version is found by :func:`adjacent_value`, which spreads an order with
    very many versions over several tasks. A NULL status is its own value; the
    first version of an order has no transition.
    """
    versions = order_headers.dropDuplicates(["orderid", "updatedat"]).select(
        "orderid", "updatedat", F.struct("status").alias("state")
    )
    steps = adjacent_value(versions, "orderid", "updatedat", "state", "previous", "previous")
    return (
        steps.where(F.col("previous").isNotNull())
        .groupBy(F.col("previous.status").alias("from_status"), F.col("state.status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def payment_method_variants(payments: DataFrame) -> DataFrame:
    """Payments and amount per exact method value (case, spaces and NULL kept apart)."""
    return payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
    )
