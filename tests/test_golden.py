"""A hand-worked order set whose expected results were computed by hand.

The rows pin the semantics that are easy to get wrong: line counts rather
than order counts, targets added once per fact order, cancelled and unlabelled
orders still counted, NULL name parts, repeated first states and NULL states
sorting last.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from omspark import jobs
from omspark.plans import reports
from omspark.plans.models import Models
from omspark.sources.raw import RawTables
from tests.builders import rows_of, source_folder

TS = "2024-01-05 00:00:00"


@pytest.fixture(scope="module")
def golden(spark):
    customers = [
        dict(customerid=1, firstname="Ada", lastname="Rossi", state="Asti"),
        dict(customerid=2, firstname="Bruno", lastname=None, state="Asti"),
        dict(customerid=3, firstname="Carla", lastname="Neri", state="Bari"),
        dict(customerid=4, firstname="Dino", lastname="Verdi", state=None),
        dict(customerid=5, firstname="Elsa", lastname="Bianchi", state="Como"),
    ]
    products = [
        dict(productid=1, retailprice="11.00", supplierprice="4.00"),
        dict(productid=2, retailprice="21.00", supplierprice="25.00"),
    ]
    orders = [
        dict(orderid=10, orderdate="2024-01-01", customerid=1, storeid=1, status="01"),
        dict(orderid=11, orderdate="2024-01-01", customerid=2, storeid=1, status="03"),
        dict(orderid=12, orderdate="2024-01-02", customerid=3, storeid=2, status=None),
        dict(orderid=13, orderdate="2024-01-02", customerid=1, storeid=2, status="02"),
        dict(orderid=14, orderdate="2024-01-03", customerid=4, storeid=11, status="02"),
    ]
    for o in orders:
        o["updatedat"] = TS
    lines = [
        dict(orderitemid=1, orderid=10, productid=1, quantity=2, unitprice="10.00"),
        dict(orderitemid=2, orderid=10, productid=2, quantity=1, unitprice="20.50"),
        dict(orderitemid=3, orderid=11, productid=1, quantity=3, unitprice="10.00"),
        dict(orderitemid=4, orderid=12, productid=2, quantity=2, unitprice="20.00"),
        dict(orderitemid=5, orderid=12, productid=None, quantity=1, unitprice="5.00"),
        dict(orderitemid=6, orderid=14, productid=1, quantity=1, unitprice="12.00"),
    ]
    for line in lines:
        line["updatedat"] = TS
    targets = [260, 290, 305, 345, 350, 300, 300, 345, 300, 375]
    salestargets = [dict(storeid=i + 1, salestarget=t * 1000) for i, t in enumerate(targets)]
    return source_folder(
        spark,
        {
            "customers": customers,
            "products": products,
            "order_headers": orders,
            "orderitems": lines,
            "salestargets": salestargets,
        },
    )


def test_orders_fact_counts_lines(spark, golden):
    got = rows_of(jobs.orders_fact(spark, golden), "orderid", "ordercount", "revenue", "cost")
    assert sorted(got) == [
        (10, 2, D("40.50"), D("33.00")),
        (11, 1, D("30.00"), D("12.00")),
        (12, 1, D("40.00"), D("50.00")),
        (14, 1, D("12.00"), D("4.00")),
    ]


def test_customer_revenue(spark, golden):
    got = rows_of(jobs.customer_revenue(spark, golden), "customerid", "customername", "ordercount", "revenue")
    assert sorted(got) == [
        (1, "Ada Rossi", 2, D("40.50")),
        (2, "Bruno ", 1, D("30.00")),
        (3, "Carla Neri", 1, D("40.00")),
        (4, "Dino Verdi", 1, D("12.00")),
    ]


def test_store_reports(spark, golden):
    perf = rows_of(jobs.store_performance(spark, golden), "storeid", "actualsales", "targetsales")
    assert sorted(perf) == [(1, D("70.50"), 520000), (2, D("40.00"), 290000)]
    revenue = rows_of(jobs.store_revenue(spark, golden), "storeid", "totalrevenue")
    assert sorted(revenue) == [(1, D("70.50")), (2, D("40.00")), (11, D("12.00"))]


def test_state_profit_models(spark, golden):
    first = rows_of(jobs.profit_state1(spark, golden), "orderdate", "total_revenue", "total_cost")
    second = rows_of(jobs.profit_state2(spark, golden), "orderdate", "total_revenue", "total_cost")
    assert [(str(d), r, c) for d, r, c in first] == [("2024-01-01", D("70.50"), D("45.00"))]
    assert second == first
    m = Models(RawTables(spark, golden))
    by_offset = {
        n: rows_of(
            reports.profit_by_state(m.orders_fact, m.customers_stg, reports.nth_state(m.raw.customers, n)),
            "orderdate",
            "total_revenue",
        )
        for n in (2, 3, 4, 5)
    }
    assert [(str(d), r) for d, r in by_offset[2]] == [("2024-01-02", D("40.00"))]
    assert by_offset[3] == [] and by_offset[4] == [] and by_offset[5] == []


def test_total_profit(spark, golden):
    got = rows_of(jobs.total_profit(spark, golden), "orderdate", "total_revenue", "total_cost", "total_profit")
    assert sorted((str(d), r, c, p) for d, r, c, p in got) == [
        ("2024-01-01", D("70.50"), D("45.00"), D("25.50")),
        ("2024-01-02", D("40.00"), D("50.00"), D("-10.00")),
        ("2024-01-03", D("12.00"), D("4.00"), D("8.00")),
    ]


def test_legacy_customer_queries_keep_their_order(spark, golden):
    counts = rows_of(jobs.customer_order_counts(spark, golden), "customerid", "no_of_orders")
    assert counts == [(1, 2), (2, 1), (3, 1), (4, 1)]
    direct = rows_of(jobs.customer_revenue_direct(spark, golden), "customerid", "no_of_orders", "revenue")
    assert direct == [(3, 2, D("45.00")), (1, 2, D("40.50")), (2, 1, D("30.00")), (4, 1, D("12.00"))]


def test_results_do_not_depend_on_partition_count(spark, golden):
    before = sorted(rows_of(jobs.customer_revenue_direct(spark, golden), "customerid", "revenue"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(rows_of(jobs.customer_revenue_direct(spark, golden), "customerid", "revenue"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_rerun_of_published_report_is_identical(spark, golden):
    first = sorted(rows_of(jobs.customer_revenue(spark, golden), "customerid", "revenue"))
    second = sorted(rows_of(jobs.customer_revenue(spark, golden), "customerid", "revenue"))
    assert first == second
    assert spark.catalog.tableExists("olap.customerrevenue")
