"""Customer and closing reports on a few orders whose results were worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from omspark import jobs
from tests.builders import rows_of, source_folder


@pytest.fixture(scope="module")
def shop(spark):
    order = lambda orderid, day, customer, status, changed: dict(
        orderid=orderid, orderdate=day, customerid=customer, storeid=1, employeeid=1, status=status, updatedat=changed
    )
    line = lambda number, orderid, price, changed: dict(
        orderitemid=number, orderid=orderid, productid=1, quantity=1, unitprice=price, updatedat=changed
    )
    return source_folder(
        spark,
        {
            "customers": [
                dict(customerid=1, zipcode=" 123 ", updatedat="2024-01-01"),
                dict(customerid=2, zipcode="00123-4567", updatedat="2024-01-01"),
                dict(customerid=3, zipcode="-99", updatedat="2024-01-01"),
                dict(customerid=4, zipcode="54321", updatedat="2024-01-01"),
            ],
            "stores": [dict(storeid=1, zipcode="00123"), dict(storeid=2, zipcode="777777"), dict(storeid=3)],
            "products": [dict(productid=1, name="Pen", supplierprice="1.00", supplierid=9)],
            "employees": [dict(employeeid=1)],
            "order_headers": [
                order(1, "2024-01-10", 1, "02", "2024-01-10"),
                order(2, "2024-01-31", 2, "02", "2024-01-31"),
                order(2, "2024-01-31", 2, "03", "2024-02-01"),  # cancelled at the moment of closing: too late for it
                order(3, "2024-03-05", 1, "02", "2024-03-05"),
                order(4, "2024-01-20", 3, "02", "2024-03-01"),  # first delivered after its month had closed
                order(5, "2024-02-02", 2, None, "2024-02-02"),  # has no line
                order(6, None, 4, "02", "2024-02-02"),
                order(7, "2024-02-09", None, "02", "2024-02-09"),
            ],
            "orderitems": [
                line(1, 1, "10.00", "2024-01-10"),
                line(2, 1, "5.00", "2024-02-03"),  # delivered after the closing
                line(3, 2, "20.00", "2024-01-31"),
                line(4, 3, "30.00", "2024-03-05"),
                line(5, 4, "7.00", "2024-01-20"),
                line(6, 6, "8.00", "2024-02-02"),
                line(7, 7, None, "2024-02-09"),
            ],
        },
    )


def test_restated_months(spark, shop):
    got = sorted(tuple(r) for r in jobs.monthly_revenue_restatement(spark, shop).collect())
    assert [(str(m), *rest) for m, *rest in got] == [
        ("2024-01-01", 2, 3, 0, 1, D("30.00"), D("42.00"), D("12.00")),
        ("2024-02-01", 1, 1, 0, 0, D("0.00"), D("0.00"), D("0.00")),
        ("2024-03-01", 1, 1, 0, 0, D("30.00"), D("30.00"), D("0.00")),
    ]


def test_cohorts(spark, shop):
    got = sorted(tuple(r) for r in jobs.customer_cohort_retention(spark, shop).collect())
    assert [(str(c), since, size, n, round(share, 4), revenue) for c, since, size, n, share, revenue in got] == [
        ("2024-01-01", 0, 3, 3, 1.0, D("42.00")),
        ("2024-01-01", 1, 3, 1, 0.3333, D("0.00")),
        ("2024-01-01", 2, 3, 1, 0.3333, D("30.00")),
    ]


def test_segments(spark, shop):
    got = rows_of(jobs.customer_rfm_segments(spark, shop), "customerid", "orders", "revenue", "recency", "frequency", "monetary")
    # Four buyers: nobody better scores 5, one better 4, two better 3, three better 2.
    assert sorted(got) == [
        (1, 2, D("45.00"), 5, 5, 5),
        (2, 1, D("20.00"), 4, 4, 4),
        (3, 1, D("7.00"), 3, 4, 2),
        (4, 1, D("8.00"), 2, 4, 3),
    ]


def test_zip_codes(spark, shop):
    got = rows_of(jobs.zipcode_coverage(spark, shop), "zipcode", "customers", "stores", "revenue")
    assert sorted(got) == [("00123", 2, 1, D("65.00")), ("54321", 1, 0, D("8.00")), ("777777", 0, 1, D("0.00"))]


def test_orders_and_customers_without_a_counterpart(spark, shop):
    assert rows_of(jobs.orders_without_lines(spark, shop), "orderid") == [(5,)]
    assert rows_of(jobs.customers_without_orders(spark, shop), "customerid") == []


def test_empty_tables(spark):
    nothing = source_folder(spark, {})
    for job in (
        jobs.monthly_revenue_restatement,
        jobs.customer_cohort_retention,
        jobs.customer_rfm_segments,
        jobs.zipcode_coverage,
    ):
        assert job(spark, nothing).collect() == []
