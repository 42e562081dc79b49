"""Sales, profit and payment reports on a small shop whose results were worked out by hand.

Fact orders: 1 (23.00 revenue, 15.00 cost, two lines), 2 (6.00, 10.00, one
line) and 3 (10.00, 5.00, one line). Order 4 has no line; lines 5 to 8 are
unusable, each in its own way.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from omspark import jobs
from tests.builders import source_folder

JAN, FEB = dt.date(2024, 1, 5), dt.date(2024, 2, 10)


@pytest.fixture(scope="module")
def shop(spark):
    def table(columns, *rows):
        return [dict(zip(columns.split(), row)) for row in rows]

    return source_folder(
        spark,
        {
            "customers": table(
                "customerid firstname lastname state",
                (1, "Ann", "Ames", "TX"),
                (2, "Bob", "Bell", "CA"),
                (3, "Cy", "Cole", " "),
                (4, "Dee", "Dahl", None),
            ),
            "stores": table("storeid storename", (1, "North"), (2, "South")),
            "employees": table(
                "employeeid jobtitle managerid", (1, "Manager", None), (2, "Lead", 1), (3, "Clerk", 2)
            ),
            "suppliers": table("supplierid suppliername", (9, "Acme")),
            "products": table(
                "productid name category retailprice supplierprice supplierid",
                (1, "Pen", "Office", "2.00", "1.00", 9),
                (2, "Cup", "Kitchen", "3.00", "5.00", 8),
                (3, "Lamp", "Kitchen", "9.00", "10.00", 9),
            ),
            "order_headers": table(
                "orderid orderdate customerid storeid employeeid status updatedat",
                (1, JAN, 1, 1, 2, "01", "2024-01-05"),
                (1, JAN, 1, 1, 2, "02", "2024-01-06"),
                (2, JAN, 2, 1, 3, "02", "2024-01-05"),
                (3, FEB, 1, 2, 2, "03", "2024-02-10"),
                (4, FEB, 3, 1, 3, "01", "2024-02-10"),
            ),
            "orderitems": table(
                "orderitemid orderid productid quantity unitprice",
                (1, 1, 1, 10, "2.00"),
                (2, 1, 2, 1, "3.00"),
                (3, 2, 2, 2, "3.00"),
                (4, 3, 1, 5, "2.00"),
                (5, 1, 77, 1, "100.00"),
                (6, 99, 1, 1, "2.00"),
                (7, None, 1, 1, "2.00"),
                (8, 1, None, 1, "2.00"),
            ),
            "salestargets": table("storeid salestarget", (1, 58), (2, 0), (3, 100)),
            "payments": table(
                "order_id payment_method amount",
                (1, "credit_card", "20.00"),
                (1, "gift_card", "5.00"),
                (3, "credit_card", "-2.00"),
                (50, "Gift_Card", "7.00"),
            ),
            "online_orders": table(
                "order_id order_date ship_date",
                (1, JAN, dt.date(2024, 1, 7)),
                (2, JAN, dt.date(2024, 1, 7)),
                (3, FEB, None),
                (4, FEB, FEB),
            ),
        },
    )


EXPECTED = {
    jobs.category_revenue: [("Kitchen", 2, 3, D("9.00"), D("15.00")), ("Office", 2, 15, D("30.00"), D("15.00"))],
    jobs.customer_first_last_order: [(1, 2, JAN, FEB), (2, 1, JAN, JAN), (3, 1, FEB, FEB)],
    jobs.customers_without_orders: [(4, "Dee Dahl")],
    jobs.employee_sales: [(2, "Lead", 2, D("33.00")), (3, "Clerk", 1, D("6.00"))],
    jobs.loss_making_orders: [(2, JAN, D("6.00"), D("10.00"), D("4.00"))],
    jobs.loss_making_products: [
        (2, "Cup", D("3.00"), D("5.00"), D("-2.00"), 3),
        (3, "Lamp", D("9.00"), D("10.00"), D("-1.00"), 0),
    ],
    jobs.manager_team_revenue: [
        (1, 0, D("0.00"), 3, D("39.00")),
        (2, 2, D("33.00"), 3, D("39.00")),
        (3, 1, D("6.00"), 1, D("6.00")),
    ],
    jobs.monthly_store_revenue: [
        (1, dt.date(2024, 1, 1), 2, D("29.00")),
        (2, dt.date(2024, 2, 1), 1, D("10.00")),
    ],
    jobs.online_order_shipping_lag: [(0, 1), (2, 2)],
    jobs.order_status_summary: [("02", "Completed", 2, 3, D("29.00")), ("03", "Cancelled", 1, 1, D("10.00"))],
    jobs.order_status_transitions: [("01", "02", 1)],
    jobs.payment_method_variants: [
        ("Gift_Card", 1, D("7.00"), 0),
        ("credit_card", 2, D("18.00"), 1),
        ("gift_card", 1, D("5.00"), 0),
    ],
    jobs.payment_reconciliation: [
        (1, D("23.00"), D("25.00"), 2, D("2.00")),
        (2, D("6.00"), None, 0, None),
        (3, D("10.00"), D("-2.00"), 1, D("-12.00")),
        (50, None, D("7.00"), 1, None),
    ],
    jobs.product_sales_ranking: [(1, 1, "Pen", 15, D("30.00")), (2, 2, "Cup", 3, D("9.00"))],
    jobs.profit_by_state_all: [
        ("CA", JAN, D("6.00"), D("10.00")),
        ("TX", JAN, D("23.00"), D("15.00")),
        ("TX", FEB, D("10.00"), D("5.00")),
    ],
    jobs.state_revenue: [("CA", 1, 1, D("6.00"), D("10.00")), ("TX", 2, 1, D("33.00"), D("20.00"))],
    jobs.store_target_attainment: [
        (1, D("29.00"), 58, 0.5),
        (2, D("10.00"), 0, None),
        (3, D("0.00"), 100, 0.0),
    ],
    jobs.supplier_cost: [(8, None, 3, D("15.00")), (9, "Acme", 15, D("15.00"))],
    jobs.top_customers_by_revenue: [(1, 1, "Ann Ames", D("33.00")), (2, 2, "Bob Bell", D("6.00"))],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, shop, job):
    assert sorted((tuple(r) for r in job(spark, shop).collect()), key=repr) == sorted(EXPECTED[job], key=repr)


def test_wide_lines(spark, shop, scratch):
    rows = sorted(tuple(r) for r in jobs.order_lines_wide(spark, shop, f"{scratch}/wide").collect())
    assert [r[0] for r in rows] == [1, 2, 3, 4]
    order = (1, JAN, "02", "Completed", 1, "Ann Ames", "TX", 1, "North")
    assert rows[1] == (2, *order, 2, "Cup", "Kitchen", 1, D("3.00"), D("3.00"), D("5.00"))


def test_quarantined_lines(spark, shop, scratch):
    got = jobs.quarantine_order_lines(spark, shop, f"{scratch}/quarantine").collect()
    assert {r["orderitemid"]: r["reason"] for r in got} == {
        **dict.fromkeys((1, 2, 3, 4)),
        5: "unknown_productid",
        6: "unknown_orderid",
        7: "null_orderid",
        8: "null_productid",
    }


def test_null_profile(spark, shop):
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jobs.column_null_profile(spark, shop).collect()}
    assert got["customers", "state"] == (4, 1, 1)
    assert got["orderitems", "productid"] == (8, 1, 0)
    assert got["events_raw", "event_id"] == (0, 0, 0)
