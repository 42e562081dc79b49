"""Visits, the funnel and product conversion on clicks worked out by hand; clicks are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from omspark import jobs
from omspark.operators.changes import read_if_exists
from omspark.plans.visits import join_visits, partial_visits, visit_report
from omspark.sources.schemas import SCHEMAS
from omspark.streaming import clicks as click_streams
from tests.builders import frame, rows_of, source_folder

DAY = dt.datetime(2025, 3, 31, 12)


def click(number, visitor, minute, **more):
    return dict(click_id=number, visitorid=visitor, created_at=DAY + dt.timedelta(minutes=minute)) | more


def plain_visits(clicks):
    """A plain walk over all clicks in order."""
    once = {c["click_id"]: c for c in clicks}.values()
    visits = []
    for c in sorted(once, key=lambda c: (c["visitorid"], c["created_at"], c["click_id"])):
        last = visits[-1] if visits else None
        if not last or last[0]["visitorid"] != c["visitorid"] or c["created_at"] - last[-1]["created_at"] > dt.timedelta(minutes=30):
            visits.append([c])
        else:
            last.append(c)
    rows = []
    for v in visits:
        known = [c["customerid"] for c in v if c.get("customerid") is not None]
        orders = {c["orderid"] for c in v if c.get("orderid") is not None}
        rows.append((v[0]["visitorid"], v[0]["created_at"], v[-1]["created_at"], len(v), known[-1] if known else None, len(orders)))
    return sorted(rows, key=str)


def made_up_clicks(seed, n=600):
    rng = random.Random(seed)
    clicks = [
        click(k, rng.choice([1, 1, 1, 2, 3, 4]), rng.choice([rng.randrange(6000), 30 * rng.randrange(200)]),
              customerid=rng.choice([None, None, 7, 8]), orderid=rng.choice([None] * 5 + [1, 2]))
        for k in range(n)
    ]
    return clicks + rng.sample(clicks, n // 10)


def test_limits_of_a_visit(spark):
    second = dt.timedelta(seconds=1)
    clicks = [click(1, 5, 0), click(2, 5, 30, customerid=9), click(3, 5, 60), click(4, 5, 60, customerid=8)]
    clicks += [click(5, 5, 90) | {"created_at": DAY + dt.timedelta(minutes=90) + second}, click(6, 6, 61, orderid=3)]
    got = visit_report(join_visits(partial_visits(frame(spark, "web_clicks", clicks))))
    at = lambda minute: DAY + dt.timedelta(minutes=minute)
    assert sorted(map(tuple, got.collect())) == [
        (5, at(0), at(60), 4, 8, 0),
        (5, at(90) + second, at(90) + second, 1, None, 0),
        (6, at(61), at(61), 1, None, 1),
    ]


def test_late_clicks_join_visits_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/feed")
    schema = pa.schema([(f.name, pa.timestamp("us") if f.name == "created_at" else pa.string() if f.name == "event_type" else pa.int64()) for f in SCHEMAS["web_clicks"].fields])
    clicks = made_up_clicks(4)
    deliver = lambda name, rows: pq.write_table(pa.Table.from_pylist(rows, schema), f"{root}/feed/web_clicks-{name}.parquet")
    run = lambda: click_streams.run_visits(spark, f"{root}/feed", f"{root}/visits", f"{root}/progress", max_files_per_trigger=1)
    seen = []
    for k in range(3):
        for part in range(2):
            rows = clicks[(2 * k + part) :: 6]
            deliver(f"{k}{part}", rows)
            seen += rows
        got = run()
        assert sorted(map(tuple, got.collect()), key=str) == plain_visits(seen)
    # Two visits half an hour and more apart become one through a click between them; a repeated click changes nothing.
    deliver("4", [click(9001, 50, 0), click(9002, 50, 45)])
    assert run().where("visitorid = 50").count() == 2
    deliver("5", [click(9003, 50, 25), click(9001, 50, 0)])
    assert rows_of(run().where("visitorid = 50"), "clicks", "session_end") == [(3, DAY + dt.timedelta(minutes=45))]
    assert sum(r["clicks"] for r in run().collect()) == 603
    last = read_if_exists(spark, f"{root}/visits").where("batch = 7")
    assert sorted(rows_of(last, "clicks", "removed")) == [(1, True), (3, False)]


def test_a_repeated_batch_gives_the_same_visits(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/visits"
    clicks = list({c["click_id"]: c for c in made_up_clicks(5, 300)}.values())
    for number, rows in ((0, clicks[:150]), (1, clicks[150:]), (1, clicks[150:])):
        click_streams.apply_clicks(spark, frame(spark, "web_clicks", rows), number, path)
    got = visit_report(click_streams.current_rows(spark, path, click_streams.VISIT))
    assert sorted(map(tuple, got.collect()), key=str) == plain_visits(clicks)


@pytest.fixture(scope="module")
def shop(spark):
    order = lambda i: dict(orderid=i, orderdate="2025-03-31", customerid=1, updatedat="2025-03-31")
    line = lambda n, i, product, price: dict(orderitemid=n, orderid=i, productid=product, quantity=1, unitprice=price, updatedat="2025-03-31")
    return source_folder(
        spark,
        {
            "products": [dict(productid=1, name="Pen", supplierprice="1.00"), dict(productid=2, name=None, supplierprice="1.00")],
            "order_headers": [order(1), order(2), order(3)],
            "orderitems": [line(1, 1, 1, "10.00"), line(2, 1, 2, "5.00"), line(3, 2, 1, None), line(4, 1, 1, "1.00")],
            "web_clicks": [
                # All steps at one moment are in order; order 1 is named twice, order 3 has no fact.
                click(1, 1, 0, event_type=" View", productid=1),
                click(2, 1, 0, event_type="ADD_TO_CART", productid=1),
                click(3, 1, 0, event_type="purchase", orderid=1),
                click(4, 1, 1, event_type="purchase", orderid=1),
                click(5, 1, 2, event_type="purchase ", orderid=3),
                # Put in the cart before it was viewed, then bought: only viewed.
                click(10, 2, 0, event_type="add_to_cart", productid=2),
                click(11, 2, 1, event_type="view", productid=99),
                click(12, 2, 2, event_type="purchase", orderid=2),
                # Bought before the cart: viewed and carted.
                click(20, 3, 0, event_type="view", productid=1),
                click(21, 3, 1, event_type="purchase", orderid=2),
                click(22, 3, 2, event_type="add_to_cart", productid=1),
                # No view at all, an unknown type and no type.
                click(30, 4, 0, event_type="click", productid=2),
                click(31, 4, 1, event_type="hover", productid=1),
                click(32, 4, 2, event_type=None, productid=1),
                # The next month, begun by a visit that starts in this one.
                click(40, 5, 60 * 12 - 1, event_type="view", productid=1),
                click(41, 5, 60 * 12 + 1, event_type="add_to_cart", productid=2),
                click(50, 6, 60 * 24, event_type="view", productid=1),
                click(50, 6, 60 * 24, event_type="view", productid=1),
            ],
        },
    )


def test_funnel(spark, shop):
    got = sorted((str(m), *rest) for m, *rest in jobs.conversion_funnel(spark, shop).collect())
    assert got == [("2025-03-01", 5, 4, 3, 1, 1, D("16.00")), ("2025-04-01", 1, 1, 0, 0, 0, D("0.00"))]


def test_product_conversion(spark, shop):
    got = sorted(tuple(r) for r in jobs.product_conversion(spark, shop).collect())
    assert got == [
        (1, "Pen", 4, 2, 2, 0.5),  # visits 1, 3, 5 and 6 looked; 1 and 3 filled the cart and bought orders that hold it
        (2, None, 1, 0, 0, 0.0),
        (99, None, 1, 0, 0, 0.0),
    ]
