"""Approximate answers stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from omspark import jobs
from omspark.functions import month_start
from omspark.plans.models import Models
from omspark.sources.raw import RawTables
from tests.conftest import data_dir


def test_distinct_customers_within_five_percent(spark):
    source = data_dir("sf0.01")
    got = {r.month: r.customers for r in jobs.approx_distinct_customers_monthly(spark, source).collect()}
    orders = Models(RawTables(spark, source)).current_orders
    exact = {
        r.month: r.n
        for r in orders.where("orderdate is not null and customerid is not null")
        .groupBy(month_start("orderdate").alias("month"))
        .agg(F.count_distinct("customerid").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_quantiles_within_rank_error(spark):
    source = data_dir("odd")
    got = {r.storeid: r for r in jobs.order_revenue_quantiles(spark, source).collect()}
    fact = Models(RawTables(spark, source)).fact_keyed.where("revenue is not null")
    values: dict = {}
    for r in fact.select("storeid", "revenue").collect():
        values.setdefault(r.storeid, []).append(r.revenue)
    assert set(got) == set(values)
    for store, revs in values.items():
        revs.sort()
        n = len(revs)
        row = got[store]
        assert row.orders == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in revs if x < v)
            hi = sum(1 for x in revs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (store, q, v, lo, hi, n)
