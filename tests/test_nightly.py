"""The nightly run, reports on landed tables, and what landing writes observe."""

from __future__ import annotations

import tempfile

import pytest

from omspark import jobs
from omspark.plans.build import land_tables
from omspark.plans.models import open_models
from omspark.sources.schemas import LANDING_NAMES
from tests.builders import source_folder
from tests.compare import normalise
from tests.conftest import data_dir

CATALOG = "catalog:landing"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def night(spark, request):
    source, root = data_dir(request.param), tempfile.mkdtemp(prefix="run-wh-", dir="/tmp")
    return source, root, jobs.nightly_refresh(spark, source, root=root).collect()


def test_report_equals_the_single_jobs(spark, night):
    source, root, rows = night
    step = lambda name: sorted((r["name"], r["record_count"], r["status"]) for r in rows if r["step"] == name)
    scratch = tempfile.mkdtemp(prefix="run-wh-", dir="/tmp")
    grades = jobs.source_freshness(spark, source, limits={"employees": (10, 20)}).collect()
    assert step("freshness") == sorted((r["table_name"], None, r["status"]) for r in grades)
    tests = jobs.run_data_tests(spark, source).collect()
    assert step("test") == sorted((r["check_name"], r["failures"], r["status"]) for r in tests)
    assert [name for name, _, _ in step("load")] == sorted(LANDING_NAMES.values())
    for name, count, status in step("load"):
        assert status == "done" and count == spark.table(f"landing.{name}").count()
        times = spark.table(f"landing.{name}").select("loadedat").distinct().collect()
        assert [str(t[0]) for t in times] == ["2026-02-01 00:00:00"]
    counts = {r["model_name"]: r["record_count"] for r in jobs.build_oms_models(spark, source, root=scratch).collect()}
    assert step("model") == sorted((name, count, "done") for name, count in counts.items())


def test_a_rerun_gives_the_same_and_reads_landed_tables(spark, night):
    source, root, rows = night
    tables = ("landing.orders", "landing.orderitems", "orders_fact", "olap.customerrevenue", "olap.storeperformance")
    jobs.nightly_refresh(spark, source, root=root)
    first = {t: normalise(spark.table(t).collect()) for t in tables}
    assert normalise(jobs.nightly_refresh(spark, source, root=root).collect()) == normalise(rows)
    assert {t: normalise(spark.table(t).collect()) for t in tables} == first
    for model in ("customers_stg", "orders_stg", "orderitems_stg", "products_stg", "profit_state1", "orders_fact", "olap.customerrevenue"):
        assert "loadedat" not in spark.table(model).columns
        assert source not in _plan(spark.table(model))


@pytest.mark.parametrize("name", ["store_revenue", "state_revenue", "employee_sales", "profit_by_state_all", "top_customers_by_revenue", "loss_making_orders"])
def test_reports_read_the_stored_fact(spark, night, name):
    source, root, _ = night
    jobs.nightly_refresh(spark, source, root=root)
    report = getattr(jobs, name)
    landed = report(spark, CATALOG)
    assert "orderitems" not in _plan(landed) and "orders_fact" in _plan(landed)
    assert normalise(landed.collect()) == normalise(report(spark, source).collect())


def test_landed_orders_and_lines_meet_without_a_shuffle(spark, night):
    source, root, _ = night
    jobs.nightly_refresh(spark, source, root=root)
    plan = _plan(open_models(spark, CATALOG).built_fact)
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert normalise(open_models(spark, CATALOG).built_fact.collect()) == normalise(jobs.orders_fact(spark, source, root=root).collect())


def test_landing_observes_its_own_rows(spark):
    source = source_folder(
        spark,
        {
            "customers": [dict(customerid=1, city="x" * 101, updatedat="2025-01-02"), dict(customerid=2, updatedat="2025-01-01")],
            "order_headers": [dict(orderid=1, updatedat="2025-01-01"), dict(orderid=1, updatedat="2025-01-03")],
        },
    )
    root = tempfile.mkdtemp(prefix="run-wh-", dir="/tmp")
    seen = {t.table: t for t in land_tables(open_models(spark, source), "landing_small", root)}
    assert (seen["customers"].rows, str(seen["customers"].newest), seen["customers"].misfits) == (2, "2025-01-02 00:00:00", {"city": 1})
    assert (seen["orders"].rows, str(seen["orders"].newest)) == (1, "2025-01-03 00:00:00")
    assert (seen["stores"].rows, seen["stores"].newest, seen["stores"].misfits) == (0, None, {})
    assert {name for name in seen} == set(LANDING_NAMES.values())
