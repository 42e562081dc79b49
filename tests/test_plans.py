"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from omspark import jobs
from omspark.plans import reports
from omspark.plans.models import Models
from omspark.sources.raw import RawTables
from tests.conftest import data_dir

CORE = [
    "customers_stg", "orders_stg", "orderitems_stg", "products_stg", "order_headers_current",
    "orderitems_distinct", "store_revenue", "profit_by_state", "profit_by_state_all",
    "profit_fact", "total_profit", "customer_order_counts", "customer_revenue_direct",
    "store_target_attainment", "top_customers_by_revenue", "state_revenue",
    "monthly_store_revenue", "category_revenue", "supplier_cost", "loss_making_products",
    "loss_making_orders", "employee_sales", "order_status_summary", "payment_reconciliation",
    "product_sales_ranking", "customer_first_last_order", "approx_distinct_customers_monthly",
    "order_revenue_quantiles", "orders_without_lines", "customers_without_orders",
    "payment_pivot", "online_order_shipping_lag", "city_temperature_celsius", "table_row_count",
    "payment_method_variants", "check_not_null", "check_unique", "check_accepted_values",
    "check_relationships", "check_string_not_empty", "check_negative_revenue",
    "check_date_order", "check_record_counts", "check_primary_keys", "check_foreign_keys",
    "check_column_types", "column_null_profile", "source_freshness", "run_data_tests",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_or_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, (name, forbidden)


def test_customer_scan_is_pruned(spark):
    m = Models(RawTables(spark, data_dir("sf0.001")))
    plan = _plan(reports.customer_revenue(m.orders_fact, m.customers_stg))
    scans = [line for line in plan.splitlines() if "customers.parquet" in line]
    assert scans, plan
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "email" not in schema and "address" not in schema and "updatedat" not in schema


def test_state_filter_reaches_the_customer_scan(spark):
    m = Models(RawTables(spark, data_dir("sf0.001")))
    one_state = spark.range(1).selectExpr("'X' as state")
    plan = _plan(reports.profit_by_state(m.orders_fact, m.customers_stg, one_state))
    line = next(x for x in plan.splitlines() if "customers.parquet" in x)
    assert "EqualTo(state,ScalarSubquery" in line.split("PushedFilters:")[1]


def test_latest_version_is_limited_before_the_shuffle(spark):
    plan = _plan(jobs.order_headers_current(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fact_uses_hash_aggregation(spark):
    plan = _plan(Models(RawTables(spark, data_dir("sf0.001"))).orders_fact)
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan


def _holds_lines_once(plan: str) -> bool:
    """Whether copies of order lines are dropped by a sort, not in tables keyed by line."""
    by_line = [x for x in plan.splitlines() if "orderitemid" in x and "Scan" not in x]
    return any("Sort [" in x for x in by_line) and not any("Aggregate(keys" in x for x in by_line)


def test_funnel_holds_order_lines_once(spark):
    assert _holds_lines_once(_plan(jobs.conversion_funnel(spark, data_dir("sf0.001"))))


def test_state_report_holds_order_lines_once(spark):
    assert _holds_lines_once(_plan(jobs.profit_by_state_all(spark, data_dir("sf0.001"))))
