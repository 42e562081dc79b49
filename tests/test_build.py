"""Landing loads and model builds replace their outputs: reruns leave identical tables."""

from __future__ import annotations

import tempfile

from omspark import jobs
from omspark.plans.models import Models
from omspark.sources.raw import RawTables
from tests.compare import normalise
from tests.conftest import data_dir

LANDING = ("customers", "stores", "suppliers", "employees", "orders", "products", "orderitems")


def _landing(spark) -> dict:
    return {t: normalise(spark.table(f"landing.{t}").collect()) for t in LANDING}


def test_landing_load_replaces_and_reruns_identically(spark):
    root = tempfile.mkdtemp(prefix="run-wh-", dir="/tmp")
    jobs.load_landing_tables(spark, data_dir("odd"), root=root)
    counts = {r.table_name: r.record_count for r in jobs.load_landing_tables(spark, data_dir("sf0.001"), root=root).collect()}
    first = _landing(spark)
    jobs.load_landing_tables(spark, data_dir("sf0.001"), root=root)
    assert _landing(spark) == first
    m = Models(RawTables(spark, data_dir("sf0.001")))
    assert first["orders"] == normalise(m.current_orders.collect())
    assert counts == {t: len(list(first[t].elements())) for t in LANDING}
    schema = spark.table("landing.orders").schema.simpleString()
    assert schema == RawTables(spark, data_dir("sf0.001")).order_headers.schema.simpleString()


def test_model_build_reruns_identically(spark):
    root = tempfile.mkdtemp(prefix="run-wh-", dir="/tmp")
    source = data_dir("odd")
    counts = {r.model_name: r.record_count for r in jobs.build_oms_models(spark, source, root=root).collect()}
    tables = ("orders_fact", "olap.customerrevenue", "olap.storeperformance")
    first = {t: normalise(spark.table(t).collect()) for t in tables}
    again = {r.model_name: r.record_count for r in jobs.build_oms_models(spark, source, root=root).collect()}
    assert again == counts
    assert {t: normalise(spark.table(t).collect()) for t in tables} == first
    assert first["olap.customerrevenue"] == normalise(jobs.customer_revenue(spark, source, root=root).collect())
    for view in ("customers_stg", "orders_stg", "orderitems_stg", "products_stg", "profit_state1", "profit_state2"):
        assert spark.catalog.tableExists(view)
