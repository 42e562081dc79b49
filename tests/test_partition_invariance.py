"""Results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from omspark import jobs
from tests.compare import normalise
from tests.conftest import data_dir

QUERIES = [
    "orders_fact",
    "state_revenue",
    "payment_reconciliation",
    "orders_status_history",
    "order_status_transitions",
    "manager_reporting_chain",
    "check_foreign_keys",
    "column_null_profile",
]


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_with_fewer_partitions(spark, name):
    source = data_dir("odd")
    run = getattr(jobs, name)
    base = normalise(run(spark, source).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        fewer = normalise(run(spark, source).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert fewer == base
