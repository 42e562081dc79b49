"""Order history merges are idempotent; the hierarchy walk equals a brute-force walk."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from omspark.operators.changes import last_batch
from omspark.plans import hierarchy, history
from omspark.sources.raw import RawTables
from tests.builders import frame, rows_of
from tests.compare import normalise
from tests.conftest import data_dir


def test_history_merge_is_idempotent_and_incremental(spark):
    headers = RawTables(spark, data_dir("odd")).order_headers
    early = headers.where(F.col("updatedat") < "2025-01-01")
    path = tempfile.mkdtemp(prefix="run-hist-", dir="/tmp") + "/snapshot"
    history.merge_status_history(spark, path, early)
    assert normalise(history.merge_status_history(spark, path, early).collect()) == normalise(history.status_history(early).collect())
    assert last_batch(spark, path) == 0
    merged = history.merge_status_history(spark, path, headers)
    full = history.status_history(headers)
    assert normalise(merged.collect()) == normalise(full.collect())
    current = merged.where("is_current").groupBy("orderid").count()
    assert current.where("count <> 1").count() == 0
    assert current.count() == headers.select("orderid").distinct().count()


def _walk(managers: dict) -> set:
    pairs = {}
    for e in managers:
        depth, node, seen = 0, e, set()
        while True:
            parent = managers.get(node)
            if parent is None or parent == node:
                break
            depth += 1
            if parent == e or parent in seen:
                break
            seen.add(parent)
            pairs[(e, parent)] = depth
            if parent not in managers:
                break
            node = parent
    return {(e, a, d) for (e, a), d in pairs.items()}


def test_reporting_chain_equals_brute_force(spark):
    # Made-up hierarchy: a self-managed root, a cycle, an unknown manager, a NULL manager.
    managers = {1: 1, 2: 1, 3: 1, 4: 2, 5: 4, 6: 5, 7: 8, 8: 9, 9: 7, 10: 99, 11: None, 12: 10, 13: 6}
    employees = frame(
        spark, "employees", [dict(employeeid=e, managerid=m) for e, m in managers.items()]
    )
    got = set(rows_of(hierarchy.manager_reporting_chain(employees), "employeeid", "ancestorid", "depth"))
    assert got == _walk(managers)


def test_reporting_chain_on_odd_employees(spark):
    employees = RawTables(spark, data_dir("odd")).employees
    managers = {r.employeeid: r.managerid for r in employees.collect()}
    got = set(rows_of(hierarchy.manager_reporting_chain(employees), "employeeid", "ancestorid", "depth"))
    assert got == _walk(managers)
