"""Tables kept current by appended changes: what a batch writes, repeated and interrupted batches."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException

from omspark.operators.changes import append_changes, compact, current_rows, last_batch, read_if_exists
from omspark.streaming import orders as order_streams
from tests.builders import frame


def rows(spark, version, ids):
    return spark.createDataFrame([(i, version) for i in ids], "id long, version int")


def stored(spark, path, **kw):
    return sorted(tuple(r) for r in current_rows(spark, path, ["id"], **kw).collect())


@pytest.fixture()
def path():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"


def test_newest_rows_win_and_removed_rows_are_gone(spark, path):
    assert current_rows(spark, path, ["id"]) is None and last_batch(spark, path) is None
    append_changes(rows(spark, 1, range(6)), path, 0)
    append_changes(rows(spark, 2, [1, 7]), path, 1, removed=rows(spark, 0, [2, 3]).select("id"))
    append_changes(rows(spark, 3, [3]), path, 2)
    assert stored(spark, path) == [(0, 1), (1, 2), (3, 3), (4, 1), (5, 1), (7, 2)]
    assert stored(spark, path, upto=0) == [(i, 1) for i in range(6)]
    assert stored(spark, path, among=rows(spark, 0, [1, 2, 3]).select("id")) == [(1, 2), (3, 3)]
    compact(spark, path, f"{path}-compact", ["id"])
    assert stored(spark, f"{path}-compact") == stored(spark, path)
    assert read_if_exists(spark, f"{path}-compact").count() == 6 and last_batch(spark, f"{path}-compact") == 2


def test_a_repeated_batch_replaces_only_its_own_folder(spark, path):
    append_changes(rows(spark, 1, range(5)), path, 0)
    for _ in range(2):
        append_changes(rows(spark, 2, [1, 2]), path, 1)
        assert read_if_exists(spark, path).count() == 7
    assert stored(spark, path) == [(0, 1), (1, 2), (2, 2), (3, 1), (4, 1)]


def test_an_interrupted_batch_changes_nothing(spark, path):
    append_changes(rows(spark, 1, range(100)), path, 0)
    failing = rows(spark, 2, range(100)).selectExpr("id", "IF(id = 99, CAST(raise_error('stopped') AS INT), version) AS version")
    with pytest.raises(Exception, match="stopped"):
        append_changes(failing, path, 1)
    assert stored(spark, path) == [(i, 1) for i in range(100)]
    append_changes(rows(spark, 2, range(50)), path, 1)
    assert stored(spark, path) == [(i, 2 if i < 50 else 1) for i in range(100)]


def test_a_small_batch_of_orders_writes_few_rows(spark, path):
    tables = order_streams.OrderTables(path)
    orders = lambda ids, day: order_streams._tag(
        frame(spark, "order_headers", [dict(orderid=i, updatedat=f"2025-01-{day:02d} 00:00:00") for i in ids]), "order"
    )
    order_streams.apply_order_batch(spark, orders(range(2000), 1), 0, tables, None)
    order_streams.apply_order_batch(spark, orders(range(100), 2), 1, tables, None)
    assert read_if_exists(spark, f"{tables.orders}/batch=1").count() == 100
    assert current_rows(spark, tables.orders, ["orderid"], "updatedat").count() == 2000


def test_only_a_missing_path_means_no_table(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert read_if_exists(spark, f"{path}/none") is None
    with pytest.raises(AnalysisException):
        read_if_exists(spark, path)
