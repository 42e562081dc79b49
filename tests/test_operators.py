"""Relational building blocks on small rows with NULLs, ties and repeats."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from omspark.operators import relational as rel
from omspark.plans import models, staging
from tests.builders import frame


def test_first_and_nth_value_sort_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("B",), ("a",)], "state string")
    assert rel.first_by_order(df, "state").collect()[0][0] == "B"
    values = [rel.nth_by_order(df, "state", n).collect() for n in range(6)]
    assert [v[0][0] if v else "<none>" for v in values] == ["B", "a", "a", "b", None, "<none>"]


def test_where_equals_scalar(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "id int, s string")
    one = spark.createDataFrame([("x",)], "s string")
    none = spark.createDataFrame([], "s string")
    null = spark.createDataFrame([(None,)], "s string")
    two = spark.createDataFrame([("x",), ("y",)], "s string")
    assert [r.id for r in rel.where_equals_scalar(df, "s", one).collect()] == [1]
    assert rel.where_equals_scalar(df, "s", none).count() == 0
    assert rel.where_equals_scalar(df, "s", null).count() == 0
    with pytest.raises(Exception):
        rel.where_equals_scalar(df, "s", two).collect()


def test_sort_by_measure_puts_null_first_and_breaks_ties(spark):
    df = spark.createDataFrame([(3, 5), (1, None), (2, 5), (4, 9)], "k int, m int")
    assert [r.k for r in rel.sort_by_measure(df, "m", "k").collect()] == [1, 4, 2, 3]


def test_pivot_sums_absent_is_null_and_total_counts_everything(spark):
    rows = [
        (1, "credit_card", D("10.00")),
        (1, "credit_card", D("10.00")),
        (1, "Credit_Card", D("5.00")),
        (1, None, D("1.00")),
        (2, "gift_card", None),
        (3, "bank_transfer", D("-2.50")),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, payment_method string, amount decimal(12,2)")
    out = {
        r.order_id: r
        for r in rel.pivot_sums(
            df, "order_id", "payment_method", ["bank_transfer", "credit_card", "gift_card"], "amount"
        ).collect()
    }
    assert out[1].credit_card_amount == D("20.00") and out[1].bank_transfer_amount is None
    assert out[1].total_amount == D("26.00")
    assert out[2].gift_card_amount is None and out[2].total_amount is None
    assert out[3].bank_transfer_amount == D("-2.50")


def test_unions_keep_or_drop_repeats(spark):
    series = [spark.range(10).select(F.col("id").alias("number")) for _ in range(3)]
    assert rel.union_all(series).count() == 30
    distinct = sorted(r.number for r in rel.union_distinct(series).collect())
    assert distinct == list(range(10))


def test_row_count_of_empty_table_is_zero(spark):
    empty = spark.createDataFrame([], "x int")
    assert rel.row_count(empty, "t").collect()[0] == ("t", 0)


def test_top_k_numbers_rows(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(1, 30)], "id int, v int")
    top = rel.top_k(df, [F.col("v").desc(), F.col("id").asc()], 5).collect()
    assert [(r["rank"], r.id) for r in top] == [(1, 3), (2, 7), (3, 11), (4, 15), (5, 19)]


def test_copies_are_dropped_within_rows_laid_out_by_part_of_the_key(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (None, 1, "d"), (1, None, None)]
    df = spark.createDataFrame(rows * 3 + [(3, 3, "e")], "id int, line int, v string")
    kept = rel.one_per_key_in_order(rel.spread_by(df, "id"), ["id", "line"])
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows, (3, 3, "e")], key=str)


def test_lines_are_spread_over_all_shuffle_partitions_by_order(spark):
    lines = frame(spark, "orderitems", [dict(orderitemid=i, orderid=i % 40, productid=1, quantity=1) for i in range(80)] * 2)
    laid_out = staging.lines_by_order(lines)
    assert laid_out.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = laid_out.select("orderid", F.spark_partition_id().alias("task"))
    places = placed.groupBy("orderid").agg(F.count("*").alias("lines"), F.countDistinct("task").alias("tasks"))
    assert places.where("lines = 2 AND tasks = 1").count() == 40


def test_more_lines_are_spread_over_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(rel, "ROWS_PER_TASK", 5)
    lines = frame(spark, "orderitems", [dict(orderitemid=i, orderid=i % 40, productid=1, quantity=1) for i in range(81)])
    laid_out = staging.lines_by_order(lines)
    assert laid_out.rdd.getNumPartitions() == 17
    assert laid_out.count() == 81
    assert laid_out.groupBy("orderid", F.spark_partition_id()).count().count() == 40


def test_fact_lines_stay_laid_out_by_order(spark, tmp_path):
    rows = {
        "order_headers": [dict(orderid=i, updatedat="2025-01-01 00:00:00") for i in range(40)],
        "orderitems": [dict(orderitemid=i, orderid=i % 50, productid=1, quantity=1) for i in range(100)],
        "products": [dict(productid=1)],
    }
    for table, values in rows.items():
        frame(spark, table, values).write.parquet(f"{tmp_path}/{table}.parquet")
    lines = models.open_models(spark, str(tmp_path)).fact_lines
    assert lines.count() == 80
    assert lines.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
