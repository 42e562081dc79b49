"""Output and progress locations follow the session's settings."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from omspark.sources import storage


def test_locations_follow_the_session(spark):
    root = storage.checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    assert storage.table_location(spark, "olap", "t") == f"{warehouse}/olap.db/t"
    assert storage.table_location(spark, "olap", "t", root="/x/") == "/x/olap.db/t"
    a, b = storage.fresh_location(spark, "run"), storage.fresh_location(spark, "run")
    assert a != b and a.startswith(f"{warehouse}/_runs/run-")
    previous = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    spark.conf.set("spark.sql.streaming.checkpointLocation", "/shared/progress")
    try:
        assert storage.stream_checkpoint(spark, "orders") == "/shared/progress/orders"
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.streaming.checkpointLocation")
        else:
            spark.conf.set("spark.sql.streaming.checkpointLocation", previous)
    assert storage.stream_checkpoint(spark, "orders") == f"{root}/streams/orders"


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 as twice")
    cut = storage.cut_lineage(df.where("id % 3 = 0"))
    assert cut.count() == 34
    assert "LogicalRDD" in cut._jdf.queryExecution().analyzed().toString()


def test_a_cluster_needs_a_shared_checkpoint_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.checkpoint_root(session)
