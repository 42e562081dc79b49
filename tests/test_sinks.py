"""Sinks keep values exactly: CSV round trips, replaced tables, typed loads."""

from __future__ import annotations

import tempfile

from omspark.sources.csv import csv_export, csv_ingest
from omspark.sources.schemas import SCHEMAS
from omspark.sources.sinks import materialize_table, typed_bulk_load
from tests.builders import frame
from tests.compare import normalise


def test_csv_round_trip_keeps_spaces_quotes_nulls_and_microseconds(spark):
    rows = [
        dict(event_id=1, event_type=" view", created_at="2025-01-01 10:00:00.123456"),
        dict(event_id=2, event_type="click ", created_at="2025-01-01 10:00:00.000001"),
        dict(event_id=3, event_type=None, created_at="2025-01-01 10:00:00"),
        dict(event_id=4, event_type='say "hi", ok', created_at="2025-01-02 00:00:00.5"),
        dict(event_id=4, event_type='say "hi", ok', created_at="2025-01-02 00:00:00.5"),
        dict(event_id=5, event_type="Ünïcode ✓", created_at="2025-01-03 23:59:59.999999"),
    ]
    df = frame(spark, "events_raw", rows)
    path = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp") + "/events"
    csv_export(df, path)
    csv_export(df, path)
    back = csv_ingest(spark, path, SCHEMAS["events_raw"])
    assert normalise(back.collect()) == normalise(df.collect())
    header = spark.read.text(path).where("value like 'event_id%'").first()
    assert header.value == "event_id,event_type,created_at"


def test_materialized_table_is_replaced_on_rerun(spark):
    root = tempfile.mkdtemp(prefix="run-wh-", dir="/tmp")
    first = spark.range(5).toDF("x")
    materialize_table(first, "replace_me", root=root)
    spark.range(3).toDF("x").createOrReplaceTempView("replace_me")
    second = materialize_table(spark.range(10, 12).toDF("x"), "replace_me", root=root)
    assert sorted(r.x for r in second.collect()) == [10, 11]
    assert sorted(r.x for r in spark.table("default.replace_me").collect()) == [10, 11]


def test_typed_bulk_load_casts_to_declared_types(spark):
    root = tempfile.mkdtemp(prefix="run-wh-", dir="/tmp")
    loose = spark.createDataFrame([("7", "1500")], "storeid string, salestarget string")
    table = typed_bulk_load(loose, "targets_typed", SCHEMAS["salestargets"], root=root)
    assert table.schema == SCHEMAS["salestargets"]
    assert table.first() == (7, 1500)
