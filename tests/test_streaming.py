"""Streaming jobs survive stops: feeds arrive as several files over two runs that
share saved progress, and the final tables equal the batch definitions."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from omspark import jobs
from omspark.operators.changes import current_rows
from omspark.sources.raw import RawTables
from omspark.streaming import events as event_streams
from omspark.streaming import orders as order_streams
from tests.compare import normalise
from tests.conftest import data_dir


def _split_feed(spark, source: str, table: str, feed: str, parts: int, first: int):
    """Cut ``table`` into ``parts`` single files in row order; deliver the first ``first`` now."""
    whole = pq.read_table(f"{source}/{table}.parquet")
    size = -(-whole.num_rows // parts)
    pieces = [
        (f"{feed}/{table}-{i:03d}.parquet", whole.slice(i * size, size)) for i in range(parts)
    ]
    os.makedirs(feed, exist_ok=True)
    for path, piece in pieces[:first]:
        pq.write_table(piece, path)
    return pieces[first:], None


def _deliver(spark, pending, schema):
    for path, piece in pending:
        pq.write_table(piece, path)


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")


def test_event_ingest_resumes_without_loss_or_duplicates(spark, workdir):
    source = data_dir("odd")
    feed = f"{workdir}/feed"
    pending, schema = _split_feed(spark, source, "events_raw", feed, parts=4, first=2)
    table, progress = f"{workdir}/events", f"{workdir}/progress"
    event_streams.run_ingest(spark, feed, table, progress, max_files_per_trigger=1)
    _deliver(spark, pending, schema)
    landed = event_streams.run_ingest(spark, feed, table, progress, max_files_per_trigger=1)
    assert "RocksDBStateStoreProvider" in open(f"{progress}/offsets/0").read()
    expected = RawTables(spark, source).events_raw.dropDuplicates(["event_id"])
    assert landed.count() == landed.select("event_id").distinct().count()
    assert normalise(landed.collect()) == normalise(expected.collect())


def test_hourly_counts_across_restart(spark, workdir):
    source = data_dir("odd")
    feed = f"{workdir}/feed"
    pending, schema = _split_feed(spark, source, "events_raw", feed, parts=3, first=1)
    table, progress = f"{workdir}/hourly", f"{workdir}/progress"
    event_streams.run_hourly(spark, feed, table, progress)
    _deliver(spark, pending, schema)
    got = event_streams.run_hourly(spark, feed, table, progress)
    raw = RawTables(spark, source).events_raw
    expected = (
        raw.groupBy(F.window("created_at", "1 hour").alias("w"), "event_type")
        .agg(F.count_distinct("event_id").alias("events"))
        .select(F.col("w.start"), F.col("w.end"), "event_type", "events")
    )
    assert normalise(got.collect()) == normalise(expected.collect())


def _brute_force_lateness(pdf: pd.DataFrame) -> dict:
    newest = None
    stats: dict = {}
    for row in pdf.itertuples(index=False):
        delay = 0
        if newest is not None and newest > row.created_at:
            delay = int((newest - row.created_at) / pd.Timedelta(microseconds=1))
        key = row.event_type
        n, late, mx = stats.get(key, (0, 0, 0))
        stats[key] = (n + 1, late + (delay > 3_600_000_000), max(mx, delay // 1_000_000))
        newest = row.created_at if newest is None else max(newest, row.created_at)
    return stats


def test_late_arrivals_match_a_sequential_walk(spark, workdir):
    source = data_dir("odd")
    feed = f"{workdir}/feed"
    pending, schema = _split_feed(spark, source, "events_raw", feed, parts=3, first=1)
    state, progress = f"{workdir}/state", f"{workdir}/progress"
    event_streams.run_late_arrivals(spark, feed, state, progress)
    _deliver(spark, reversed(pending), schema)
    got = event_streams.run_late_arrivals(spark, feed, state, progress)
    pdf = pd.read_parquet(f"{source}/events_raw.parquet")
    want = _brute_force_lateness(pdf)
    got_map = {r.event_type: (r.deliveries, r.late, r.max_delay_seconds) for r in got.collect()}
    want = {(None if isinstance(k, float) else k): v for k, v in want.items()}
    assert got_map == want

    pq.write_table(pending[0][1], f"{feed}/events_raw-000a.parquet")
    with pytest.raises(Exception, match="comes later in path order"):
        event_streams.run_late_arrivals(spark, feed, state, progress)


def test_order_streams_match_batch_after_restart(spark, workdir):
    source = data_dir("odd")
    feed = f"{workdir}/feed"
    pending_h, schema_h = _split_feed(spark, source, "order_headers", feed, parts=3, first=1)
    pending_l, schema_l = _split_feed(spark, source, "orderitems", feed, parts=3, first=2)
    tables = order_streams.OrderTables(f"{workdir}/tables")
    raw = RawTables(spark, source)
    progress = f"{workdir}/progress"
    order_streams.run_order_tables(spark, feed, tables, progress, raw.products, raw.customers, 1)
    _deliver(spark, pending_h, schema_h)
    _deliver(spark, pending_l, schema_l)
    order_streams.run_order_tables(spark, feed, tables, progress, raw.products, raw.customers, 1)

    orders = current_rows(spark, tables.orders, ["orderid"], "updatedat")
    assert normalise(orders.collect()) == normalise(jobs.order_headers_current(spark, source).collect())
    fact = current_rows(spark, tables.fact, ["orderid"]).select(*jobs.FACT_COLUMNS)
    batch_fact = jobs.orders_fact(spark, source)
    assert normalise(fact.collect()) == normalise(batch_fact.collect())
    report = current_rows(spark, tables.customer_revenue, ["customerid"])
    batch_report = jobs.customer_revenue(spark, source)
    assert normalise(report.select(*batch_report.columns).collect()) == normalise(batch_report.collect())


def test_replayed_order_batch_changes_nothing(spark, workdir):
    """Applying the same micro-batch twice (a replay after a failure) is harmless."""
    source = data_dir("odd")
    raw = RawTables(spark, source)
    tables = order_streams.OrderTables(f"{workdir}/tables")
    headers = order_streams._tag(raw.order_headers, "order")
    lines = order_streams._tag(raw.orderitems, "line")
    first_half = headers.where("orderid % 2 = 0").unionByName(lines.where("orderitemid % 2 = 0"))
    rest = headers.where("orderid % 2 = 1").unionByName(lines.where("orderitemid % 2 = 1"))
    order_streams.apply_order_batch(spark, first_half, 0, tables, raw.products, raw.customers)
    order_streams.apply_order_batch(spark, rest, 1, tables, raw.products, raw.customers)
    order_streams.apply_order_batch(spark, rest, 1, tables, raw.products, raw.customers)
    report = current_rows(spark, tables.customer_revenue, ["customerid"])
    batch_report = jobs.customer_revenue(spark, source)
    assert normalise(report.select(*batch_report.columns).collect()) == normalise(batch_report.collect())
    fact = current_rows(spark, tables.fact, ["orderid"]).select(*jobs.FACT_COLUMNS)
    assert normalise(fact.collect()) == normalise(jobs.orders_fact(spark, source).collect())
