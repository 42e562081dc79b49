"""Helpers to compare Spark results with DuckDB reference SQL as row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

from omspark.sources.schemas import SCHEMAS


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duck_rows(source_dir: str, sql: str, tables=tuple(SCHEMAS)):
    con = duckdb.connect()
    for t in tables:
        path = Path(source_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, source_dir: str, sql: str) -> None:
    cols, expected = duck_rows(source_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalise(spark_df.collect())
    want = normalise(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
