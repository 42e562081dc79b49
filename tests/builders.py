"""Build small raw tables by hand and store them as a source folder.

Rows are dicts; columns not given are NULL. Values are converted to the
declared types (decimals from strings, dates and timestamps from ISO text).
"""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from omspark.sources.schemas import SCHEMAS


def _convert(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(str(value))
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(dtype, T.TimestampNTZType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    data = [tuple(_convert(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def source_folder(spark: SparkSession, tables: dict[str, list[dict]]) -> str:
    """Write every declared raw table (empty unless given) under a new folder."""
    root = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    for table in SCHEMAS:
        frame(spark, table, tables.get(table, [])).coalesce(1).write.parquet(
            f"{root}/{table}.parquet"
        )
    return root


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.collect()]
