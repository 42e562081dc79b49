"""Headed UTF-8 CSV in and out, without losing what the data says.

Spark's CSV writer trims spaces and cuts timestamps to milliseconds by default,
and its reader infers zoned timestamps. The options below keep leading and
trailing spaces, microseconds and the NULL / empty-string distinction, so a
written data set reads back as the same multiset of rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

#: Stands for NULL, so that empty text stays empty text. Text of this form gets one more backslash.
NULL_MARK = "\\N"
#: Files with line breaks in their text are read whole by one task, so none may grow large.
MAX_ROWS_PER_FILE = 1_000_000

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "nullValue": NULL_MARK,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def csv_export(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV at ``path``, replacing anything already there.

    The result is a folder of part files, one per partition, so the write is
    parallel; readers treat the folder as one data set.
    """
    escaped = _each_text(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    escaped.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", MAX_ROWS_PER_FILE).csv(path)
    return path


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a headed CSV data set; with ``schema`` nothing is inferred."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return _each_text(reader.csv(path), lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substring(c, 2, 1 << 30)).otherwise(c))


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(
        *[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema]
    )
