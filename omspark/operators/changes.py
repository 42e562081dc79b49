"""Tables that are kept current by appending changes.

Each batch writes the rows that it changed, and only those, to a folder of its
own, ``batch=<number>``. Readers take the newest row of every key. A row that
went away is written once more, marked as removed. A batch that is repeated
after a failure replaces its own folder and nothing else; one that stops before
its write is done leaves the table as it was.

A table that has taken very many batches is read faster after :func:`compact`,
which writes its current rows to a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch"
REMOVED = "removed"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The data set at ``path``, or None if there is no such path; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_changes(changed: DataFrame, path: str, batch: int, removed: DataFrame | None = None) -> None:
    """Write one batch: rows new or changed, and the keys of rows that went away."""
    rows = changed.withColumn(REMOVED, F.lit(False))
    if removed is not None:
        rows = rows.unionByName(removed.withColumn(REMOVED, F.lit(True)), allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch}")


def current_rows(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    newest_by: str = BATCH,
    upto: int | None = None,
    among: DataFrame | None = None,
    where: Column | None = None,
) -> DataFrame | None:
    """The newest row of each key, or None before the first batch.

    ``newest_by`` names the column that decides, by default the batch. ``upto``
    leaves out later batches. ``among`` holds values of some of the columns; only
    rows with these are read further than the scan. ``where`` is applied to the
    scan too, so it must hold for a key's newest row if it holds for any of them.
    """
    rows = read_if_exists(spark, path)
    if rows is None:
        return None
    if upto is not None:
        rows = rows.where(F.col(BATCH) <= upto)
    if where is not None:
        rows = rows.where(where)
    if among is not None:
        rows = rows.join(among, among.columns, "left_semi")
    newest = Window.partitionBy(*keys).orderBy(F.desc(newest_by))
    return (
        rows.withColumn("__rank", F.row_number().over(newest))
        .where((F.col("__rank") == 1) & ~F.col(REMOVED))
        .drop("__rank", REMOVED, BATCH)
    )


def last_batch(spark: SparkSession, path: str) -> int | None:
    """Number of the last batch written, or None."""
    rows = read_if_exists(spark, path)
    return None if rows is None else rows.agg(F.max(BATCH)).first()[0]


def compact(spark: SparkSession, path: str, target: str, keys: Sequence[str], newest_by: str = BATCH) -> None:
    """Write the current rows to the new folder ``target``, which further batches can go on from."""
    rows = current_rows(spark, path, keys, newest_by)
    if rows is not None:
        append_changes(rows, target, last_batch(spark, path) or 0)
