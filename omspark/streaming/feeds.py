"""Reading the order-system feeds as streams.

A feed is a folder that receives files of one raw table over time; a file
name filter selects that table's files when several feeds share a folder.
Schemas are always declared, never inferred.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from omspark.sources.schemas import SCHEMAS


def feed_stream(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream the files of ``table`` arriving in ``feed_dir`` with the declared schema.

    ``pattern`` defaults to ``<table>*.<fmt>``.
    """
    reader = (
        spark.readStream.schema(SCHEMAS[table])
        .format(fmt)
        .option("pathGlobFilter", pattern or f"{table}*.{fmt}")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(feed_dir)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so it may outgrow executor memory."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
