"""Streaming jobs over the click-event feed.

- :func:`ingest_events` lands events exactly once: re-delivered ``event_id``s
  are dropped in the state store however late they come, and the Parquet file
  sink commits each micro-batch atomically with the stream's progress.
- :func:`count_events_hourly` counts distinct events per hourly event-time
  window and type; with no watermark, late events still update their window.
- :func:`measure_late_arrivals` measures how far each delivery lags behind the
  newest event already seen, in file order, to size a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from omspark.operators.changes import read_if_exists
from omspark.sources.schemas import SCHEMAS
from omspark.streaming.feeds import feed_stream, run_until_caught_up, state_on_disk

LATE_AFTER_SECONDS = 3600
ORDER_CHUNK_ROWS = 100_000
"""Rows per chunk of the running maximum in file order (bounds each window task)."""


def ingest_events(
    spark: SparkSession,
    feed_dir: str,
    table_path: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start landing the event feed into ``table_path``, first delivery per id kept."""
    events = feed_stream(spark, feed_dir, "events_raw", pattern, max_files_per_trigger)
    return (
        events.dropDuplicates(["event_id"])
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Distinct events per tumbling hour of ``created_at`` and exact event type."""
    deduped = events.dropDuplicates(["event_id"])
    return (
        deduped.groupBy(F.window("created_at", "1 hour").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_type",
            "events",
        )
    )


def count_events_hourly(
    spark: SparkSession,
    feed_dir: str,
    table_path: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining hourly distinct-event counts at ``table_path``.

    The aggregate (windows x types) is small, so every micro-batch rewrites it
    whole; a replayed batch writes the same table.
    """
    events = feed_stream(spark, feed_dir, "events_raw", pattern, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return (
        hourly_counts(events)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def delivery_delays(batch: DataFrame, prior_max: F.Column) -> DataFrame:
    """Each row's delay behind the newest ``created_at`` delivered before it.

    File order is ``(file, row index)``. The running maximum is computed per
    chunk of rows and combined with the maxima of the file's earlier chunks and
    of earlier files, so no window task holds more than one chunk, one row per
    chunk of a file, or one row per file.
    """
    rows = batch.select(
        "event_type",
        "created_at",
        F.col("_file").alias("file"),
        F.col("_row").alias("row"),
        F.floor(F.col("_row") / ORDER_CHUNK_ROWS).alias("chunk"),
    )
    chunk_max = rows.groupBy("file", "chunk").agg(F.max("created_at").alias("chunk_max"))
    earlier_chunks = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_prior = (
        chunk_max.groupBy("file")
        .agg(F.max("chunk_max").alias("file_max"))
        .select("file", F.max("file_max").over(earlier_files).alias("earlier_files_max"))
    )
    chunk_prior = chunk_max.join(file_prior, "file").select(
        "file",
        "chunk",
        F.greatest("earlier_files_max", F.max("chunk_max").over(earlier_chunks)).alias("earlier_max"),
    )
    within = Window.partitionBy("file", "chunk").orderBy("row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = rows.join(chunk_prior, ["file", "chunk"]).select(
        "event_type",
        "created_at",
        F.greatest(
            prior_max, F.col("earlier_max"), F.max("created_at").over(within)
        ).alias("newest_before"),
    )
    lag = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("newest_before"))
    return seen.select(
        "event_type",
        "created_at",
        F.when(lag > 0, lag).otherwise(F.lit(0)).alias("delay_us"),
    )


def _latest_state(spark: SparkSession, state_path: str, before_batch: int) -> DataFrame | None:
    """State written by the newest batch before ``before_batch``.

    Micro-batch ids are consecutive, so that is normally ``batch=before_batch-1``,
    read directly; listing every batch folder is only the fallback.
    """
    if before_batch > 0:
        previous = read_if_exists(spark, f"{state_path}/batch={before_batch - 1}")
        if previous is not None:
            return previous
    state = read_if_exists(spark, state_path)
    if state is None:
        return None
    earlier = state.where(F.col("batch") < before_batch)
    last = earlier.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    return earlier.where(F.col("batch") == last)


def measure_late_arrivals(
    spark: SparkSession,
    feed_dir: str,
    state_path: str,
    checkpoint: str,
    pattern: str | None = None,
) -> StreamingQuery:
    """Start tracking deliveries, late deliveries and the largest delay per type.

    After micro-batch ``n`` the folder ``state_path/batch=n`` holds the totals
    so far and the newest ``created_at`` seen. Batch ``n`` is computed from the
    state of the batch before it, so a replay rewrites the same folder.

    All waiting files form one batch, taken in path order. The job stops with an
    error when a file comes before one that is already counted: its events would
    have changed delays that were reported.
    """
    events = feed_stream(spark, feed_dir, "events_raw", pattern).select(
        "event_type",
        "created_at",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        previous = _latest_state(spark, state_path, batch_id)
        prior_max, last_file = None, None
        if previous is not None:
            prior_max, last_file = previous.agg(F.max("newest_seen"), F.max("last_file")).first()
        batch_max, first, last = batch.agg(F.max("created_at"), F.min("_file"), F.max("_file")).first()
        if last_file is not None and first is not None and first < last_file:
            raise ValueError(f"{first} arrived after {last_file}, which comes later in path order")
        prior_col = F.lit(prior_max).cast("timestamp_ntz")
        delays = delivery_delays(batch, prior_col)
        per_type = delays.groupBy("event_type").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("delay_us") > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
            F.max(F.floor(F.col("delay_us") / 1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
        if previous is not None:
            per_type = (
                previous.select("event_type", "deliveries", "late", "max_delay_seconds")
                .unionByName(per_type)
                .groupBy("event_type")
                .agg(
                    F.sum("deliveries").alias("deliveries"),
                    F.sum("late").alias("late"),
                    F.max("max_delay_seconds").alias("max_delay_seconds"),
                )
            )
        seen = [t for t in (prior_max, batch_max) if t is not None]
        newest = F.lit(max(seen) if seen else None).cast("timestamp_ntz")
        (
            per_type.withColumn("newest_seen", newest)
            .withColumn("last_file", F.lit(last or last_file).cast("string"))
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{state_path}/batch={batch_id}")
        )

    return (
        events.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def late_arrival_report(spark: SparkSession, state_path: str) -> DataFrame:
    """The latest totals written by :func:`measure_late_arrivals`."""
    state = _latest_state(spark, state_path, 1 << 62)
    if state is None:
        return spark.createDataFrame(
            [], "event_type string, deliveries bigint, late bigint, max_delay_seconds bigint"
        )
    return state.select("event_type", "deliveries", "late", "max_delay_seconds")


HOURLY_DDL = "window_start timestamp_ntz, window_end timestamp_ntz, event_type string, events bigint"


def run_ingest(spark: SparkSession, feed_dir: str, table_path: str, checkpoint: str, **kw) -> DataFrame:
    """Run :func:`ingest_events` until it has caught up; return the events table."""
    with state_on_disk(spark):
        query = ingest_events(spark, feed_dir, table_path, checkpoint, **kw)
    run_until_caught_up(query)
    return spark.read.schema(SCHEMAS["events_raw"]).parquet(table_path)


def run_hourly(spark: SparkSession, feed_dir: str, table_path: str, checkpoint: str, **kw) -> DataFrame:
    """Run :func:`count_events_hourly` until it has caught up; return the counts."""
    with state_on_disk(spark):
        query = count_events_hourly(spark, feed_dir, table_path, checkpoint, **kw)
    run_until_caught_up(query)
    counts = read_if_exists(spark, table_path)
    return counts if counts is not None else spark.createDataFrame([], HOURLY_DDL)


def run_late_arrivals(
    spark: SparkSession, feed_dir: str, state_path: str, checkpoint: str, **kw
) -> DataFrame:
    """Run :func:`measure_late_arrivals` until it has caught up; return the totals."""
    run_until_caught_up(measure_late_arrivals(spark, feed_dir, state_path, checkpoint, **kw))
    return late_arrival_report(spark, state_path)
