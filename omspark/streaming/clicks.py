"""Visits to the web shop, kept current while clicks stream in.

Repeated deliveries of a click are dropped in the stream's state, however late
they come. The visits themselves are a table that takes the changes of each
micro-batch: new clicks are joined with the stored visits within half an hour of
them, which may extend a visit or join several into one. Visits that became part
of another are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from omspark.operators.changes import append_changes, current_rows
from omspark.plans.visits import VISIT, gap_after, join_visits, partial_visits, visit_report
from omspark.sources.storage import cut_lineage
from omspark.streaming.feeds import feed_stream, run_until_caught_up, state_on_disk

VISITS_DDL = (
    "visitorid bigint, session_start timestamp_ntz, session_end timestamp_ntz, clicks bigint, "
    "customerid bigint, orders bigint"
)


def apply_clicks(spark: SparkSession, clicks: DataFrame, number: int, table_path: str) -> None:
    """Append what new clicks change to the visits at ``table_path``."""
    parts = cut_lineage(partial_visits(clicks))
    first, last = parts.agg(F.min("session_start"), F.max("session_end")).first()
    if first is None:
        return
    # A visit only ever grows, so its newest row reaches at least as far as any older one.
    near = (gap_after(F.col("session_end")) >= F.lit(first)) & (F.col("session_start") <= gap_after(F.lit(last)))
    visitors = parts.select("visitorid").distinct()
    stored = current_rows(spark, table_path, VISIT, upto=number - 1, among=visitors, where=near)
    if stored is None:
        append_changes(join_visits(parts), table_path, number)
        return
    new = parts.select(F.col("visitorid").alias("of"), F.col("session_start").alias("a"), F.col("session_end").alias("b"))
    meets = (
        (F.col("visitorid") == F.col("of"))
        & (F.col("session_start") <= gap_after(F.col("b")))
        & (gap_after(F.col("session_end")) >= F.col("a"))
    )
    touched = cut_lineage(stored.join(new, meets, "left_semi"))
    joined = cut_lineage(join_visits(touched.unionByName(parts)))
    append_changes(joined, table_path, number, removed=touched.join(joined, list(VISIT), "left_anti"))


def maintain_visits(
    spark: SparkSession,
    feed_dir: str,
    table_path: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping the visits at ``table_path`` up to date with the click feed."""
    clicks = feed_stream(spark, feed_dir, "web_clicks", pattern, max_files_per_trigger)
    return (
        clicks.dropDuplicates(["click_id"])
        .writeStream.foreachBatch(lambda batch, number: apply_clicks(spark, batch, number, table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_visits(spark: SparkSession, feed_dir: str, table_path: str, checkpoint: str, **kw) -> DataFrame:
    """Run :func:`maintain_visits` until it has caught up; return one row per visit."""
    with state_on_disk(spark):
        query = maintain_visits(spark, feed_dir, table_path, checkpoint, **kw)
    run_until_caught_up(query)
    visits = current_rows(spark, table_path, VISIT)
    return spark.createDataFrame([], VISITS_DDL) if visits is None else visit_report(visits)
