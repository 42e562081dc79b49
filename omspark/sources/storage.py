"""Where jobs put what they write: tables, exports and checkpoints.

On a cluster every location must be shared storage. Checkpoints go under the
session's ``spark.checkpoint.dir``; tables go under the session's warehouse
(``spark.sql.warehouse.dir``) unless a job is given an explicit root. Nothing
here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When a local session names none, a folder under the warehouse is used and
    registered, so ``DataFrame.checkpoint`` works. On a cluster that is an error:
    the warehouse may be a folder of one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    root = configured.rstrip("/") if configured else f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Progress folder of a named streaming job, stable across restarts."""
    configured = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    base = configured.rstrip("/") if configured else f"{checkpoint_root(spark)}/streams"
    return f"{base}/{name}"


def table_location(spark: SparkSession, database: str, name: str, root: str | None = None) -> str:
    base = (root or warehouse_root(spark)).rstrip("/")
    return f"{base}/{database}.db/{name}"


def fresh_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unique folder for one run's output (exports, scratch tables)."""
    base = (root or warehouse_root(spark)).rstrip("/")
    return f"{base}/_runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the shared checkpoint folder and drop its lineage.

    Used by iterative jobs and by merges that rewrite a table they also read.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
