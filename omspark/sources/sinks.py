"""Publishing models: session views, replaced tables and named schemas.

Tables are written as Parquet at an explicit location (under the warehouse, or
under a given root) and registered in the session catalog. Overwrite mode
replaces the previous contents, so a rerun leaves the same table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omspark.sources.storage import table_location

DEFAULT_DATABASE = "default"


def schema_name(custom: str | None, default: str = DEFAULT_DATABASE) -> str:
    """Target schema of a model: the trimmed custom schema, else the default one."""
    if custom is None or not custom.strip():
        return default
    return custom.strip()


def ensure_database(spark: SparkSession, database: str) -> None:
    if database != DEFAULT_DATABASE:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model without storing rows: a session view over its plan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(
    df: DataFrame,
    name: str,
    database: str | None = None,
    root: str | None = None,
    partition_by: list[str] | None = None,
    bucket_by: tuple[str, int] | None = None,
) -> DataFrame:
    """Fully rebuild ``database.name`` from ``df`` and return a scan of it.

    A session view of the same name would hide the table, so it is dropped
    first. ``df`` must not read the table it replaces; cut its lineage first.
    ``bucket_by`` names a column and a number of buckets: tables bucketed alike are
    joined and grouped by that column without a shuffle.
    """
    spark = df.sparkSession
    db = schema_name(database)
    ensure_database(spark, db)
    if db == DEFAULT_DATABASE:
        spark.catalog.dropTempView(name)
    qualified = f"`{db}`.`{name}`"
    if bucket_by:
        # One task writes one bucket, as a single file; adaptive execution splits a bucket that is too large.
        df = df.hint("rebalance", bucket_by[1], bucket_by[0])
    writer = df.write.mode("overwrite").format("parquet").option(
        "path", table_location(spark, db, name, root)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(bucket_by[1], bucket_by[0])
    writer.saveAsTable(qualified)
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)


def publish_to_schema(
    df: DataFrame, name: str, custom_schema: str | None = None, root: str | None = None
) -> DataFrame:
    """Write a model to its custom schema (e.g. ``olap`` for gold reports)."""
    return materialize_table(df, name, schema_name(custom_schema), root)


def typed_bulk_load(
    df: DataFrame,
    name: str,
    schema: T.StructType,
    database: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Replace a table with ``df`` cast column by column to the declared schema."""
    typed = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return materialize_table(typed, name, database, root)
