"""Loading landing tables and building the published models in dependency order.

Order of a build: the sales-target seed is loaded, the four staging views are
published, the order fact is written as a table, the two state profit views
and the two gold reports (schema ``olap``) are built on the written fact.
Every write replaces its table, so a rerun leaves identical outputs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from omspark.functions.expressions import load_timestamp
from omspark.operators.relational import row_count, union_all
from omspark.plans import fact as fact_plans
from omspark.plans import quality, reports
from omspark.plans.models import LandedModels, Models
from omspark.sources.csv import csv_ingest
from omspark.sources.raw import CatalogTables
from omspark.sources.schemas import LANDING_NAMES, SCHEMAS, landing_schema
from omspark.sources.sinks import (
    materialize_table,
    materialize_view,
    publish_to_schema,
    typed_bulk_load,
)

LANDING_DATABASE = "landing"
GOLD_SCHEMA = "olap"


def seed_load(
    spark: SparkSession,
    path: str,
    name: str = "salestargets",
    fmt: str = "csv",
    database: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Load a lookup seed file as a typed table named after it, replacing the old one."""
    schema = SCHEMAS[name]
    if fmt == "csv":
        seed = csv_ingest(spark, path, schema)
    else:
        seed = spark.read.schema(schema).format(fmt).load(path)
    return typed_bulk_load(seed, name, schema, database, root)


@dataclass
class Landed:
    """What a landing write observed: rows, newest change and values outside their declared type by column."""

    table: str
    rows: int
    newest: datetime | None
    misfits: dict[str, int]


def land_tables(
    models: Models,
    database: str = LANDING_DATABASE,
    root: str | None = None,
    loaded_at: str | None = None,
    buckets: int = 32,
) -> list[Landed]:
    """Write the seven typed landing tables and return what each write observed.

    Orders are reduced to their latest version and lines to one row per id;
    values are otherwise kept exactly. Both are laid out in ``buckets`` by order,
    so that they are joined without a shuffle; choose some hundred megabytes for
    each. With ``loaded_at``, every row also gets that time as ``loadedat``. The
    figures come from the writes themselves; no table is read again for them.
    """
    landed = []
    for name in LANDING_NAMES.values():
        source, schema = models.landing[name], landing_schema(name)
        rules = quality.type_rules(source.schema, schema)
        seen = Observation(f"landing_{name}")
        observed = source.observe(
            seen,
            F.count(F.lit(1)).alias("rows"),
            F.max("updatedat").alias("newest"),
            *[F.count_if(rule).alias(f"misfits_{column}") for column, rule in rules.items()],
        )
        typed = observed.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if loaded_at is not None:
            typed = typed.withColumn("loadedat", load_timestamp(loaded_at))
        by_order = ("orderid", buckets) if name in ("orders", "orderitems") else None
        materialize_table(typed, name, database, root, bucket_by=by_order)
        figures = seen.get
        misfits = {column: figures.get(f"misfits_{column}") or 0 for column in rules}
        landed.append(
            Landed(name, figures.get("rows") or 0, figures.get("newest"), {c: n for c, n in misfits.items() if n})
        )
    return landed


def build_models(
    models: Models,
    seed: DataFrame,
    root: str | None = None,
) -> DataFrame:
    """Build the nine models and return ``(model_name, record_count)`` per model."""
    targets = typed_bulk_load(seed, "salestargets", SCHEMAS["salestargets"], root=root)

    customers_stg = materialize_view(models.customers_stg, "customers_stg")
    orders_stg = materialize_view(models.orders_stg, "orders_stg")
    orderitems_stg = materialize_view(models.orderitems_stg, "orderitems_stg")
    products_stg = materialize_view(models.products_stg, "products_stg")

    fact = materialize_table(
        fact_plans.orders_fact(orders_stg, orderitems_stg, products_stg), "orders_fact", root=root
    )
    customers = models.raw.customers
    profit_state1 = materialize_view(
        reports.profit_by_state(fact, customers_stg, reports.nth_state(customers, 0)),
        "profit_state1",
    )
    profit_state2 = materialize_view(
        reports.profit_by_state(fact, customers_stg, reports.nth_state(customers, 1)),
        "profit_state2",
    )
    customerrevenue = publish_to_schema(
        reports.customer_revenue(fact, customers_stg), "customerrevenue", GOLD_SCHEMA, root
    )
    fact_with_store = fact_plans.with_order_keys(fact, orders_stg, ("storeid",))
    storeperformance = publish_to_schema(
        reports.store_performance(fact_with_store, targets), "storeperformance", GOLD_SCHEMA, root
    )
    built = {
        "customers_stg": customers_stg,
        "orders_stg": orders_stg,
        "orderitems_stg": orderitems_stg,
        "products_stg": products_stg,
        "orders_fact": fact,
        "profit_state1": profit_state1,
        "profit_state2": profit_state2,
        "customerrevenue": customerrevenue,
        "storeperformance": storeperformance,
    }
    counts = union_all(row_count(df, name) for name, df in built.items())
    return counts.select(F.col("table_name").alias("model_name"), "record_count")


def nightly_refresh(
    models: Models,
    seed: DataFrame,
    as_of: str,
    limits: Mapping[str, tuple[float, float]] | None = None,
    database: str = LANDING_DATABASE,
    root: str | None = None,
) -> DataFrame:
    """Land the extracts, grade their freshness, then build, test and publish the models from the landed tables.

    ``as_of`` is the run's UTC time and the load time of every landed row.
    ``limits`` gives sources their own days until ``warn`` and ``error``. Returns
    ``step``, ``name``, ``record_count`` and ``status``. Stale sources and failed
    tests are reported and stop nothing; a rerun replaces every output.
    """
    spark = seed.sparkSession
    landed = land_tables(models, database, root, loaded_at=as_of)
    report = [("load", t.table, t.rows, "done") for t in landed]

    newest = spark.createDataFrame([(t.table, t.newest) for t in landed], "table_name string, max_loaded_at timestamp_ntz")
    in_seconds = {name: (warn * quality.DAY_SECONDS, error * quality.DAY_SECONDS) for name, (warn, error) in (limits or {}).items()}
    grades = quality.grade_freshness(newest, as_of, overrides=in_seconds)
    report += [("freshness", r["table_name"], None, r["status"]) for r in grades.collect()]

    catalog = LandedModels(CatalogTables(spark, database))
    report += [("model", r["model_name"], r["record_count"], "done") for r in build_models(catalog, seed, root).collect()]

    tests = quality.check_suite(quality.configured_checks(catalog, catalog.landing))
    report += [("test", r["check_name"], r["failures"], r["status"]) for r in tests.collect()]
    return spark.createDataFrame(report, "step string, name string, record_count bigint, status string")
