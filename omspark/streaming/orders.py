"""Streaming jobs over the order change feed and the order-line feed.

Both feeds are read as one stream: headers and lines are projected onto a
common tagged row and unioned, so one query, one progress log and one
micro-batch sequence drive every table. Each micro-batch appends to

1. ``orders`` the newest version that it holds of each order, and to ``lines``
   its order lines;
2. ``fact`` the fact rows of the orders that it names, computed from all their
   stored versions and lines and the static products;
3. optionally ``customer_revenue`` the report rows of the customers whose facts
   changed, including those that an order was taken from.

Readers take the newest row per key. Each step reads stored batches up to its
own, so a batch repeated after a failure writes the same rows again. Lines may
arrive before or after their order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from omspark.operators.changes import BATCH, append_changes, current_rows, read_if_exists
from omspark.operators.relational import latest_per_key, one_per_key, union_distinct
from omspark.plans import fact as fact_plans
from omspark.plans import reports, staging
from omspark.sources.schemas import SCHEMAS
from omspark.sources.storage import cut_lineage
from omspark.streaming.feeds import feed_stream, run_until_caught_up

_HEADER_COLUMNS = [f.name for f in SCHEMAS["order_headers"].fields]
_LINE_COLUMNS = [f.name for f in SCHEMAS["orderitems"].fields]
_TAGGED = [("kind", "string")] + [
    (f.name, f.dataType.simpleString())
    for f in SCHEMAS["order_headers"].fields
    + [f for f in SCHEMAS["orderitems"].fields if f.name not in _HEADER_COLUMNS]
]


def _tag(df: DataFrame, kind: str) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        *[
            (F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in _TAGGED[1:]
        ],
    )


def order_changes_stream(
    spark: SparkSession,
    feed_dir: str,
    max_files_per_trigger: int | None = None,
    with_lines: bool = True,
) -> DataFrame:
    """Order versions (and lines) from their feeds as one tagged stream."""
    headers = _tag(
        feed_stream(spark, feed_dir, "order_headers", max_files_per_trigger=max_files_per_trigger),
        "order",
    )
    if not with_lines:
        return headers
    lines = _tag(
        feed_stream(spark, feed_dir, "orderitems", max_files_per_trigger=max_files_per_trigger),
        "line",
    )
    return headers.unionByName(lines)


@dataclass
class OrderTables:
    """Locations of the tables a streaming job maintains."""

    root: str

    @property
    def orders(self) -> str:
        return f"{self.root}/orders"

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact"

    @property
    def customer_revenue(self) -> str:
        return f"{self.root}/customer_revenue"


def _rows(batch: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(*columns)


def apply_order_batch(
    spark: SparkSession,
    batch: DataFrame,
    number: int,
    tables: OrderTables,
    products: DataFrame | None,
    customers: DataFrame | None = None,
) -> None:
    """Append what one micro-batch changes to the maintained tables (see module docstring).

    The batch is re-read from its source files by each step that uses it,
    which costs less than writing a copy of it.
    """
    headers = _rows(batch, "order", _HEADER_COLUMNS)
    append_changes(latest_per_key(headers, "orderid", "updatedat"), tables.orders, number)
    if products is None:
        return
    lines = _rows(batch, "line", _LINE_COLUMNS)
    append_changes(one_per_key(lines, "orderitemid"), tables.lines, number)

    affected = cut_lineage(batch.where("orderid IS NOT NULL").select("orderid").distinct())
    orders = current_rows(spark, tables.orders, ["orderid"], "updatedat", number, affected)
    stored_lines = current_rows(spark, tables.lines, ["orderitemid"], upto=number, among=affected)
    fact = fact_plans.orders_fact(
        staging.orders_stg(orders), staging.orderitems_stg(stored_lines), staging.products_stg(products)
    )
    append_changes(fact, tables.fact, number)
    if customers is not None:
        _append_customer_revenue(spark, tables, number, affected, customers)


def _append_customer_revenue(
    spark: SparkSession, tables: OrderTables, number: int, affected: DataFrame, customers: DataFrame
) -> None:
    """Report rows of all customers that had or now have a fact among the ``affected`` orders."""
    named = [
        facts.select("customerid")
        for upto in (number - 1, number)
        if (facts := current_rows(spark, tables.fact, ["orderid"], upto=upto, among=affected)) is not None
    ]
    touched = cut_lineage(union_distinct(named).where("customerid IS NOT NULL"))
    # Orders are narrowed to those that ever named a touched customer before their newest fact is chosen.
    candidates = read_if_exists(spark, tables.fact).join(touched, "customerid", "left_semi").select("orderid").distinct()
    facts = current_rows(spark, tables.fact, ["orderid"], upto=number, among=candidates)
    report = reports.customer_revenue(
        facts.join(touched, "customerid", "left_semi"), staging.customers_stg(customers)
    )
    gone = touched.join(report, "customerid", "left_anti")
    append_changes(report, tables.customer_revenue, number, removed=gone)


def maintain_order_tables(
    spark: SparkSession,
    feed_dir: str,
    tables: OrderTables,
    checkpoint: str,
    products: DataFrame | None = None,
    customers: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that keeps current orders (and, given products, the fact) up to date."""
    changes = order_changes_stream(
        spark, feed_dir, max_files_per_trigger, with_lines=products is not None
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        apply_order_batch(spark, batch, batch_id, tables, products, customers)

    return (
        changes.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_order_tables(
    spark: SparkSession,
    feed_dir: str,
    tables: OrderTables,
    checkpoint: str,
    products: DataFrame | None = None,
    customers: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    run_until_caught_up(
        maintain_order_tables(
            spark, feed_dir, tables, checkpoint, products, customers, max_files_per_trigger
        )
    )


def read_table(spark: SparkSession, path: str, key: str, schema: str, newest_by: str = BATCH) -> DataFrame:
    """The current rows of a maintained table (none before the first batch)."""
    rows = current_rows(spark, path, [key], newest_by)
    return spark.createDataFrame([], schema) if rows is None else rows
