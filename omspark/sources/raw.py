"""Scans of the raw order-system extracts by logical name.

A job never names a file: it asks a :class:`RawTables` for ``orders`` or
``customers`` and gets a DataFrame read with the declared schema, so Parquet
column pruning and filter pushdown apply and the physical location stays a
single argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omspark.sources.schemas import LANDING_NAMES, SCHEMAS

LOGICAL_NAMES: dict[str, str] = {"orders": "order_headers"}
"""Logical source name -> physical extract name, where they differ."""


DEFAULT_LAYOUT = "{root}/{table}.{fmt}"
"""Where a table's files live; a file or a folder of part files both work."""


class RawTables:
    """Typed access to the raw extracts stored under ``root``.

    ``fmt`` is any Spark file format (``parquet`` by default); ``layout`` places
    each table, e.g. ``"{root}/{table}"`` for one folder per table or
    ``"{root}/{table}/dt=*"`` for date-partitioned drops. A ``root`` that itself
    contains ``{table}`` is taken as the layout, so every job accepts such a
    path as its ``source_dir``. Tables have their declared types, or with
    ``declared=False`` those of the files. Each call builds a fresh, lazy scan; nothing is
    read until an action runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        layout: str = DEFAULT_LAYOUT,
        declared: bool = True,
    ) -> None:
        self.spark = spark
        if "{table}" in root:
            # The root itself is a layout, e.g. "s3a://bucket/oms/{table}".
            layout, root = root, ""
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.layout = layout
        self.declared = declared

    def path(self, table: str) -> str:
        physical = LOGICAL_NAMES.get(table, table)
        return self.layout.format(root=self.root, table=physical, fmt=self.fmt)

    def table(self, table: str) -> DataFrame:
        """Scan one extract with its declared schema (``source_scan``)."""
        physical = LOGICAL_NAMES.get(table, table)
        reader = self.spark.read.format(self.fmt)
        return (reader.schema(SCHEMAS[physical]) if self.declared else reader).load(self.path(table))

    __getitem__ = table

    # Short names for the common extracts.
    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @property
    def suppliers(self) -> DataFrame:
        return self.table("suppliers")

    @property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def orderitems(self) -> DataFrame:
        return self.table("orderitems")

    @property
    def salestargets(self) -> DataFrame:
        return self.table("salestargets")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def online_orders(self) -> DataFrame:
        return self.table("online_orders")

    @property
    def events_raw(self) -> DataFrame:
        return self.table("events_raw")

    @property
    def city_temperature(self) -> DataFrame:
        return self.table("city_temperature")


class CatalogTables(RawTables):
    """The same access to tables that were landed in the catalog, under their landing names.

    Lookup tables that are not part of ``database`` are read from the default
    database. Only the declared columns are read, not the load time.
    """

    def __init__(self, spark: SparkSession, database: str = "landing") -> None:
        super().__init__(spark, database)

    def path(self, table: str) -> str:
        landed = LANDING_NAMES.get(LOGICAL_NAMES.get(table, table))
        return f"`{self.root}`.`{landed}`" if landed else f"default.`{table}`"

    def table(self, table: str) -> DataFrame:
        columns = [f.name for f in SCHEMAS[LOGICAL_NAMES.get(table, table)].fields]
        return self.spark.table(self.path(table)).select(*columns)

    __getitem__ = table


CATALOG_PREFIX = "catalog:"


def open_tables(spark: SparkSession, source: str) -> RawTables:
    """The extracts under a folder, or with ``catalog:<database>`` the tables landed in that database."""
    if source.startswith(CATALOG_PREFIX):
        return CatalogTables(spark, source.removeprefix(CATALOG_PREFIX) or "landing")
    return RawTables(spark, source)


def source_scan(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw extract by logical name, hiding where it is stored."""
    return RawTables(spark, root, fmt).table(table)
