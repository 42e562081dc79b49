"""The model graph: staged views, the order fact and the lines behind it.

:class:`Models` wires the bronze and silver plans together over one set of
raw extracts. Each property builds a lazy DataFrame; apart from a count of the
order lines, which sizes their shuffle, nothing runs until a job calls an action
or writes a table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from omspark.plans import fact as fact_plans
from omspark.plans import staging
from omspark.sources.raw import CatalogTables, RawTables, open_tables

ORDER_KEYS: tuple[str, ...] = ("storeid", "employeeid")
"""Order columns carried along the fact for store and employee reports."""


FACT_TABLE = "default.orders_fact"
"""Where the order fact is stored."""


class Models:
    """Lazy bronze/silver models over one :class:`RawTables`."""

    def __init__(self, raw: RawTables) -> None:
        self.raw = raw

    @cached_property
    def current_orders(self) -> DataFrame:
        return staging.current_orders(self.raw.order_headers)

    @cached_property
    def order_ids(self) -> DataFrame:
        """Distinct order ids of the change extract: the ids of the current orders.

        A partial aggregate, much cheaper than the latest-version window when only
        the ids are needed.
        """
        return self.raw.order_headers.select("orderid").distinct()

    @cached_property
    def lines(self) -> DataFrame:
        return staging.distinct_lines(self.raw.orderitems)

    @cached_property
    def customers_stg(self) -> DataFrame:
        return staging.customers_stg(self.raw.customers)

    @cached_property
    def orders_stg(self) -> DataFrame:
        return staging.orders_stg(self.current_orders)

    @cached_property
    def orders_stg_keyed(self) -> DataFrame:
        """``orders_stg`` plus the employee id, for employee reports."""
        return staging.orders_stg(self.current_orders, keep=("employeeid",))

    @cached_property
    def orderitems_stg(self) -> DataFrame:
        return staging.orderitems_stg(self.lines)

    @cached_property
    def products_stg(self) -> DataFrame:
        return staging.products_stg(self.raw.products)

    @cached_property
    def priced_lines(self) -> DataFrame:
        """Staged lines of orders, laid out by order for joins and sums."""
        return staging.orderitems_stg(staging.lines_by_order(self.raw.orderitems))

    @cached_property
    def built_fact(self) -> DataFrame:
        """The order fact computed from orders, lines and products."""
        return fact_plans.orders_fact(self.orders_stg, self.priced_lines, self.products_stg)

    @property
    def orders_fact(self) -> DataFrame:
        """The order fact that reports read."""
        return self.built_fact

    @cached_property
    def fact_keyed(self) -> DataFrame:
        """The fact plus ``storeid`` and ``employeeid`` of each order."""
        return fact_plans.orders_fact(
            self.orders_stg_keyed, self.priced_lines, self.products_stg, keep=ORDER_KEYS
        )

    @cached_property
    def landing(self) -> dict[str, DataFrame]:
        """The seven landing tables: orders reduced to current versions, lines to one per id."""
        return {
            "customers": self.raw.customers,
            "stores": self.raw.stores,
            "suppliers": self.raw.suppliers,
            "employees": self.raw.employees,
            "orders": self.current_orders,
            "products": self.raw.products,
            "orderitems": self.lines,
        }

    @cached_property
    def landing_for_counts(self) -> dict[str, DataFrame]:
        """Landing tables for row counting: orders as their distinct ids (same count)."""
        return dict(self.landing, orders=self.order_ids)

    @cached_property
    def fact_lines(self) -> DataFrame:
        return fact_plans.fact_lines(self.order_ids, self.priced_lines, self.products_stg)


class LandedModels(Models):
    """Models over landed tables: orders and lines are unique there, and reports read the stored fact."""

    @property
    def current_orders(self) -> DataFrame:
        return self.raw.order_headers

    @property
    def order_ids(self) -> DataFrame:
        return self.raw.order_headers.select("orderid")

    @property
    def lines(self) -> DataFrame:
        return self.raw.orderitems

    @property
    def priced_lines(self) -> DataFrame:
        return staging.orderitems_stg(self.raw.orderitems.where("orderid IS NOT NULL"))

    @property
    def orders_fact(self) -> DataFrame:
        stored = self.raw.spark.catalog.tableExists(FACT_TABLE)
        return self.raw.spark.table(FACT_TABLE) if stored else self.built_fact

    @property
    def fact_keyed(self) -> DataFrame:
        return fact_plans.with_order_keys(self.orders_fact, self.current_orders, ORDER_KEYS)


def open_models(spark: SparkSession, source: str) -> Models:
    """Models over a folder of extracts, or over ``catalog:<database>`` (see :func:`open_tables`)."""
    tables = open_tables(spark, source)
    return LandedModels(tables) if isinstance(tables, CatalogTables) else Models(tables)
