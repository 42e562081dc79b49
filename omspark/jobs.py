"""Entry points: one job per published query, each ``(spark, source_dir)``.

``source_dir`` holds the raw extracts as ``<table>.parquet``, or is
``catalog:<database>`` for tables landed in the catalog; reports then read the
stored order fact instead of computing it again. A job reads what it needs, builds its plan and returns the result as a lazy DataFrame; jobs
that publish tables write them first and return a scan of what they wrote.
Optional keyword arguments carry each job's parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omspark.functions.expressions import ACCEPTED_STATUS_CODES, utc_now
from omspark.operators.relational import union_all
from omspark.plans import baskets, build, customers, forecast, hierarchy, history, propensity, quality, reports, restatement, visits
from omspark.plans.fact import FACT_COLUMNS, line_totals_per_order
from omspark.plans.models import Models, open_models
from omspark.plans.quarantine import write_quarantine
from omspark.sources.csv import csv_export, csv_ingest
from omspark.sources.raw import RawTables, open_tables
from omspark.sources.schemas import PRIMARY_KEYS, RAW_TABLES, SCHEMAS, landing_schema
from omspark.sources.sinks import materialize_table, materialize_view, publish_to_schema
from omspark.sources.storage import fresh_location
from omspark.streaming import clicks as click_streams
from omspark.streaming import events as event_streams
from omspark.streaming import orders as order_streams


def _models(spark: SparkSession, source_dir: str) -> Models:
    return open_models(spark, source_dir)


# --- staging --------------------------------------------------------------------


def customers_stg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with their full name appended."""
    return _models(spark, source_dir).customers_stg


def orders_stg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders with status code and label, employee dropped."""
    return _models(spark, source_dir).orders_stg


def orderitems_stg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines with their exact line total."""
    return _models(spark, source_dir).orderitems_stg


def products_stg(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven product columns, unchanged."""
    return _models(spark, source_dir).products_stg


def order_headers_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of every order from the change extract."""
    return _models(spark, source_dir).current_orders


def orderitems_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines collapsed to one row per line id."""
    return _models(spark, source_dir).lines


# --- fact and gold reports ------------------------------------------------------


def orders_fact(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Order fact, written as the table ``orders_fact`` that reports read."""
    fact = _models(spark, source_dir).built_fact.hint("rebalance")  # few files of even size
    return materialize_table(fact, "orders_fact", root=root)


def customer_revenue(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Flagship report: revenue and line counts per customer, as ``olap.customerrevenue``."""
    m = _models(spark, source_dir)
    report = reports.customer_revenue(m.orders_fact, m.customers_stg)
    return publish_to_schema(report, "customerrevenue", "olap", root)


def store_performance(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store revenue against target, as ``olap.storeperformance``."""
    m = _models(spark, source_dir)
    report = reports.store_performance(m.fact_keyed, m.raw.salestargets)
    return publish_to_schema(report, "storeperformance", "olap", root)


def store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store id over all fact orders (an unmaterialized analysis)."""
    return reports.store_revenue(_models(spark, source_dir).fact_keyed)


def profit_by_state(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """Daily revenue and cost for one customer state.

    Without ``state``, the state of the lowest customer id that has one is used.
    """
    m = _models(spark, source_dir)
    if state is None:
        chosen = (
            m.raw.customers.where(F.col("state").isNotNull())
            .orderBy("customerid")
            .select("state")
            .limit(1)
        )
    else:
        chosen = spark.range(1).select(F.lit(state).alias("state"))
    return reports.profit_by_state(m.orders_fact, m.customers_stg, chosen)


def profit_state1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and cost for the first state in binary order, as a view."""
    m = _models(spark, source_dir)
    report = reports.profit_by_state(m.orders_fact, m.customers_stg, reports.nth_state(m.raw.customers, 0))
    return materialize_view(report, "profit_state1")


def profit_state2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and cost for the second customer row's state, as a view."""
    m = _models(spark, source_dir)
    report = reports.profit_by_state(m.orders_fact, m.customers_stg, reports.nth_state(m.raw.customers, 1))
    return materialize_view(report, "profit_state2")


def profit_by_state_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and cost for every customer state."""
    m = _models(spark, source_dir)
    return reports.profit_by_state_all(m.orders_fact, m.customers_stg)


def profit_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and cost over all fact orders."""
    return reports.profit_fact(_models(spark, source_dir).orders_fact)


def total_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue, cost and profit."""
    return reports.total_profit(reports.profit_fact(_models(spark, source_dir).orders_fact))


def customer_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """True order count per customer, largest first."""
    m = _models(spark, source_dir)
    return reports.customer_order_counts(m.current_orders, m.customers_stg)


def customer_revenue_direct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer revenue from orders and lines without the product join."""
    m = _models(spark, source_dir)
    return reports.customer_revenue_direct(m.current_orders, m.orderitems_stg, m.customers_stg)


def store_target_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each store's sales target reached by its fact revenue."""
    m = _models(spark, source_dir)
    return reports.store_target_attainment(m.fact_keyed, m.raw.salestargets)


def top_customers_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ten customers with the highest fact revenue."""
    m = _models(spark, source_dir)
    return reports.top_customers_by_revenue(
        reports.customer_revenue(m.orders_fact, m.customers_stg), k
    )


def state_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost, orders and buying customers per customer state."""
    m = _models(spark, source_dir)
    return reports.state_revenue(m.orders_fact, m.customers_stg)


def monthly_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact orders and revenue per store and month."""
    return reports.monthly_store_revenue(_models(spark, source_dir).fact_keyed)


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and cost of fact lines per product category."""
    return reports.category_revenue(_models(spark, source_dir).fact_lines)


def supplier_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and purchase cost of sold products per supplier."""
    m = _models(spark, source_dir)
    return reports.supplier_cost(m.fact_lines, m.raw.suppliers)


def loss_making_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose supplier price exceeds their retail price, with units sold."""
    m = _models(spark, source_dir)
    return reports.loss_making_products(m.raw.products, m.fact_lines)


def loss_making_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact orders whose supplier cost exceeds their revenue."""
    return reports.loss_making_orders(_models(spark, source_dir).orders_fact)


def employee_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact orders and revenue per employee."""
    m = _models(spark, source_dir)
    return reports.employee_sales(m.fact_keyed, m.raw.employees)


def order_lines_wide(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Denormalized fact lines, written as the table ``order_lines_wide``."""
    m = _models(spark, source_dir)
    wide = reports.order_lines_wide(
        m.orders_stg, m.orderitems_stg, m.products_stg, m.customers_stg, m.raw.stores
    )
    return materialize_table(wide, "order_lines_wide", root=root)


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact orders, lines and revenue per order status."""
    return reports.order_status_summary(_models(spark, source_dir).orders_fact)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments received against fact revenue per order."""
    m = _models(spark, source_dir)
    return reports.payment_reconciliation(m.orders_fact, m.raw.payments)


def product_sales_ranking(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The twenty best-selling products by units sold."""
    m = _models(spark, source_dir)
    return reports.product_sales_ranking(m.fact_lines, m.raw.products, k)


def customer_first_last_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and first and latest order date per customer."""
    return reports.customer_first_last_order(_models(spark, source_dir).current_orders)


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return reports.approx_distinct_customers_monthly(_models(spark, source_dir).current_orders)


def order_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of order revenue per store."""
    return reports.order_revenue_quantiles(_models(spark, source_dir).fact_keyed)


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders without any order line."""
    m = _models(spark, source_dir)
    return reports.orders_without_lines(m.current_orders, m.raw.orderitems)


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that have placed no order."""
    m = _models(spark, source_dir)
    return reports.customers_without_orders(m.customers_stg, m.raw.order_headers)


def payment_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summed payment amounts per listed method and in total, per order."""
    return reports.payment_pivot(open_tables(spark, source_dir).payments)


def online_order_shipping_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of days between order and shipment."""
    return reports.online_order_shipping_lag(open_tables(spark, source_dir).online_orders)


def city_temperature_celsius(spark: SparkSession, source_dir: str, places: int = 1) -> DataFrame:
    """Climate rows with the monthly average in Celsius."""
    return reports.city_temperature_celsius(open_tables(spark, source_dir).city_temperature, places)


def table_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw table."""
    raw = open_tables(spark, source_dir)
    return reports.table_row_count({t: raw.table(t) for t in RAW_TABLES})


# --- data-quality checks ------------------------------------------------------

FRESHNESS_SOURCES: dict[str, str] = {
    "customers": "customers",
    "stores": "stores",
    "suppliers": "suppliers",
    "employees": "employees",
    "orders": "order_headers",
    "products": "products",
    "orderitems": "orderitems",
}
"""Freshness source name -> raw extract holding its ``updatedat``."""

DEFAULT_SUITE_SELECTION: tuple[str, ...] = (
    "unique_orders_stg_orderid",
    "accepted_values_orders_stg_statuscd",
    "record_count_check",
    "relationships_orderitems_stg_orderid",
)
"""Subset of configured tests run by :func:`check_suite_selected` by default."""


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in customers.address and orders_stg.orderid."""
    m = _models(spark, source_dir)
    return union_all(
        [
            quality.check_not_null(m.raw.customers, "address", "customers", "customerid"),
            quality.check_not_null(m.orders_stg, "orderid", "orders_stg", "orderid"),
        ]
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated order ids and line ids across every raw extract row."""
    raw = open_tables(spark, source_dir)
    return union_all(
        [
            quality.check_unique(raw.order_headers, "orderid", "order_headers"),
            quality.check_unique(raw.orderitems, "orderitemid", "orderitems"),
        ]
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order status codes outside 01, 02, 03."""
    m = _models(spark, source_dir)
    return quality.check_accepted_values(m.orders_stg, "statuscd", ACCEPTED_STATUS_CODES)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines whose order id has no staged order."""
    m = _models(spark, source_dir)
    # orders_stg holds one row per distinct order id, so its ids are the extract's.
    return quality.check_relationships(m.orderitems_stg, "orderid", m.order_ids, "orderid")


def check_string_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank customers_stg.email and customers.address values."""
    m = _models(spark, source_dir)
    return union_all(
        [
            quality.check_string_not_empty(m.customers_stg, "email", "customers_stg", "customerid"),
            quality.check_string_not_empty(m.raw.customers, "address", "customers", "customerid"),
        ]
    )


def check_negative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact orders with negative revenue."""
    return quality.check_negative_revenue(_models(spark, source_dir).orders_fact)


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online orders dated after their shipment."""
    return quality.check_date_order(open_tables(spark, source_dir).online_orders)


def check_record_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing tables below their minimum row count."""
    return quality.check_record_counts(_models(spark, source_dir).landing_for_counts)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated primary keys in the seven raw extracts."""
    raw = open_tables(spark, source_dir)
    return quality.check_primary_keys({t: raw.table(t) for t in PRIMARY_KEYS})


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan references across the seven foreign keys of the landing tables."""
    return quality.check_foreign_keys(_models(spark, source_dir).landing)


def check_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that do not fit the declared landing column types."""
    landing = Models(RawTables(spark, source_dir, declared=False)).landing
    return quality.check_column_types(landing, {t: landing_schema(t) for t in landing})


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and blanks of every column of the twelve raw tables."""
    raw = open_tables(spark, source_dir)
    return quality.column_null_profile({t: raw.table(t) for t in RAW_TABLES})


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    as_of: str | None = "2026-02-01 00:00:00",
    limits: dict[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Freshness grade of each landing source at ``as_of`` (None: current UTC time).

    ``limits`` gives sources their own days until ``warn`` and ``error``.
    """
    raw = open_tables(spark, source_dir)
    now = as_of if as_of is not None else utc_now(spark.conf.get("spark.sql.session.timeZone"))
    return quality.source_freshness(
        {name: raw.table(table) for name, table in FRESHNESS_SOURCES.items()},
        now,
        overrides={name: (warn * quality.DAY_SECONDS, error * quality.DAY_SECONDS) for name, (warn, error) in (limits or {}).items()},
    )


def run_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation count and pass/fail of each of the nine configured tests."""
    m = _models(spark, source_dir)
    return quality.check_suite(quality.configured_checks(m, m.landing_for_counts))


def check_suite_selected(
    spark: SparkSession,
    source_dir: str,
    select: tuple[str, ...] = DEFAULT_SUITE_SELECTION,
) -> DataFrame:
    """The configured tests named in ``select`` (unknown names ignored)."""
    m = _models(spark, source_dir)
    report = quality.check_suite(quality.configured_checks(m, m.landing_for_counts), select)
    if report is None:
        return spark.createDataFrame([], "check_name string, failures bigint, status string")
    return report


def quarantine_order_lines(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Classify lines; write valid lines and the quarantine as two tables.

    The classified lines are written once, partitioned by validity; the two
    tables are the two partitions, so lines are not classified twice.
    """
    m = _models(spark, source_dir)
    classified = quality.classify_order_lines(m.lines, m.raw.order_headers, m.raw.products)
    return write_quarantine(classified, root)


# --- loading, building and history -------------------------------------------


def load_landing_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the seven typed landing tables; rows written per table."""
    landed = build.land_tables(_models(spark, source_dir), root=root)
    return spark.createDataFrame([(t.table, t.rows) for t in landed], "table_name string, record_count bigint")


def load_sales_targets(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the sales-target seed as the typed table ``salestargets``."""
    raw = open_tables(spark, source_dir)
    return build.seed_load(spark, raw.path("salestargets"), "salestargets", raw.fmt, root=root)


def build_oms_models(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build and publish the nine models; row count per model."""
    m = _models(spark, source_dir)
    seed = spark.read.schema(SCHEMAS["salestargets"]).parquet(m.raw.path("salestargets"))
    return build.build_models(m, seed, root)


NIGHTLY_LIMITS: dict[str, tuple[float, float]] = {"employees": (10, 20)}
"""Days until a source's ``warn`` and ``error`` where they differ from the usual 1 and 3: staff changes seldom."""


def nightly_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: str = "2026-02-01 00:00:00",
    limits: dict[str, tuple[float, float]] = NIGHTLY_LIMITS,
    root: str | None = None,
) -> DataFrame:
    """Land, grade, build, test and publish in one run; one row per step and name."""
    m = _models(spark, source_dir)
    return build.nightly_refresh(m, m.raw.salestargets, as_of, limits, root=root)


def orders_status_history(
    spark: SparkSession, source_dir: str, snapshot_path: str | None = None
) -> DataFrame:
    """Merge the order change extract into a type-2 history snapshot.

    Without ``snapshot_path`` the snapshot starts empty in a new folder.
    """
    path = snapshot_path or fresh_location(spark, "orders_status_history")
    return history.merge_status_history(spark, path, open_tables(spark, source_dir).order_headers)


def manager_reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee with each direct and indirect manager and the depth."""
    return hierarchy.manager_reporting_chain(open_tables(spark, source_dir).employees)


def manager_team_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Own and team fact orders and revenue per employee."""
    m = _models(spark, source_dir)
    employees = m.raw.employees
    sales = reports.employee_sales(m.fact_keyed, employees)
    chain = hierarchy.manager_reporting_chain(employees)
    return hierarchy.manager_team_revenue(employees, sales, chain)


# --- CSV export and ingest ---------------------------------------------------


def export_events_csv(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write raw events as headed CSV (replacing old content); read it back typed."""
    path = target or fresh_location(spark, "events_csv")
    csv_export(open_tables(spark, source_dir).events_raw, path)
    return csv_ingest(spark, path, SCHEMAS["events_raw"])


def ingest_events_csv(
    spark: SparkSession,
    source_dir: str,
    csv_path: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Read the exported events CSV with a declared schema and replace table ``events``.

    Without ``csv_path`` the raw events are exported first, as the event
    generator does before the loader runs.
    """
    if csv_path is None:
        csv_path = fresh_location(spark, "events_csv")
        csv_export(open_tables(spark, source_dir).events_raw, csv_path)
    events = csv_ingest(spark, csv_path, SCHEMAS["events_raw"])
    return materialize_table(events, "events", root=root)


# --- streaming ------------------------------------------------------------------


def _stream_locations(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_location(spark, name)
    return f"{base}/table", f"{base}/progress"


def events_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the event feed once per event id; a fresh table and progress folder."""
    table, progress = _stream_locations(spark, "events_stream_ingest")
    return event_streams.run_ingest(spark, source_dir, table, progress)


def event_counts_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct events per hourly window and type over the event feed."""
    table, progress = _stream_locations(spark, "event_counts_hourly")
    return event_streams.run_hourly(spark, source_dir, table, progress)


def events_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries, late deliveries and largest delay per event type."""
    state, progress = _stream_locations(spark, "events_late_arrivals")
    return event_streams.run_late_arrivals(spark, source_dir, state, progress)


def click_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits of the web shop, kept current from the click feed."""
    table, progress = _stream_locations(spark, "click_sessions")
    return click_streams.run_visits(spark, source_dir, table, progress)


_ORDERS_DDL = (
    "orderid bigint, orderdate date, customerid bigint, storeid bigint, employeeid bigint, "
    "status string, updatedat timestamp_ntz"
)
_FACT_DDL = (
    "orderid bigint, orderdate date, customerid bigint, statuscd string, statusdesc string, "
    "updatedat timestamp_ntz, ordercount bigint, revenue decimal(31,2), cost decimal(31,2)"
)
_CUSTOMER_REVENUE_DDL = (
    "customerid bigint, customername string, ordercount bigint, revenue decimal(38,2)"
)


def order_changes_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the order change feed into a current-orders table."""
    base = fresh_location(spark, "order_changes_stream_upsert")
    tables = order_streams.OrderTables(f"{base}/tables")
    order_streams.run_order_tables(spark, source_dir, tables, f"{base}/progress")
    return order_streams.read_table(spark, tables.orders, "orderid", _ORDERS_DDL, "updatedat").select(
        *[f.name for f in SCHEMAS["order_headers"].fields]
    )


def orders_fact_streaming(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the order fact incrementally from the order and line feeds."""
    base = fresh_location(spark, "orders_fact_streaming")
    tables = order_streams.OrderTables(f"{base}/tables")
    products = open_tables(spark, source_dir).products
    order_streams.run_order_tables(spark, source_dir, tables, f"{base}/progress", products)
    return order_streams.read_table(spark, tables.fact, "orderid", _FACT_DDL).select(*FACT_COLUMNS)


def customer_revenue_streaming(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the customer revenue report current from the order and line feeds."""
    base = fresh_location(spark, "customer_revenue_streaming")
    tables = order_streams.OrderTables(f"{base}/tables")
    raw = open_tables(spark, source_dir)
    order_streams.run_order_tables(
        spark, source_dir, tables, f"{base}/progress", raw.products, raw.customers
    )
    return order_streams.read_table(spark, tables.customer_revenue, "customerid", _CUSTOMER_REVENUE_DDL).select(
        "customerid", "customername", "ordercount", "revenue"
    )


# --- marketing and closing -------------------------------------------------------


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order month who order again later, and what they spend."""
    m = _models(spark, source_dir)
    return customers.cohort_retention(m.current_orders, line_totals_per_order(m.priced_lines, m.products_stg))


def customer_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers scored by how recently, how often and for how much they ordered."""
    m = _models(spark, source_dir)
    return customers.rfm_segments(m.orders_fact, m.raw.customers)


def zipcode_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, stores and revenue per zip code, to find places without a store."""
    m = _models(spark, source_dir)
    return customers.zipcode_coverage(m.raw.customers, m.raw.stores, m.orders_fact)


def monthly_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue of each month as known at its closing and now."""
    m = _models(spark, source_dir)
    closing = restatement.closing_fact(m.raw.order_headers, m.priced_lines, m.products_stg)
    return restatement.monthly_restatement(closing, m.orders_fact)


# --- web shop and recommendations ----------------------------------------------------


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per month that viewed, filled the cart and bought, and their revenue."""
    m = _models(spark, source_dir)
    return visits.conversion_funnel(m.raw.table("web_clicks"), m.orders_fact)


def product_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per product that looked at it, put it in the cart and bought it."""
    m = _models(spark, source_dir)
    return visits.product_conversion(m.raw.table("web_clicks"), m.fact_lines, m.raw.products)


def products_bought_together(spark: SparkSession, source_dir: str, min_orders: int = 10) -> DataFrame:
    """Pairs of products that often share an order."""
    return baskets.products_bought_together(_models(spark, source_dir).fact_lines, min_orders)


# --- forecasting and scoring -----------------------------------------------------


def store_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's revenue forecast per store against its monthly target share."""
    m = _models(spark, source_dir)
    return forecast.forecast_next_month(m.fact_keyed, m.raw.salestargets)


def order_cancellation_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation probability of each in-progress order."""
    m = _models(spark, source_dir)
    return propensity.cancellation_propensity(m.current_orders, m.orders_fact)


def store_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of the last complete month per store against what happened."""
    m = _models(spark, source_dir)
    return forecast.backtest(m.fact_keyed, m.raw.salestargets)


def cancellation_model_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out quality of the cancellation propensity model."""
    m = _models(spark, source_dir)
    return propensity.model_evaluation(m.current_orders, m.orders_fact)


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How order versions move between status codes."""
    return reports.order_status_transitions(open_tables(spark, source_dir).order_headers)


def payment_method_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, amount and refunds per exact payment method value."""
    return reports.payment_method_variants(open_tables(spark, source_dir).payments)
