"""Data-quality checks over models and sources.

A check returns its *violating rows* as a distributed DataFrame; an empty
result passes. Suites and freshness return small reports (one row per check or
table). NULL passes every value check, so a missing status or address is not
counted twice.

Counting checks are written as one aggregate per table: each table is scanned
once however many columns are checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omspark.functions.expressions import ACCEPTED_STATUS_CODES, is_blank
from omspark.operators.relational import row_count, union_all
from omspark.sources.schemas import (
    FOREIGN_KEYS,
    MINIMUM_ROWS,
    PRIMARY_KEYS,
    TEXT_MAX_CHARS,
)

DAY_SECONDS = 86_400

# --- generic checks -----------------------------------------------------------


def filter_compare(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is true; a NULL result drops the row."""
    return df.where(condition)


def check_not_null(df: DataFrame, column: str, table: str, row_id: str) -> DataFrame:
    """Rows whose ``column`` is NULL: ``(table_name, column_name, row_id)``."""
    return df.where(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(row_id).cast("bigint").alias("row_id"),
    )


def check_unique(df: DataFrame, column: str, table: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("unique_field"),
            "n_records",
        )
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match) and their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field``: ``from_field``."""
    parent_keys = parent.select(F.col(field).alias("__parent_key"))
    return (
        child.where(F.col(column).isNotNull())
        .join(parent_keys, F.col(column) == F.col("__parent_key"), "left_anti")
        .select(F.col(column).alias("from_field"))
    )


def check_string_not_empty(df: DataFrame, column: str, table: str, row_id: str) -> DataFrame:
    """Rows whose text is empty or only U+0020 spaces (NULL, tabs pass)."""
    return df.where(is_blank(column)).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(row_id).cast("bigint").alias("row_id"),
        F.col(column).alias("value"),
    )


def check_negative_revenue(fact: DataFrame) -> DataFrame:
    """Fact orders with revenue strictly below zero (zero and NULL pass)."""
    return fact.where(F.col("revenue") < 0).select("orderid")


def check_date_order(online_orders: DataFrame) -> DataFrame:
    """Online orders dated after their shipment (equal dates, NULL ship date pass)."""
    return online_orders.where(F.col("order_date") > F.col("ship_date")).select("order_id")


def record_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(row_count(df, name) for name, df in tables.items())


def check_record_counts(
    tables: Mapping[str, DataFrame], minimums: Mapping[str, int] = MINIMUM_ROWS
) -> DataFrame:
    """Tables with strictly fewer rows than their minimum (equal passes)."""
    counts = record_counts({name: tables[name] for name in minimums})
    expected = union_all(
        counts.sparkSession.range(1).select(
            F.lit(name).alias("table_name"), F.lit(n).cast("bigint").alias("expected_count")
        )
        for name, n in minimums.items()
    )
    return (
        counts.join(expected, "table_name")
        .where(F.col("record_count") < F.col("expected_count"))
        .select("table_name", "record_count", "expected_count")
    )


# --- key and type checks -----------------------------------------------------


def check_primary_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str] = PRIMARY_KEYS
) -> DataFrame:
    """NULL or repeated primary-key values: ``(table_name, key_value, n_records)``."""
    per_table = []
    for table, key in keys.items():
        counted = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("n_records"))
        per_table.append(
            counted.where(F.col(key).isNull() | (F.col("n_records") > 1)).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("bigint").alias("key_value"),
                "n_records",
            )
        )
    return union_all(per_table)


def check_foreign_keys(
    landing: Mapping[str, DataFrame],
    keys: Iterable[tuple[str, str, str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Non-NULL child values that match no parent id, with the rows holding each.

    Child values are counted first, so the anti join sees one row per distinct
    value rather than every child row.
    """
    per_key = []
    for child, column, parent, field in keys:
        counted = (
            landing[child]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
        )
        parent_ids = landing[parent].select(F.col(field).alias("key_value"))
        per_key.append(
            counted.join(parent_ids, "key_value", "left_anti").select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("key_value").cast("bigint").alias("key_value"),
                "n_records",
            )
        )
    return union_all(per_key)


def _type_violation(column: str, actual: T.DataType, declared: T.DataType) -> Column | None:
    c = F.col(column)
    if isinstance(declared, T.StringType):
        return c.isNotNull() & (F.length(c) > TEXT_MAX_CHARS)
    if isinstance(declared, (T.DecimalType, T.IntegerType, T.LongType, T.DateType)):
        if actual == declared:
            return None
        return c.isNotNull() & c.try_cast(declared).isNull()
    return None


def type_rules(actual: T.StructType, declared: T.StructType) -> dict[str, Column]:
    """For each column that can hold values outside its declared type, a condition that finds them."""
    types = {f.name: f.dataType for f in actual.fields}
    rules = {f.name: _type_violation(f.name, types[f.name], f.dataType) for f in declared.fields}
    return {name: rule for name, rule in rules.items() if rule is not None}


def check_column_types(
    tables: Mapping[str, DataFrame], declared: Mapping[str, T.StructType]
) -> DataFrame:
    """Values that do not fit their declared column type, counted per column.

    Text longer than 100 characters (code points) and numbers outside the
    declared type violate. One aggregate pass per table.
    """
    per_table = []
    for table, df in tables.items():
        checks = list(type_rules(df.schema, declared[table]).items())
        if not checks:
            continue
        counted = df.agg(*[F.count_if(rule).alias(f"c{i}") for i, (_, rule) in enumerate(checks)])
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"), F.col(f"c{i}").alias("n_records")
                    )
                    for i, (name, _) in enumerate(checks)
                ]
            )
        )
        per_table.append(
            counted.select(rows.alias("r")).select(
                F.lit(table).alias("table_name"), "r.column_name", "r.n_records"
            )
        )
    return union_all(per_table).where(F.col("n_records") > 0)


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and blank strings of every column, one aggregate pass per table."""
    per_table = []
    for table, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, f in enumerate(fields):
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(is_blank(f.name)).alias(f"b{i}"))
        counted = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                (F.col(f"b{i}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")).alias(
                    "blanks"
                ),
            )
            for i, f in enumerate(fields)
        ]
        per_table.append(
            counted.select("rows", F.explode(F.array(*entries)).alias("e")).select(
                F.lit(table).alias("table_name"),
                "e.column_name",
                "rows",
                "e.nulls",
                "e.blanks",
            )
        )
    return union_all(per_table)


# --- freshness ---------------------------------------------------------------


def source_freshness(
    tables: Mapping[str, DataFrame],
    as_of: str | Column,
    loaded_at: str = "updatedat",
    warn_after_seconds: float = DAY_SECONDS,
    error_after_seconds: float = 3 * DAY_SECONDS,
    overrides: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Grade the age of each table's newest ``loaded_at`` value at ``as_of``.

    ``error`` when there is no value or the age exceeds the error limit,
    ``warn`` above the warn limit, else ``pass``; an age exactly at a limit
    takes the lower grade. ``overrides`` maps a table to its own
    ``(warn, error)`` limits in seconds.
    """
    newest = union_all(
        df.agg(F.max(loaded_at).alias("max_loaded_at")).select(F.lit(table).alias("table_name"), "max_loaded_at")
        for table, df in tables.items()
    )
    return grade_freshness(newest, as_of, warn_after_seconds, error_after_seconds, overrides)


def grade_freshness(
    newest: DataFrame,
    as_of: str | Column,
    warn_after_seconds: float = DAY_SECONDS,
    error_after_seconds: float = 3 * DAY_SECONDS,
    overrides: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Grade ``max_loaded_at`` per ``table_name`` as :func:`source_freshness` does."""
    now = F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, str) else as_of
    age = (F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now) / F.lit(1_000_000.0)).cast("double")
    warn, error = F.lit(float(warn_after_seconds)), F.lit(float(error_after_seconds))
    for table, (own_warn, own_error) in (overrides or {}).items():
        warn = F.when(F.col("table_name") == table, float(own_warn)).otherwise(warn)
        error = F.when(F.col("table_name") == table, float(own_error)).otherwise(error)
    status = (
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(F.col("age_seconds") > error, "error")
        .when(F.col("age_seconds") > warn, "warn")
        .otherwise("pass")
    )
    return newest.select("table_name", "max_loaded_at", age.alias("age_seconds")).withColumn("status", status)


# --- quarantine ---------------------------------------------------------------

QUARANTINE_REASONS: tuple[str, ...] = (
    "null_orderid",
    "unknown_orderid",
    "null_productid",
    "unknown_productid",
    "bad_quantity",
    "null_unitprice",
)
"""Reasons a line is unusable, in the order they are tested."""


def classify_order_lines(
    lines: DataFrame, order_headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Each distinct line with the first reason it is unusable, NULL when valid.

    Order and product existence are tested with left joins against distinct
    ids, so every line keeps exactly one row.
    """
    order_ids = order_headers.select(F.col("orderid").alias("__oid")).distinct()
    order_ids = order_ids.withColumn("__order_known", F.lit(True))
    product_ids = products.select(F.col("productid").alias("__pid")).distinct()
    product_ids = product_ids.withColumn("__product_known", F.lit(True))
    flagged = lines.join(order_ids, F.col("orderid") == F.col("__oid"), "left").join(
        product_ids, F.col("productid") == F.col("__pid"), "left"
    )
    reason = (
        F.when(F.col("orderid").isNull(), "null_orderid")
        .when(F.col("__order_known").isNull(), "unknown_orderid")
        .when(F.col("productid").isNull(), "null_productid")
        .when(F.col("__product_known").isNull(), "unknown_productid")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
        .when(F.col("unitprice").isNull(), "null_unitprice")
    )
    return flagged.select(*lines.columns, reason.alias("reason"))


# --- the configured suite -----------------------------------------------------


def _violation_count(name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("check_name"), "failures"
    )


def configured_checks(models, landing: Mapping[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The nine configured tests as ``name -> builder of a one-row failure count``.

    ``models`` supplies ``customers_stg``, ``orders_stg``, ``priced_lines``,
    ``orders_fact`` and the raw ``customers``; ``landing`` is only counted. Builders are lazy so a selected
    subset computes only what it needs.
    """
    raw_customers = models.raw.customers
    return {
        "string_not_empty_customers_stg_email": lambda: _violation_count(
            "string_not_empty_customers_stg_email",
            check_string_not_empty(models.customers_stg, "email", "customers_stg", "customerid"),
        ),
        "string_not_empty_customers_address": lambda: _violation_count(
            "string_not_empty_customers_address",
            check_string_not_empty(raw_customers, "address", "customers", "customerid"),
        ),
        "not_null_customers_address": lambda: _violation_count(
            "not_null_customers_address",
            check_not_null(raw_customers, "address", "customers", "customerid"),
        ),
        "not_null_orders_stg_orderid": lambda: _violation_count(
            "not_null_orders_stg_orderid",
            check_not_null(models.orders_stg, "orderid", "orders_stg", "orderid"),
        ),
        "unique_orders_stg_orderid": lambda: _violation_count(
            "unique_orders_stg_orderid",
            check_unique(models.orders_stg, "orderid", "orders_stg"),
        ),
        "accepted_values_orders_stg_statuscd": lambda: _violation_count(
            "accepted_values_orders_stg_statuscd",
            check_accepted_values(models.orders_stg, "statuscd", ACCEPTED_STATUS_CODES),
        ),
        "relationships_orderitems_stg_orderid": lambda: _violation_count(
            "relationships_orderitems_stg_orderid",
            check_relationships(models.priced_lines, "orderid", models.orders_stg, "orderid"),
        ),
        "orders_fact_negative_revenue_check": lambda: _violation_count(
            "orders_fact_negative_revenue_check", check_negative_revenue(models.orders_fact)
        ),
        "record_count_check": lambda: _violation_count(
            "record_count_check", check_record_counts(landing)
        ),
    }


def check_suite(
    checks: Mapping[str, Callable[[], DataFrame]], select: Sequence[str] | None = None
) -> DataFrame | None:
    """Failure count and pass/fail per check, for all checks or a named subset.

    Unknown names are ignored and repeated names reported once. Returns
    ``None`` when nothing is selected.
    """
    names = list(checks) if select is None else list(dict.fromkeys(select))
    chosen = [checks[n]() for n in names if n in checks]
    if not chosen:
        return None
    report = union_all(chosen)
    return report.select(
        "check_name",
        "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )
