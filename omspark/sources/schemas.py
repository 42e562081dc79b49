"""Declared schemas of the raw extracts and the typed landing tables.

Keys are BIGINT on purpose: line ids pass 2^31 at scale. Code strings such as
order status ``'01'`` and zip codes stay strings so leading zeros survive.
Timestamps carry no time zone (``TIMESTAMP_NTZ``): the order system writes
UTC wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_MAX_CHARS = 100
"""Every text column of the landing tables is declared VARCHAR(100)."""

_LONG = T.LongType()
_INT = T.IntegerType()
_TEXT = T.StringType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)

_CONTACT = [
    ("email", _TEXT),
    ("phone", _TEXT),
    ("address", _TEXT),
    ("city", _TEXT),
    ("state", _TEXT),
    ("zipcode", _TEXT),
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        [("customerid", _LONG), ("firstname", _TEXT), ("lastname", _TEXT)]
        + _CONTACT
        + [("updatedat", _TS)]
    ),
    "stores": _struct([("storeid", _LONG), ("storename", _TEXT)] + _CONTACT + [("updatedat", _TS)]),
    "suppliers": _struct(
        [("supplierid", _LONG), ("suppliername", _TEXT), ("contactperson", _TEXT)]
        + _CONTACT
        + [("updatedat", _TS)]
    ),
    "employees": _struct(
        [
            ("employeeid", _LONG),
            ("firstname", _TEXT),
            ("lastname", _TEXT),
            ("email", _TEXT),
            ("jobtitle", _TEXT),
            ("hiredate", _DATE),
            ("managerid", _LONG),
            ("address", _TEXT),
            ("city", _TEXT),
            ("state", _TEXT),
            ("zipcode", _TEXT),
            ("updatedat", _TS),
        ]
    ),
    "products": _struct(
        [
            ("productid", _LONG),
            ("name", _TEXT),
            ("category", _TEXT),
            ("retailprice", _MONEY),
            ("supplierprice", _MONEY),
            ("supplierid", _LONG),
            ("updatedat", _TS),
        ]
    ),
    "order_headers": _struct(
        [
            ("orderid", _LONG),
            ("orderdate", _DATE),
            ("customerid", _LONG),
            ("storeid", _LONG),
            ("employeeid", _LONG),
            ("status", _TEXT),
            ("updatedat", _TS),
        ]
    ),
    "orderitems": _struct(
        [
            ("orderitemid", _LONG),
            ("orderid", _LONG),
            ("productid", _LONG),
            ("quantity", _INT),
            ("unitprice", _MONEY),
            ("updatedat", _TS),
        ]
    ),
    "salestargets": _struct([("storeid", _LONG), ("salestarget", _LONG)]),
    "payments": _struct(
        [("order_id", _LONG), ("payment_method", _TEXT), ("amount", T.DecimalType(12, 2))]
    ),
    "online_orders": _struct([("order_id", _LONG), ("order_date", _DATE), ("ship_date", _DATE)]),
    "events_raw": _struct([("event_id", _LONG), ("event_type", _TEXT), ("created_at", _TS)]),
    "web_clicks": _struct(
        [
            ("click_id", _LONG),
            ("visitorid", _LONG),
            ("customerid", _LONG),
            ("event_type", _TEXT),
            ("productid", _LONG),
            ("orderid", _LONG),
            ("created_at", _TS),
        ]
    ),
    "city_temperature": _struct(
        [
            ("zipcode", _TEXT),
            ("city", _TEXT),
            ("month", _INT),
            ("avg_tmp_fahrenheit", T.DecimalType(12, 1)),
        ]
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(t for t in SCHEMAS if t != "web_clicks")
"""The twelve raw tables the order system delivers; the web shop's clicks are a feed of their own."""

ORDER_SYSTEM_TABLES: tuple[str, ...] = (
    "customers",
    "stores",
    "suppliers",
    "employees",
    "order_headers",
    "products",
    "orderitems",
)
"""The seven extracts of the order system proper, in parent-first order."""

LANDING_NAMES: dict[str, str] = {
    "customers": "customers",
    "stores": "stores",
    "suppliers": "suppliers",
    "employees": "employees",
    "order_headers": "orders",
    "products": "products",
    "orderitems": "orderitems",
}
"""Raw extract -> landing table name. The order change extract lands as ``orders``."""

PRIMARY_KEYS: dict[str, str] = {
    "customers": "customerid",
    "stores": "storeid",
    "suppliers": "supplierid",
    "employees": "employeeid",
    "order_headers": "orderid",
    "products": "productid",
    "orderitems": "orderitemid",
}

FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("orders", "customerid", "customers", "customerid"),
    ("orders", "storeid", "stores", "storeid"),
    ("orders", "employeeid", "employees", "employeeid"),
    ("employees", "managerid", "employees", "employeeid"),
    ("products", "supplierid", "suppliers", "supplierid"),
    ("orderitems", "orderid", "orders", "orderid"),
    ("orderitems", "productid", "products", "productid"),
)
"""(child table, child column, parent table, parent column) over landing tables."""

MINIMUM_ROWS: dict[str, int] = {
    "customers": 50,
    "employees": 20,
    "orders": 1000,
    "orderitems": 5000,
    "products": 100,
    "stores": 10,
    "suppliers": 5,
}
"""Minimum landing-table sizes checked by the record-count test."""


def schema_of(table: str) -> T.StructType:
    """The declared ``StructType`` of a raw table."""
    return SCHEMAS[table]


def landing_schema(landing_table: str) -> T.StructType:
    """Declared schema of a landing table (``orders`` shares ``order_headers``')."""
    raw = {v: k for k, v in LANDING_NAMES.items()}[landing_table]
    return SCHEMAS[raw]
