"""Column expressions shared by the models and checks.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

STATUS_LABELS: dict[str, str] = {
    "01": "In Progress",
    "02": "Completed",
    "03": "Cancelled",
}
"""Order status codes and their labels; any other value has no label."""

ACCEPTED_STATUS_CODES: tuple[str, ...] = tuple(STATUS_LABELS)


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnLike, last: ColumnLike) -> Column:
    """First name, one space, last name; a NULL part counts as empty text.

    Never NULL: two NULL parts give a single space. No trimming or case change.
    """
    return F.concat(
        F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit(""))
    )


def status_decode(code: ColumnLike) -> Column:
    """Label of an order status code, compared exactly; NULL for anything else."""
    c = _col(code)
    expr = None
    for value, label in STATUS_LABELS.items():
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    return expr


def line_amount(price: ColumnLike, quantity: ColumnLike) -> Column:
    """Exact decimal price times quantity (NULL when either side is NULL)."""
    return _col(quantity) * _col(price)


def trim_spaces(text: ColumnLike) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(_col(text))


def is_blank(text: ColumnLike) -> Column:
    """True when the text is empty or only spaces; NULL stays NULL (passes checks)."""
    return trim_spaces(text) == F.lit("")


def to_celsius(fahrenheit: ColumnLike, places: int = 1) -> Column:
    """(F - 32) * 5 / 9 in exact decimal arithmetic, rounded half away from zero.

    ``places`` must be a constant: it fixes the scale of the result.
    """
    ninths = ((_col(fahrenheit) - F.lit(32)) * F.lit(5)).cast(f"decimal({places + 14},{places + 2})")
    # A quotient keeps at least the dividend's decimals, and its rest decides the rounding.
    return F.round(ninths / F.lit(9), places)


def utc_now(session_time_zone: str) -> Column:
    """The current UTC wall-clock time as a zoneless timestamp.

    ``localtimestamp`` is the session zone's wall clock; it is shifted from
    ``session_time_zone`` (``spark.sql.session.timeZone``) to UTC.
    """
    return F.convert_timezone(F.lit(session_time_zone), F.lit("UTC"), F.localtimestamp())


def load_timestamp(as_of: str | None = None, session_time_zone: str = "UTC") -> Column:
    """Load stamp for rows: a given wall-clock ``as_of``, else the current UTC time."""
    if as_of is not None:
        return F.lit(as_of).cast("timestamp_ntz")
    return utc_now(session_time_zone)


def month_start(date: ColumnLike) -> Column:
    """First day of the calendar month of a date (NULL for NULL)."""
    return F.trunc(_col(date), "month")
