"""Column expressions: names, codes, money and temperatures."""

from omspark.functions.expressions import (
    full_name,
    is_blank,
    line_amount,
    load_timestamp,
    month_start,
    status_decode,
    to_celsius,
    trim_spaces,
    utc_now,
)

__all__ = [
    "full_name",
    "is_blank",
    "line_amount",
    "load_timestamp",
    "month_start",
    "status_decode",
    "to_celsius",
    "trim_spaces",
    "utc_now",
]
