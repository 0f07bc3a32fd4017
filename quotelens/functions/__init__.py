"""Column-level building blocks: parsing, look-back windows, formatting, checks."""

from quotelens.functions.isin import isin_status
from quotelens.functions.text import (
    decimal_number,
    exact_long,
    integer_text,
    java_double_text,
    trim_ws,
    utc_date,
    utc_time_from_fix,
)
from quotelens.functions.windows import Lookback, in_window, window_start

__all__ = [
    "Lookback",
    "decimal_number",
    "exact_long",
    "in_window",
    "integer_text",
    "isin_status",
    "java_double_text",
    "trim_ws",
    "utc_date",
    "utc_time_from_fix",
    "window_start",
]
