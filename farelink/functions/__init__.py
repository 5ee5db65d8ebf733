"""Column expressions shared by the jobs: clocks, service days, keys and text cleaning.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from farelink.functions.clock import (
    clock_seconds,
    date_text,
    service_date,
    service_sec,
    time_period,
    wall_clock_sec,
    yyyymmdd_date,
)
from farelink.functions.text import (
    blank_to_null,
    digits_int,
    last4_int,
    route_int,
    tap_key,
)

__all__ = [
    "blank_to_null",
    "clock_seconds",
    "date_text",
    "digits_int",
    "last4_int",
    "route_int",
    "service_date",
    "service_sec",
    "tap_key",
    "time_period",
    "wall_clock_sec",
    "yyyymmdd_date",
]
