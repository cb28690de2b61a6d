"""Column expressions shared by the jobs."""

from staycast.functions.dates import (
    DAY_PATTERN,
    crosses_month,
    in_window,
    is_longer_than,
    nights,
    parse_day,
)
from staycast.functions.visits import visit_months, visits_per_hotel_month

__all__ = [
    "DAY_PATTERN",
    "crosses_month",
    "in_window",
    "is_longer_than",
    "nights",
    "parse_day",
    "visit_months",
    "visits_per_hotel_month",
]
