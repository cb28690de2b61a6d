"""Date handling for text dates as delivered by the sources.

Stay and weather dates arrive as text. A value counts as a date only when,
after trimming white space, it is a real ``yyyy-MM-dd`` calendar day; anything
else (empty text, other layouts, impossible days such as ``2017-02-30``) is
NULL. The parse is a regular expression plus ``try_cast``, so it never raises
under ANSI mode and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict yyyy-MM-dd day, optionally surrounded by white space.
DAY_PATTERN = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"

# A strict yyyy-MM-dd HH:mm:ss time, optionally surrounded by white space.
TIME_PATTERN = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str) -> Column:
    """Return the DATE held by text ``c``, or NULL when it is not a real day."""
    return F.regexp_extract(_col(c), DAY_PATTERN, 1).try_cast("date")


def parse_time(c: Column | str) -> Column:
    """Return the time held by text ``c``, without a time zone, or NULL when it is not a real one."""
    return F.regexp_extract(_col(c), TIME_PATTERN, 1).try_cast("timestamp_ntz")


def nights(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end`` (text or date columns)."""
    return F.datediff(_day(end), _day(start))


def _day(c: Column | str) -> Column:
    return parse_day(c) if isinstance(c, str) else c


def is_longer_than(start: Column | str, end: Column | str, n: int) -> Column:
    """True when the interval lasts strictly more than ``n`` days.

    NULL or malformed ends and reversed intervals give false or NULL, which a
    ``where`` drops.
    """
    return nights(start, end) > F.lit(n)


def crosses_month(start: Column | str, end: Column | str) -> Column:
    """True when both ends are days that differ in year or month, in either order."""
    return F.trunc(_day(start), "month") != F.trunc(_day(end), "month")


def in_window(day: Column, first: str, last: str) -> Column:
    """True when ``day`` lies in ``[first, last]``, both given as ``yyyy-MM-dd``."""
    return day.between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))
