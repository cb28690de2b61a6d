"""Visit expansion: which calendar months a stay counts in.

A stay with a check-in day counts once in its check-in month and once more in
its check-out month when that day exists and falls in another year or month.
Months in between count nothing, reversed stays count both months, and a stay
without a check-in day counts nowhere. The expansion is one ``inline`` over a
one- or two-element array, so the stays are scanned once and the later count
can be combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import parse_day


def visit_months(
    stays: DataFrame,
    *,
    keep: list[str] | tuple[str, ...] = ("hotel_id",),
    checkin: str = "srch_ci",
    checkout: str = "srch_co",
) -> DataFrame:
    """One row per visit: the ``keep`` columns plus ``years`` and ``months`` (int)."""
    # Parse each date once; the projection is kept apart from the expansion
    # because the regular expression is too costly to repeat per reference.
    # A missing check-in yields a NULL array, which ``inline`` turns into no
    # rows; a filter here would be pushed below the projection and parse twice.
    days = stays.select(*keep, parse_day(checkin).alias("_ci"), parse_day(checkout).alias("_co"))
    ci, co = F.col("_ci"), F.col("_co")
    first = F.struct(F.year(ci).alias("years"), F.month(ci).alias("months"))
    second = F.struct(F.year(co).alias("years"), F.month(co).alias("months"))
    months = (
        F.when(ci.isNull(), F.lit(None))
        .when(co.isNotNull() & (F.trunc(co, "month") != F.trunc(ci, "month")), F.array(first, second))
        .otherwise(F.array(first))
    )
    return days.select(*keep, F.inline(months))


def visits_per_hotel_month(stays: DataFrame) -> DataFrame:
    """Visit counts per hotel, year and month: ``hotel_id, years, months, visits``.

    A NULL ``hotel_id`` is counted as a hotel of its own.
    """
    return (
        visit_months(stays)
        .groupBy("hotel_id", "years", "months")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
