"""Row checks that split a table into clean rows and quarantined rows.

Each row gets the first reason that applies, as one ``CASE WHEN`` chain, so a
check is a single projection fused into the scan's code-generated stage. The
clean and quarantined outputs are two filters over the same tagged rows:
together they are exactly the input, repeats included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import parse_day

REASON = "reason"


def first_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition is true, else NULL."""
    expr = None
    for name, condition in checks:
        cond = F.coalesce(condition, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def stay_checks() -> list[tuple[str, Column]]:
    """Checks for stays rows, in priority order.

    White space around a valid date is not a fault.
    """
    ci = parse_day("srch_ci")
    co = parse_day("srch_co")
    return [
        ("missing_id", F.col("id").isNull()),
        ("missing_hotel", F.col("hotel_id").isNull()),
        ("missing_checkin", F.col("srch_ci").isNull()),
        ("invalid_checkin", ci.isNull()),
        ("missing_checkout", F.col("srch_co").isNull()),
        ("invalid_checkout", co.isNull()),
        ("reversed", co < ci),
    ]


# A reading agrees with its Fahrenheit value when within this many degrees.
FAHRENHEIT_TOLERANCE = 0.15


def weather_checks(tolerance: float = FAHRENHEIT_TOLERANCE) -> list[tuple[str, Column]]:
    """Checks for hotel_weather rows, in priority order."""
    day = parse_day("wthr_date")
    c = F.col("avg_tmpr_c")
    f = F.col("avg_tmpr_f")
    parts_differ = (
        F.col("year").isNull()
        | F.col("month").isNull()
        | F.col("day").isNull()
        | (F.col("year") != F.year(day))
        | (F.col("month") != F.month(day))
        | (F.col("day") != F.dayofmonth(day))
    )
    return [
        ("missing_hotel", F.col("id").isNull()),
        ("missing_date", F.col("wthr_date").isNull()),
        ("invalid_date", day.isNull()),
        ("date_parts_differ", parts_differ),
        ("missing_temperature", c.isNull()),
        ("nan_temperature", F.isnan(c)),
        (
            "scale_mismatch",
            f.isNull() | F.isnan(f) | (F.abs(f - (c * 1.8 + 32)) > tolerance),
        ),
    ]


def tag_reasons(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """``df`` with a ``reason`` column: the first failed check, NULL when clean."""
    return df.withColumn(REASON, first_reason(checks))


def split_clean(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without ``reason``, quarantined rows with ``reason``)."""
    clean = tagged.where(F.col(REASON).isNull()).drop(REASON)
    quarantined = tagged.where(F.col(REASON).isNotNull())
    return clean, quarantined
