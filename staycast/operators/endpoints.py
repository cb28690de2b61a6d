"""Stays against daily readings: endpoint matches and daily aggregates.

Instead of joining every stay with every reading of its hotel and then
testing dates, the stay is expanded into its (at most two) endpoint days and
joined on ``(hotel, day)``. The join key includes the day, so a hotel with a
large share of all stays is spread over as many partitions as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import parse_day


def readings_by_day(weather: DataFrame, *extra: str) -> DataFrame:
    """Weather rows with a valid day: ``id``, ``wthr_day``, ``avg_tmpr_c`` and ``extra``."""
    day = parse_day("wthr_date")
    return weather.where(day.isNotNull()).select(
        "id", day.alias("wthr_day"), "avg_tmpr_c", *extra
    )


def daily_temperature(weather: DataFrame) -> DataFrame:
    """Per hotel and valid day: the mean and count of non-NULL ``avg_tmpr_c``.

    Days without a non-NULL value are left out. Any NaN makes the mean NaN.
    Columns: ``id, wthr_day, temperature, readings, total``.
    """
    return (
        readings_by_day(weather)
        .where(F.col("avg_tmpr_c").isNotNull())
        .groupBy("id", "wthr_day")
        .agg(
            F.avg("avg_tmpr_c").alias("temperature"),
            F.count(F.lit(1)).alias("readings"),
            F.sum("avg_tmpr_c").alias("total"),
        )
    )


def stay_endpoints(stays: DataFrame, *keep: str) -> DataFrame:
    """One row per distinct endpoint day of each stays row.

    Adds ``endpoint_day`` and ``endpoint`` ('checkin' or 'checkout'); a
    same-day stay yields only its check-in. Rows without a valid ``hotel_id``
    or day are dropped, since they cannot match a reading.
    """
    ci = parse_day("srch_ci")
    co = parse_day("srch_co")
    checkin = F.struct(ci.alias("endpoint_day"), F.lit("checkin").alias("endpoint"))
    checkout = F.struct(co.alias("endpoint_day"), F.lit("checkout").alias("endpoint"))
    ends = F.filter(
        F.when(co == ci, F.array(checkin)).otherwise(F.array(checkin, checkout)),
        lambda e: e["endpoint_day"].isNotNull(),
    )
    return stays.where(F.col("hotel_id").isNotNull()).select(*keep, F.inline(ends))


def endpoint_matches(stays: DataFrame, weather: DataFrame, *reading_cols: str) -> DataFrame:
    """Pairs of a stays row and a reading of its hotel dated on one of its endpoints.

    Columns: ``b_id, hotel_id, checkin, checkout, endpoint, wthr_day`` and the
    requested reading columns. Repeats on either side multiply.
    """
    ends = stay_endpoints(
        stays.select(
            F.col("id").alias("b_id"),
            "hotel_id",
            F.col("srch_ci"),
            F.col("srch_co"),
        ),
        "b_id",
        "hotel_id",
        "srch_ci",
        "srch_co",
    )
    readings = readings_by_day(weather, *[c for c in reading_cols if c != "avg_tmpr_c"])
    joined = ends.join(
        readings,
        (ends["hotel_id"] == readings["id"]) & (ends["endpoint_day"] == readings["wthr_day"]),
        "inner",
    )
    return joined.select(
        "b_id",
        "hotel_id",
        F.col("srch_ci").alias("checkin"),
        F.col("srch_co").alias("checkout"),
        "endpoint",
        "wthr_day",
        *reading_cols,
    )
