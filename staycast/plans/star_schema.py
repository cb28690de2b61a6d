"""Hotels, daily temperatures and stays as three tables that join without multiplying rows.

The wide table repeats every stay for each reading of its hotel. Here a stay meets one
row of its hotel and one row for each of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import parse_day
from staycast.plans.batch import STAYS_TABLE, Layout
from staycast.plans.sql import day_sql
from staycast.sources.io import ensure_namespace, replace_table

HOTEL_ATTRIBUTES = ("name", "address", "city", "country", "geoHash", "latitude", "longitude")


def hotels(stays: DataFrame, weather: DataFrame) -> DataFrame:
    """One row for every hotel of either table: ``hotel_id`` and its ``HOTEL_ATTRIBUTES``.

    They come together from the hotel's latest reading; ties go to the greatest
    attributes in order, NULL lowest. A hotel without a reading has none.
    """
    reading = F.struct(parse_day("wthr_date").alias("_day"), *HOTEL_ATTRIBUTES)
    read = weather.select(F.col("id").alias("hotel_id"), reading.alias("_reading"))
    known = read.unionByName(stays.select("hotel_id"), allowMissingColumns=True)
    latest = known.where("hotel_id is not null").groupBy("hotel_id").agg(F.max("_reading").alias("_reading"))
    return latest.select("hotel_id", *[F.col("_reading")[c].alias(c) for c in HOTEL_ATTRIBUTES])


def hotel_days(weather: DataFrame) -> DataFrame:
    """``hotel_id``, ``day`` and mean ``temperature`` of every hotel day with a reading.

    NULL and NaN temperatures do not count; without others the mean is NULL.
    """
    valued = F.when(~F.isnan("avg_tmpr_c"), F.col("avg_tmpr_c"))
    days = weather.select(F.col("id").alias("hotel_id"), parse_day("wthr_date").alias("day"), valued.alias("_t"))
    return (
        days.where("hotel_id is not null and day is not null")
        .groupBy("hotel_id", "day")
        .agg(F.avg("_t").alias("temperature"))
    )


def describe_stays(stays: DataFrame, hotels: DataFrame, days: DataFrame) -> DataFrame:
    """Every stay once, with its hotel's attributes and its check-in and check-out temperatures."""
    described = stays.select(
        F.col("id").alias("stay_id"),
        "hotel_id",
        "srch_ci",
        "srch_co",
        parse_day("srch_ci").alias("_checkin"),
        parse_day("srch_co").alias("_checkout"),
    ).join(hotels, "hotel_id", "left")
    for end in ("checkin", "checkout"):
        own = days.select("hotel_id", F.col("day").alias(f"_{end}"), F.col("temperature").alias(f"{end}_temperature"))
        described = described.join(own, ["hotel_id", f"_{end}"], "left")
    return described.select(
        "stay_id",
        "hotel_id",
        "srch_ci",
        "srch_co",
        *HOTEL_ATTRIBUTES,
        "checkin_temperature",
        "checkout_temperature",
    )


def star_schema_run(stays: DataFrame, weather: DataFrame, layout: Layout) -> DataFrame:
    """Store tables ``hotels``, ``hotel_days`` and ``stays`` and return the stays described by them."""
    ensure_namespace(stays.sparkSession, layout.namespace)
    tables = {"hotels": hotels(stays, weather), "hotel_days": hotel_days(weather), STAYS_TABLE: stays}
    stored = {name: replace_table(df, layout.namespace, name, layout.table(name)) for name, df in tables.items()}
    return describe_stays(stored[STAYS_TABLE], stored["hotels"], stored["hotel_days"])


_LATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in (day_sql("wthr_date"), *HOTEL_ATTRIBUTES))

STAR_SCHEMA_SQL = f"""
WITH h AS (
  SELECT * FROM hotel_weather QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_LATEST_FIRST}) = 1
), d AS (
  SELECT id, {day_sql('wthr_date')} AS day, avg(avg_tmpr_c) FILTER (NOT isnan(avg_tmpr_c)) AS t
  FROM hotel_weather GROUP BY ALL
)
SELECT s.id AS stay_id, s.hotel_id, s.srch_ci, s.srch_co, {", ".join(f"h.{c}" for c in HOTEL_ATTRIBUTES)},
       a.t AS checkin_temperature, b.t AS checkout_temperature
FROM stays s LEFT JOIN h ON h.id = s.hotel_id
LEFT JOIN d a ON a.id = s.hotel_id AND a.day = {day_sql('s.srch_ci')}
LEFT JOIN d b ON b.id = s.hotel_id AND b.day = {day_sql('s.srch_co')}
"""
