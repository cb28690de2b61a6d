"""What temperatures to expect at each hotel, and how its guests respond to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.endpoints import daily_temperature
from staycast.plans.booked_stays import HOTEL_NIGHT_OCCUPANCY_SQL, occupied_nights
from staycast.plans.sql import day_sql


def _hotel_days(weather: DataFrame) -> DataFrame:
    """``id``, ``day`` and mean ``temperature`` of hotel days with a value other than NaN."""
    valued = weather.where(F.col("id").isNotNull() & ~F.isnan("avg_tmpr_c"))
    return daily_temperature(valued).select("id", F.col("wthr_day").alias("day"), "temperature")


def temperature_outlook(weather: DataFrame, first: str, last: str, spread: float = 10.0) -> DataFrame:
    """Forecast each hotel's temperature for every day from ``first`` to ``last``.

    The forecast is the mean of the hotel's temperatures before ``first``, each weighing
    less the further its day of the year lies from the forecast one: by 1/e for every
    ``spread`` days. Hotels without an earlier temperature are left out. Columns: ``id,
    day, temperature`` (as measured, NULL if it was not) and ``forecast``.
    """
    days = _hotel_days(weather)
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    # A hotel's history is one value per day of the year, however many years there are.
    seasons = (
        days.where(F.col("day") < start)
        .groupBy("id", F.dayofyear("day").alias("of_year"))
        .agg(F.avg("temperature").alias("mean"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("of_year", "mean"))).alias("_history"))
    )
    coming = seasons.withColumn("day", F.explode(F.sequence(start, end)))

    def weight(past: Column) -> Column:
        apart = F.abs(past["of_year"] - F.dayofyear("day"))
        return F.exp(-F.least(apart, F.abs(365 - apart)) / spread)

    def total(value) -> Column:
        return F.aggregate("_history", F.lit(0.0), lambda sum_, past: sum_ + value(past))

    forecast = total(lambda past: weight(past) * past["mean"]) / total(weight)
    measured = days.where(F.col("day").between(start, end))
    return coming.select("id", "day", forecast.alias("forecast")).join(measured, ["id", "day"], "left").select(
        "id", "day", "temperature", "forecast"
    )


def temperature_demand(booked: DataFrame, weather: DataFrame) -> DataFrame:
    """How many more or fewer booked stays each hotel has per degree, apart from the season.

    Compares the days of one month with each other: from each day's temperature and
    number of stays the hotel's mean of that month is taken away. Columns: ``hotel_id,
    days, slope, correlation``. Both are NULL where temperatures never differ within a
    month; where only the stays never do, the slope is 0 and the correlation NULL.
    """
    days = _hotel_days(weather).select(F.col("id").alias("hotel_id"), F.col("day").alias("night"), "temperature")
    stays = F.coalesce("stays", F.lit(0)).cast("double")
    months = (
        days.join(occupied_nights(booked), ["hotel_id", "night"], "left")
        .groupBy("hotel_id", F.trunc("night", "month").alias("_month"))
        .agg(
            F.count("*").alias("n"),
            F.var_pop("temperature").alias("_t"),
            F.var_pop(stays).alias("_s"),
            F.covar_pop("temperature", stays).alias("_ts"),
        )
    )
    spreads = months.groupBy("hotel_id").agg(
        F.sum("n").alias("days"), *[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("_t", "_s", "_ts")]
    )
    return spreads.select(
        "hotel_id",
        "days",
        F.when(F.col("_t") > 0, F.col("_ts") / F.col("_t")).alias("slope"),
        F.when((F.col("_t") > 0) & (F.col("_s") > 0), F.col("_ts") / F.sqrt("_t") / F.sqrt("_s")).alias("correlation"),
    )


TEMPERATURE_DEMAND_SQL = f"""
WITH w AS (
  SELECT id, {day_sql('wthr_date')} AS day, avg(avg_tmpr_c) AS t FROM hotel_weather
  WHERE id IS NOT NULL AND NOT isnan(avg_tmpr_c) AND {day_sql('wthr_date')} IS NOT NULL GROUP BY ALL
), d AS (
  SELECT w.*, coalesce(o.stays, 0) AS s, date_trunc('month', day) AS month
  FROM w LEFT JOIN ({HOTEL_NIGHT_OCCUPANCY_SQL}) o ON o.hotel_id = w.id AND o.night = w.day
), m AS (
  SELECT id, t - avg(t) OVER own AS t, s - avg(s) OVER own AS s,
         max(t) OVER own > min(t) OVER own AS warmer, max(s) OVER own > min(s) OVER own AS busier
  FROM d WINDOW own AS (PARTITION BY id, month)
)
SELECT id AS hotel_id, count(*) AS days,
       CASE WHEN bool_or(warmer) THEN sum(t * s) / sum(t * t) END AS slope,
       CASE WHEN bool_or(warmer) AND bool_or(busier) THEN sum(t * s) / sqrt(sum(t * t) * sum(s * s)) END AS correlation
FROM m GROUP BY id
"""
