"""Reports over the daily hotel weather table alone.

All of them group by hotel and calendar month or day, so they start with a
map-side combined aggregation: the shuffle carries one partial row per key and
task, however many readings a hotel has.

Floating-point rules follow Spark's ordering, where NaN is greater than every
number: ``max`` of a group holding NaN is NaN, ``min`` ignores NaN unless all
values are NaN, and a mean over a NaN is NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.endpoints import daily_temperature, readings_by_day
from staycast.operators.quality import split_clean, tag_reasons, weather_checks
from staycast.operators.topk import top_k_global, top_k_ranked
from staycast.plans.sql import day_sql

MONTH_KEYS = ("id", "year", "month")


def temperature_range(weather: DataFrame) -> DataFrame:
    """Per hotel and stored year and month: ``max_temp_diff`` = max - min, NULLs ignored."""
    return weather.groupBy(*MONTH_KEYS).agg(
        (F.max("avg_tmpr_c") - F.min("avg_tmpr_c")).alias("max_temp_diff")
    )


def top_monthly_range(weather: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hotel-months with the widest temperature range, over all months.

    One global top k (a hotel may appear several times). NaN ranks above every
    number and NULL below every number; ties at the cut are broken by id, year
    and month ascending. Columns: ``id, month, year, max_temp_diff``.
    """
    return widest_ranges(temperature_range(weather), k)


def widest_ranges(ranges: DataFrame, k: int = 10) -> DataFrame:
    """The same top ``k`` from each hotel-month's ``max_temp_diff``."""
    ranked = top_k_global(
        ranges,
        F.desc_nulls_last("max_temp_diff"),
        k,
        tie_break=("id", "year", "month"),
    )
    return ranked.select("id", "month", "year", "max_temp_diff")


TOP_MONTHLY_RANGE_SQL = """
SELECT id, month, year, max(avg_tmpr_c) - min(avg_tmpr_c) AS max_temp_diff
FROM hotel_weather
GROUP BY id, year, month
ORDER BY max_temp_diff DESC NULLS LAST, id, year, month
LIMIT 10
"""


def top_range_each_month(weather: DataFrame, k: int = 10) -> DataFrame:
    """Per stored year and month, the hotels ranked at most ``k`` by temperature range.

    Groups without any non-NULL temperature are left out. NaN ranks first; ties
    share a rank. Columns: ``id, month, year, max_temp_diff, rankings``.
    """
    ranges = temperature_range(weather).where(F.col("max_temp_diff").isNotNull())
    ranked = top_k_ranked(ranges, F.desc("max_temp_diff"), k, partition=("year", "month"))
    return ranked.select("id", "month", "year", "max_temp_diff", "rankings")


TOP_RANGE_EACH_MONTH_SQL = """
WITH ranges AS (
  SELECT id, year, month, max(avg_tmpr_c) - min(avg_tmpr_c) AS max_temp_diff
  FROM hotel_weather GROUP BY id, year, month
), kept AS (SELECT * FROM ranges WHERE max_temp_diff IS NOT NULL)
SELECT a.id, a.month, a.year, a.max_temp_diff,
       CAST(1 + (SELECT count(*) FROM kept b
                 WHERE b.year = a.year AND b.month = a.month
                   AND (b.max_temp_diff > a.max_temp_diff
                        OR (isnan(b.max_temp_diff) AND NOT isnan(a.max_temp_diff))))
            AS INTEGER) AS rankings
FROM kept a
WHERE 1 + (SELECT count(*) FROM kept b
           WHERE b.year = a.year AND b.month = a.month
             AND (b.max_temp_diff > a.max_temp_diff
                  OR (isnan(b.max_temp_diff) AND NOT isnan(a.max_temp_diff)))) <= 10
"""


def hotel_month_temperature_stats(weather: DataFrame) -> DataFrame:
    """Temperature statistics per hotel and stored year and month.

    ``readings`` counts rows, ``valued`` rows with a temperature; min, max and
    mean ignore NULLs and are NULL when nothing is valued.
    """
    t = F.col("avg_tmpr_c")
    return weather.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(t).alias("valued"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
        F.avg(t).alias("mean_temp"),
        (F.max(t) - F.min(t)).alias("max_temp_diff"),
    )


HOTEL_MONTH_TEMPERATURE_STATS_SQL = """
SELECT id, year, month, count(*) AS readings, count(avg_tmpr_c) AS valued,
       min(avg_tmpr_c) AS min_temp, max(avg_tmpr_c) AS max_temp,
       avg(avg_tmpr_c) AS mean_temp,
       max(avg_tmpr_c) - min(avg_tmpr_c) AS max_temp_diff
FROM hotel_weather GROUP BY id, year, month
"""


def daily_temperature_change(weather: DataFrame) -> DataFrame:
    """For each hotel and day with a temperature, the change to its next such day.

    The day's temperature is the mean of its non-NULL readings. The window is
    partitioned by hotel over days that are already aggregated, so a partition
    holds at most one row per calendar day of that hotel.
    Columns: ``id, wthr_day, temperature, next_day, days_between, change``.
    """
    days = daily_temperature(weather)
    w = Window.partitionBy("id").orderBy("wthr_day")
    next_day = F.lead("wthr_day").over(w)
    next_temp = F.lead("temperature").over(w)
    return days.select(
        "id",
        "wthr_day",
        "temperature",
        next_day.alias("next_day"),
        F.datediff(next_day, F.col("wthr_day")).alias("days_between"),
        (next_temp - F.col("temperature")).alias("change"),
    )


DAILY_TEMPERATURE_CHANGE_SQL = f"""
WITH days AS (
  SELECT id, {day_sql('wthr_date')} AS wthr_day, avg(avg_tmpr_c) AS temperature
  FROM hotel_weather
  WHERE {day_sql('wthr_date')} IS NOT NULL AND avg_tmpr_c IS NOT NULL
  GROUP BY ALL
), nxt AS (
  SELECT a.id, a.wthr_day, min(b.wthr_day) AS next_day
  FROM days a LEFT JOIN days b ON a.id = b.id AND b.wthr_day > a.wthr_day
  GROUP BY a.id, a.wthr_day
)
SELECT n.id, n.wthr_day, a.temperature, n.next_day,
       CAST(n.next_day - n.wthr_day AS INTEGER) AS days_between,
       b.temperature - a.temperature AS change
FROM nxt n JOIN days a ON a.id = n.id AND a.wthr_day = n.wthr_day
LEFT JOIN days b ON b.id = n.id AND b.wthr_day = n.next_day
"""


def repeated_weather_readings(weather: DataFrame) -> DataFrame:
    """Hotel days with more than one reading, and how many distinct temperatures.

    Rows without a valid day are left out; NaN counts as one value.
    Columns: ``id, wthr_day, readings, distinct_values``.
    """
    return (
        readings_by_day(weather)
        .groupBy("id", "wthr_day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("avg_tmpr_c").alias("distinct_values"),
        )
        .where(F.col("readings") > 1)
    )


REPEATED_WEATHER_READINGS_SQL = f"""
SELECT id, {day_sql('wthr_date')} AS wthr_day, count(*) AS readings,
       count(DISTINCT avg_tmpr_c) AS distinct_values
FROM hotel_weather
WHERE {day_sql('wthr_date')} IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""


def weather_quality(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean readings, quarantined readings with ``reason``).

    Reasons, first applicable: missing_hotel, missing_date, invalid_date,
    date_parts_differ, missing_temperature, nan_temperature, scale_mismatch.
    """
    return split_clean(tag_reasons(weather, weather_checks()))


WEATHER_QUALITY_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN id IS NULL THEN 'missing_hotel'
    WHEN wthr_date IS NULL THEN 'missing_date'
    WHEN {day_sql('wthr_date')} IS NULL THEN 'invalid_date'
    WHEN year IS NULL OR month IS NULL OR day IS NULL
      OR year <> year({day_sql('wthr_date')}) OR month <> month({day_sql('wthr_date')})
      OR day <> day({day_sql('wthr_date')}) THEN 'date_parts_differ'
    WHEN avg_tmpr_c IS NULL THEN 'missing_temperature'
    WHEN isnan(avg_tmpr_c) THEN 'nan_temperature'
    WHEN avg_tmpr_f IS NULL OR isnan(avg_tmpr_f)
      OR abs(avg_tmpr_f - (avg_tmpr_c * 1.8 + 32)) > 0.15 THEN 'scale_mismatch'
  END AS reason FROM hotel_weather
) WHERE reason IS NOT NULL
"""


def weather_series_filled(weather: DataFrame) -> DataFrame:
    """A temperature for every hotel and day from its first to its last measured day.

    A measured day has a reading that is neither NULL nor NaN; its temperature is their
    mean. Days in between lie on the straight line between the measured days around
    them, ``gap_days`` apart. Columns: ``id, day, temperature, measured, gap_days``.
    """
    # One row per hotel and day, so a hotel's window is no longer than the calendar.
    days = daily_temperature(weather.where(~F.isnan("avg_tmpr_c"))).select(
        "id", F.col("wthr_day").alias("_from"), F.col("temperature").alias("_t0")
    )
    following = Window.partitionBy("id").orderBy("_from")
    spans = days.select(
        "*",
        F.lead("_from").over(following).alias("_to"),
        F.lead("_t0").over(following).alias("_t1"),
    )
    until = F.coalesce(F.date_sub("_to", 1), F.col("_from"))
    filled = spans.withColumn("day", F.explode(F.sequence(F.col("_from"), until)))
    measured = F.col("day") == F.col("_from")
    gap = F.datediff("_to", "_from")
    line = F.col("_t0") + (F.col("_t1") - F.col("_t0")) * F.datediff("day", "_from") / gap
    # Rounding must not carry a value past its neighbours.
    between = F.greatest(F.least(line, F.greatest("_t0", "_t1")), F.least("_t0", "_t1"))
    return filled.select(
        "id",
        "day",
        F.when(measured, F.col("_t0")).otherwise(between).alias("temperature"),
        measured.alias("measured"),
        F.when(measured, F.lit(0)).otherwise(gap).alias("gap_days"),
    )


WEATHER_SERIES_FILLED_SQL = f"""
WITH m AS (
  SELECT id, {day_sql('wthr_date')} AS day, avg(avg_tmpr_c) AS t FROM hotel_weather
  WHERE avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c) AND {day_sql('wthr_date')} IS NOT NULL
  GROUP BY ALL
), c AS (
  SELECT id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM m GROUP BY id
)
SELECT c.id, c.day, a.day = c.day AS measured,
       CASE WHEN a.day = c.day THEN a.t
            ELSE a.t + (b.t - a.t) * (c.day - a.day) / (b.day - a.day) END AS temperature,
       CAST(b.day - a.day AS INTEGER) AS gap_days
FROM c ASOF JOIN m a ON a.id = c.id AND a.day <= c.day
       ASOF JOIN m b ON b.id = c.id AND b.day >= c.day
"""
