"""Reports that combine stays with the weather of their hotel.

Joins are equi-joins on ``(hotel, day)`` wherever the question is about
particular days, so a hotel with a large share of stays spreads over its days.
The one join without a day, the wide table, goes through
``operators.skew.skew_full_outer_join``, which splits hot hotels itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import in_window, is_longer_than, parse_day
from staycast.functions.visits import visits_per_hotel_month
from staycast.operators.endpoints import daily_temperature, endpoint_matches, readings_by_day
from staycast.operators.sequence import next_in_group
from staycast.operators.skew import skew_full_outer_join
from staycast.plans.sql import day_sql
from staycast.plans.stay_reports import VISITS_SQL
from staycast.sources.tables import STAY_COLUMNS, WEATHER_COLUMNS


def stay_endpoint_readings(stays: DataFrame, weather: DataFrame) -> DataFrame:
    """Each stays row with its hotel's readings dated on its check-in or check-out day.

    A same-day stay pairs each reading once, as 'checkin'. Columns:
    ``b_id, hotel_id, checkin, checkout, endpoint, wthr_day, avg_tmpr_c, address``.
    """
    return endpoint_matches(stays, weather, "avg_tmpr_c", "address")


STAY_ENDPOINT_READINGS_SQL = f"""
WITH s AS (SELECT id AS b_id, hotel_id, srch_ci, srch_co,
                  {day_sql('srch_ci')} AS ci, {day_sql('srch_co')} AS co FROM stays),
w AS (SELECT id, {day_sql('wthr_date')} AS wthr_day, avg_tmpr_c, address FROM hotel_weather)
SELECT s.b_id, s.hotel_id, s.srch_ci AS checkin, s.srch_co AS checkout,
       CASE WHEN w.wthr_day = s.ci THEN 'checkin' ELSE 'checkout' END AS endpoint,
       w.wthr_day, w.avg_tmpr_c, w.address
FROM s JOIN w ON s.hotel_id = w.id AND (w.wthr_day = s.ci OR w.wthr_day = s.co)
"""


def _long_stays(stays: DataFrame, longer_than: int) -> DataFrame:
    return stays.where(is_longer_than("srch_ci", "srch_co", longer_than))


def extended_stay_weather(stays: DataFrame, weather: DataFrame, longer_than: int = 7) -> DataFrame:
    """Temperature gaps and mean over the endpoint readings of long stays.

    Stays with a non-NULL id lasting more than ``longer_than`` nights are
    matched with their hotel's readings on the check-in or check-out day; rows
    sharing an id are pooled. The pooled non-NULL temperatures are sorted (NaN
    highest) and each adjacent pair gives one row with the gap, so n values
    give n - 1 rows, all carrying the mean of the n values. ``checkin``,
    ``checkout`` and ``address`` come from the lower value's rows.
    """
    long = _long_stays(stays.where(F.col("id").isNotNull()), longer_than)
    matches = endpoint_matches(long, weather, "avg_tmpr_c", "address").where(
        F.col("avg_tmpr_c").isNotNull()
    )
    return pooled_gaps(matches)


def pooled_gaps(matches: DataFrame) -> DataFrame:
    """Gaps between each stay's sorted temperatures, and the stay's mean.

    ``matches`` holds ``b_id, checkin, checkout, address, avg_tmpr_c`` with
    non-NULL ids and temperatures. Both the successor of each value and the mean
    come from ``operators.sequence.next_in_group``, so a stay id with a large
    share of all matches never sits in a single task.
    """
    # Only the pooled columns go into the checkpointed pass; pruning cannot
    # reach through a checkpoint.
    pool = matches.select("b_id", "checkin", "checkout", "address", "avg_tmpr_c")
    ordered = next_in_group(pool, "b_id", "avg_tmpr_c", "_next_temp", "average_temperature")
    return ordered.where(F.col("_next_temp").isNotNull()).select(
        "b_id",
        "checkin",
        "checkout",
        "address",
        (F.col("_next_temp") - F.col("avg_tmpr_c")).alias("temperature_diff"),
        "average_temperature",
    )


def stay_weather_trend(stays: DataFrame, weather: DataFrame, longer_than: int = 7) -> DataFrame:
    """Signed change from the check-in day's to the check-out day's temperature.

    Each day's temperature is the mean of the hotel's non-NULL readings that
    day; stays lacking either are left out. Repeated stays rows give repeated
    rows. Columns: ``b_id, hotel_id, checkin, checkout, checkin_temperature,
    checkout_temperature, temperature_trend``.
    """
    days = daily_temperature(weather).select("id", "wthr_day", "temperature")
    long = _long_stays(stays.where(F.col("hotel_id").isNotNull()), longer_than).select(
        F.col("id").alias("b_id"),
        "hotel_id",
        F.col("srch_ci").alias("checkin"),
        F.col("srch_co").alias("checkout"),
        parse_day("srch_ci").alias("_ci"),
        parse_day("srch_co").alias("_co"),
    )
    at_ci = days.select(
        F.col("id").alias("_ci_id"),
        F.col("wthr_day").alias("_ci_day"),
        F.col("temperature").alias("checkin_temperature"),
    )
    at_co = days.select(
        F.col("id").alias("_co_id"),
        F.col("wthr_day").alias("_co_day"),
        F.col("temperature").alias("checkout_temperature"),
    )
    joined = long.join(
        at_ci, (long["hotel_id"] == at_ci["_ci_id"]) & (long["_ci"] == at_ci["_ci_day"])
    ).join(at_co, (F.col("hotel_id") == at_co["_co_id"]) & (F.col("_co") == at_co["_co_day"]))
    return joined.select(
        "b_id",
        "hotel_id",
        "checkin",
        "checkout",
        "checkin_temperature",
        "checkout_temperature",
        (F.col("checkout_temperature") - F.col("checkin_temperature")).alias("temperature_trend"),
    )


STAY_WEATHER_TREND_SQL = f"""
WITH d AS (
  SELECT id, {day_sql('wthr_date')} AS day, avg(avg_tmpr_c) AS t
  FROM hotel_weather WHERE avg_tmpr_c IS NOT NULL AND {day_sql('wthr_date')} IS NOT NULL
  GROUP BY ALL
), s AS (
  SELECT id AS b_id, hotel_id, srch_ci AS checkin, srch_co AS checkout,
         {day_sql('srch_ci')} AS ci, {day_sql('srch_co')} AS co
  FROM stays WHERE hotel_id IS NOT NULL
)
SELECT s.b_id, s.hotel_id, s.checkin, s.checkout, a.t AS checkin_temperature,
       b.t AS checkout_temperature, b.t - a.t AS temperature_trend
FROM s JOIN d a ON a.id = s.hotel_id AND a.day = s.ci
       JOIN d b ON b.id = s.hotel_id AND b.day = s.co
WHERE s.co - s.ci > 7
"""


def stay_mean_temperature(stays: DataFrame, weather: DataFrame, longer_than: int = 7) -> DataFrame:
    """Mean temperature over every day of each long stay, check-in through check-out.

    Readings are first summed per hotel and day; each distinct long stay is
    expanded into its days (clipped to the days that have readings at all, which
    one small job looks up) and equi-joined on ``(hotel, day)``, so no step holds
    all stays of a hotel. Identical stays rows are counted within each input task
    and expanded again at the end: repeats are kept, and no count exceeds the rows
    of one task.
    Columns: ``b_id, hotel_id, checkin, checkout, readings, average_temperature``.
    """
    days = daily_temperature(weather).select(
        F.col("id").alias("_w_id"), F.col("wthr_day").alias("_w_day"), "readings", "total"
    )
    stay = ["b_id", "hotel_id", "checkin", "checkout", "_task"]
    counted = (
        _long_stays(stays.where(F.col("hotel_id").isNotNull()), longer_than)
        .select(
            F.col("id").alias("b_id"),
            "hotel_id",
            F.col("srch_ci").alias("checkin"),
            F.col("srch_co").alias("checkout"),
            F.spark_partition_id().alias("_task"),
        )
        .groupBy(*stay)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    # Only days on which there can be readings are expanded, so a stay with an
    # absurd (but valid) check-out never explodes into years of rows.
    first, last = readings_by_day(weather).agg(F.min("wthr_day"), F.max("wthr_day")).first()
    start = F.greatest(parse_day("checkin"), F.lit(first).cast("date"))
    stop = F.least(parse_day("checkout"), F.lit(last).cast("date"))
    stay_days = counted.where((start <= stop) & F.lit(first is not None)).select(
        *stay, "_copies", F.explode(F.sequence(start, stop)).alias("_day")
    )
    joined = stay_days.join(
        days, (stay_days["hotel_id"] == days["_w_id"]) & (stay_days["_day"] == days["_w_day"])
    )
    # A fixed number of partitions keeps the counted repeats spread out; merging
    # small partitions would bring them together again before they are expanded.
    tasks = int(stays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_stay = (
        joined.repartition(tasks, *stay)
        .groupBy(*stay, "_copies")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("total") / F.sum("readings")).alias("average_temperature"),
        )
    )
    return per_stay.select(
        "b_id",
        "hotel_id",
        "checkin",
        "checkout",
        "readings",
        "average_temperature",
        F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"),
    ).drop("_copy")


STAY_MEAN_TEMPERATURE_SQL = f"""
WITH s AS (
  SELECT id AS b_id, hotel_id, srch_ci AS checkin, srch_co AS checkout,
         {day_sql('srch_ci')} AS ci, {day_sql('srch_co')} AS co, row_number() OVER () AS rid
  FROM stays WHERE hotel_id IS NOT NULL
), w AS (
  SELECT id, {day_sql('wthr_date')} AS day, avg_tmpr_c FROM hotel_weather
  WHERE avg_tmpr_c IS NOT NULL
)
SELECT s.b_id, s.hotel_id, s.checkin, s.checkout, count(*) AS readings,
       avg(w.avg_tmpr_c) AS average_temperature
FROM s JOIN w ON w.id = s.hotel_id AND w.day BETWEEN s.ci AND s.co
WHERE s.co - s.ci > 7
GROUP BY s.rid, s.b_id, s.hotel_id, s.checkin, s.checkout
"""


def stay_weather_wide(
    stays: DataFrame,
    weather: DataFrame,
    *,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Every stay paired with every reading of its hotel, unmatched rows kept once.

    Full outer join on ``hotel_id = id`` without any date condition. The 20
    stays columns come first, with ``id`` renamed ``e_id``, then the 14 weather
    columns; ``hotel_id`` and ``id`` are not merged.
    """
    left = stays.select(*[F.col(c).alias("e_id") if c == "id" else F.col(c) for c in STAY_COLUMNS])
    right = weather.select(*WEATHER_COLUMNS)
    return skew_full_outer_join(left, right, "hotel_id", "id", rows_per_task=rows_per_task)


STAY_WEATHER_WIDE_SQL = f"""
SELECT e.id AS e_id, {", ".join("e." + c for c in STAY_COLUMNS[1:])},
       {", ".join("h." + c for c in WEATHER_COLUMNS)}
FROM stays e FULL OUTER JOIN hotel_weather h ON e.hotel_id = h.id
"""


def stay_weather_wide_window(
    stays: DataFrame, weather: DataFrame, first: str, last: str, **join_options: int
) -> DataFrame:
    """The wide table over the readings dated from ``first`` to ``last`` inclusive."""
    kept = weather.where(in_window(parse_day("wthr_date"), first, last))
    return stay_weather_wide(stays, kept, **join_options)


def stay_weather_wide_window_sql(first: str, last: str) -> str:
    """DuckDB statement of the windowed wide table."""
    return STAY_WEATHER_WIDE_SQL.replace(
        "hotel_weather h",
        f"(SELECT * FROM hotel_weather WHERE {day_sql('wthr_date')} "
        f"BETWEEN DATE '{first}' AND DATE '{last}') h",
    )


def hotel_coverage(stays: DataFrame, weather: DataFrame) -> DataFrame:
    """Per hotel: stays and readings counts, first and last reading day, wide rows.

    ``wide_rows`` is what the hotel contributes to the wide table: stays ×
    readings when both are positive, else whichever is positive. Two
    aggregations (one row per hotel each) and one join of their results.
    """
    s = (
        stays.where(F.col("hotel_id").isNotNull())
        .groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("stays"))
    )
    day = parse_day("wthr_date")
    r = weather.groupBy(F.col("id").alias("hotel_id")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(day).alias("first_reading"),
        F.max(day).alias("last_reading"),
    )
    both = s.join(r, "hotel_id", "full_outer")
    n_stays = F.coalesce(F.col("stays"), F.lit(0))
    n_readings = F.coalesce(F.col("readings"), F.lit(0))
    wide = F.when((n_stays > 0) & (n_readings > 0), n_stays * n_readings).otherwise(
        n_stays + n_readings
    )
    return both.select(
        "hotel_id",
        n_stays.alias("stays"),
        n_readings.alias("readings"),
        "first_reading",
        "last_reading",
        wide.alias("wide_rows"),
    ).where(F.col("hotel_id").isNotNull())


HOTEL_COVERAGE_SQL = f"""
WITH s AS (SELECT hotel_id, count(*) AS n FROM stays WHERE hotel_id IS NOT NULL GROUP BY 1),
r AS (SELECT id, count(*) AS n, min({day_sql('wthr_date')}) AS f,
             max({day_sql('wthr_date')}) AS l
      FROM hotel_weather WHERE id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.hotel_id, r.id) AS hotel_id, coalesce(s.n, 0) AS stays,
       coalesce(r.n, 0) AS readings, r.f AS first_reading, r.l AS last_reading,
       CASE WHEN s.n > 0 AND r.n > 0 THEN s.n * r.n ELSE coalesce(s.n, 0) + coalesce(r.n, 0) END
         AS wide_rows
FROM s FULL OUTER JOIN r ON s.hotel_id = r.id
"""


def hotel_month_visits_weather(stays: DataFrame, weather: DataFrame) -> DataFrame:
    """Visits and temperature side by side per hotel and calendar month.

    A row exists when the hotel has a visit or a reading that month. Columns:
    ``hotel_id, year, month, visits, readings, mean_temp, max_temp_diff``.
    """
    v = (
        visits_per_hotel_month(stays)
        .where(F.col("hotel_id").isNotNull())
        .select("hotel_id", F.col("years").alias("year"), F.col("months").alias("month"), "visits")
    )
    t = F.col("avg_tmpr_c")
    w = weather.groupBy(F.col("id").alias("hotel_id"), "year", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(t).alias("mean_temp"),
        (F.max(t) - F.min(t)).alias("max_temp_diff"),
    )
    both = v.join(w, ["hotel_id", "year", "month"], "full_outer")
    return both.select(
        "hotel_id",
        "year",
        "month",
        F.coalesce("visits", F.lit(0)).alias("visits"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "mean_temp",
        "max_temp_diff",
    ).where(F.col("hotel_id").isNotNull())


HOTEL_MONTH_VISITS_WEATHER_SQL = f"""
WITH v AS (
  SELECT hotel_id, years AS year, months AS month, count(*) AS visits
  FROM ({VISITS_SQL}) WHERE hotel_id IS NOT NULL GROUP BY ALL
), w AS (
  SELECT id AS hotel_id, year, month, count(*) AS readings, avg(avg_tmpr_c) AS mean_temp,
         max(avg_tmpr_c) - min(avg_tmpr_c) AS max_temp_diff
  FROM hotel_weather GROUP BY ALL
)
SELECT coalesce(v.hotel_id, w.hotel_id) AS hotel_id, coalesce(v.year, w.year) AS year,
       coalesce(v.month, w.month) AS month, coalesce(v.visits, 0) AS visits,
       coalesce(w.readings, 0) AS readings, w.mean_temp, w.max_temp_diff
FROM v FULL OUTER JOIN w ON v.hotel_id = w.hotel_id AND v.year = w.year AND v.month = w.month
"""
