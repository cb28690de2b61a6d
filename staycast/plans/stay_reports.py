"""Reports over the stays table alone: visits, rankings, filters and clean-up.

Visit counts come from ``functions.visits``: one scan, an ``inline`` of the
one or two months a stay counts in, and a map-side combined count. Rankings order
the distinct visit counts, not the hotels, so any number of hotels can tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import crosses_month, is_longer_than, nights
from staycast.functions.visits import visit_months, visits_per_hotel_month
from staycast.operators.dedup import distinct_rows, latest_per_key
from staycast.operators.quality import split_clean, stay_checks, tag_reasons
from staycast.operators.topk import rank_by_count
from staycast.plans.sql import day_sql

# DuckDB: one row per visit (hotel, year, month), as a union of check-in rows
# and differing check-out rows.
VISITS_SQL = f"""
  SELECT hotel_id, user_id, CAST(year(ci) AS INTEGER) AS years,
         CAST(month(ci) AS INTEGER) AS months
  FROM (SELECT *, {day_sql('srch_ci')} AS ci FROM stays) WHERE ci IS NOT NULL
  UNION ALL
  SELECT hotel_id, user_id, CAST(year(co) AS INTEGER), CAST(month(co) AS INTEGER)
  FROM (SELECT *, {day_sql('srch_ci')} AS ci, {day_sql('srch_co')} AS co FROM stays)
  WHERE ci IS NOT NULL AND co IS NOT NULL
    AND (year(ci) <> year(co) OR month(ci) <> month(co))
"""

VISITS_PER_HOTEL_MONTH_SQL = f"""
SELECT hotel_id, years, months, count(*) AS visits
FROM ({VISITS_SQL}) GROUP BY ALL
"""


def busiest_per_month(stays: DataFrame, k: int = 10) -> DataFrame:
    """Hotels ranked by visits within each year and month, ranks up to ``k``.

    Ties share a rank and leave a gap, so a month can keep more than ``k``
    hotels. Columns: ``visits, rankings, hotel_id, years, months``.
    """
    return busiest_by_counts(visits_per_hotel_month(stays), k)


def busiest_by_counts(visits: DataFrame, k: int = 10) -> DataFrame:
    """The same ranking from each hotel's ``visits`` by month."""
    ranked = rank_by_count(visits, "visits", ("years", "months"), k)
    return ranked.select("visits", "rankings", "hotel_id", "years", "months")


BUSIEST_PER_MONTH_SQL = f"""
WITH counts AS ({VISITS_PER_HOTEL_MONTH_SQL}),
ranked AS (
  SELECT a.visits,
         CAST(1 + (SELECT count(*) FROM counts b
                   WHERE b.years = a.years AND b.months = a.months
                     AND b.visits > a.visits) AS INTEGER) AS rankings,
         a.hotel_id, a.years, a.months
  FROM counts a
)
SELECT * FROM ranked WHERE rankings <= 10
"""


def top_hotels_by_visits(stays: DataFrame, k: int = 10) -> DataFrame:
    """The hotels ranked at most ``k`` by visits over all months, ties included.

    Columns: ``hotel_id, visits, rankings``.
    """
    per_hotel = (
        visits_per_hotel_month(stays).groupBy("hotel_id").agg(F.sum("visits").alias("visits"))
    )
    return rank_by_count(per_hotel, "visits", k=k).select("hotel_id", "visits", "rankings")


TOP_HOTELS_BY_VISITS_SQL = f"""
WITH per_hotel AS (SELECT hotel_id, count(*) AS visits FROM ({VISITS_SQL}) GROUP BY ALL)
SELECT * FROM (
  SELECT a.hotel_id, a.visits,
         CAST(1 + (SELECT count(*) FROM per_hotel b WHERE b.visits > a.visits) AS INTEGER)
           AS rankings
  FROM per_hotel a
) WHERE rankings <= 10
"""


def visits_forecast(stays: DataFrame, first: str = "2017-07", months: int = 3) -> DataFrame:
    """Expected visits of every hotel in ``months`` months from ``first``, and the real ones.

    A hotel's mean monthly visits before ``first`` are scaled by the season: what that
    calendar month brought all hotels in earlier years, against their mean month. A
    calendar month never seen before has factor 1. Only visits before ``first`` enter
    the forecast. Columns: ``hotel_id, years, months, visits, forecast``.
    """
    visits = visits_per_hotel_month(stays).where(F.col("hotel_id").isNotNull())
    year, month = (int(part) for part in first.split("-"))
    coming = [divmod(year * 12 + month - 1 + i, 12) for i in range(months)]
    is_past = F.col("years") * 12 + F.col("months") < year * 12 + month
    # One row per calendar month with visits of any hotel: small whatever the stays.
    totals = (
        visits_per_hotel_month(stays).where(is_past).groupBy("years", "months").agg(F.sum("visits").alias("n"))
    ).collect()
    mean = sum(row.n for row in totals) / max(len(totals), 1)

    def season(calendar_month: int) -> float:
        same = [row.n for row in totals if row.months == calendar_month]
        return sum(same) / len(same) / mean if same else 1.0

    ahead = F.array(
        *[
            F.struct(F.lit(y).alias("years"), F.lit(m + 1).alias("months"), F.lit(season(m + 1)).alias("_season"))
            for y, m in coming
        ]
    )
    hotels = visits.where(is_past).groupBy("hotel_id").agg(F.sum("visits").alias("_past"))
    expected = hotels.select("hotel_id", "_past", F.inline(ahead))
    return expected.join(visits, ["hotel_id", "years", "months"], "left").select(
        "hotel_id",
        "years",
        "months",
        F.coalesce("visits", F.lit(0)).alias("visits"),
        (F.col("_past") / F.lit(float(max(len(totals), 1))) * F.col("_season")).alias("forecast"),
    )


def month_crossing_stays(stays: DataFrame) -> DataFrame:
    """Stays whose two valid dates fall in different months, in either order."""
    return stays.where(crosses_month("srch_ci", "srch_co"))


MONTH_CROSSING_STAYS_SQL = f"""
SELECT * FROM stays
WHERE date_trunc('month', {day_sql('srch_ci')}) <> date_trunc('month', {day_sql('srch_co')})
"""


def long_stays(stays: DataFrame, n: int = 7) -> DataFrame:
    """Stays lasting more than ``n`` nights, unchanged, with ``nights`` added."""
    return stays.where(is_longer_than("srch_ci", "srch_co", n)).withColumn(
        "nights", nights("srch_ci", "srch_co")
    )


LONG_STAYS_SQL = f"""
SELECT *, CAST({day_sql('srch_co')} - {day_sql('srch_ci')} AS INTEGER) AS nights
FROM stays
WHERE {day_sql('srch_co')} - {day_sql('srch_ci')} > 7
"""


def repeated_stay_ids(stays: DataFrame) -> DataFrame:
    """Non-NULL stay ids found in more than one row, with their row count."""
    return (
        stays.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


REPEATED_STAY_IDS_SQL = """
SELECT id, count(*) AS rows FROM stays WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


# Relative standard deviation of the optional distinct-count sketch.
GUESTS_RSD = 0.01


def hotel_month_distinct_guests_approx(
    stays: DataFrame, method: str = "exact", rsd: float = GUESTS_RSD
) -> DataFrame:
    """Distinct users per hotel and visit month, within 5% of the exact count.

    ``method="exact"`` (the default) counts exactly: Spark de-duplicates
    ``(hotel, month, user)`` map-side, shuffles the distinct triples once and
    counts them per hotel-month in a second map-side combined aggregation.
    ``method="sketch"`` merges HyperLogLog++ sketches instead, which ships one
    sketch per hotel-month and task; on groups of a few dozen users it was
    measured 5.6% off at ``rsd=0.01``, so it does not keep the 5% bound there.
    NULL users are not counted. Columns: ``hotel_id, years, months, guests``.
    """
    visits = visit_months(stays, keep=("hotel_id", "user_id")).groupBy(
        "hotel_id", "years", "months"
    )
    if method == "sketch":
        guests = F.approx_count_distinct("user_id", rsd)
    elif method == "exact":
        guests = F.count_distinct("user_id")
    else:
        raise ValueError(f"unknown method {method!r}")
    return visits.agg(guests.cast("double").alias("guests"))


HOTEL_MONTH_DISTINCT_GUESTS_SQL = f"""
SELECT hotel_id, years, months, CAST(count(DISTINCT user_id) AS DOUBLE) AS guests
FROM ({VISITS_SQL}) GROUP BY ALL
"""


def stays_distinct(stays: DataFrame) -> DataFrame:
    """The stays with exact repeated rows removed."""
    return distinct_rows(stays)


STAYS_DISTINCT_SQL = "SELECT DISTINCT * FROM stays"


def stays_upsert_latest(stays: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a later delivery into the stays by id, the delivery replacing earlier rows.

    Per non-NULL id the row comes from the delivery when it has the id, else
    from the stays; the greatest ``date_time`` (text, NULL lowest) wins.
    """
    return latest_per_key(stays, delivery.select(*stays.columns), "id", "date_time")


def stay_date_quality(stays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean stays, quarantined stays with ``reason``).

    Reasons, first applicable: missing_id, missing_hotel, missing_checkin,
    invalid_checkin, missing_checkout, invalid_checkout, reversed.
    """
    return split_clean(tag_reasons(stays, stay_checks()))


STAY_DATE_QUALITY_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN id IS NULL THEN 'missing_id'
    WHEN hotel_id IS NULL THEN 'missing_hotel'
    WHEN srch_ci IS NULL THEN 'missing_checkin'
    WHEN {day_sql('srch_ci')} IS NULL THEN 'invalid_checkin'
    WHEN srch_co IS NULL THEN 'missing_checkout'
    WHEN {day_sql('srch_co')} IS NULL THEN 'invalid_checkout'
    WHEN {day_sql('srch_co')} < {day_sql('srch_ci')} THEN 'reversed'
  END AS reason FROM stays
) WHERE reason IS NOT NULL
"""
