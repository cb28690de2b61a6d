"""How bookings come about: when nights get booked and which channels led to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.dates import parse_day, parse_time
from staycast.operators.dedup import greatest_per_key
from staycast.plans.booked_stays import BOOKED_IDS_SQL, NEWEST_STAYS_SQL, booked_ids, says_booked
from staycast.plans.sql import day_sql, time_sql
from staycast.sources.tables import ensure_checkpoint_dir

DAYS_BEFORE = (90, 60, 30, 14, 7, 0)
PATH_DAYS = 30
#: Guests with more counted records than this have them spread over many tasks.
MOST_AT_ONCE = 10_000


def booked_spans(status: DataFrame) -> DataFrame:
    """The days at whose start a stay was booked: ``id``, ``from_day`` and ``until_day``.

    At any time the change with the greatest ``change_id`` so far counts. A span without
    an end has a NULL ``until_day``. Changes without a real time are ignored. An id's
    changes are reduced to one a day first, so its window is no longer than the calendar.
    """
    changed = parse_time("changed_at").cast("date")
    days = (
        status.withColumn("_day", changed)
        .where("_day is not null")
        .groupBy(F.col("stay_id").alias("id"), "_day")
        .agg(F.max(F.struct("change_id", "status")).alias("_last"))
    )
    by_day = Window.partitionBy("id").orderBy("_day")
    states = days.select(
        "id",
        F.date_add("_day", 1).alias("from_day"),
        F.lead("_day").over(by_day).alias("until_day"),
        F.max("_last").over(by_day)["status"].alias("_status"),
    )
    return states.where(says_booked("_status")).drop("_status")


def booking_pace(
    stays: DataFrame, status: DataFrame, days_before: Sequence[int] = DAYS_BEFORE
) -> DataFrame:
    """Nights on the books of each hotel and month, so many days before each night.

    Every stay id counts once, by its newest record, with the nights from check-in to the
    day before check-out. Spans of nights are cut at month ends, never listed night by
    night. Months without a booked night at any of ``days_before`` are left out. Columns:
    ``hotel_id, years, months, days_before, nights``.
    """
    dated = greatest_per_key(stays, "id", "date_time").select(
        "id", "hotel_id", parse_day("srch_ci").alias("_ci"), F.date_sub(parse_day("srch_co"), 1).alias("_last")
    )
    spans = (
        dated.where("hotel_id is not null and _ci <= _last")
        .join(booked_spans(status), "id")
        .withColumn("_before", F.explode(F.array(*map(F.lit, days_before))))
        .select(
            "hotel_id",
            "_before",
            F.greatest("_ci", F.date_add("from_day", F.col("_before"))).alias("_first"),
            F.least("_last", F.date_add("until_day", F.col("_before"))).alias("_last"),
        )
        .where("_first <= _last")
    )
    months = F.sequence(F.trunc("_first", "month"), F.col("_last"), F.expr("interval 1 month"))
    cut = spans.withColumn("_month", F.explode(months))
    nights = F.datediff(F.least("_last", F.last_day("_month")), F.greatest("_first", "_month")) + 1
    counts = cut.groupBy("hotel_id", "_month").agg(
        *[F.sum(F.when(F.col("_before") == d, nights).otherwise(0)).alias(f"_{d}") for d in days_before]
    )
    rows = [F.struct(F.lit(d).alias("days_before"), F.col(f"_{d}").alias("nights")) for d in days_before]
    return counts.select(
        "hotel_id", F.year("_month").alias("years"), F.month("_month").alias("months"), F.inline(F.array(*rows))
    )


BOOKING_PACE_SQL = f"""
WITH s AS (
  SELECT id, hotel_id, {day_sql('srch_ci')} AS ci, {day_sql('srch_co')} AS co FROM ({NEWEST_STAYS_SQL})
), n AS (
  SELECT id, hotel_id, CAST(unnest(generate_series(ci, co - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM s WHERE hotel_id IS NOT NULL AND ci < co
), d AS (
  SELECT unnest({list(DAYS_BEFORE)}) AS days_before
), c AS (
  SELECT stay_id, change_id, status, {time_sql('changed_at')} AS changed FROM stay_status
), b AS (
  SELECT n.hotel_id, n.night, d.days_before
  FROM n CROSS JOIN d JOIN c ON c.stay_id = n.id AND c.changed < n.night - d.days_before
  GROUP BY n.id, n.hotel_id, n.night, d.days_before
  HAVING lower(trim(arg_max(c.status, c.change_id), E' \\t\\r\\n')) = 'booked'
), m AS (
  SELECT DISTINCT hotel_id, year(night) AS years, month(night) AS months FROM b
)
SELECT m.hotel_id, m.years, m.months, d.days_before, count(b.night) AS nights
FROM m CROSS JOIN d LEFT JOIN b ON b.hotel_id = m.hotel_id AND year(b.night) = m.years
  AND month(b.night) = m.months AND b.days_before = d.days_before
GROUP BY ALL
"""


def channel_attribution(
    stays: DataFrame, status: DataFrame, days: int = PATH_DAYS, most_at_once: int = MOST_AT_ONCE
) -> DataFrame:
    """Searches, bookings and credit of each channel and month.

    Every stay id gives one record, its newest, if that has a real time. A booking's path
    is its guest's records of the ``days`` times 24 hours up to it, itself included; they
    share its credit of 1 equally, in the booking's month. Columns: ``channel, years,
    months, searches, bookings, credit``.

    Paths are never listed record by record. Records are counted per guest, channel and
    second. Guests with up to ``most_at_once`` such counts are credited in one pass over
    each guest's records. For the others a path is the difference of two running counts,
    within one day and over the days before it, so even a guest with most of all records
    is spread over many tasks.
    """
    ensure_checkpoint_dir(stays.sparkSession)
    at = parse_time("date_time")
    needed = ("id", "date_time", "user_id", "channel")
    records = greatest_per_key(stays, "id", "date_time", wanted=needed).select(
        "id",
        "user_id",
        "channel",
        at.cast("date").alias("day"),
        (F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)).alias("second"),
    )
    booked = booked_ids(status).withColumn("_booked", F.lit(1))
    counted = (
        records.where("day is not null")
        .join(booked, "id", "left")
        .groupBy("user_id", "channel", "day", "second")
        .agg(F.count("*").alias("searches"), F.count("_booked").alias("bookings"))
        .checkpoint()
    )
    known = counted.where("user_id is not null")
    busy = known.groupBy("user_id").count().where(F.col("count") > most_at_once).select("user_id")
    busy = F.broadcast(busy)  # at most one guest for every most_at_once records
    credit = _credit_by_guest(known.join(busy, "user_id", "left_anti"), days).unionByName(
        _credit(known.join(busy, "user_id", "left_semi"), days)
    )
    months = counted.withColumn("credit", F.lit(0.0)).unionByName(
        credit.withColumns({"searches": F.lit(0), "bookings": F.lit(0)}), allowMissingColumns=True
    )
    return months.groupBy("channel", F.year("day").alias("years"), F.month("day").alias("months")).agg(
        F.sum("searches").alias("searches"), F.sum("bookings").alias("bookings"), F.sum("credit").alias("credit")
    )


def _credit_by_guest(counted: DataFrame, days: int) -> DataFrame:
    """What ``_credit`` finds, summed by booking month, with all records of a guest in one task.

    A record belongs to the paths of the bookings up to ``days`` days after it. They lie in
    so few months in a row that the month's number modulo ``months`` tells them apart.
    """
    span, months = days * 86400, days // 28 + 2
    month = F.year("day") * 12 + F.month("day")
    by_time = Window.partitionBy("user_id").orderBy("_at")
    path = F.sum("searches").over(by_time.rangeBetween(-span, 0))
    shares = counted.withColumn("_at", F.unix_date("day").cast("long") * 86400 + F.col("second")).withColumn(
        "_share", F.when(F.col("bookings") > 0, F.col("bookings") / path)
    )
    later = by_time.rangeBetween(0, span)
    sums = [F.sum(F.when(month % months == m, F.col("_share"))).over(later) for m in range(months)]
    found = shares.select("channel", "day", "searches", month.alias("_month"), F.array(*sums).alias("_sums"))
    credits = [
        F.struct(
            F.add_months(F.trunc("day", "month"), m).alias("day"),
            (F.col("searches") * F.get("_sums", (F.col("_month") + m) % months)).alias("credit"),
        )
        for m in range(months)
    ]
    return found.select("channel", F.inline(F.array(*credits))).where("credit is not null")


def _credit(counted: DataFrame, days: int) -> DataFrame:
    """What each ``channel`` gets from the bookings of one guest and second of a ``day``."""
    booking = counted.groupBy("user_id", "day", "second").agg(F.sum("bookings").alias("bookings"))
    channels = counted.select("user_id", "channel").distinct()
    # Records up to the booking, less those before its path begins.
    look = booking.where("bookings > 0").join(channels, "user_id")
    looks = look.withColumns({"sign": F.lit(1), "at_day": F.col("day"), "at_second": F.col("second")}).unionByName(
        look.withColumns({"sign": F.lit(-1), "at_day": F.date_sub("day", days), "at_second": F.col("second") - 1})
    )
    counts = counted.select(
        "user_id", "channel", F.col("day").alias("at_day"), F.col("second").alias("at_second"), "searches"
    )
    both = looks.unionByName(counts, allowMissingColumns=True)

    one_day = Window.partitionBy("user_id", "channel", "at_day").orderBy("at_second")
    within = both.withColumn("_within", F.coalesce(F.sum("searches").over(one_day), F.lit(0)))
    by_day = Window.partitionBy("user_id", "channel").orderBy("at_day")
    before = both.groupBy("user_id", "channel", "at_day").agg(F.sum("searches").alias("_n"))
    before = before.select(
        "user_id",
        "channel",
        "at_day",
        F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    parts = (
        within.where("sign is not null")
        .join(before, ["user_id", "channel", "at_day"])
        .groupBy("user_id", "channel", "day", "second", "bookings")
        .agg(F.sum(F.expr("sign * (_within + _before)")).alias("_part"))
    )
    path = F.sum("_part").over(Window.partitionBy("user_id", "day", "second"))
    return parts.where("_part > 0").select("channel", "day", (F.col("bookings") * F.col("_part") / path).alias("credit"))


CHANNEL_ATTRIBUTION_SQL = f"""
WITH r AS (
  SELECT id, user_id, channel, {time_sql('date_time')} AS t, id IN ({BOOKED_IDS_SQL}) AS booked
  FROM ({NEWEST_STAYS_SQL})
), p AS (
  SELECT b.t, r.channel, 1 / count(*) OVER (PARTITION BY b.id) AS credit
  FROM r b JOIN r ON r.user_id = b.user_id AND r.t BETWEEN b.t - INTERVAL {24 * PATH_DAYS} HOUR AND b.t
  WHERE b.booked
), a AS (
  SELECT channel, t, 1 AS searches, CAST(booked AS INTEGER) AS bookings, 0 AS credit FROM r WHERE t IS NOT NULL
  UNION ALL SELECT channel, t, 0, 0, credit FROM p
)
SELECT channel, year(t) AS years, month(t) AS months, CAST(sum(searches) AS BIGINT) AS searches,
       CAST(sum(bookings) AS BIGINT) AS bookings, CAST(sum(credit) AS DOUBLE) AS credit
FROM a GROUP BY ALL
"""
