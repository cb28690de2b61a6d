"""Hand-worked results on the small edge-case tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from staycast.functions.dates import parse_day
from staycast.plans import stay_reports, stay_weather, weather_reports
from tests.edge_rows import edge_stays, edge_weather
from tests.helpers import bag, spark_bag


def test_parse_day_is_strict(spark):
    texts = [
        (" 2017-01-05\t", "2017-01-05"),
        ("2017-01-05", "2017-01-05"),
        ("2017-02-30", None),
        ("2017-1-5", None),
        ("0000-00-00", None),
        ("bad", None),
        ("", None),
        ("NULL", None),
        ("31/12/2016", None),
        ("20160805", None),
        ("2016/08/05", None),
        (None, None),
    ]
    df = spark.createDataFrame(texts, "s string, expected string")
    got = df.select(parse_day("s").cast("string").alias("d"), "expected").collect()
    assert [r.d for r in got] == [r.expected for r in got]


def test_top_monthly_range(spark):
    got = weather_reports.top_monthly_range(edge_weather(spark)).collect()
    assert [tuple(r) for r in got] == [
        (1, 1, 2017, 27.0),
        (2, 1, 2017, 7.0),
        (1, 2, 2017, 0.0),
        (3, 1, 2017, 0.0),
        (4, 1, 2018, 0.0),
        (3, 2, 2017, None),
    ]
    top3 = weather_reports.top_monthly_range(edge_weather(spark), k=3).collect()
    assert [tuple(r) for r in top3] == [tuple(r) for r in got[:3]]


def test_top_monthly_range_nan_first(spark):
    from tests.edge_rows import READINGS

    readings = READINGS + [(4, "2018-01-02", float("nan"))]
    got = weather_reports.top_monthly_range(edge_weather(spark, readings)).collect()
    assert (got[0].id, got[0].year, got[0].month) == (4, 2018, 1)
    assert math.isnan(got[0].max_temp_diff)


def test_busiest_per_month(spark):
    got = spark_bag(stay_reports.busiest_per_month(edge_stays(spark)))
    assert got == bag(
        [
            (1, 1, 9, 2016, 12),
            (5, 1, 1, 2017, 1),
            (2, 2, 2, 2017, 1),
            (1, 3, None, 2017, 1),
            (1, 3, 3, 2017, 1),
            (1, 3, 9, 2017, 1),
            (1, 1, 2, 2017, 2),
            (1, 1, 3, 2017, 2),
            (1, 1, 1, 2017, 3),
            (1, 1, 2, 2017, 3),
            (1, 1, None, 2018, 1),
        ]
    )


def test_rank_gaps_and_ties(spark):
    from tests.edge_rows import STAYS

    visits = [9, 9, 8, 7, 6, 5, 4, 3, 3, 2, 2, 1]
    stays = []
    sid = 100
    for hotel, n in enumerate(visits, start=100):
        for _ in range(n):
            stays.append((sid, hotel, "2019-05-03", "2019-05-04"))
            sid += 1
    got = stay_reports.busiest_per_month(edge_stays(spark, STAYS + stays)).where(
        (F.col("years") == 2019) & (F.col("months") == 5)
    )
    ranks = sorted(r.rankings for r in got.collect())
    assert ranks == [1, 1, 3, 4, 5, 6, 7, 8, 8, 10, 10]


def test_extended_stay_weather(spark):
    got = spark_bag(stay_weather.extended_stay_weather(edge_stays(spark), edge_weather(spark)))
    assert got == bag(
        [
            (1, "2017-01-01", "2017-01-09", "A1", 6.0, 7.0),
            (3, "2017-01-09", "2017-01-20", "A1", 6.0, 7.0),
            (4, "2017-01-01", "2017-01-20", "A1", 0.0, 10.0),
            (6, "2017-01-01", "2017-01-10", "A2", 2.0, 4.0),
            (6, "2017-01-01", "2017-01-10", "A2", 5.0, 4.0),
            (7, "2017-01-01", "2017-01-15", "A2", 2.0, 2.0),
        ]
    )


def test_extended_stay_null_id_adds_nothing(spark):
    from tests.edge_rows import STAYS

    stays = STAYS + [(None, 1, "2017-01-01", "2017-01-09")]
    got = stay_weather.extended_stay_weather(edge_stays(spark, stays), edge_weather(spark))
    assert got.count() == 6
    visits = stay_reports.busiest_per_month(edge_stays(spark, stays)).where(
        (F.col("hotel_id") == 1) & (F.col("months") == 1)
    )
    assert visits.first().visits == 6


def test_wide_join_rows(spark):
    wide = stay_weather.stay_weather_wide(edge_stays(spark), edge_weather(spark))
    assert wide.count() == 60
    assert wide.where(F.col("e_id").isNull()).count() == 1
    assert wide.where(F.col("id").isNull()).count() == 2
    assert len(wide.columns) == 34 and wide.columns[0] == "e_id" and wide.columns[-1] == "day"


def test_wide_join_salted_equals_plain(spark):
    plain = stay_weather.stay_weather_wide(edge_stays(spark), edge_weather(spark))
    salted = stay_weather.stay_weather_wide(
        edge_stays(spark), edge_weather(spark), rows_per_task=2
    )
    assert spark_bag(salted) == spark_bag(plain)


def test_stay_weather_trend_is_signed(spark):
    got = spark_bag(
        stay_weather.stay_weather_trend(edge_stays(spark), edge_weather(spark)),
        ["b_id", "checkin_temperature", "checkout_temperature", "temperature_trend"],
    )
    assert got == bag(
        [
            (1, 10.0, 4.0, -6.0),
            (3, 4.0, 10.0, 6.0),
            (4, 10.0, 10.0, 0.0),
            (6, 2.0, 8.0, 6.0),
        ]
    )


def test_stay_mean_temperature_covers_every_day(spark):
    got = {
        r.b_id: (r.readings, r.average_temperature)
        for r in stay_weather.stay_mean_temperature(edge_stays(spark), edge_weather(spark)).collect()
    }
    assert got[1] == (4, (10.0 + 31.0 + 12.0 + 4.0) / 4)
    assert got[4][0] == 5
    assert got[6] == (3, 4.0)
    assert got[8] == (1, 5.0)
    assert 2 not in got and 9 not in got


def test_month_crossing_and_long_stays(spark):
    crossing = {r.id for r in stay_reports.month_crossing_stays(edge_stays(spark)).collect()}
    assert crossing == {5, 9, 12, 13}
    long = {(r.id, r.nights) for r in stay_reports.long_stays(edge_stays(spark)).collect()}
    assert long == {(1, 8), (3, 11), (4, 19), (5, 40), (6, 9), (7, 14), (8, 9), (13, 365)}


def test_top_range_each_month_skips_null_groups(spark):
    got = spark_bag(weather_reports.top_range_each_month(edge_weather(spark)))
    assert got == bag(
        [
            (1, 1, 2017, 27.0, 1),
            (2, 1, 2017, 7.0, 2),
            (3, 1, 2017, 0.0, 3),
            (1, 2, 2017, 0.0, 1),
            (4, 1, 2018, 0.0, 1),
        ]
    )


def test_hotel_coverage(spark):
    got = {r.hotel_id: tuple(r)[1:] for r in stay_weather.hotel_coverage(
        edge_stays(spark), edge_weather(spark)).collect()}
    import datetime as dt

    assert got[1] == (7, 6, dt.date(2017, 1, 1), dt.date(2017, 2, 1), 42)
    assert got[4] == (0, 1, dt.date(2018, 1, 1), dt.date(2018, 1, 1), 1)
    assert got[9] == (1, 0, None, None, 1)
    assert None not in got


def test_stay_mean_temperature_with_far_checkout(spark):
    # A valid but far-away check-out only covers the days the hotel has readings.
    stays = [(15, 1, "2017-01-01", "2999-12-31")]
    got = stay_weather.stay_mean_temperature(edge_stays(spark, stays), edge_weather(spark)).collect()
    assert [(r.b_id, r.readings, r.average_temperature) for r in got] == [
        (15, 6, (10.0 + 31.0 + 12.0 + 4.0 + 10.0 - 2.0) / 6)
    ]
