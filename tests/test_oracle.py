"""Each report against its DuckDB statement, over the odd-rows tables and sf0.001."""

from __future__ import annotations

import pytest

from staycast.functions.visits import visits_per_hotel_month
from staycast.plans import stay_reports, stay_weather, weather_reports
from staycast.sources.tables import read_stays, read_weather
from tests.conftest import duck
from tests.helpers import duck_bag, spark_bag

WINDOW = ("2016-08-01", "2016-08-03")

CASES = {
    "top_monthly_range": (
        lambda s, w: weather_reports.top_monthly_range(w),
        weather_reports.TOP_MONTHLY_RANGE_SQL,
    ),
    "top_range_each_month": (
        lambda s, w: weather_reports.top_range_each_month(w),
        weather_reports.TOP_RANGE_EACH_MONTH_SQL,
    ),
    "hotel_month_temperature_stats": (
        lambda s, w: weather_reports.hotel_month_temperature_stats(w),
        weather_reports.HOTEL_MONTH_TEMPERATURE_STATS_SQL,
    ),
    "daily_temperature_change": (
        lambda s, w: weather_reports.daily_temperature_change(w),
        weather_reports.DAILY_TEMPERATURE_CHANGE_SQL,
    ),
    "repeated_weather_readings": (
        lambda s, w: weather_reports.repeated_weather_readings(w),
        weather_reports.REPEATED_WEATHER_READINGS_SQL,
    ),
    "weather_quality": (
        lambda s, w: weather_reports.weather_quality(w)[1],
        weather_reports.WEATHER_QUALITY_SQL,
    ),
    "visits_per_hotel_month": (
        lambda s, w: visits_per_hotel_month(s),
        stay_reports.VISITS_PER_HOTEL_MONTH_SQL,
    ),
    "busiest_per_month": (
        lambda s, w: stay_reports.busiest_per_month(s),
        stay_reports.BUSIEST_PER_MONTH_SQL,
    ),
    "top_hotels_by_visits": (
        lambda s, w: stay_reports.top_hotels_by_visits(s),
        stay_reports.TOP_HOTELS_BY_VISITS_SQL,
    ),
    "month_crossing_stays": (
        lambda s, w: stay_reports.month_crossing_stays(s),
        stay_reports.MONTH_CROSSING_STAYS_SQL,
    ),
    "long_stays": (lambda s, w: stay_reports.long_stays(s), stay_reports.LONG_STAYS_SQL),
    "repeated_stay_ids": (
        lambda s, w: stay_reports.repeated_stay_ids(s),
        stay_reports.REPEATED_STAY_IDS_SQL,
    ),
    "stays_distinct": (lambda s, w: stay_reports.stays_distinct(s), stay_reports.STAYS_DISTINCT_SQL),
    "stay_date_quality": (
        lambda s, w: stay_reports.stay_date_quality(s)[1],
        stay_reports.STAY_DATE_QUALITY_SQL,
    ),
    "stay_endpoint_readings": (
        stay_weather.stay_endpoint_readings,
        stay_weather.STAY_ENDPOINT_READINGS_SQL,
    ),
    "stay_weather_trend": (stay_weather.stay_weather_trend, stay_weather.STAY_WEATHER_TREND_SQL),
    "stay_mean_temperature": (
        stay_weather.stay_mean_temperature,
        stay_weather.STAY_MEAN_TEMPERATURE_SQL,
    ),
    "stay_weather_wide_window": (
        lambda s, w: stay_weather.stay_weather_wide_window(s, w, *WINDOW),
        stay_weather.stay_weather_wide_window_sql(*WINDOW),
    ),
    "hotel_coverage": (stay_weather.hotel_coverage, stay_weather.HOTEL_COVERAGE_SQL),
    "hotel_month_visits_weather": (
        stay_weather.hotel_month_visits_weather,
        stay_weather.HOTEL_MONTH_VISITS_WEATHER_SQL,
    ),
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return read_stays(spark, folder), read_weather(spark, folder), duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, tables):
    stays, weather, con = tables
    build, sql = CASES[name]
    df = build(stays, weather)
    assert spark_bag(df) == duck_bag(con, sql, df.columns)


def test_extended_stay_weather_gaps(tables):
    """Gap and mean per stay agree with a window-free statement of the pooling."""
    stays, weather, con = tables
    df = stay_weather.extended_stay_weather(stays, weather)
    sql = f"""
    WITH m AS (
      SELECT s.id AS b_id, w.avg_tmpr_c AS t
      FROM stays s JOIN hotel_weather w ON w.id = s.hotel_id
       AND ({_day('w.wthr_date')} = {_day('s.srch_ci')} OR {_day('w.wthr_date')} = {_day('s.srch_co')})
      WHERE s.id IS NOT NULL AND {_day('s.srch_co')} - {_day('s.srch_ci')} > 7
        AND w.avg_tmpr_c IS NOT NULL
    ), r AS (SELECT b_id, t, row_number() OVER (PARTITION BY b_id ORDER BY t) AS i FROM m)
    SELECT a.b_id, b.t - a.t AS temperature_diff,
           (SELECT avg(t) FROM m WHERE m.b_id = a.b_id) AS average_temperature
    FROM r a JOIN r b ON a.b_id = b.b_id AND b.i = a.i + 1
    """
    cols = ["b_id", "temperature_diff", "average_temperature"]
    assert spark_bag(df, cols) == duck_bag(con, sql, cols)


def test_distinct_guests_within_bound(tables):
    stays, weather, con = tables
    got = {
        (r.hotel_id, r.years, r.months): r.guests
        for r in stay_reports.hotel_month_distinct_guests_approx(stays).collect()
    }
    exact = con.execute(stay_reports.HOTEL_MONTH_DISTINCT_GUESTS_SQL).fetchall()
    assert len(got) == len(exact)
    for hotel, year, month, guests in exact:
        estimate = got[(hotel, year, month)]
        assert abs(estimate - guests) <= 0.05 * guests


def _day(column: str) -> str:
    from staycast.plans.sql import day_sql

    return day_sql(column)
