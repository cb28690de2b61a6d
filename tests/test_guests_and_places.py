"""Hotels alike by guests and nearest temperatures, against their SQL on made-up rows."""

from __future__ import annotations

import random

import duckdb
import pytest

from staycast.plans import guest_overlap, nearest_weather
from tests.helpers import duck_bag, spark_bag


def _against_sql(df, sql: str, **tables) -> None:
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table.toArrow())
    assert spark_bag(df) == duck_bag(con, sql, df.columns)


@pytest.mark.parametrize("many_hotels", [3, 12, 1000])
def test_hotels_sharing_guests(spark, many_hotels):
    pick = random.Random(many_hotels)
    rows = [(hotel, 1) for hotel in range(80)]  # one guest visits every hotel
    rows += [(hotel, 2) for hotel in range(0, 80, 2)] + [(hotel, 3) for hotel in range(15)]
    rows += [(int(80 * pick.random() ** 3), pick.randrange(10, 400)) for _ in range(900)]
    rows += [(0, 10_000 + i) for i in range(500)] + rows[:50] + [(None, 1), (1, None), (200, 77_777)]
    stays = spark.createDataFrame(rows, "hotel_id long, user_id long").repartition(4)
    found = guest_overlap.also_visited_hotels(stays, many_hotels=many_hotels)
    _against_sql(found, guest_overlap.ALSO_VISITED_HOTELS_SQL, stays=stays)


def test_hotels_that_share_one_guest_only(spark):
    rows = [(hotel, 1) for hotel in range(60)] + [(hotel, 1000 * hotel + i) for hotel in range(60) for i in range(1, hotel + 2)]
    stays = spark.createDataFrame(rows, "hotel_id long, user_id long")
    found = guest_overlap.also_visited_hotels(stays, many_hotels=20)
    assert found.count() == 60 * 10  # sizes differ, so there are no ties
    _against_sql(found, guest_overlap.ALSO_VISITED_HOTELS_SQL, stays=stays)
    assert guest_overlap.also_visited_hotels(stays.limit(0)).count() == 0


def test_no_join_lists_the_hotel_pairs_of_a_guest(spark):
    stays = spark.createDataFrame([(hotel, guest) for hotel in range(150) for guest in range(3)], "hotel_id long, user_id long")
    found = guest_overlap.also_visited_hotels(stays)
    assert "Join" not in found._jdf.queryExecution().toString()
    assert found.where("shared_guests = 3 and similarity = 1 and rankings = 1").count() == 150 * 149


WEATHER = "id long, wthr_date string, avg_tmpr_c double, latitude double, longitude double"


def test_nearest_temperature_anywhere_on_earth(spark):
    pick = random.Random(5)
    places = {1: (10.0, 179.9), 2: (10.0, -179.9), 3: (89.9, 0.0), 4: (89.9, 180.0), 5: (-90.0, 20.0), 6: (0.0, 0.0)}
    places |= {i: (round(pick.uniform(-90, 90), 2), round(pick.uniform(-180, 180), 2)) for i in range(7, 60)}
    places |= {i: (48.1, 11.5) for i in range(60, 90)}  # a third of all hotels at one place
    places |= {90: (None, None), 91: (95.0, 0.0), 92: (float("nan"), 1.0)}
    days = [f"2017-07-{d:02d}" for d in range(1, 9)]
    weather = []
    for hotel, place in places.items():
        for n, day in enumerate(days):
            temperature = pick.choice([None, float("nan"), 20.5 + hotel]) if pick.random() < 0.4 / (n + 1) else None
            weather.append((hotel, day, temperature, *place))
    weather += [(1, " 2017-07-09 ", 1.0, *places[1]), (2, "2017-07-10", 2.0, 10.0, -179.9), (2, "2017-07-10", 3.0, 11.0, 0.0)]
    stays = [(hotel, day) for hotel in [*places, 500] for day in [*days, "2017-07-09", "2017-07-10", "2017-07-11"]]
    stays += [(1, "bad"), (None, days[0]), (1, days[0])]
    stays = spark.createDataFrame(stays, "hotel_id long, srch_ci string").repartition(3)
    readings = spark.createDataFrame(weather, WEATHER).repartition(3)
    found = nearest_weather.nearest_weather(stays, readings)
    _against_sql(found, nearest_weather.NEAREST_WEATHER_SQL, stays=stays, hotel_weather=readings)
    across = found.where("hotel_id = 2 and checkin_day = date'2017-07-09'").first()
    assert across.source_id == 1 and 20 < across.distance_km < 23  # over the date line
    assert nearest_weather.nearest_weather(stays, readings.limit(0)).where("source_id is not null").count() == 0
    assert nearest_weather.nearest_weather(stays.limit(0), readings).count() == 0
