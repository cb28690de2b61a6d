"""Small hand-built stays and readings with worked expected results.

The rows are made up for the tests. Each row has a purpose: endpoint
readings, a mid-stay spike the endpoint reports must ignore, duplicate
readings on one day, NULL temperatures, an all-NULL month, reversed, NULL and
malformed dates, a NULL hotel and a year boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.sources.tables import STAY_COLUMNS

STAY_SCHEMA = (
    "id bigint, date_time string, site_name int, posa_continent int, "
    "user_location_country int, user_location_region int, user_location_city int, "
    "orig_destination_distance double, user_id bigint, is_mobile int, is_package int, "
    "channel int, srch_ci string, srch_co string, srch_adults_cnt int, "
    "srch_children_cnt int, srch_rm_cnt int, srch_destination_id int, "
    "srch_destination_type_id int, hotel_id bigint"
)

WEATHER_SCHEMA = (
    "address string, avg_tmpr_c double, avg_tmpr_f double, city string, country string, "
    "geoHash string, id bigint, latitude double, longitude double, name string, "
    "wthr_date string, year int, month int, day int"
)

# (hotel id, wthr_date, avg_tmpr_c)
READINGS = [
    (1, "2017-01-01", 10.0),  # endpoint
    (1, "2017-01-05", 31.0),  # mid-stay spike
    (1, "2017-01-08", 12.0),  # end of a 7-night stay
    (1, "2017-01-09", 4.0),  # endpoint
    (1, "2017-01-20", 10.0),  # endpoint
    (1, "2017-02-01", -2.0),  # only reading of its month
    (2, "2017-01-01", 1.0),  # duplicate date
    (2, "2017-01-01", 3.0),  # duplicate date
    (2, "2017-01-10", 8.0),  # endpoint
    (3, "2017-01-01", None),  # NULL at an endpoint
    (3, "2017-01-10", 5.0),  # endpoint
    (3, "2017-02-01", None),  # all-NULL month
    (4, "2018-01-01", 7.0),  # hotel without stays
]

# (id, hotel_id, srch_ci, srch_co)
STAYS = [
    (1, 1, "2017-01-01", "2017-01-09"),  # 8 nights, cooling
    (2, 1, "2017-01-01", "2017-01-08"),  # exactly 7 nights
    (3, 1, "2017-01-09", "2017-01-20"),  # warming; same gap as stay 1
    (4, 1, "2017-01-01", "2017-01-20"),  # equal temperatures
    (5, 1, "2017-01-20", "2017-03-01"),  # skips February; no check-out reading
    (6, 2, "2017-01-01", "2017-01-10"),  # three matches give two rows
    (7, 2, "2017-01-01", "2017-01-15"),  # both matches on the check-in day
    (8, 3, "2017-01-01", "2017-01-10"),  # one NULL temperature
    (9, 9, "2016-12-30", "2017-01-02"),  # year boundary; hotel without readings
    (10, 1, None, "2017-02-01"),  # no visit at all
    (11, 3, "2017-02-01", None),  # check-in visit only
    (12, 2, "2017-03-02", "2017-02-27"),  # reversed dates
    (13, None, "2017-01-03", "2018-01-03"),  # NULL hotel; same month another year
    (14, 1, "bad", "2017-01-09"),  # malformed date must not raise
]


def weather_rows(readings=READINGS) -> list[tuple]:
    rows = []
    for hotel, date, temp in readings:
        y, m, d = (int(p) for p in date.split("-"))
        fahrenheit = None if temp is None else temp * 1.8 + 32
        rows.append(
            (f"A{hotel}", temp, fahrenheit, None, None, None, hotel, None, None, None, date, y, m, d)
        )
    return rows


def stay_rows(stays=STAYS) -> list[tuple]:
    rows = []
    for sid, hotel, ci, co in stays:
        values = dict.fromkeys(STAY_COLUMNS)
        values.update(id=sid, hotel_id=hotel, srch_ci=ci, srch_co=co, user_id=sid)
        rows.append(tuple(values[c] for c in STAY_COLUMNS))
    return rows


def edge_weather(spark: SparkSession, readings=READINGS) -> DataFrame:
    return spark.createDataFrame(weather_rows(readings), WEATHER_SCHEMA)


def edge_stays(spark: SparkSession, stays=STAYS) -> DataFrame:
    return spark.createDataFrame(stay_rows(stays), STAY_SCHEMA)
