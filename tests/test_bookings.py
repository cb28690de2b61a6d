"""Booking pace, channel credit, the star schema, guest erasure, segments and temperature reports."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.plans import bookings, jobs, star_schema, temperatures
from staycast.plans.guest_segments import MEASURES, guest_segments
from tests.conftest import duck
from tests.edge_rows import edge_stays, edge_weather
from tests.helpers import duck_bag, spark_bag

CASES = {
    "booking_pace": (jobs.booking_pace_job, bookings.BOOKING_PACE_SQL),
    "channel_attribution": (jobs.channel_attribution_job, bookings.CHANNEL_ATTRIBUTION_SQL),
    "star_schema": (jobs.star_schema_job, star_schema.STAR_SCHEMA_SQL),
    "temperature_demand": (jobs.temperature_demand_job, temperatures.TEMPERATURE_DEMAND_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, folder, spark, data_root):
    job, sql = CASES[name]
    df = job(spark, f"{data_root}/{folder}")
    got = spark_bag(df)
    assert got and got == duck_bag(duck(f"{data_root}/{folder}"), sql, df.columns)


def test_pace_follows_status_changes(spark):
    """Booked on 1 January, cancelled on the 20th, booked again on the 30th for two nights over a month end."""
    stays = edge_stays(spark, [(1, 5, "2017-01-31", "2017-02-02")])
    changes = [
        (1, 1, "booked", "2017-01-01 10:00:00"),
        (2, 1, "cancelled", "2017-01-20 10:00:00"),
        (3, 1, " BOOKED ", "2017-01-30 23:59:59"),
        (4, 1, "cancelled", "2017-02-30 00:00:00"),  # no real day, so it does not count
    ]
    status = spark.createDataFrame(changes, "change_id long, stay_id long, status string, changed_at string")
    pace = bookings.booking_pace(stays, status, (14, 7, 0)).collect()
    assert {(r.months, r.days_before): r.nights for r in pace} == {
        (1, 14): 1, (1, 7): 0, (1, 0): 1, (2, 14): 1, (2, 7): 0, (2, 0): 1,
    }


def test_path_ends_are_included(spark):
    """Records exactly 30 days before a booking share its credit, a second earlier they do not."""
    times = ["2017-03-01 12:00:00", "2017-03-01 11:59:59", "2017-03-31 12:00:00", "2017-03-31 12:00:01"]
    stays = edge_stays(spark, [(i, 1, None, None) for i in range(4)])
    when = F.element_at(F.array(*map(F.lit, times)), (F.col("id") + 1).cast("int"))
    stays = stays.withColumns({"date_time": when, "user_id": F.lit(9), "channel": F.col("id").cast("int")})
    status = spark.createDataFrame([(1, 2, "booked")], "change_id long, stay_id long, status string")
    got = {r.channel: (r.searches, r.bookings, r.credit) for r in bookings.channel_attribution(stays, status).collect()}
    assert got == {0: (1, 0, 0.5), 1: (1, 0, 0.0), 2: (1, 1, 0.5), 3: (1, 0, 0.0)}


@pytest.mark.parametrize("most_at_once", [0, 3, 1000])
def test_credit_of_busy_and_other_guests(most_at_once, spark, data_root):
    stays, status = (spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("stays", "stay_status"))
    df = bookings.channel_attribution(stays, status, most_at_once=most_at_once)
    assert spark_bag(df) == duck_bag(duck(f"{data_root}/sf0.001"), bookings.CHANNEL_ATTRIBUTION_SQL, df.columns)


def test_credit_reaches_the_month_after_next(spark):
    """A search on 31 January lies in the path of a booking on 2 March; both times are made up."""
    stays = edge_stays(spark, [(1, 1, None, None), (2, 1, None, None)])
    when = F.when(F.col("id") == 1, "2017-01-31 09:00:00").otherwise("2017-03-02 09:00:00")
    stays = stays.withColumns({"date_time": when, "user_id": F.lit(9), "channel": F.col("id").cast("int")})
    status = spark.createDataFrame([(1, 2, "booked")], "change_id long, stay_id long, status string")
    got = {(r.channel, r.months): r.credit for r in bookings.channel_attribution(stays, status).collect()}
    assert got == {(1, 1): 0.0, (1, 3): 0.5, (2, 3): 0.5}


def test_outlook_beats_a_flat_forecast(spark, data_root):
    weather = spark.read.parquet(f"{data_root}/sf0.01/hotel_weather.parquet")
    first, last = jobs.OUTLOOK
    rows = temperatures.temperature_outlook(weather, first, last).toPandas()
    assert np.isfinite(rows.forecast).all() and (rows.groupby("id").size() == 92).all()
    earlier = weather.where(F.col("wthr_date") < first)
    flat = temperatures._hotel_days(earlier).groupBy("id").agg(F.avg("temperature").alias("flat")).toPandas()
    both = rows.merge(flat, on="id").dropna()
    error = (both.forecast - both.temperature).abs().sum() / (both.flat - both.temperature).abs().sum()
    assert error < 0.9
    unseen = temperatures.temperature_outlook(earlier, first, last).toPandas()
    assert unseen.temperature.isna().all()
    assert np.allclose(unseen.sort_values(["id", "day"]).forecast, rows.sort_values(["id", "day"]).forecast)


def test_outlook_nears_the_closest_days(spark):
    weather = edge_weather(spark, [(1, "2016-12-31", 2.0), (1, "2016-07-01", 20.0), (2, "2017-06-01", 5.0)])
    rows = temperatures.temperature_outlook(weather, "2017-01-01", "2017-01-01").collect()
    assert [(r.id, r.day, r.temperature) for r in rows] == [(1, dt.date(2017, 1, 1), None)]
    assert rows[0].forecast == pytest.approx(2.0, abs=0.01)


def test_segments_are_compact(spark, data_root):
    booked = jobs._booked(spark, f"{data_root}/sf0.01")
    guests = guest_segments(booked).toPandas()
    assert guests.user_id.is_unique and set(guests.segment) == {1, 2, 3, 4, 5}
    at = guests[list(MEASURES)].astype(float)
    at["stays"] = np.log(at.stays)
    at = ((at - at.mean()) / at.std(ddof=0)).to_numpy()
    own = guests.segment.to_numpy() - 1
    centres = np.stack([at[own == s].mean(axis=0) for s in range(5)])
    apart = ((at[:, None] - centres) ** 2).sum(axis=2)
    misplaced = apart[np.arange(len(at)), own] > apart.min(axis=1) + 1e-9
    assert misplaced.mean() <= 0.001

    random = np.random.default_rng(1)
    found = apart.min(axis=1).sum()
    for _ in range(40):  # plain k-means from random guests
        c = at[random.choice(len(at), 5, replace=False)]
        for _ in range(60):
            near = ((at[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)
            c = np.stack([at[near == s].mean(axis=0) if (near == s).any() else c[s] for s in range(5)])
        assert found <= 1.05 * ((at[:, None] - c) ** 2).sum(axis=2).min(axis=1).sum()


def test_segments_of_no_guests_and_of_equal_ones(spark):
    same = edge_stays(spark, [(1, 1, "2017-01-01", "2017-01-03"), (2, 2, "2017-02-01", "2017-02-03")])
    same = same.withColumns({"srch_adults_cnt": F.lit(2), "srch_children_cnt": F.lit(0), "is_package": F.lit(0)})
    assert {r.segment for r in guest_segments(same.withColumn("user_id", F.col("id"))).collect()} == {1}
    assert guest_segments(same.where("false")).collect() == []
