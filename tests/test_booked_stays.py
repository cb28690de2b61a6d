"""Booked-stay reports, the delivery run, the forecast and the filled weather series."""

from __future__ import annotations

import datetime as dt

import pytest

from staycast.functions.visits import visits_per_hotel_month
from staycast.plans import jobs, stay_reports, weather_reports
from staycast.plans.batch import ingest_stays
from staycast.sources.tables import read_redelivery, read_stays, table_path
from tests.helpers import spark_bag


def test_filled_days_lie_on_the_line(spark):
    readings = [(1, "2017-01-01", 4.0), (1, "2017-01-05", 8.0), (1, "2017-01-03", float("nan")), (2, "2017-01-01", None)]
    weather = spark.createDataFrame(readings, "id long, wthr_date string, avg_tmpr_c double")
    rows = weather_reports.weather_series_filled(weather).orderBy("day").collect()
    assert [(r.day.day, r.temperature, r.measured, r.gap_days) for r in rows] == [
        (1, 4.0, True, 0),
        (2, 5.0, False, 4),
        (3, 6.0, False, 4),
        (4, 7.0, False, 4),
        (5, 8.0, True, 0),
    ]


def test_forecast_beats_the_flat_mean_and_ignores_later_visits(spark, data_root):
    stays = read_stays(spark, f"{data_root}/sf0.01")
    rows = stay_reports.visits_forecast(stays).collect()
    counts = [r for r in visits_per_hotel_month(stays).collect() if (r.years, r.months) < (2017, 7)]
    months = len({(r.years, r.months) for r in counts})
    past: dict[int, int] = {}
    for r in counts:
        past[r.hotel_id] = past.get(r.hotel_id, 0) + r.visits
    assert len(rows) == 3 * len([h for h in past if h is not None])
    assert all(r.forecast >= 0 for r in rows)
    flat = sum(abs(past[r.hotel_id] / months - r.visits) for r in rows)
    assert sum(abs(r.forecast - r.visits) for r in rows) < flat
    # Later stays do not change what was expected.
    later = stays.where("trim(srch_ci) >= '2017-07' AND trim(srch_co) >= '2017-07'")
    twice = stay_reports.visits_forecast(stays.unionByName(later)).collect()
    assert {(r.hotel_id, r.months): r.forecast for r in twice} == pytest.approx(
        {(r.hotel_id, r.months): r.forecast for r in rows}
    )
    assert stay_reports.visits_forecast(stays.limit(0)).count() == 0


def test_merge_repeated_changes_nothing(spark, data_root):
    source = f"{data_root}/odd"
    layout = jobs.new_layout(spark, "merge_test")
    ingest_stays(spark, table_path(source, "stays"), layout)
    delivery = read_redelivery(spark, source)
    expected = spark_bag(stay_reports.stays_upsert_latest(read_stays(spark, source), delivery))
    for _ in range(2):
        merged = jobs.merge_delivery(spark, layout.namespace, delivery, layout.table("merged"))
        assert spark_bag(merged) == expected
