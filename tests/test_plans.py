"""Physical plans have the shape the reports are designed for."""

from __future__ import annotations

import contextlib
import io as text_io
import re

import pytest

from staycast.functions.visits import visits_per_hotel_month
from staycast.operators.endpoints import endpoint_matches
from staycast.plans import stay_reports, stay_weather, weather_reports
from staycast.sources.tables import read_redelivery, read_stays, read_weather
from staycast.streaming import jobs as streams


def plan(df, mode: str = "formatted") -> str:
    out = text_io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return read_stays(spark, folder), read_weather(spark, folder), read_redelivery(spark, folder)


def all_reports(stays, weather, delivery):
    return {
        "top_monthly_range": weather_reports.top_monthly_range(weather),
        "top_range_each_month": weather_reports.top_range_each_month(weather),
        "hotel_month_temperature_stats": weather_reports.hotel_month_temperature_stats(weather),
        "daily_temperature_change": weather_reports.daily_temperature_change(weather),
        "repeated_weather_readings": weather_reports.repeated_weather_readings(weather),
        "weather_quality": weather_reports.weather_quality(weather)[1],
        "visits_per_hotel_month": visits_per_hotel_month(stays),
        "busiest_per_month": stay_reports.busiest_per_month(stays),
        "top_hotels_by_visits": stay_reports.top_hotels_by_visits(stays),
        "distinct_guests": stay_reports.hotel_month_distinct_guests_approx(stays),
        "stays_upsert_latest": stay_reports.stays_upsert_latest(stays, delivery),
        "stay_endpoint_readings": stay_weather.stay_endpoint_readings(stays, weather),
        "extended_stay_weather": stay_weather.extended_stay_weather(stays, weather),
        "stay_weather_trend": stay_weather.stay_weather_trend(stays, weather),
        "stay_mean_temperature": stay_weather.stay_mean_temperature(stays, weather),
        "stay_weather_wide": stay_weather.stay_weather_wide(stays, weather),
        "hotel_coverage": stay_weather.hotel_coverage(stays, weather),
        "hotel_month_visits_weather": stay_weather.hotel_month_visits_weather(stays, weather),
    }


def test_no_python_or_cartesian_steps(inputs):
    for name, df in all_reports(*inputs).items():
        text = plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "NestedLoopJoin"):
            assert bad not in text, f"{name} plans {bad}"


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


def test_scans_read_only_needed_columns(inputs):
    stays, weather, _ = inputs
    assert read_schemas(plan(weather_reports.top_monthly_range(weather))) == [
        "struct<avg_tmpr_c:double,id:bigint,year:int,month:int>"
    ]
    assert read_schemas(plan(visits_per_hotel_month(stays))) == [
        "struct<srch_ci:string,srch_co:string,hotel_id:bigint>"
    ]


def test_top_k_is_pushed_before_shuffles(inputs):
    stays, weather, _ = inputs
    assert "TakeOrderedAndProject" in plan(weather_reports.top_monthly_range(weather))
    ranked = plan(stay_reports.busiest_per_month(stays), "simple")
    assert re.search(r"WindowGroupLimit.*Partial", ranked)
    hotels = plan(stay_reports.top_hotels_by_visits(stays), "simple")
    # Over all hotels the greatest counts are a sort with a limit in every task.
    assert "TakeOrderedAndProject" in hotels


def test_aggregations_combine_map_side(inputs):
    stays, weather, delivery = inputs
    for df in (visits_per_hotel_month(stays), stay_reports.stays_upsert_latest(stays, delivery)):
        text = plan(df)
        assert "HashAggregate" in text or "ObjectHashAggregate" in text or "SortAggregate" in text
        assert re.search(r"partial_(count|max)", text)


def test_visit_dates_are_parsed_once(inputs):
    stays, _, _ = inputs
    text = plan(visits_per_hotel_month(stays), "simple")
    assert text.count("regexp_extract(srch_ci") == 1


def test_wide_join_is_keyed_on_hotel_and_bucket(inputs):
    stays, weather, _ = inputs
    text = plan(stay_weather.stay_weather_wide(stays, weather), "simple")
    # A streaming left outer sort-merge join on (hotel, bucket) plus an anti
    # join for readings without stays; never a buffering full outer join.
    assert re.search(r"SortMergeJoin \[hotel_id#\d+L, _skew_l_bucket#\d+\].*LeftOuter", text)
    assert "LeftAnti" in text
    assert "FullOuter" not in text
    assert re.search(r"hashpartitioning\(hotel_id#\d+L, _skew_l_bucket", text)


def test_wide_join_reuses_its_output_sized_partitioning(inputs):
    stays, weather, _ = inputs
    text = plan(stay_weather.stay_weather_wide(stays, weather), "simple")
    # Each side is shuffled once, by the explicit output-sized repartition;
    # the sort-merge join adds no exchange of its own on (hotel, bucket).
    keyed = re.findall(r"Exchange hashpartitioning\((?:hotel_)?id#\d+L, _skew_[lr]_bucket#\d+, \d+\), (\w+)", text)
    assert sorted(keyed) == ["REPARTITION_BY_NUM", "REPARTITION_BY_NUM"]


def test_stay_pool_is_split_by_range_segments(inputs):
    stays, weather, _ = inputs
    text = plan(stay_weather.extended_stay_weather(stays, weather), "simple")
    # The successor window runs per (range partition, stay) segment over
    # checkpointed rows, never per stay id alone.
    assert re.search(r"lead\(avg_tmpr_c[^\n]*windowspecdefinition\(_seq_part#\d+, b_id", text)
    assert "Scan ExistingRDD" in text


def test_large_fixed_tables_are_not_broadcast_by_streams(inputs):
    stays, weather, _ = inputs
    for most_rows, broadcast in ((weather.count(), True), (weather.count() - 1, False)):
        fixed = streams._unless_large(weather, most_rows)
        shown = plan(endpoint_matches(stays, fixed, "avg_tmpr_c"), "simple")
        assert ("BroadcastHashJoin" in shown) == broadcast
