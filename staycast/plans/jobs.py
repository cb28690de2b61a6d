"""Runnable jobs: each takes a Spark session and a source folder.

A source folder holds ``stays.parquet``, ``stays_redelivery.parquet``,
``stay_status.parquet`` and ``hotel_weather.parquet``. Jobs that must leave tables or folders behind put
them in a new folder under the cluster's shared ``spark.checkpoint.dir`` and
a namespace of their own, so runs never see each other's output. Each job
returns a DataFrame of its result; those that export read their rows back
from what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.visits import visits_per_hotel_month
from staycast.operators.dedup import greatest_per_key
from staycast.plans import (
    booked_stays,
    bookings,
    erasure,
    guest_overlap,
    guest_segments,
    nearest_weather,
    star_schema,
    stay_reports,
    stay_weather,
    temperatures,
    weather_reports,
)
from staycast.plans.batch import (
    Layout,
    batch_run,
    export_wide_table,
    ingest_hotel_weather,
    ingest_stays,
    refresh_wide_table,
)
from staycast.sources.io import (
    ensure_namespace,
    export_parquet,
    point_table,
    replace_table,
    spare_folder,
)
from staycast.sources import versions
from staycast.sources.tables import (
    STAY_STATUS,
    STAYS,
    WEATHER,
    fresh_dir,
    read_redelivery,
    read_stays,
    read_table,
    read_weather,
    table_path,
)


def new_layout(spark: SparkSession, job: str) -> Layout:
    """A fresh namespace and output folder for one run of ``job``."""
    return Layout(namespace=f"staycast_{uuid.uuid4().hex[:12]}", out=fresh_dir(spark, "staycast", job))


def _export(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    folder = fresh_dir(spark, "staycast", job)
    export_parquet(df, folder)
    return spark.read.parquet(folder)


# Reports over the weather table.


def top_monthly_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    report = weather_reports.top_monthly_range(read_weather(spark, source_dir))
    return _export(report, spark, "top_monthly_range")


def top_range_each_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_reports.top_range_each_month(read_weather(spark, source_dir))


def hotel_month_temperature_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_reports.hotel_month_temperature_stats(read_weather(spark, source_dir))


def daily_temperature_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_reports.daily_temperature_change(read_weather(spark, source_dir))


def repeated_weather_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_reports.repeated_weather_readings(read_weather(spark, source_dir))


def weather_series_filled_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_reports.weather_series_filled(read_weather(spark, source_dir))


def weather_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean and quarantined readings to two tables; return the quarantined."""
    clean, quarantined = weather_reports.weather_quality(read_weather(spark, source_dir))
    layout = new_layout(spark, "weather_quality")
    ensure_namespace(spark, layout.namespace)
    replace_table(clean, layout.namespace, "hotel_weather_clean", layout.table("clean"))
    return replace_table(
        quarantined, layout.namespace, "hotel_weather_quarantine", layout.table("quarantine")
    )


# The season after the first weather period.
OUTLOOK = ("2017-07-01", "2017-09-30")


def temperature_outlook_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return temperatures.temperature_outlook(read_weather(spark, source_dir), *OUTLOOK)


# Reports over the stays table.


def visits_per_hotel_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits_per_hotel_month(read_stays(spark, source_dir))


def busiest_per_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    report = stay_reports.busiest_per_month(read_stays(spark, source_dir))
    return _export(report, spark, "busiest_per_month")


def top_hotels_by_visits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_reports.top_hotels_by_visits(read_stays(spark, source_dir))


def month_crossing_stays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_reports.month_crossing_stays(read_stays(spark, source_dir))


def long_stays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_reports.long_stays(read_stays(spark, source_dir))


def repeated_stay_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_reports.repeated_stay_ids(read_stays(spark, source_dir))


def hotel_month_distinct_guests_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_reports.hotel_month_distinct_guests_approx(read_stays(spark, source_dir))


def stays_distinct_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_reports.stays_distinct(read_stays(spark, source_dir))


def stay_date_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean and quarantined stays to two tables; return the quarantined."""
    clean, quarantined = stay_reports.stay_date_quality(read_stays(spark, source_dir))
    layout = new_layout(spark, "stay_date_quality")
    ensure_namespace(spark, layout.namespace)
    replace_table(clean, layout.namespace, "stays_clean", layout.table("clean"))
    return replace_table(
        quarantined, layout.namespace, "stays_quarantine", layout.table("quarantine")
    )


def merge_delivery(spark: SparkSession, namespace: str, delivery: DataFrame, path: str) -> DataFrame:
    """Merge ``delivery`` into table ``namespace.stays`` by id and return the table.

    A merge that stops leaves the table as it was.
    """
    merged = stay_reports.stays_upsert_latest(spark.table(f"`{namespace}`.`{STAYS}`"), delivery)
    return replace_table(merged, namespace, STAYS, path)


def stays_upsert_latest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the stays as a table, merge the redelivery into it, return the table."""
    layout = new_layout(spark, "stays_upsert_latest")
    ingest_stays(spark, table_path(source_dir, STAYS), layout)
    return merge_delivery(
        spark, layout.namespace, read_redelivery(spark, source_dir), layout.table(STAYS)
    )


def take_delivery(
    spark: SparkSession, delivery: DataFrame, weather: DataFrame, layout: Layout
) -> DataFrame:
    """Take a later delivery into table ``stays`` and return the visit counts it changed.

    Rows that fail a date or key check go to table ``stays_quarantine`` with their
    reason; the rest are merged by id. Both stay reports are rebuilt over the merged
    rows. The table is pointed at them last, so a run that stops can simply be
    repeated, and taking the same delivery again changes nothing. Columns:
    ``hotel_id, years, months, visits_before, visits_after``.
    """
    clean, quarantined = stay_reports.stay_date_quality(delivery)
    replace_table(quarantined, layout.namespace, "stays_quarantine", layout.table("stays_quarantine"))
    current = spark.table(f"`{layout.namespace}`.`{STAYS}`")
    folder = spare_folder(spark, layout.namespace, [STAYS], layout.table(STAYS))
    stay_reports.stays_upsert_latest(current, clean).write.mode("overwrite").parquet(folder)
    merged = spark.read.parquet(folder)

    month = ["hotel_id", "years", "months"]
    before = visits_per_hotel_month(greatest_per_key(current, "id", "date_time"))
    counts = before.select(*month, F.col("visits").alias("before"), F.lit(0).alias("after")).unionByName(
        visits_per_hotel_month(merged).select(*month, F.lit(0).alias("before"), F.col("visits").alias("after"))
    )
    changes = counts.groupBy(*month).agg(
        F.sum("before").alias("visits_before"), F.sum("after").alias("visits_after")
    )
    export_parquet(changes.where("visits_before <> visits_after"), layout.export("visit_changes"))
    _export_stay_reports(merged, weather, layout)
    point_table(spark, layout.namespace, STAYS, folder)
    return spark.read.parquet(layout.export("visit_changes"))


def _export_stay_reports(stays: DataFrame, weather: DataFrame, layout: Layout) -> None:
    export_parquet(stay_reports.busiest_per_month(stays), layout.export("busiest_per_month"))
    export_parquet(
        stay_weather.extended_stay_weather(stays, weather), layout.export("extended_stay_weather")
    )


def delivery_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the stays as a table, then take the redelivery into it."""
    layout = new_layout(spark, "delivery_run")
    ingest_stays(spark, table_path(source_dir, STAYS), layout)
    return take_delivery(
        spark, read_redelivery(spark, source_dir), read_weather(spark, source_dir), layout
    )


def versioned_stays_run(
    stays: DataFrame, delivery: DataFrame, namespace: str, path: str, keep: int = 3
) -> DataFrame:
    """Store the stays as a versioned table, merge a delivery into it, then take the merge back.

    The table ends as it was before the delivery; the merged rows stay readable as the
    version before. Returns what the merge changed: ``id``, ``change`` (``inserted`` or
    ``updated``) and ``changed_columns``. All three versions must be kept for that.
    """
    if keep < 3:
        raise ValueError("keep at least 3 versions")
    spark = stays.sparkSession
    ensure_namespace(spark, namespace)
    first = versions.write_version(greatest_per_key(stays, "id", "date_time"), namespace, STAYS, path, keep)
    before = versions.read_version(spark, namespace, STAYS, first)
    newer = greatest_per_key(delivery.select(*stays.columns), "id", "date_time")
    merged = before.join(newer, "id", "left_anti").select(*stays.columns).unionByName(newer)
    second = versions.write_version(merged, namespace, STAYS, path, keep)
    changes = versions.changed_rows(before, versions.read_version(spark, namespace, STAYS, second), "id")
    versions.write_version(before, namespace, STAYS, path, keep)
    return changes


def versioned_stays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = new_layout(spark, "versioned_stays_run")
    return versioned_stays_run(
        read_stays(spark, source_dir), read_redelivery(spark, source_dir), layout.namespace, layout.table(STAYS)
    )


def visits_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_reports.visits_forecast(read_stays(spark, source_dir))


def also_visited_hotels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return guest_overlap.also_visited_hotels(read_stays(spark, source_dir))


# Reports over booked stays alone.


def _booked(spark: SparkSession, source_dir: str) -> DataFrame:
    return booked_stays.booked_stays(
        read_stays(spark, source_dir), read_table(spark, source_dir, STAY_STATUS)
    )


def booked_stays_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the booked stays as a table, export both stay reports over them, return the ranking."""
    layout = new_layout(spark, "booked_stays_run")
    ensure_namespace(spark, layout.namespace)
    booked = replace_table(
        _booked(spark, source_dir), layout.namespace, "booked_stays", layout.table("booked_stays")
    )
    _export_stay_reports(booked, read_weather(spark, source_dir), layout)
    return spark.read.parquet(layout.export("busiest_per_month"))


def hotel_night_occupancy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return booked_stays.hotel_night_occupancy(
        _booked(spark, source_dir), read_weather(spark, source_dir)
    )


def guest_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return booked_stays.guest_trips(_booked(spark, source_dir))


def guest_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return guest_segments.guest_segments(_booked(spark, source_dir))


def temperature_demand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return temperatures.temperature_demand(_booked(spark, source_dir), read_weather(spark, source_dir))


# Reports over bookings and the searches before them.


def booking_pace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.booking_pace(read_stays(spark, source_dir), read_table(spark, source_dir, STAY_STATUS))


def channel_attribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.channel_attribution(read_stays(spark, source_dir), read_table(spark, source_dir, STAY_STATUS))


# Reports over stays and weather together.


def stay_endpoint_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_weather.stay_endpoint_readings(
        read_stays(spark, source_dir), read_weather(spark, source_dir)
    )


def extended_stay_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    report = stay_weather.extended_stay_weather(
        read_stays(spark, source_dir), read_weather(spark, source_dir)
    )
    return _export(report, spark, "extended_stay_weather")


def stay_weather_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_weather.stay_weather_trend(
        read_stays(spark, source_dir), read_weather(spark, source_dir)
    )


def stay_mean_temperature_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_weather.stay_mean_temperature(
        read_stays(spark, source_dir), read_weather(spark, source_dir)
    )


def nearest_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nearest_weather.nearest_weather(read_stays(spark, source_dir), read_weather(spark, source_dir))


def hotel_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_weather.hotel_coverage(read_stays(spark, source_dir), read_weather(spark, source_dir))


def hotel_month_visits_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_weather.hotel_month_visits_weather(
        read_stays(spark, source_dir), read_weather(spark, source_dir)
    )


# The first week of the second weather period.
WIDE_WINDOW = ("2017-07-01", "2017-07-07")


def stay_weather_wide_window_job(spark: SparkSession, source_dir: str) -> DataFrame:
    first, last = WIDE_WINDOW
    return stay_weather.stay_weather_wide_window(
        read_stays(spark, source_dir), read_weather(spark, source_dir), first, last
    )


def stay_weather_wide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the wide join as ``joined_data`` if absent and export its rows."""
    layout = new_layout(spark, "stay_weather_wide")
    return export_wide_table(read_stays(spark, source_dir), read_weather(spark, source_dir), layout)


def stay_weather_wide_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = new_layout(spark, "stay_weather_wide_refresh")
    return refresh_wide_table(read_stays(spark, source_dir), read_weather(spark, source_dir), layout)


def star_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = new_layout(spark, "star_schema_run")
    return star_schema.star_schema_run(read_stays(spark, source_dir), read_weather(spark, source_dir), layout)


# Loads and the scheduled job.


def ingest_stays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_stays(spark, table_path(source_dir, STAYS), new_layout(spark, "ingest_stays"))


def ingest_hotel_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_hotel_weather(
        spark, table_path(source_dir, WEATHER), new_layout(spark, "ingest_hotel_weather")
    )


def batch_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_run(
        spark,
        table_path(source_dir, STAYS),
        table_path(source_dir, WEATHER),
        new_layout(spark, "batch_run"),
    )


def batch_rerun_same_input_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the job, then run it again in the same namespace and folder."""
    layout = new_layout(spark, "batch_rerun_same_input")
    stays = table_path(source_dir, STAYS)
    weather = table_path(source_dir, WEATHER)
    batch_run(spark, stays, weather, layout)
    return batch_run(spark, stays, weather, layout)


#: Guests without a record since this day are removed.
ACTIVE_SINCE = "2017-01-01"


def erase_inactive_guests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the scheduled job, then remove inactive guests from all it left."""
    layout = new_layout(spark, "erase_inactive_guests")
    batch_run(spark, table_path(source_dir, STAYS), table_path(source_dir, WEATHER), layout)
    return erasure.erase_inactive_guests(spark, layout, ACTIVE_SINCE)
