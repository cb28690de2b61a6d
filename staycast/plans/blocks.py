"""The building blocks of the reports, each run over the hotel tables.

Every function takes a Spark session and a source folder (``stays.parquet``,
``stays_redelivery.parquet``, ``hotel_weather.parquet``) and returns one
building block applied to the whole tables: a projection, filter, join,
aggregation, window, sort, union or scalar function the reports are made of.
They let each block be checked on its own against its SQL statement below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.dates import is_longer_than, nights, parse_day
from staycast.functions.visits import visits_per_hotel_month
from staycast.operators.topk import rank_by_count
from staycast.plans.batch import ingest_stays
from staycast.plans.jobs import new_layout
from staycast.plans.sql import day_sql
from staycast.plans.stay_reports import VISITS_PER_HOTEL_MONTH_SQL
from staycast.plans.weather_reports import temperature_range
from staycast.sources.io import (
    create_table_if_absent,
    ensure_namespace,
    export_parquet,
    scan_parquet,
    scan_table,
)
from staycast.sources.tables import (
    STAYS,
    WEATHER,
    ensure_checkpoint_dir,
    fresh_dir,
    read_redelivery,
    read_stays,
    read_weather,
    table_path,
)

# Sources, tables and sinks.


def scan_parquet_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stays Parquet dataset as read, schema from its files."""
    return scan_parquet(spark, table_path(source_dir, STAYS))


SCAN_PARQUET_SQL = "SELECT * FROM stays"


def scan_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the stays as a table, then read it back by an upper-case name."""
    layout = new_layout(spark, "scan_table")
    ingest_stays(spark, table_path(source_dir, STAYS), layout)
    return scan_table(spark, f"{layout.namespace}.STAYS")


SCAN_TABLE_SQL = "SELECT * FROM stays"


def table_create_if_absent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a weather table, then try again with the warm days only: the first rows stay."""
    layout = new_layout(spark, "table_create_if_absent")
    ensure_namespace(spark, layout.namespace)
    weather = read_weather(spark, source_dir)
    create_table_if_absent(weather, layout.namespace, WEATHER, layout.table(WEATHER))
    return create_table_if_absent(
        weather.where("avg_tmpr_c > 15"), layout.namespace, WEATHER, layout.table(WEATHER)
    )


TABLE_CREATE_IF_ABSENT_SQL = "SELECT * FROM hotel_weather"


def sink_parquet_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the warm days, then all weather, to one folder; the second write replaces the first."""
    folder = fresh_dir(spark, "staycast", "sink_parquet")
    weather = read_weather(spark, source_dir)
    export_parquet(weather.where("avg_tmpr_c > 15"), folder)
    export_parquet(weather, folder)
    return spark.read.parquet(folder)


SINK_PARQUET_SQL = "SELECT * FROM hotel_weather"


# Projections and filters.


def project_rename_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The party and room counts of every stay under readable names."""
    return read_stays(spark, source_dir).select(
        F.col("id").alias("stay_id"),
        F.col("srch_rm_cnt").alias("rooms"),
        F.col("srch_adults_cnt").alias("adults"),
        F.col("srch_children_cnt").alias("children"),
    )


PROJECT_RENAME_SQL = """
SELECT id AS stay_id, srch_rm_cnt AS rooms, srch_adults_cnt AS adults,
       srch_children_cnt AS children
FROM stays
"""


def project_extend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stays column plus the nights between its valid dates."""
    return read_stays(spark, source_dir).select("*", nights("srch_ci", "srch_co").alias("nights"))


PROJECT_EXTEND_SQL = f"""
SELECT *, CAST({day_sql('srch_co')} - {day_sql('srch_ci')} AS INTEGER) AS nights FROM stays
"""


def filter_long_stay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays strictly longer than seven nights, columns unchanged."""
    return read_stays(spark, source_dir).where(is_longer_than("srch_ci", "srch_co", 7))


FILTER_LONG_STAY_SQL = f"""
SELECT * FROM stays WHERE {day_sql('srch_co')} - {day_sql('srch_ci')} > 7
"""


def filter_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays with both a stay id and a hotel."""
    return read_stays(spark, source_dir).where(
        F.col("id").isNotNull() & F.col("hotel_id").isNotNull()
    )


FILTER_NOT_NULL_SQL = "SELECT * FROM stays WHERE id IS NOT NULL AND hotel_id IS NOT NULL"


# Joins.


def join_inner_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stay with its hotel's mean temperature, for hotels that have one.

    Readings are reduced to one row per hotel first, so the result has at most one
    row per stay. Those rows are checkpointed: adaptive execution splits a hotel with
    many stays only when neither side of the join is an aggregation.
    """
    ensure_checkpoint_dir(spark)
    stays = read_stays(spark, source_dir).select(F.col("id").alias("b_id"), "hotel_id", "srch_ci")
    hotels = (
        read_weather(spark, source_dir)
        .where(F.col("avg_tmpr_c").isNotNull())
        .groupBy(F.col("id").alias("hotel_id"))
        .agg(F.avg("avg_tmpr_c").alias("hotel_temperature"))
        .checkpoint()
    )
    return stays.join(hotels, "hotel_id").select("b_id", "hotel_id", "srch_ci", "hotel_temperature")


JOIN_INNER_SQL = """
SELECT s.id AS b_id, s.hotel_id, s.srch_ci, w.hotel_temperature
FROM stays s JOIN (
  SELECT id, avg(avg_tmpr_c) AS hotel_temperature FROM hotel_weather
  WHERE avg_tmpr_c IS NOT NULL GROUP BY id
) w ON s.hotel_id = w.id
"""


def join_semi_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays whose hotel has at least one weather reading."""
    stays = read_stays(spark, source_dir)
    hotels = read_weather(spark, source_dir).select(F.col("id").alias("hotel_id"))
    return stays.join(hotels, "hotel_id", "left_semi").select(*stays.columns)


JOIN_SEMI_SQL = "SELECT * FROM stays WHERE hotel_id IN (SELECT id FROM hotel_weather)"


# Aggregations and windows.


def agg_min_max_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperature range per hotel and stored month, every group."""
    return temperature_range(read_weather(spark, source_dir))


AGG_MIN_MAX_SQL = """
SELECT id, month, year, max(avg_tmpr_c) - min(avg_tmpr_c) AS max_temp_diff
FROM hotel_weather GROUP BY id, month, year
"""


def window_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hotel ranked by visits within its month (1, 1, 3 on ties), without a cut.

    A month can hold every hotel, so the ranks are taken over its distinct visit
    counts instead of over its hotels.
    """
    counts = visits_per_hotel_month(read_stays(spark, source_dir))
    return rank_by_count(counts, "visits", ("years", "months")).select(
        "visits", "rankings", "hotel_id", "years", "months"
    )


WINDOW_RANK_SQL = f"""
WITH counts AS ({VISITS_PER_HOTEL_MONTH_SQL})
SELECT visits, CAST(rank() OVER (PARTITION BY years, months ORDER BY visits DESC) AS INTEGER)
       AS rankings, hotel_id, years, months
FROM counts
"""


def window_avg_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reading with the mean temperature of all its hotel's readings.

    The mean is an aggregation joined back rather than a window over the
    hotel, so a hotel with a large share of readings is combined map-side. The
    means are stored first, so that adaptive execution can split that hotel in
    the join too.
    """
    ensure_checkpoint_dir(spark)
    weather = read_weather(spark, source_dir).select("id", "wthr_date", "avg_tmpr_c")
    means = weather.groupBy("id").agg(F.avg("avg_tmpr_c").alias("hotel_mean")).checkpoint()
    return weather.join(means, "id")


WINDOW_AVG_SQL = """
SELECT id, wthr_date, avg_tmpr_c, avg(avg_tmpr_c) OVER (PARTITION BY id) AS hotel_mean
FROM hotel_weather
"""


def sort_multi_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings sorted by hotel, then date text, NULLs first (range-partitioned sort)."""
    return (
        read_weather(spark, source_dir)
        .select("id", "wthr_date", "avg_tmpr_c")
        .orderBy(F.asc_nulls_first("id"), F.asc_nulls_first("wthr_date"))
    )


SORT_MULTI_KEY_SQL = """
SELECT id, wthr_date, avg_tmpr_c FROM hotel_weather
ORDER BY id NULLS FIRST, wthr_date NULLS FIRST
"""


def union_all_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stays followed by the later delivery, repeats kept."""
    stays = read_stays(spark, source_dir)
    return stays.unionByName(read_redelivery(spark, source_dir).select(*stays.columns))


UNION_ALL_SQL = "SELECT * FROM stays UNION ALL SELECT * FROM stays_redelivery"


# Scalar functions.


def _dates(spark: SparkSession, source_dir: str, value, name: str) -> DataFrame:
    return read_stays(spark, source_dir).select("id", "srch_ci", "srch_co", value.alias(name))


def cast_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check-in text as a date; anything but a real day is NULL."""
    return _dates(spark, source_dir, parse_day("srch_ci"), "checkin_day")


def date_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar year of the check-in day."""
    return _dates(spark, source_dir, F.year(parse_day("srch_ci")), "checkin_year")


def date_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar month of the check-in day."""
    return _dates(spark, source_dir, F.month(parse_day("srch_ci")), "checkin_month")


def date_diff_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed whole days from check-in to check-out."""
    return _dates(spark, source_dir, nights("srch_ci", "srch_co"), "nights")


CAST_DATE_SQL = f"SELECT id, srch_ci, srch_co, {day_sql('srch_ci')} AS checkin_day FROM stays"
DATE_YEAR_SQL = (
    f"SELECT id, srch_ci, srch_co, CAST(year({day_sql('srch_ci')}) AS INTEGER) AS checkin_year "
    "FROM stays"
)
DATE_MONTH_SQL = (
    f"SELECT id, srch_ci, srch_co, CAST(month({day_sql('srch_ci')}) AS INTEGER) AS checkin_month "
    "FROM stays"
)
DATE_DIFF_DAYS_SQL = (
    f"SELECT id, srch_ci, srch_co, "
    f"CAST({day_sql('srch_co')} - {day_sql('srch_ci')} AS INTEGER) AS nights FROM stays"
)


def arithmetic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each Fahrenheit reading is from its Celsius value converted."""
    c, f = F.col("avg_tmpr_c"), F.col("avg_tmpr_f")
    return read_weather(spark, source_dir).select(
        "id", "wthr_date", c, f, (f + -(c * 1.8 + 32)).alias("fahrenheit_gap")
    )


ARITHMETIC_SQL = """
SELECT id, wthr_date, avg_tmpr_c, avg_tmpr_f, avg_tmpr_f + -(avg_tmpr_c * 1.8 + 32) AS fahrenheit_gap
FROM hotel_weather
"""
