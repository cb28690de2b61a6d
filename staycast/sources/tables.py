"""The hotel tables and where jobs put their own files.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers project nothing themselves: Catalyst prunes the columns each job uses
down to the Parquet scan.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

STAYS = "stays"
STAYS_REDELIVERY = "stays_redelivery"
STAY_STATUS = "stay_status"
WEATHER = "hotel_weather"

# The 20 stays columns in source order.
STAY_COLUMNS = (
    "id",
    "date_time",
    "site_name",
    "posa_continent",
    "user_location_country",
    "user_location_region",
    "user_location_city",
    "orig_destination_distance",
    "user_id",
    "is_mobile",
    "is_package",
    "channel",
    "srch_ci",
    "srch_co",
    "srch_adults_cnt",
    "srch_children_cnt",
    "srch_rm_cnt",
    "srch_destination_id",
    "srch_destination_type_id",
    "hotel_id",
)

# The 14 hotel_weather columns in source order.
WEATHER_COLUMNS = (
    "address",
    "avg_tmpr_c",
    "avg_tmpr_f",
    "city",
    "country",
    "geoHash",
    "id",
    "latitude",
    "longitude",
    "name",
    "wthr_date",
    "year",
    "month",
    "day",
)


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def read_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, STAYS)


def read_redelivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, STAYS_REDELIVERY)


def read_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, WEATHER)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    Jobs that must leave files behind without being given a folder put them
    here, because every executor can reach it. Without that setting a local
    session uses its warehouse folder; a cluster has none that is sure to be
    shared, so there it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = base or spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([base.rstrip("/"), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a shared folder when the session has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark, "staycast", "checkpoints"))


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)
