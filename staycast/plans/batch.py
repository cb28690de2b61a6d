"""The scheduled batch job: load, report, join, export.

``batch_run`` loads both sources into catalog tables, computes the three
reports and the wide table, and exports all four as Parquet. Every step
either overwrites its target or, for the wide table, creates it only when
absent (``refresh_wide=True`` overwrites it too), so a rerun after a stop at any point leaves exactly what one clean
run leaves: nothing is appended, and a folder or table written halfway is
overwritten as a whole.

Layout under the output folder ``out``::

    out/tables/<namespace>/stays           raw stays table (external)
    out/tables/<namespace>/hotel_weather   raw weather table (external)
    out/top_monthly_range                  report folders, overwritten per run
    out/busiest_per_month
    out/extended_stay_weather
    out/tables/<namespace>/joined_data     the wide table (external)
    out/stay_weather_wide                  rows of joined_data

The wide table is stored apart from its export, so that nothing that happens to
the exported folder changes the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staycast.plans.stay_reports import busiest_per_month
from staycast.plans.stay_weather import extended_stay_weather, stay_weather_wide
from staycast.plans.weather_reports import top_monthly_range
from staycast.sources.io import (
    copy_table,
    create_table_if_absent,
    ensure_namespace,
    export_parquet,
    replace_table,
    scan_parquet,
    scan_source,
)

STAYS_TABLE = "stays"
WEATHER_TABLE = "hotel_weather"
WIDE_TABLE = "joined_data"
# The wide table repeats every stay per reading; zstd stores it in about half
# the bytes of Spark's default codec at the same encoding cost.
WIDE_COMPRESSION = "zstd"
DATASETS = (
    "stays",
    "hotel_weather",
    "top_monthly_range",
    "busiest_per_month",
    "extended_stay_weather",
    "stay_weather_wide",
)


@dataclass(frozen=True)
class Layout:
    """Where one namespace's tables and exports live."""

    namespace: str
    out: str

    def table(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/tables/{self.namespace.lower()}/{name.lower()}"

    def export(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/{name}"


def ingest_stays(
    spark: SparkSession,
    source: str,
    layout: Layout,
    fmt: str = "parquet",
    table_format: str = "parquet",
) -> DataFrame:
    """Load the stays source files, with their own schema, as table ``stays``.

    Earlier rows and schema are replaced; every source row is stored unchanged.
    """
    ensure_namespace(spark, layout.namespace)
    return replace_table(
        scan_source(spark, source, fmt),
        layout.namespace,
        STAYS_TABLE,
        layout.table(STAYS_TABLE),
        table_format,
    )


def ingest_hotel_weather(
    spark: SparkSession, source: str, layout: Layout, table_format: str = "parquet"
) -> DataFrame:
    """Load the weather Parquet source, directory partitions included, as ``hotel_weather``."""
    ensure_namespace(spark, layout.namespace)
    return replace_table(
        scan_parquet(spark, source),
        layout.namespace,
        WEATHER_TABLE,
        layout.table(WEATHER_TABLE),
        table_format,
    )


def refresh_wide_table(
    stays: DataFrame, weather: DataFrame, layout: Layout, table_format: str = "parquet"
) -> DataFrame:
    """Rebuild ``joined_data`` and its export from the current input on every run."""
    spark = stays.sparkSession
    ensure_namespace(spark, layout.namespace)
    replace_table(
        stay_weather_wide(stays, weather),
        layout.namespace,
        WIDE_TABLE,
        layout.table(WIDE_TABLE),
        table_format,
        compression=WIDE_COMPRESSION,
    )
    copy_table(spark, layout.namespace, WIDE_TABLE, layout.export("stay_weather_wide"))
    return spark.read.parquet(layout.export("stay_weather_wide"))


def batch_run(
    spark: SparkSession,
    stays_source: str,
    weather_source: str,
    layout: Layout,
    *,
    stays_format: str = "parquet",
    table_format: str = "parquet",
    refresh_wide: bool = False,
    k: int = 10,
    longer_than: int = 7,
) -> DataFrame:
    """Run the whole job and return ``(dataset, rows)`` for each dataset it leaves.

    Steps, in order: create the namespace if absent; replace both raw tables
    (rows and schema); export the top temperature ranges, the monthly visit
    ranking and the long-stay endpoint weather, overwriting their folders;
    create ``joined_data`` from the wide join only if it is absent, or with
    ``refresh_wide`` replace it; export the rows ``joined_data`` holds.
    ``table_format`` is the format of all three tables; exports are Parquet.
    """
    stays = ingest_stays(spark, stays_source, layout, stays_format, table_format)
    weather = ingest_hotel_weather(spark, weather_source, layout, table_format)

    export_parquet(top_monthly_range(weather, k), layout.export("top_monthly_range"))
    export_parquet(busiest_per_month(stays, k), layout.export("busiest_per_month"))
    export_parquet(
        extended_stay_weather(stays, weather, longer_than), layout.export("extended_stay_weather")
    )
    if refresh_wide:
        refresh_wide_table(stays, weather, layout, table_format)
    else:
        export_wide_table(stays, weather, layout, table_format)
    return dataset_counts(spark, layout)


def export_wide_table(
    stays: DataFrame, weather: DataFrame, layout: Layout, table_format: str = "parquet"
) -> DataFrame:
    """Create ``joined_data`` from the wide join only if absent, then export the rows it holds.

    Table and export are separate folders: every run overwrites the export, and
    nothing that happens to the export changes the table.
    """
    spark = stays.sparkSession
    ensure_namespace(spark, layout.namespace)
    # Building the join counts the rows of every hotel, so it is built only when needed.
    if not spark.catalog.tableExists(f"{layout.namespace}.{WIDE_TABLE}"):
        create_table_if_absent(
            stay_weather_wide(stays, weather),
            layout.namespace,
            WIDE_TABLE,
            layout.table(WIDE_TABLE),
            table_format,
            compression=WIDE_COMPRESSION,
        )
    copy_table(spark, layout.namespace, WIDE_TABLE, layout.export("stay_weather_wide"))
    return spark.read.parquet(layout.export("stay_weather_wide"))


def dataset_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """``(dataset, rows)`` for the two raw tables and the four export folders.

    Counts of Parquet data come from file footers, so this reads no rows.
    """
    counts = [
        (STAYS_TABLE, spark.table(f"`{layout.namespace}`.`{STAYS_TABLE}`").count()),
        (WEATHER_TABLE, spark.table(f"`{layout.namespace}`.`{WEATHER_TABLE}`").count()),
    ]
    for name in DATASETS[2:]:
        counts.append((name, spark.read.parquet(layout.export(name)).count()))
    return spark.createDataFrame(counts, "dataset string, rows bigint")
