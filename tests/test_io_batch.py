"""Sources, tables and the batch job: round trips, replacement, reruns."""

from __future__ import annotations

import os
import uuid
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from staycast.plans import stay_reports, stay_weather, weather_reports
from staycast.plans.batch import Layout, batch_run, refresh_wide_table
from staycast.sources import io
from staycast.sources.tables import read_stays, read_weather, table_path
from tests.edge_rows import edge_stays, edge_weather
from tests.helpers import spark_bag


def _layout(scratch: str) -> Layout:
    token = uuid.uuid4().hex[:10]
    return Layout(namespace=f"t_{token}", out=f"{scratch}/runs/{token}")


def test_avro_round_trip(spark, data_root, scratch):
    stays = read_stays(spark, f"{data_root}/odd")
    path = f"{scratch}/avro/{uuid.uuid4().hex}"
    io.write_avro(stays, path)
    back = io.scan_source(spark, path, "avro")
    assert back.columns == stays.columns
    assert spark_bag(back) == spark_bag(stays)


def test_parquet_partition_discovery(spark, data_root, scratch):
    weather = read_weather(spark, f"{data_root}/odd")
    path = f"{scratch}/partitioned/{uuid.uuid4().hex}"
    weather.write.partitionBy("year", "month", "day").parquet(path)
    back = io.scan_parquet(spark, path)
    assert sorted(back.columns) == sorted(weather.columns)
    assert spark_bag(back, weather.columns) == spark_bag(weather)


def test_replace_table_replaces_schema(spark, scratch):
    layout = _layout(scratch)
    io.ensure_namespace(spark, layout.namespace)
    first = spark.createDataFrame([(1, "a")], "x int, y string")
    io.replace_table(first, layout.namespace, "T", layout.table("t"))
    second = spark.createDataFrame([(2.5,), (3.5,)], "z double")
    got = io.replace_table(second, layout.namespace, "t", layout.table("t"))
    assert got.columns == ["z"] and got.count() == 2
    assert spark.table(f"{layout.namespace}.T").count() == 2


def test_create_if_absent_keeps_existing(spark, scratch):
    layout = _layout(scratch)
    io.ensure_namespace(spark, layout.namespace)
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,), (3,)], "x int")
    io.create_table_if_absent(one, layout.namespace, "j", layout.table("j"))
    got = io.create_table_if_absent(two, layout.namespace, "j", layout.table("j"))
    assert [r.x for r in got.collect()] == [1]


def test_create_if_absent_overwrites_leftover_folder(spark, scratch):
    layout = _layout(scratch)
    io.ensure_namespace(spark, layout.namespace)
    # Rows left in the folder by a run that stopped before the table existed.
    spark.createDataFrame([(9,), (9,)], "x int").write.parquet(layout.table("j"))
    got = io.create_table_if_absent(
        spark.createDataFrame([(1,)], "x int"), layout.namespace, "j", layout.table("j")
    )
    assert [r.x for r in got.collect()] == [1]


def _expected_counts(spark, stays, weather):
    return {
        "stays": stays.count(),
        "hotel_weather": weather.count(),
        "top_monthly_range": weather_reports.top_monthly_range(weather).count(),
        "busiest_per_month": stay_reports.busiest_per_month(stays).count(),
        "extended_stay_weather": stay_weather.extended_stay_weather(stays, weather).count(),
        "stay_weather_wide": stay_weather.stay_weather_wide(stays, weather).count(),
    }


def test_batch_run_and_rerun_after_stop(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    stays_src, weather_src = table_path(folder, "stays"), table_path(folder, "hotel_weather")
    layout = _layout(scratch)
    expected = _expected_counts(spark, read_stays(spark, folder), read_weather(spark, folder))

    first = {r.dataset: r.rows for r in batch_run(spark, stays_src, weather_src, layout).collect()}
    assert first == expected

    # A stopped second run: half-written report folder and stray files.
    junk = spark.createDataFrame([(1,)], "junk int")
    junk.write.mode("overwrite").parquet(layout.export("busiest_per_month"))
    junk.write.mode("append").parquet(layout.export("top_monthly_range") + "/extra")
    os.makedirs(layout.export("extended_stay_weather"), exist_ok=True)

    again = {r.dataset: r.rows for r in batch_run(spark, stays_src, weather_src, layout).collect()}
    assert again == expected
    busiest = spark.read.parquet(layout.export("busiest_per_month"))
    assert spark_bag(busiest) == spark_bag(
        stay_reports.busiest_per_month(read_stays(spark, folder))
    )


def test_batch_rerun_keeps_wide_table(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    layout = _layout(scratch)
    landing = f"{scratch}/landing/{uuid.uuid4().hex}"
    read_stays(spark, folder).write.parquet(landing)
    weather_src = table_path(folder, "hotel_weather")
    batch_run(spark, landing, weather_src, layout)
    wide_before = spark.read.parquet(layout.export("stay_weather_wide")).count()

    read_stays(spark, folder).limit(0).unionByName(
        spark.read.parquet(table_path(folder, "stays_redelivery"))
    ).write.mode("append").parquet(landing)
    counts = {r.dataset: r.rows for r in batch_run(spark, landing, weather_src, layout).collect()}

    union = read_stays(spark, folder).unionByName(
        spark.read.parquet(table_path(folder, "stays_redelivery"))
    )
    assert counts["stays"] == union.count()
    assert counts["stay_weather_wide"] == wide_before
    assert counts["busiest_per_month"] == stay_reports.busiest_per_month(union).count()


def test_overwritten_export_is_restored_from_the_table(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    layout = _layout(scratch)
    sources = table_path(folder, "stays"), table_path(folder, "hotel_weather")
    first = sorted(map(tuple, batch_run(spark, *sources, layout).collect()))
    spark.range(1).write.mode("overwrite").parquet(layout.export("stay_weather_wide"))
    assert sorted(map(tuple, batch_run(spark, *sources, layout).collect())) == first


def test_refresh_wide_table_replaces_rows(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    layout = _layout(scratch)
    stays, weather = read_stays(spark, folder), read_weather(spark, folder)
    refresh_wide_table(stays, weather, layout)
    fewer = weather.where(F.col("month") == 8)
    got = refresh_wide_table(stays, fewer, layout)
    expected = stay_weather.stay_weather_wide(stays, fewer).count()
    assert got.count() == expected
    assert spark.table(f"{layout.namespace}.joined_data").count() == expected


def test_batch_run_reads_avro_stays(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    avro = f"{scratch}/avro-stays/{uuid.uuid4().hex}"
    io.write_avro(read_stays(spark, folder), avro)
    layout = _layout(scratch)
    counts = {
        r.dataset: r.rows
        for r in batch_run(
            spark, avro, table_path(folder, "hotel_weather"), layout, stays_format="avro"
        ).collect()
    }
    assert counts == _expected_counts(spark, read_stays(spark, folder), read_weather(spark, folder))
    stored = spark.table(f"{layout.namespace}.stays")
    assert stored.columns == read_stays(spark, folder).columns


def test_batch_run_can_refresh_the_wide_table(spark, data_root, scratch):
    layout = _layout(scratch)
    stays, weather = edge_stays(spark), edge_weather(spark)
    source = f"{layout.out}/source"
    weather.write.parquet(f"{source}/weather")
    stays.write.parquet(f"{source}/stays")
    batch_run(spark, f"{source}/stays", f"{source}/weather", layout)
    edge_stays(spark, [(99, 1, "2017-01-01", "2017-01-02")]).write.mode("append").parquet(f"{source}/stays")
    kept = batch_run(spark, f"{source}/stays", f"{source}/weather", layout)
    fresh = batch_run(spark, f"{source}/stays", f"{source}/weather", layout, refresh_wide=True)
    rows = [{r.dataset: r.rows for r in run.collect()}["stay_weather_wide"] for run in (kept, fresh)]
    readings = weather.where("id = 1").count()
    assert rows[1] - rows[0] == readings
    assert spark.table(f"{layout.namespace}.joined_data").count() == rows[1]


def test_export_gives_each_stored_file_its_own_task(spark, scratch):
    base = f"{scratch}/export/{uuid.uuid4().hex}"
    spark.range(0, 4000, 1, 40).write.parquet(f"{base}/table")
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    io.export_table(spark.read.parquet(f"{base}/table"), f"{base}/copy")
    assert len([name for name in os.listdir(f"{base}/copy") if name.endswith(".parquet")]) == 40
    assert spark.read.parquet(f"{base}/copy").distinct().count() == 4000
    assert spark.conf.get(setting, None) == before


def _files(folder: str) -> dict[str, bytes]:
    return {p.name: p.read_bytes() for p in Path(folder).rglob("*.parquet")}


def test_wide_export_copies_the_files_of_the_table(spark, scratch):
    layout = _layout(scratch)
    stays, weather = edge_stays(spark), edge_weather(spark)
    spark.range(3).write.parquet(layout.export("stay_weather_wide"))
    got = refresh_wide_table(stays, weather, layout)
    stored = io.table_location(spark, layout.namespace, "joined_data")
    assert _files(layout.export("stay_weather_wide")) == _files(urlsplit(stored).path)
    assert spark_bag(got) == spark_bag(stay_weather.stay_weather_wide(stays, weather))
    assert os.path.exists(layout.export("stay_weather_wide") + "/_SUCCESS")


def test_table_of_another_format_is_exported_as_parquet(spark, scratch):
    layout = _layout(scratch)
    io.ensure_namespace(spark, layout.namespace)
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "Provider int, Location string")
    io.replace_table(rows, layout.namespace, "t", layout.table("t"), "orc")
    io.copy_table(spark, layout.namespace, "t", layout.export("t"))
    assert spark_bag(spark.read.parquet(layout.export("t"))) == spark_bag(rows)
