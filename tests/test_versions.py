"""Tables that are replaced or versioned keep their earlier rows until new ones are complete."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from staycast.sources import io, versions
from staycast.sources.tables import read_stays


@pytest.fixture
def place(spark, scratch):
    """A new namespace and a folder for one table."""
    token = uuid.uuid4().hex[:10]
    io.ensure_namespace(spark, f"v_{token}")
    return f"v_{token}", f"{scratch}/versions/{token}"


def _failing(spark):
    """Rows whose last part cannot be computed, as when a job stops halfway."""
    return spark.range(0, 1000, 1, 8).select(F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("x"))


def _rows(df):
    return sorted(r.x for r in df.collect())


def test_stopped_load_leaves_the_table(spark, place):
    namespace, path = place
    for n in range(1, 6):
        table = io.replace_table(spark.range(n).withColumnRenamed("id", "x"), namespace, "t", path)
        with pytest.raises(Exception, match="stopped"):
            io.replace_table(_failing(spark), namespace, "t", path)
        assert _rows(table) == _rows(spark.table(f"{namespace}.t")) == list(range(n))
    assert len(os.listdir(path)) == 2
    grown = io.replace_table(table.unionByName(table), namespace, "t", path)  # reads what it replaces
    assert grown.count() == 10


def test_versions_are_read_restored_and_dropped(spark, place):
    namespace, path = place
    for n in range(1, 8):
        assert versions.write_version(spark.range(n).withColumnRenamed("id", "x"), namespace, "t", path) == n
        with pytest.raises(Exception, match="stopped"):
            versions.write_version(_failing(spark), namespace, "t", path)
        kept = versions.kept_versions(spark, namespace, "t")
        assert kept == list(range(max(1, n - 2), n + 1))
        assert [versions.read_version(spark, namespace, "t", k).count() for k in kept] == kept
        assert _rows(spark.table(f"{namespace}.t")) == list(range(n))
    assert versions.write_version(versions.read_version(spark, namespace, "t", 5), namespace, "t", path) == 8
    assert spark.table(f"{namespace}.t").count() == 5 and len(os.listdir(path)) == 4


def test_versions_take_less_room_than_plain_files(spark, data_root, scratch, place):
    namespace, path = place
    stays = read_stays(spark, f"{data_root}/sf0.01").coalesce(1)
    versions.write_version(stays, namespace, "t", path)
    plain = f"{scratch}/plain/{uuid.uuid4().hex}"
    stays.write.parquet(plain)

    def size(folder):
        return sum(os.path.getsize(f"{where}/{file}") for where, _, files in os.walk(folder) for file in files)

    assert size(path) < 0.9 * size(plain)
    assert spark.table(f"{namespace}.t").count() == stays.count()
