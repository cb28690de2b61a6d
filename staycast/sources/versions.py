"""Tables that keep their earlier versions.

Every version is a complete folder with a catalog entry of its own, ``<name>_v<number>``;
the table itself reads the newest. A version becomes visible once it is complete. The
folder of a version that is no longer kept takes the next one, so storage holds one
folder more than there are versions to keep.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.sources.io import point_table, qualified, spare_folder


def kept_versions(spark: SparkSession, namespace: str, name: str) -> list[int]:
    """The numbers of all versions that can be read, in order."""
    prefix = f"{name.lower()}_v"
    tables = [row.tableName for row in spark.sql(f"SHOW TABLES IN `{namespace}`").select("tableName").collect()]
    return sorted(int(t[len(prefix) :]) for t in tables if t.startswith(prefix) and t[len(prefix) :].isdigit())


def read_version(spark: SparkSession, namespace: str, name: str, number: int) -> DataFrame:
    """The rows of a kept version."""
    return spark.table(qualified(namespace, f"{name}_v{number}"))


def write_version(df: DataFrame, namespace: str, name: str, path: str, keep: int = 3) -> int:
    """Store ``df`` as the newest version of table ``namespace.name`` and return its number.

    ``df`` may read any kept version, so writing an earlier one restores it. Readers see
    the version before until the new one is complete, and still do if the write stops.
    Of all versions the newest ``keep`` stay.
    """
    spark = df.sparkSession
    known = kept_versions(spark, namespace, name)
    number = max(known, default=0) + 1
    folder = spare_folder(spark, namespace, [name, *(f"{name}_v{n}" for n in known)], path)
    # Versions repeat most of each other's rows, so they are stored more tightly than by default.
    df.write.mode("overwrite").option("compression", "zstd").parquet(folder)
    point_table(spark, namespace, f"{name}_v{number}", folder)
    point_table(spark, namespace, name, folder)
    for old in known:
        if old <= number - keep:
            spark.sql(f"DROP TABLE {qualified(namespace, f'{name}_v{old}')}")
    return number


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The keys whose row in ``after`` is new or differs: ``key``, ``change``, ``changed_columns``.

    Both tables have the same columns and hold each key once. NULL equals NULL and NaN
    equals NaN. ``changed_columns`` names the columns that differ, in their order, joined
    by commas; it is NULL for new rows.
    """
    old, new = before.alias("old"), after.alias("new")

    def differs(column: str) -> Column:
        return ~F.col(f"old.`{column}`").eqNullSafe(F.col(f"new.`{column}`"))

    others = [column for column in after.columns if column != key]
    names = F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in others)))
    inserted = F.col(f"old.{key}").isNull()
    joined = new.join(old, F.col(f"new.{key}") == F.col(f"old.{key}"), "left")
    return joined.where(inserted | reduce(Column.__or__, map(differs, others))).select(
        F.col(f"new.{key}").alias(key),
        F.when(inserted, "inserted").otherwise("updated").alias("change"),
        F.when(~inserted, F.concat_ws(",", names)).alias("changed_columns"),
    )
