"""Reading sources, loading catalog tables and exporting Parquet folders.

Catalog tables are created as external tables over folders the caller names,
so a rerun can overwrite a folder left behind by an earlier process even when
the catalog (for example Spark's in-memory one) has forgotten the table. A Parquet
table that is replaced has two folders in turn: new rows are written to the one it
does not use, and the table is pointed there once they are complete. A write that
stops leaves the earlier rows readable, and no more than two folders ever exist.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Sequence
from pathlib import Path
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

# Built-in Avro source: the short name when the spark-avro module registers it,
# otherwise its implementation class, which ships with the Spark distribution.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def source_format(spark: SparkSession, fmt: str) -> str:
    """The name under which this session knows file format ``fmt``."""
    return _avro_format(spark) if fmt == "avro" else fmt


def _avro_format(spark: SparkSession) -> str:
    """The first Avro source name this session can resolve."""
    for fmt in AVRO_FORMATS:
        try:
            spark.read.format(fmt).schema("probe int").load()
        except Exception as err:
            text = str(err)
            if "find data source" in text or "NOT_FOUND" in text or "ClassNotFound" in text:
                continue
        return fmt
    raise RuntimeError("no Avro data source is available in this Spark session")


def scan_avro(spark: SparkSession, uri: str) -> DataFrame:
    """Read an Avro dataset with the schema embedded in its files."""
    return spark.read.format(_avro_format(spark)).load(uri)


def scan_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Read a Parquet dataset, discovering ``key=value`` directory partitions."""
    return spark.read.parquet(uri)


def scan_source(spark: SparkSession, uri: str, fmt: str = "parquet") -> DataFrame:
    """Read a self-describing file source: ``parquet`` or ``avro``."""
    return spark.read.format(source_format(spark, fmt)).load(uri)


def write_avro(df: DataFrame, uri: str) -> None:
    """Overwrite ``uri`` with ``df`` as Avro files."""
    spark = df.sparkSession
    df.write.mode("overwrite").format(_avro_format(spark)).save(uri)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table; names are case-insensitive."""
    return spark.table(name)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace (database) if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def qualified(namespace: str, name: str) -> str:
    return f"`{namespace}`.`{name}`"


def _writer(df: DataFrame, mode: str, fmt: str, path: str, compression: str | None):
    writer = df.write.mode(mode).format(fmt).option("path", path)
    return writer.option("compression", compression) if compression else writer


def replace_table(
    df: DataFrame,
    namespace: str,
    name: str,
    path: str,
    fmt: str = "parquet",
    compression: str | None = None,
) -> DataFrame:
    """Store ``df`` as table ``namespace.name`` under ``path``, replacing rows and schema.

    A Parquet table keeps its earlier rows until the new ones are complete, so ``df``
    may read it. Other formats are overwritten in place, and ``df`` must not read them.
    ``compression`` names the file codec (Spark's default when ``None``). Returns the
    stored table.
    """
    spark = df.sparkSession
    if fmt == "parquet":
        folder = spare_folder(spark, namespace, [name], path)
        writer = df.write.mode("overwrite")
        (writer.option("compression", compression) if compression else writer).parquet(folder)
        return point_table(spark, namespace, name, folder)
    table = qualified(namespace, name)
    writer = _writer(df, "overwrite", fmt, path, compression)
    if fmt == "delta":
        # Delta keeps the earlier schema unless told otherwise.
        writer = writer.option("overwriteSchema", "true")
    writer.saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def create_table_if_absent(
    df: DataFrame,
    namespace: str,
    name: str,
    path: str,
    fmt: str = "parquet",
    compression: str | None = None,
) -> DataFrame:
    """Store ``df`` as ``namespace.name`` only when no such table exists.

    An existing table is left untouched, whatever ``df`` holds now. A folder at
    ``path`` without a table (left by a run that stopped) is overwritten, so a
    partial earlier write never survives. Returns the table.
    """
    if df.sparkSession.catalog.tableExists(f"{namespace}.{name}"):
        return df.sparkSession.table(qualified(namespace, name))
    return replace_table(df, namespace, name, path, fmt, compression)


def _described(spark: SparkSession, namespace: str, name: str, what: str) -> str:
    """What the catalog says of a table, such as its ``Location`` or ``Provider``."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(namespace, name)}").collect()
    # Columns come first and may have the same name.
    return [row.data_type for row in described if row.col_name == what][-1]


def table_location(spark: SparkSession, namespace: str, name: str) -> str | None:
    """The folder that a table reads; ``None`` without such a table."""
    if not spark.catalog.tableExists(f"{namespace}.{name}"):
        return None
    return _described(spark, namespace, name, "Location")


def spare_folder(spark: SparkSession, namespace: str, names: Sequence[str], path: str) -> str:
    """A numbered folder under ``path`` that none of the named tables reads.

    The lowest free number is taken, so folders are used again and do not pile up.
    What an earlier write left there may be overwritten.
    """
    used = {(table_location(spark, namespace, name) or "").rstrip("/").rsplit("/", 1)[-1] for name in names}
    free = next(str(i) for i in range(len(used) + 1) if str(i) not in used)
    return f"{path.rstrip('/')}/{free}"


def point_table(spark: SparkSession, namespace: str, name: str, path: str) -> DataFrame:
    """Make ``namespace.name`` read the finished Parquet folder ``path``, with its schema.

    Until then readers see the table's earlier rows, so a write to ``path`` that
    stops halfway changes nothing. Only where the schema changes is the table's
    catalog entry made anew. Returns the table.
    """
    table = qualified(namespace, name)
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        if spark.table(table).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet")
    return spark.table(table)


def forget_earlier_rows(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Overwrite what a replaced Parquet table held before with an empty dataset.

    ``path`` is the one given to ``replace_table``. The table itself stays as it is.
    """
    nothing = spark.table(qualified(namespace, name)).limit(0)
    nothing.write.mode("overwrite").parquet(spare_folder(spark, namespace, [name], path))


def append_table(df: DataFrame, namespace: str, name: str, path: str) -> None:
    """Append ``df`` to table ``namespace.name`` at ``path``, creating it if needed."""
    df.write.mode("append").format("parquet").option("path", path).saveAsTable(
        qualified(namespace, name)
    )


def export_parquet(df: DataFrame, uri: str) -> None:
    """Overwrite folder ``uri`` with the rows of ``df`` as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(uri)


def export_table(table: DataFrame, uri: str) -> None:
    """Overwrite folder ``uri`` with the rows of a stored table, each of its files in a task of its own.

    Spark packs small files together by their bytes. Rows that repeat most of their values
    take few bytes but as much time to write as any, so few tasks would have all the work.
    """
    conf, setting = table.sparkSession.conf, "spark.sql.files.minPartitionNum"
    before = conf.get(setting, None)
    conf.set(setting, str(max(1, len(table.inputFiles()))))
    try:
        export_parquet(table, uri)
    finally:
        if before is None:
            conf.unset(setting)
        else:
            conf.set(setting, before)


def _mounted(files: Sequence[str]) -> list[Path]:
    """The paths of files that lie in one mounted folder; none if any lies elsewhere."""
    uris = [urlsplit(file) for file in files]
    paths = [Path(unquote(uri.path)) for uri in uris]
    together = {uri.scheme for uri in uris} == {"file"} and len({path.parent for path in paths}) == 1
    return paths if together else []


def copy_table(spark: SparkSession, namespace: str, name: str, uri: str) -> None:
    """Overwrite folder ``uri`` with the rows of table ``namespace.name`` as unpartitioned Parquet.

    The files of a Parquet table hold these rows already, so tasks copy them as they are:
    encoding rows takes far longer than storing the bytes. Only folders that are mounted
    can be copied so; for others, and for tables in other formats, the rows are written again.
    """
    table = spark.table(qualified(namespace, name))
    is_parquet = _described(spark, namespace, name, "Provider").lower() == "parquet"
    stored = _mounted(table.inputFiles()) if is_parquet else []
    if not stored:
        return export_table(table, uri)
    # Spark empties the folder. It is marked as complete only once all files are there.
    marks = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    table.limit(0).write.mode("overwrite").option(marks, "false").parquet(uri)
    empty = _mounted(spark.read.parquet(uri).inputFiles())
    if not empty:
        return export_table(table, uri)
    folder = str(empty[0].parent)

    def copy(file: str) -> None:
        # Readers skip names with a dot in front, so they never see half a file.
        part = f"{folder}/.{uuid.uuid4().hex}"
        shutil.copyfile(file, part)
        os.replace(part, f"{folder}/{os.path.basename(file)}")

    context = spark.sparkContext
    context.parallelize(map(str, stored), min(len(stored), 4 * context.defaultParallelism)).foreach(copy)
    for file in empty:
        file.unlink()
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    Path(folder, "_SUCCESS").touch()
