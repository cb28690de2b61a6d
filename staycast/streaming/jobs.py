"""Streaming versions of the loads and reports.

* Loads append every arriving row to a catalog table through the Parquet file
  sink, whose commit log makes each micro-batch land exactly once.
* Monthly visit ranking, hotel-month statistics and the top temperature
  ranges keep their per-key aggregates (counts, minima, maxima, sums) in the
  checkpointed state store. No watermark is set, so a late row is never
  dropped; the state holds one entry per hotel and month. After each
  micro-batch the current snapshot is ranked or cut to the top k, written to
  a slot folder and the result table is pointed at it; a replayed batch
  rewrites the same result.
* Quarantine streams check each arriving row on its own and append clean rows
  and failed rows (with their reason) to two tables, each through its own
  file sink and checkpoint.
* Endpoint readings are a stream-static join against the weather table,
  appended through the file sink.
* The every-day mean of a long stay depends only on its own stays row and the
  fixed weather table, so each micro-batch's rows are final: they are written
  to a folder of that batch, overwritten on a replay, with no state kept.
* Long-stay endpoint weather pools all matches of a stay id, which can keep
  changing while rows arrive. The stream only appends each micro-batch's matches;
  ``pooled_matches`` pools them all once, when the result is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.functions.dates import is_longer_than
from staycast.functions.visits import visit_months
from staycast.operators.endpoints import endpoint_matches
from staycast.operators.topk import rank_by_count, top_k_global
from staycast.plans.stay_reports import stay_date_quality
from staycast.plans.stay_weather import pooled_gaps, stay_mean_temperature
from staycast.plans.weather_reports import weather_quality
from staycast.sources.io import ensure_namespace, point_table, qualified
from staycast.streaming.runner import start

#: Fixed tables of more rows are shuffled in each micro-batch rather than broadcast.
MOST_BROADCAST_ROWS = 500_000


def _ensure_table(spark: SparkSession, namespace: str, name: str, path: str, schema) -> None:
    ensure_namespace(spark, namespace)
    if not spark.catalog.tableExists(f"{namespace}.{name}"):
        spark.catalog.createTable(
            f"{namespace}.{name}", path=path, source="parquet", schema=schema
        )


def append_to_table(
    rows: DataFrame,
    namespace: str,
    name: str,
    path: str,
    checkpoint: str,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Append a stream to table ``namespace.name`` stored at ``path``, exactly once.

    The Parquet file sink records committed files in ``path/_spark_metadata``;
    readers of the table see only committed batches, and a restarted query
    skips batches already committed.
    """
    spark = rows.sparkSession
    _ensure_table(spark, namespace, name, path, rows.schema)
    query = start(
        rows.writeStream.format("parquet").option("path", path).outputMode("append"),
        checkpoint,
        until_caught_up,
    )
    spark.catalog.refreshTable(qualified(namespace, name))
    return query


def ingest_stream(
    arriving: DataFrame,
    namespace: str,
    name: str,
    path: str,
    checkpoint: str,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Append arriving source rows, untouched, to a catalog table."""
    return append_to_table(arriving, namespace, name, path, checkpoint, until_caught_up)


def _replace_each_batch(
    snapshot: DataFrame,
    finish,
    namespace: str,
    name: str,
    path: str,
    checkpoint: str,
    until_caught_up: bool,
) -> StreamingQuery:
    """Keep table ``namespace.name`` equal to ``finish(current aggregate snapshot)``.

    Each micro-batch writes its result into one of two slot folders under
    ``path`` (alternating by batch id) and then points the table at it, so a
    reader sees either the previous or the new result and storage holds at
    most two results. Only a batch replayed after a stop between the switch
    and its commit rewrites the slot the table already points at.
    """
    spark = snapshot.sparkSession
    ensure_namespace(spark, namespace)

    def write(batch: DataFrame, batch_id: int) -> None:
        slot = f"{path.rstrip('/')}/v{batch_id % 2}"
        finish(batch).write.mode("overwrite").parquet(slot)
        point_table(spark, namespace, name, slot)

    return start(
        snapshot.writeStream.outputMode("complete").foreachBatch(write),
        checkpoint,
        until_caught_up,
    )


def busiest_per_month_stream(
    stays: DataFrame,
    namespace: str,
    path: str,
    checkpoint: str,
    k: int = 10,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Monthly hotel visit ranking over a stream of stays, as table ``busiest_per_month``."""
    counts = (
        visit_months(stays)
        .groupBy("hotel_id", "years", "months")
        .agg(F.count(F.lit(1)).alias("visits"))
    )

    def finish(snapshot: DataFrame) -> DataFrame:
        ranked = rank_by_count(snapshot, "visits", ("years", "months"), k)
        return ranked.select("visits", "rankings", "hotel_id", "years", "months")

    return _replace_each_batch(
        counts, finish, namespace, "busiest_per_month", path, checkpoint, until_caught_up
    )


def _month_aggregates(weather: DataFrame) -> DataFrame:
    t = F.col("avg_tmpr_c")
    return weather.groupBy("id", "year", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(t).alias("valued"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
        F.avg(t).alias("mean_temp"),
    )


def hotel_month_stats_stream(
    weather: DataFrame,
    namespace: str,
    path: str,
    checkpoint: str,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Hotel-month temperature statistics over a stream of readings."""

    def finish(snapshot: DataFrame) -> DataFrame:
        return snapshot.select(
            "id",
            "year",
            "month",
            "readings",
            "valued",
            "min_temp",
            "max_temp",
            "mean_temp",
            (F.col("max_temp") - F.col("min_temp")).alias("max_temp_diff"),
        )

    return _replace_each_batch(
        _month_aggregates(weather),
        finish,
        namespace,
        "hotel_month_stats",
        path,
        checkpoint,
        until_caught_up,
    )


def top_monthly_range_stream(
    weather: DataFrame,
    namespace: str,
    path: str,
    checkpoint: str,
    k: int = 10,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """The k widest hotel-month temperature ranges over a stream of readings."""
    extremes = weather.groupBy("id", "year", "month").agg(
        F.min("avg_tmpr_c").alias("min_temp"), F.max("avg_tmpr_c").alias("max_temp")
    )

    def finish(snapshot: DataFrame) -> DataFrame:
        ranges = snapshot.select(
            "id", "month", "year", (F.col("max_temp") - F.col("min_temp")).alias("max_temp_diff")
        )
        return top_k_global(
            ranges, F.desc_nulls_last("max_temp_diff"), k, tie_break=("id", "year", "month")
        )

    return _replace_each_batch(
        extremes, finish, namespace, "top_monthly_range", path, checkpoint, until_caught_up
    )


def _quarantine_stream(
    clean: DataFrame,
    quarantined: DataFrame,
    namespace: str,
    names: tuple[str, str],
    path: str,
    checkpoint: str,
    until_caught_up: bool,
) -> tuple[StreamingQuery, StreamingQuery]:
    root, ckpt = path.rstrip("/"), checkpoint.rstrip("/")
    clean_name, quarantine_name = names
    return (
        append_to_table(
            clean, namespace, clean_name, f"{root}/clean", f"{ckpt}/clean", until_caught_up
        ),
        append_to_table(
            quarantined,
            namespace,
            quarantine_name,
            f"{root}/quarantine",
            f"{ckpt}/quarantine",
            until_caught_up,
        ),
    )


def weather_quality_stream(
    weather: DataFrame,
    namespace: str,
    path: str,
    checkpoint: str,
    until_caught_up: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Check arriving readings; append them to ``hotel_weather_clean`` or, with
    their reason, to ``hotel_weather_quarantine``.

    The checks are those of the batch report, row by row, so no state is kept
    and a restart resumes from each sink's commit log.
    """
    clean, quarantined = weather_quality(weather)
    return _quarantine_stream(
        clean,
        quarantined,
        namespace,
        ("hotel_weather_clean", "hotel_weather_quarantine"),
        path,
        checkpoint,
        until_caught_up,
    )


def stay_date_quality_stream(
    stays: DataFrame,
    namespace: str,
    path: str,
    checkpoint: str,
    until_caught_up: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Check arriving stays rows; append them to ``stays_clean`` or, with their
    reason, to ``stays_quarantine``."""
    clean, quarantined = stay_date_quality(stays)
    return _quarantine_stream(
        clean,
        quarantined,
        namespace,
        ("stays_clean", "stays_quarantine"),
        path,
        checkpoint,
        until_caught_up,
    )


def _unless_large(fixed: DataFrame, most_rows: int) -> DataFrame:
    """Keep a fixed table of more than ``most_rows`` rows from being broadcast in every micro-batch.

    Spark goes by the size of its compressed files, which says little about its rows in memory,
    and each broadcast passes them all through the driver.
    """
    return fixed.hint("merge") if fixed.count() > most_rows else fixed


def stay_endpoint_readings_stream(
    stays: DataFrame,
    weather: DataFrame,
    namespace: str,
    path: str,
    checkpoint: str,
    until_caught_up: bool = True,
    most_broadcast_rows: int = MOST_BROADCAST_ROWS,
) -> StreamingQuery:
    """Endpoint readings of arriving stays against a fixed weather table, appended."""
    weather = _unless_large(weather, most_broadcast_rows)
    matches = endpoint_matches(stays, weather, "avg_tmpr_c", "address")
    return append_to_table(
        matches, namespace, "stay_endpoint_readings", path, checkpoint, until_caught_up
    )


def stay_mean_temperature_stream(
    stays: DataFrame,
    weather: DataFrame,
    path: str,
    checkpoint: str,
    longer_than: int = 7,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Every-day mean temperature of arriving long stays against a fixed weather table.

    Each micro-batch runs the batch report over its own stays rows and writes
    the result to ``path/batch=<id>``, overwriting that folder on a replay.
    Read the result with ``batch_rows(spark, path)``.
    """
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = stay_mean_temperature(batch, weather, longer_than)
        rows.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return start(
        stays.writeStream.outputMode("append").foreachBatch(write), checkpoint, until_caught_up
    )


def batch_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by the micro-batches of a job stored at ``path``."""
    return spark.read.parquet(path).drop("batch")


_MATCH_ROWS = "b_id bigint, checkin string, checkout string, address string, avg_tmpr_c double"


def extended_stay_weather_stream(
    stays: DataFrame,
    weather: DataFrame,
    path: str,
    checkpoint: str,
    longer_than: int = 7,
    until_caught_up: bool = True,
    most_broadcast_rows: int = MOST_BROADCAST_ROWS,
) -> StreamingQuery:
    """Match arriving long stays with their endpoint readings, for ``pooled_matches``.

    Each micro-batch's matches are written to ``path/batch=<id>``; a batch replayed
    after a stop overwrites that folder, so each one lands once. No match is read
    again while rows arrive, and none is kept in streaming state.
    """
    long = stays.where(F.col("id").isNotNull() & is_longer_than("srch_ci", "srch_co", longer_than))
    matches = (
        endpoint_matches(long, _unless_large(weather, most_broadcast_rows), "avg_tmpr_c", "address")
        .where(F.col("avg_tmpr_c").isNotNull())
        .select("b_id", "checkin", "checkout", "address", "avg_tmpr_c")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return start(
        matches.writeStream.outputMode("append").foreachBatch(write), checkpoint, until_caught_up
    )


def pooled_matches(spark: SparkSession, path: str) -> DataFrame:
    """The long-stay report over all matches that the job at ``path`` has written."""
    return pooled_gaps(spark.read.schema(_MATCH_ROWS).parquet(path))
