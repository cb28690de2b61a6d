"""Building a Spark session with the settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (partition coalescing and
# skew-join splitting at runtime), UTC, so text dates never shift, and the removal
# of checkpointed rows that nothing refers to any more.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app: str = "staycast",
    master: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``JOB_SETTINGS`` plus ``extra``.

    On a cluster leave ``master`` unset so the launcher decides. Settings that
    the cluster already defines (such as ``spark.checkpoint.dir``) are kept.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
