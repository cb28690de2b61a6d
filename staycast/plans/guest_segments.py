"""Group guests into segments by how they travel."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import nights, parse_day
from staycast.sources.tables import ensure_checkpoint_dir

MEASURES = ("stays", "nights", "party", "package_share")


def guest_profiles(booked: DataFrame) -> DataFrame:
    """``stays`` and mean ``nights``, ``party`` and ``package_share`` of each ``user_id``.

    Stays without both dates or with reversed ones are left out.
    """
    return (
        booked.where(parse_day("srch_ci") <= parse_day("srch_co"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("stays"),
            F.avg(nights("srch_ci", "srch_co")).alias("nights"),
            F.avg(F.col("srch_adults_cnt") + F.col("srch_children_cnt")).alias("party"),
            F.avg("is_package").alias("package_share"),
        )
    )


def guest_segments(booked: DataFrame, k: int = 5, starts: int = 10) -> DataFrame:
    """Each guest's profile and ``segment``, from 1 to ``k``.

    Guests are grouped by k-means over the logarithm of their stays and the other three
    measures, each scaled to a standard deviation of 1; one that never differs does not
    count. The best of ``starts`` groupings from different starting points is taken.
    Guests alike in every measure are one weighted point. Columns: ``user_id, stays,
    nights, party, package_share, segment``.
    """
    ensure_checkpoint_dir(booked.sparkSession)
    guests = guest_profiles(booked).checkpoint()
    values = {m: F.log("stays") if m == "stays" else F.col(m) for m in MEASURES}
    spread = guests.agg(
        *[f(v).alias(f"{name}_{m}") for m, v in values.items() for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]
    ).first()
    scaled = [(v - spread[f"mean_{m}"]) / spread[f"sd_{m}"] for m, v in values.items() if spread[f"sd_{m}"]]
    if not scaled:  # no guests, or all alike
        return guests.withColumn("segment", F.lit(1))
    points = guests.groupBy(*MEASURES).agg(F.count("*").cast("double").alias("guests"))
    position = array_to_vector(F.array(*scaled))
    points = points.withColumn("position", position).checkpoint()
    models = (
        KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, featuresCol="position", weightCol="guests").fit(points)
        for seed in range(starts)
    )
    best = min(models, key=lambda model: model.summary.trainingCost)
    placed = best.transform(guests.withColumn("position", position))
    return placed.select("user_id", *MEASURES, (F.col("prediction") + 1).alias("segment"))
