"""Building blocks checked against brute-force versions on small built rows."""

from __future__ import annotations

import random
from hypothesis import strategies as st
from pyspark.sql import functions as F
from staycast.plans import stay_reports
from staycast.sources.tables import STAY_COLUMNS
from tests.helpers import spark_bag


def brute_full_outer(left, right):
    """Full outer join of (key, value) lists; None keys never match."""
    out = []
    matched_right = set()
    for lk, lv in left:
        hits = [(j, rv) for j, (rk, rv) in enumerate(right) if lk is not None and rk == lk]
        for j, rv in hits:
            out.append((lk, lv, right[j][0], rv))
            matched_right.add(j)
        if not hits:
            out.append((lk, lv, None, None))
    for j, (rk, rv) in enumerate(right):
        if j not in matched_right:
            out.append((None, None, rk, rv))
    return out


keys = st.one_of(st.none(), st.integers(0, 4))


def test_upsert_keeps_columns_in_order(spark, data_root):
    stays = spark.read.parquet(f"{data_root}/odd/stays.parquet")
    later = spark.read.parquet(f"{data_root}/odd/stays_redelivery.parquet")
    merged = stay_reports.stays_upsert_latest(stays, later)
    assert merged.columns == list(STAY_COLUMNS)
    assert merged.count() == merged.select("id").distinct().count()
    assert merged.where(F.col("id").isNull()).count() == 0


def test_quality_splits_are_complete(spark, data_root):
    stays = spark.read.parquet(f"{data_root}/odd/stays.parquet")
    clean, quarantined = stay_reports.stay_date_quality(stays)
    both = clean.unionByName(quarantined.drop("reason"))
    assert spark_bag(both) == spark_bag(stays)
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {
        "missing_id",
        "missing_hotel",
        "missing_checkin",
        "invalid_checkin",
        "missing_checkout",
        "invalid_checkout",
        "reversed",
    }



def rows_per_task(df) -> list[int]:
    return df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()


def test_rank_by_count_with_every_row_tied(spark):
    from staycast.operators.topk import rank_by_count

    tied = spark.range(5_000).selectExpr("id", "7L AS n")
    assert rank_by_count(tied, "n", k=3).where("rankings = 1").count() == 5_000
    steps = spark.range(5_000).selectExpr("id", "id div 2 AS n")
    kept = rank_by_count(steps, "n", k=1_501)
    assert (kept.count(), kept.agg({"rankings": "max"}).first()[0]) == (1_502, 1_501)


def test_repeated_long_stays_are_kept(spark):
    from staycast.plans.stay_weather import stay_mean_temperature
    from tests.edge_rows import edge_stays, edge_weather

    one = edge_stays(spark, [(1, 1, "2017-01-01", "2017-01-09")])
    copies = F.explode(F.sequence(F.lit(1), F.lit(3_000)))
    many = one.withColumn("copy", copies).repartition(6).drop("copy")
    found = stay_mean_temperature(many, edge_weather(spark))
    assert found.count() == 3_000
    assert found.distinct().count() == 1
