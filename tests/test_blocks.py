"""Building-block jobs against their SQL statements, on the odd-rows tables and sf0.001."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staycast.functions.visits import visits_per_hotel_month
from staycast.plans import blocks
from staycast.sources.tables import read_stays
from tests.conftest import duck
from tests.helpers import duck_bag, spark_bag

CASES = {
    "scan_parquet": (blocks.scan_parquet_job, blocks.SCAN_PARQUET_SQL),
    "scan_table": (blocks.scan_table_job, blocks.SCAN_TABLE_SQL),
    "table_create_if_absent": (
        blocks.table_create_if_absent_job,
        blocks.TABLE_CREATE_IF_ABSENT_SQL,
    ),
    "sink_parquet": (blocks.sink_parquet_job, blocks.SINK_PARQUET_SQL),
    "project_rename": (blocks.project_rename_job, blocks.PROJECT_RENAME_SQL),
    "project_extend": (blocks.project_extend_job, blocks.PROJECT_EXTEND_SQL),
    "filter_long_stay": (blocks.filter_long_stay_job, blocks.FILTER_LONG_STAY_SQL),
    "filter_not_null": (blocks.filter_not_null_job, blocks.FILTER_NOT_NULL_SQL),
    "join_inner": (blocks.join_inner_job, blocks.JOIN_INNER_SQL),
    "join_semi": (blocks.join_semi_job, blocks.JOIN_SEMI_SQL),
    "agg_min_max": (blocks.agg_min_max_job, blocks.AGG_MIN_MAX_SQL),
    "window_rank": (blocks.window_rank_job, blocks.WINDOW_RANK_SQL),
    "window_avg": (blocks.window_avg_job, blocks.WINDOW_AVG_SQL),
    "sort_multi_key": (blocks.sort_multi_key_job, blocks.SORT_MULTI_KEY_SQL),
    "union_all": (blocks.union_all_job, blocks.UNION_ALL_SQL),
    "date_year": (blocks.date_year_job, blocks.DATE_YEAR_SQL),
    "date_month": (blocks.date_month_job, blocks.DATE_MONTH_SQL),
    "date_diff_days": (blocks.date_diff_days_job, blocks.DATE_DIFF_DAYS_SQL),
    "cast_date": (blocks.cast_date_job, blocks.CAST_DATE_SQL),
    "arithmetic": (blocks.arithmetic_job, blocks.ARITHMETIC_SQL),
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_block_matches_sql(name, folder, spark):
    job, sql = CASES[name]
    df = job(spark, folder)
    assert spark_bag(df) == duck_bag(duck(folder), sql, df.columns)


def test_sort_multi_key_order(spark, data_root):
    rows = blocks.sort_multi_key_job(spark, f"{data_root}/odd").collect()
    keys = [(r.id is not None, r.id or 0, r.wthr_date is not None, r.wthr_date or "") for r in rows]
    assert keys == sorted(keys)


def test_histogram_rank_equals_window_rank(spark, data_root):
    stays = read_stays(spark, f"{data_root}/odd")
    counts = visits_per_hotel_month(stays)
    w = Window.partitionBy("years", "months").orderBy(F.desc("visits"))
    expected = counts.select("visits", F.rank().over(w).alias("rankings"), "hotel_id", "years", "months")
    assert spark_bag(blocks.window_rank_job(spark, f"{data_root}/odd")) == spark_bag(expected)
