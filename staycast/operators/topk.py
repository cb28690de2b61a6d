"""Top-k selection.

``top_k_global`` keeps the k best rows of a whole DataFrame. Spark plans the
sort-plus-limit as ``TakeOrderedAndProject``: every task keeps its own k best
rows and only those reach the final merge, so nothing unbounded is gathered.

``top_k_ranked`` keeps every row whose ``rank()`` is at most k, ties included,
optionally within groups. Catalyst inserts a partial ``WindowGroupLimit``
before the shuffle, so each task forwards only its own top ranks per group.

``rank_by_count`` ranks rows by a count, where many rows share a value. It ranks
the distinct counts, of which there are few (n rows whose counts add up to V have
fewer than sqrt(2V) distinct ones), and joins the ranks back, so no task holds all rows of a group, however many of them tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_global(
    df: DataFrame,
    order: Column,
    k: int,
    tie_break: Sequence[str | Column] = (),
) -> DataFrame:
    """The ``k`` first rows by ``order`` (a sort expression), then ``tie_break``."""
    return df.orderBy(order, *tie_break).limit(k)


def top_k_ranked(
    df: DataFrame,
    order: Column,
    k: int,
    partition: Sequence[str] = (),
    rank_col: str = "rankings",
) -> DataFrame:
    """Rows ranked at most ``k`` by ``order`` within ``partition``, with their rank.

    Ties share a rank and leave a gap (1, 1, 3), so a group can keep more than
    ``k`` rows.
    """
    window = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    return df.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= k)


def rank_by_count(df: DataFrame, count: str, partition: Sequence[str] = (), k: int | None = None) -> DataFrame:
    """``df`` with ``rankings``: 1 for the greatest ``count``, gaps after ties (1, 1, 3).

    With ``k``, only rows ranked at most ``k`` are kept, ties included.
    """
    keys = [*partition, count]
    values = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    window = Window.partitionBy(*partition).orderBy(F.desc(count))
    if k is not None:
        # A row ranked at most k has one of the k greatest values.
        values = values.withColumn("_place", F.row_number().over(window)).where(F.col("_place") <= k)
    above = F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1))
    ranks = values.select(
        *[F.col(c).alias(f"_rank_{c}") for c in keys],
        (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("rankings"),
    )
    if k is not None:
        ranks = ranks.where(F.col("rankings") <= k)
        # At most k rows for each group.
        ranks = F.broadcast(ranks)
    same = [df[c].eqNullSafe(ranks[f"_rank_{c}"]) for c in keys]
    return df.join(ranks, same).select(*df.columns, "rankings")
