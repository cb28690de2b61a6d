"""Whole-number vectors in blocks: packing, exact inner products, and queries that visit all rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1024
#: Components that one task holds at a time, 8 bytes each.
COMPONENTS_PER_SHARD = 1 << 24
#: Below every score.
LOWEST = -(1 << 63)
#: The largest 64-bit number that a double holds.
HIGHEST = (1 << 63) - 1024


def whole_vector(column: str, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; null if one is missing or not finite.

    They stay doubles, which hold such a number exactly whatever its size. Components
    beyond 1e100, which only double columns can hold, count as that.
    """
    most = F.lit(1e100)
    scaled = F.transform(column, lambda x: F.greatest(F.least(F.lit(float(scale)) * x.cast("double"), most), -most))
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x))
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, whole)


def inner_products(a: np.ndarray, b: np.ndarray, most: float) -> np.ndarray:
    """Exact inner products of whole-number rows; those beyond 64 bits become the nearest such number.

    ``most`` is at least the greatest norm in ``a`` times the greatest in ``b``.
    """
    if most < 2.0**52:
        return (a @ b.T).astype(np.int64)
    if most < 2.0**62:
        return a.astype(np.int64) @ b.astype(np.int64).T
    whole = [np.array([[int(x) for x in row] for row in side], object) for side in (a, b)]
    return np.clip(whole[0] @ whole[1].T, LOWEST + 1, (1 << 63) - 1).astype(np.int64)


class Size(NamedTuple):
    """The longest vector, and how many shards keep each within memory."""

    width: int
    shards: int


def size_of(rows: DataFrame) -> Size:
    """Measure a table with a column ``vector``; an empty table has width 0."""
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    least = rows.sparkSession.sparkContext.defaultParallelism
    return Size(width, max(least, math.ceil(n * width / COMPONENTS_PER_SHARD)))


def pack_blocks(rows: DataFrame, **lists: tuple[int, float]) -> DataFrame:
    """Up to ``ROWS_PER_BLOCK`` rows as one: each column's numbers as bytes, and a number ``block``.

    ``lists`` gives every list column's length and what fills up shorter lists.
    """
    names = rows.columns

    def pack(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in data:
            for at in range(0, len(whole), ROWS_PER_BLOCK):
                part = whole.slice(at, ROWS_PER_BLOCK)
                out: dict[str, list] = {"block": [number]}
                for name in names:
                    values = part.column(name)
                    if name in lists:
                        width, fill = lists[name]
                        flat = values.flatten().to_numpy(zero_copy_only=False)
                        table = np.full((len(part), width), fill, flat.dtype)
                        table[np.arange(width) < values.value_lengths().to_numpy()[:, None]] = flat
                        out[name] = [table.tobytes()]
                    else:
                        out[name] = [values.to_numpy(zero_copy_only=False).tobytes()]
                yield pa.RecordBatch.from_pydict(out)
                number += 1

    return rows.mapInArrow(pack, "block long, " + ", ".join(f"{name} binary" for name in names))


def visit_all(
    rows: DataFrame,
    queries: DataFrame,
    shards: int,
    build: Callable[[list[dict]], object],
    ask: Callable[[object, dict], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Let every block of ``queries`` meet every row, a shard of the rows at a time.

    Both tables hold blocks. ``build`` makes an index of one shard's blocks, ``ask``
    answers a block of queries from it with rows of ``schema``.
    """

    def search(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        index, at = None, None
        for batch in data:
            for row in batch.to_pylist():
                if row["shard"] != at:
                    held, index, at = [], None, row["shard"]
                if not row["asks"]:
                    held.append(row)
                    continue
                if held:
                    index, held = build(held), []
                if index is not None:
                    yield ask(index, row)

    dealt = rows.select("*", F.pmod(F.xxhash64("block"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    visiting = queries.select("*", everywhere, F.lit(True).alias("asks"))
    meeting = dealt.unionByName(visiting, allowMissingColumns=True).repartition(shards, "shard")
    return meeting.sortWithinPartitions("shard", "asks").mapInArrow(search, schema)
