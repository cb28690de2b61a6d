"""Pack documents into as few training sequences as possible.

Documents become token pieces no longer than a sequence. Each partition packs
its pieces best-fit, longest first, and gives out the sequences that are nearly
full. The others travel on as single items: round by round they meet those of
other partitions in fewer, larger groups and are packed best-fit again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.shared import checkpoint
from staycast.llm.text import batches
from staycast.llm.tokens import encoder, share_vocabulary

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
BINS = (
    "bin long, fill int, closed boolean, "
    "items array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long>>"
)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Cut every document's token ids, closed by ``end``, into pieces.

    A document of up to ``capacity`` ids is one piece. A longer one is cut so
    that all its pieces but the first are full. A null text counts as empty and
    is one piece holding only ``end``. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (ids before it), ``length`` and the CRC-32 of its ids as
    little-endian 32-bit numbers.
    """
    shared = share_vocabulary(docs, vocabulary)

    def cut(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(shared.value).ids
        for whole in data:
            for part in batches(whole):
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    ids = np.append(ids_of(text.as_py() or ""), end).astype("<u4")
                    first = len(ids) % capacity or capacity
                    edges = [0, *range(first, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append((doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put items, largest first, each into the fullest bin that still has room."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    present = 0  # bit r is set while some bin has exactly r free
    bins: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        fitting = present >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            b = room[free].pop()
            if not room[free]:
                present ^= 1 << free
            bins[b].append(i)
        else:
            free, b = capacity, len(bins)
            bins.append([i])
        free -= size
        if free:
            room[free].append(b)
            present |= 1 << free
    return bins


def _pack_round(items: DataFrame, capacity: int, slack: int, level: int, most: int) -> DataFrame:
    """Best-fit the bins of each partition, at most ``most`` of them at a time."""

    def pack(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (level << 54) + (TaskContext.get().partitionId() << 32)
        waiting: list[tuple[int, list]] = []

        def packed(rows):
            nonlocal made
            groups = best_fit([r[0] for r in rows], capacity)
            out = {"bin": [], "fill": [], "closed": [], "items": []}
            for group in groups:
                fill = sum(rows[i][0] for i in group)
                out["bin"].append(made)
                out["fill"].append(fill)
                out["closed"].append(fill >= capacity - slack)
                out["items"].append([x for i in group for x in rows[i][1]])
                made += 1
            return pa.RecordBatch.from_pydict(out, schema=schema)

        item = pa.struct(
            [
                ("doc_id", pa.int64()),
                ("piece", pa.int32()),
                ("start", pa.int64()),
                ("length", pa.int64()),
                ("ids_crc32", pa.int64()),
            ]
        )
        schema = pa.schema(
            [("bin", pa.int64()), ("fill", pa.int32()), ("closed", pa.bool_()), ("items", pa.list_(item))]
        )
        for batch in data:
            waiting += zip(batch.column("fill").to_pylist(), batch.column("items").to_pylist())
            if len(waiting) >= most:
                yield packed(waiting)
                waiting = []
        if waiting:
            yield packed(waiting)

    return items.select("fill", "items").mapInArrow(pack, BINS)


def pack(
    pieces: DataFrame, capacity: int = 2048, slack: int = 4, group_items: int = 50_000
) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and
    ``offset``. Sequences with at most ``slack`` tokens free are done after the
    round that made them; the others are merged in groups of about
    ``group_items`` until one group is left or a round no longer saves a
    hundredth of them. No pieces give no rows.
    """
    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    items = pieces.select(F.col("length").cast("int").alias("fill"), F.array(item).alias("items"))
    done, level, before = None, 0, None
    while True:
        bins = checkpoint(_pack_round(items, capacity, slack, level, group_items))
        still_open = bins.where("not closed")
        left = still_open.count()
        groups = math.ceil(left / group_items)
        last = level > 0 and (groups <= 1 or left > 0.99 * before)
        finished = bins if last or not left else bins.where("closed")
        done = finished if done is None else done.unionByName(finished)
        if last or not left:
            break
        items, level, before = still_open.repartition(groups, "bin"), level + 1, left
    placed = done.select(
        F.col("bin").alias("sequence_id"),
        F.inline(
            F.expr(
                "transform(items, (x, i) -> struct(x as item, "
                "aggregate(slice(items, 1, i), 0L, (s, y) -> s + y.length) as offset))"
            )
        ),
    )
    return placed.select("item.*", "sequence_id", "offset")
