"""A positional index of a text collection, searched for phrases.

The index is a table with one row per segment, a run of whole documents. A row
lists, for each term, the places where it stands. A phrase is looked up from
its rarest term in the segment: that term's places, moved to where the phrase
would begin, are intersected with the places of the next rarest term, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.shared import checkpoint
from staycast.llm.text import ALNUM, batches, split

INDEX = "segment long, doc_ids array<long>, ends array<long>, terms binary, counts binary, places binary"
BLOCKS = "n long, words binary, starts binary, lengths binary, items binary"
MATCHES = "row long, item_id long, start long, stop long"


class Phrases(NamedTuple):
    """Runs of the word hashes in ``words``: where each starts, its length and its item."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def phrase_blocks(items: DataFrame, width: int = 13, most: int = 200_000) -> Iterator[Phrases]:
    """All runs of ``width`` words of the items, in blocks of about ``most`` words.

    An item of fewer words is one phrase; one without words or without an id has
    none. Spark cuts the items into phrases, long items into several blocks, and
    stores them; small blocks are joined. The driver holds one block at a time
    and never an item's text.
    """

    def cut(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in data:
            for part in batches(whole, most=4 * most):
                hashes, bounds = split(part.column("text"), ALNUM)
                n = np.diff(bounds)
                counts = np.where(n > width, n - width + 1, np.minimum(n, 1))
                item = np.repeat(np.arange(len(n)), counts)
                starts = bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
                lengths, ids = np.minimum(n, width)[item], part.column("item_id").to_numpy()[item]
                for at in range(0, len(starts), most):
                    own = slice(at, at + most)
                    first, stop = starts[at], starts[own][-1] + lengths[own][-1]
                    columns = [hashes[first:stop], starts[own] - first, lengths[own], ids[own]]
                    row = [pa.array([stop - first]), *(pa.array([x.tobytes()], pa.binary()) for x in columns)]
                    yield pa.RecordBatch.from_arrays(row, ["n", "words", "starts", "lengths", "items"])

    named = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    stored = named.mapInArrow(cut, BLOCKS).withColumn("block", F.monotonically_increasing_id())
    stored = checkpoint(stored)

    def load(first: int, last: int) -> Phrases:
        rows = stored.where(F.col("block").between(first, last)).toArrow()
        words, starts, lengths, ids = (
            [np.frombuffer(x, kind) for x in rows[c].to_pylist()]
            for c, kind in (("words", np.uint64), ("starts", np.int64), ("lengths", np.int64), ("items", np.int64))
        )
        before = np.cumsum([0, *map(len, words)])
        starts = [own + shift for own, shift in zip(starts, before)]
        return Phrases(*(np.concatenate(x) for x in (words, starts, lengths, ids)))

    first, size = None, 0
    for row in stored.select("block", "n").orderBy("block").collect():
        if first is not None and size + row.n > most:
            yield load(first, last)
            first, size = None, 0
        first, last, size = row.block if first is None else first, row.block, size + row.n
    if first is not None:
        yield load(first, last)


def build_index(docs: DataFrame) -> DataFrame:
    """Index every word of every whole text.

    Words are runs of letters and digits, A-Z lower-cased. Takes ``doc_id`` and
    ``text``; a null text has no words but is listed. Repeated rows are indexed
    as rows of their own.
    """

    def index(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 20
        for whole in data:
            for part in batches(whole, most=4 << 20):
                words, bounds = split(part.column("text"), ALNUM)
                order = np.argsort(words, kind="stable")
                found, counts = np.unique(words[order], return_counts=True)
                row = {
                    "segment": [segment],
                    "doc_ids": [part.column("doc_id").to_pylist()],
                    "ends": [bounds[1:]],
                    "terms": [found.tobytes()],
                    "counts": [counts.astype(np.int32).tobytes()],
                    "places": [order.astype(np.int32).tobytes()],
                }
                segment += 1
                yield pa.RecordBatch.from_pydict(row, schema=schema)

    schema = pa.schema(
        [
            ("segment", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("ends", pa.list_(pa.int64())),
            ("terms", pa.binary()),
            ("counts", pa.binary()),
            ("places", pa.binary()),
        ]
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


def rows_of(index: DataFrame) -> DataFrame:
    """The indexed documents: ``row`` (unique), ``doc_id`` and ``n_words``."""
    listed = F.posexplode(F.arrays_zip("doc_ids", "ends"))
    return index.select("segment", "ends", listed).select(
        (F.col("segment") * (1 << 24) + F.col("pos")).alias("row"),
        F.col("col.doc_ids").alias("doc_id"),
        (F.col("col.ends") - F.when(F.col("pos") > 0, F.expr("ends[pos - 1]")).otherwise(0)).alias(
            "n_words"
        ),
    )


def lookup(
    phrases: Phrases, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, ends: np.ndarray,
    slack: int = 0, most: int = 1 << 19,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Where phrases stand in a segment: which phrase, in which document, and its first and last word.

    With ``slack``, every word may stand up to that many words away from its own
    place. All words of an occurrence are in one document. Places of the rarest
    terms are followed up in portions of about ``most``.
    """
    if not len(terms) or not len(phrases.starts):
        return
    at = np.searchsorted(terms, phrases.words)
    at[at == len(terms)] = 0
    count = np.where(terms[at] == phrases.words, counts[at], 0).astype(np.int64)
    width = int(phrases.lengths.max())
    steps = np.minimum(np.arange(width), phrases.lengths[:, None] - 1)  # short ones repeat their end
    spot = phrases.starts[:, None] + steps
    some = np.flatnonzero((count[spot] > 0).all(axis=1))
    steps, spot = steps[some], spot[some]
    by_rarity = np.argsort(count[spot], axis=1, kind="stable")
    steps, spot = np.take_along_axis(steps, by_rarity, 1), np.take_along_axis(spot, by_rarity, 1)
    heads, begins = np.cumsum(counts) - counts, np.concatenate([[0], ends[:-1]])
    keys = (np.repeat(np.arange(len(terms), dtype=np.int64), counts) << 32) | places
    n = count[spot[:, 0]]
    portions = np.flatnonzero(np.diff(np.cumsum(n) // most)) + 1
    for own in np.split(np.arange(len(some)), portions):
        which = np.repeat(own, n[own])
        nth = np.arange(len(which)) - np.repeat(np.cumsum(n[own]) - n[own], n[own])
        rarest = places[heads[at[spot[which, 0]]] + nth].astype(np.int64)
        doc = np.searchsorted(ends, rarest, "right")
        begin, first, last = rarest - steps[which, 0], rarest, rarest
        if slack:  # the rarest word may itself stand away from its place
            shifts = np.arange(-slack, slack + 1)
            begin = (begin[:, None] + shifts).ravel()
            which, doc = np.repeat(which, len(shifts)), np.repeat(doc, len(shifts))
            first, last = ends[doc], begins[doc]
        for j in range(0 if slack else 1, width):
            target = begin + steps[which, j]
            term = at[spot[which, j]].astype(np.int64) << 32
            near = np.searchsorted(keys, term + np.maximum(target - slack, begins[doc]))
            place = keys[np.minimum(near, len(keys) - 1)] - term
            keep = (near < len(keys)) & (place <= np.minimum(target + slack, ends[doc] - 1))
            which, doc, begin, place = which[keep], doc[keep], begin[keep], place[keep]
            first, last = np.minimum(first[keep], place), np.maximum(last[keep], place)
        yield some[which], doc, first, last


def find(index: DataFrame, phrases: Phrases, slack: int = 0) -> DataFrame:
    """Stretches of each indexed row that an item's phrases cover.

    Returns ``row``, ``item_id`` and the words from ``start`` up to ``stop``;
    overlapping occurrences of one item are one stretch. Occurrences never
    cross from one document into the next. With ``slack``, words may stand that
    far from their place in the phrase.
    """
    shared = index.sparkSession.sparkContext.broadcast(tuple(phrases))

    def search(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = Phrases(*shared.value)
        for batch in data:
            for at in range(len(batch)):  # only one segment at a time is copied
                row = batch.slice(at, 1).to_pylist()[0]
                terms = np.frombuffer(row["terms"], np.uint64)
                counts = np.frombuffer(row["counts"], np.int32)
                places = np.frombuffer(row["places"], np.int32)
                ends = np.array(row["ends"], np.int64)
                found = list(lookup(wanted, terms, counts, places, ends, slack))
                if not sum(len(x[0]) for x in found):
                    continue
                which, doc, start, stop = (np.concatenate(x) for x in zip(*found))
                item, stop = wanted.items[which], stop + 1
                order = np.lexsort((start, item, doc))
                item, doc, start, stop = (x[order] for x in (item, doc, start, stop))
                head = np.ones(len(doc), bool)
                head[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])
                # The furthest end so far within the document and item decides where a stretch begins.
                group = np.cumsum(head) * (int(ends[-1]) + 1)
                reach = np.maximum.accumulate(group + stop) - group
                head[1:] |= start[1:] > reach[:-1]
                heads = np.flatnonzero(head)
                base = np.concatenate([[0], ends])[doc[heads]]
                columns = [
                    pa.array((row["segment"] << 24) + doc[heads]),
                    pa.array(item[heads]),
                    pa.array(start[heads] - base),
                    pa.array(np.maximum.reduceat(stop, heads) - base),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "item_id", "start", "stop"])

    return index.select("segment", "ends", "terms", "counts", "places").mapInArrow(search, MATCHES)


def contamination(docs: DataFrame, items: DataFrame, width: int = 13, slack: int | None = None) -> DataFrame:
    """How much of each document consists of runs of ``width`` words of test items.

    Returns per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence) and ``item_ids`` (of the items found, sorted as text). With
    ``slack``, ``near_ids`` lists those of which a run occurs with every word at
    most so many words from its place, exact ones included. A null or empty text
    has no words. Documents are indexed once; items in any number are searched
    in blocks. Without items or occurrences ``n_hit`` is 0 and the lists are empty.
    """
    index = checkpoint(build_index(docs))
    nothing = docs.sparkSession.createDataFrame([], MATCHES)
    exact, near = [nothing], [nothing]
    for phrases in phrase_blocks(items, width):
        exact.append(checkpoint(find(index, phrases)))
        if slack is not None:
            near.append(checkpoint(find(index, phrases, slack)))
    stretches = reduce(DataFrame.unionByName, exact)
    before = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered = F.max("stop").over(before)
    fresh = F.greatest(F.lit(0), F.col("stop") - F.greatest("start", F.coalesce(covered, F.lit(0))))
    items_found = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    hits = (
        stretches.withColumn("fresh", fresh)
        .groupBy("row")
        .agg(F.sum("fresh").alias("n_hit"), items_found.alias("item_ids"))
    )
    none = F.array().cast("array<string>")
    found = rows_of(index).join(hits, "row", "left")
    columns = [
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
    ]
    if slack is not None:
        nearby = reduce(DataFrame.unionByName, near).groupBy("row").agg(items_found.alias("near_ids"))
        found = found.join(nearby, "row", "left")
        columns.append(F.coalesce("near_ids", none).alias("near_ids"))
    return found.select(*columns)
