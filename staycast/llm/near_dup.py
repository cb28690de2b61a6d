"""Find near-duplicate documents with a forest of sorted MinHash signatures.

Documents with the same shingles are one class from the start. The classes are
sorted once per tree by a stretch of their MinHash signature. Classes whose
stretches begin alike stand side by side there; how long a common beginning
counts adapts to how crowded the region is. Likely neighbours are confirmed on
their full shingle sets. Where a document has more likely neighbours than it
names, or stands in a region too large to compare all its rows, an exact search
by rare shingles finds the links still missing between groups, so crowds lose none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.components import connected_components
from staycast.llm.shared import checkpoint
from staycast.llm.text import SPACED, batches, mix, split, windows

TREES, DEPTH = 12, 10
HASHES = 128
#: Rows of a region that are compared with each other; a larger one is split by longer beginnings.
REGION = 64
#: Partners that a document names in one region; with more of them, it counts as crowded.
NAMED = 4

SIGNATURES = "doc_id long, n_shingles long, sum long, fold long, signature binary"
TREE_ROWS = "tree int, key binary, doc_id long, n_shingles long, sketch binary"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, sorted."""
    hashes, bounds = windows(split(texts, SPACED), width)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def signatures(docs: DataFrame, width: int = 5) -> DataFrame:
    """Size, fingerprint and MinHash signature of each document's shingle set."""
    random = np.random.default_rng(20)
    factors = random.integers(1, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, HASHES, dtype=np.uint32)

    def sign(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in data:
            for part in batches(whole, most=2 << 20):
                sets = shingle_sets(part.column("text"), width)
                n = np.array([len(s) for s in sets], np.int64)
                some = np.flatnonzero(n)
                lowest = np.zeros((len(sets), HASHES), np.uint16)
                total, fold = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
                if len(some):
                    flat = np.concatenate([sets[i] for i in some])
                    heads = np.cumsum(n[some]) - n[some]
                    total[some] = np.add.reduceat(mix(flat), heads)
                    fold[some] = np.bitwise_xor.reduceat(flat, heads)
                    short = (flat >> np.uint64(32)).astype(np.uint32)
                    for k in range(HASHES):
                        least = np.minimum.reduceat(short * factors[k] + shifts[k], heads)
                        lowest[some, k] = mix(least.astype(np.uint64)).astype(np.uint16)
                columns = [
                    part.column("doc_id"),
                    pa.array(n),
                    pa.array(total.view(np.int64)),
                    pa.array(fold.view(np.int64)),
                    pa.array([row.tobytes() for row in lowest], pa.binary()),
                ]
                names = ["doc_id", "n_shingles", "sum", "fold", "signature"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNATURES)


def _plant(classes: DataFrame) -> DataFrame:
    """One row per class and tree, with the tree's stretch of the signature as key."""

    def spread(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in data:
            n = len(part)
            if not n:
                continue
            whole = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16)
            whole = whole.reshape(n, HASHES)
            sketch = pa.array([r.tobytes() for r in whole.astype(np.uint8)], pa.binary())
            for tree in range(TREES):
                keys = np.ascontiguousarray(whole[:, tree * DEPTH : (tree + 1) * DEPTH]).astype(">u2")
                columns = [
                    pa.array(np.full(n, tree, np.int32)),
                    pa.array([r.tobytes() for r in keys], pa.binary()),
                    part.column("doc_id"),
                    part.column("n_shingles"),
                    sketch,
                ]
                names = ["tree", "key", "doc_id", "n_shingles", "sketch"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return classes.select("doc_id", "n_shingles", "signature").mapInArrow(spread, TREE_ROWS)


def regions(common: np.ndarray, first: int, last: int, depth: int) -> Iterator[tuple[int, int]]:
    """Split sorted rows into regions of at most ``REGION`` rows that begin alike.

    ``common[i]`` is how much of their keys rows i and i + 1 share. A region that
    is too large is split where rows share less than one more value; rows with
    equal keys are taken in overlapping stretches.
    """
    if last - first <= REGION:
        if last - first > 2:  # two rows are neighbours anyway
            yield first, last
    elif depth >= DEPTH:
        for at in range(first, last - REGION // 2, REGION // 2):
            yield at, min(at + REGION, last)
    else:
        cuts = first + 1 + np.flatnonzero(common[first : last - 1] <= depth)
        edges = [first, *cuts.tolist(), last]
        for a, b in zip(edges, edges[1:]):
            yield from regions(common, a, b, depth + 1)


def likely_pairs(
    keys: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, least: float, depth: int
) -> np.ndarray:
    """Pairs of sorted rows that may reach the similarity ``least``, as row numbers.

    A row paired with itself may have likely partners that are not all named:
    there are too many, or its region was split and they stand in another part.
    """
    n = len(keys)
    same = keys[1:] == keys[:-1]
    common = np.where(same.all(axis=1), DEPTH, same.argmin(axis=1))
    slack = 3.5 * np.sqrt(least * (1 - least) / HASHES)

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        likeness = ((sketches[a] == sketches[b]).mean(axis=-1) - 1 / 256) * 256 / 255
        fits = np.minimum(sizes[a], sizes[b]) >= least * np.maximum(sizes[a], sizes[b])
        return np.where(fits & (likeness >= least - slack), likeness, 0)

    beside = np.flatnonzero(common >= depth)
    beside = beside[alike(beside, beside + 1) > 0]
    found = [np.stack([beside, beside + 1], axis=1)]
    edges = np.concatenate([[0], np.flatnonzero(common < depth) + 1, [n]])
    lengths = np.diff(edges)
    parted = np.flatnonzero(np.repeat(lengths > REGION, lengths))
    found.append(np.stack([parted, parted], axis=1))
    for run in np.flatnonzero(lengths > 2):
        for first, last in regions(common, int(edges[run]), int(edges[run + 1]), depth):
            rows = np.arange(first, last)
            score = alike(rows[:, None], rows[None, :])
            np.fill_diagonal(score, 0)
            named = np.argsort(-score, axis=1, kind="stable")[:, :NAMED]
            a = np.repeat(rows, named.shape[1])
            kept = np.take_along_axis(score, named, 1).ravel() > 0
            found.append(np.stack([a, first + named.ravel()], axis=1)[kept])
            crowded = rows[(score > 0).sum(axis=1) > NAMED]
            found.append(np.stack([crowded, crowded], axis=1))
    return np.concatenate(found)


def candidates(classes: DataFrame, least: float, depth: int = 4, most: int = 20_000) -> DataFrame:
    """Likely pairs ``a`` < ``b`` from all trees; equal ``a`` and ``b`` mark a crowded document."""

    def compare(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs(rows: pa.Table) -> pa.RecordBatch:
            n = len(rows)
            tree = rows["tree"].to_numpy()
            keys = np.frombuffer(b"".join(rows["key"].to_pylist()), ">u2").reshape(n, -1)
            sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(n, -1)
            ids, sizes = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy()
            found = likely_pairs(keys.astype(np.uint16), sizes, sketches, least, depth)
            found = found[tree[found[:, 0]] == tree[found[:, 1]]]
            a, b = ids[found[:, 0]], ids[found[:, 1]]
            both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        for batch in data:
            held.append(batch)
            if sum(map(len, held)) < most:
                continue
            rows = pa.Table.from_batches(held)
            keys = rows["key"].to_pylist()
            cut = len(rows)  # keep the last region for the next rows, unless it is all there is
            while cut > 1 and keys[cut - 1][: 2 * depth] == keys[cut - 2][: 2 * depth]:
                cut -= 1
            cut = cut - 1 or len(rows)
            yield pairs(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
        if held and sum(map(len, held)):
            yield pairs(pa.Table.from_batches(held))

    sorted_rows = _plant(classes).repartitionByRange("tree", "key").sortWithinPartitions("tree", "key")
    return sorted_rows.mapInArrow(compare, "a long, b long").distinct()


def confirmed(docs: DataFrame, pairs: DataFrame, percent: int, width: int = 5) -> DataFrame:
    """The pairs whose full shingle sets are at least ``percent`` % alike."""

    def collect(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in data:
            for part in batches(whole, most=2 << 20):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), width)]
                columns = [part.column("doc_id"), pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles"])

    def check(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in data:
            keep = []
            for left, right in zip(part.column("left"), part.column("right")):
                x = np.frombuffer(left.as_buffer(), np.uint64)
                y = np.frombuffer(right.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = checkpoint(
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(named, "doc_id", "left_semi")
        .mapInArrow(collect, "doc_id long, shingles binary")
    )
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(check, "a long, b long")
    )


def crowded_pairs(docs: DataFrame, crowd: DataFrame, percent: int, width: int = 5) -> DataFrame:
    """All pairs of crowded documents in different groups that may be alike.

    ``crowd`` holds ``doc_id`` and ``component``. Two sets that are alike enough
    share one of their rarest shingles: so many of each that missing them all
    would leave too little in common. Pairs within a group are never formed:
    for each shingle, documents outside its most frequent group meet the others.
    """

    def listed(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in data:
            for part in batches(whole, most=2 << 20):
                sets = shingle_sets(part.column("text"), width)
                n = np.array([len(s) for s in sets])
                flat = np.concatenate(sets).view(np.int64)
                ids, groups = (part.column(c).to_numpy() for c in ("doc_id", "component"))
                columns = [np.repeat(x, n) for x in (ids, groups, n)] + [flat]
                names = ["doc_id", "component", "n", "shingle"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(crowd, "doc_id")
    rows = checkpoint(
        texts.select("doc_id", "component", "text").mapInArrow(
            listed, "doc_id long, component long, n long, shingle long"
        )
    )
    common = checkpoint(
        rows.groupBy("shingle")
        .agg(F.count("*").alias("df"), F.min("component").alias("x"), F.max("component").alias("y"))
    )
    by_rarity = Window.partitionBy("doc_id").orderBy("df", "shingle")
    least = F.lit(percent)
    spare = F.col("n") - F.ceil(least * F.col("n") / 100) + 1
    rare = checkpoint(
        rows.join(common, "shingle")
        .withColumn("nth", F.row_number().over(by_rarity))
        .where((F.col("nth") <= spare) & (F.col("x") != F.col("y")))
        .select("shingle", "doc_id", "component", "n", "nth")
    )
    main = checkpoint(rare.groupBy("shingle").agg(F.mode("component").alias("main")))
    # Stored, so that adaptive execution can split a frequent shingle in the join below.
    other = checkpoint(rare.join(main, "shingle").where("component <> main").drop("main"))
    a, b = other.alias("a"), rare.alias("b")
    shared = F.ceil(least * F.expr("a.n + b.n") / (100 + least))  # what two such sets have in common
    return (
        a.join(b, "shingle")
        .where(
            F.expr("a.component <> b.component")
            & (F.col("a.nth") <= F.col("a.n") - shared + 1)
            & (F.col("b.nth") <= F.col("b.n") - shared + 1)
        )
        .select(F.expr("least(a.doc_id, b.doc_id)").alias("a"), F.expr("greatest(a.doc_id, b.doc_id)").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Group documents whose shingles are at least ``percent`` % alike, directly or through others.

    A document's set holds its distinct runs of ``width`` words (anything but
    ASCII white space, A-Z lower-cased); a shorter text is one run. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group)
    and ``kept`` (whether that is its own). Null and empty texts have no
    shingles and stay alone. Rows that repeat a ``doc_id`` appear once each. Rows
    without an id are compared with nothing and kept, their ``component_id`` is null.
    """
    signed = checkpoint(signatures(docs, width))
    same = ["n_shingles", "sum", "fold"]
    classes = checkpoint(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), F.first("signature").alias("signature"))
    )
    pairs = checkpoint(candidates(classes, percent / 100))
    links = checkpoint(confirmed(docs, pairs.where("a < b"), percent, width))
    groups = connected_components(links)
    crowd = pairs.where("a = b").select(F.col("a").alias("doc_id"))
    crowd = checkpoint(
        crowd.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "doc_id", F.coalesce("component", "doc_id").alias("component")
        )
    )
    missed = checkpoint(confirmed(docs, checkpoint(crowded_pairs(docs, crowd, percent, width)), percent, width))
    if not missed.isEmpty():
        groups = connected_components(links.unionByName(missed))
    copies = checkpoint(classes.where("n > 1").select(*same, F.col("doc_id").alias("first_copy")))
    of_class = F.when(F.col("doc_id").isNotNull(), F.coalesce("first_copy", "doc_id"))
    return (
        signed.select("doc_id", *same)
        .join(copies, same, "left")
        .select("doc_id", "n_shingles", of_class.alias("node"))
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
