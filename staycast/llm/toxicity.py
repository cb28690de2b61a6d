"""Predict toxicity categories with a chain of linear classifiers.

The labels only say whether a text is toxic. The earlier categories are kinds of
toxic texts: groups of labelled ones that share their tell-tale words, whatever
their language. The last category is the label itself. The categories have an order. The model of each sees the words of a text and
what the models before it made of the text. For training, those earlier
probabilities come from models that had not seen the document, so later models
learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.shared import checkpoint, keep_rows
from staycast.llm.text import ALNUM, batches, split

#: Kinds of toxic texts, then whether a text is toxic at all.
CATEGORIES = ("kind_1", "kind_2", "toxic")
#: Tell-tale features by which toxic texts are grouped into kinds.
MARKS = 256
FOLDS = 5


class Chain(NamedTuple):
    """Known features (hashes) and, per category, their weights and a last one for the bias."""

    features: np.ndarray
    weights: list[np.ndarray]

    def predict(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        """Probabilities, one column per category, from the features that each row has."""
        found, earlier = np.zeros((n, 0)), np.zeros((n, 0))
        for w in self.weights:
            own = _probability(w, rows, columns, earlier)
            found = np.column_stack([found, own])
            earlier = np.column_stack([earlier, own - _of_unknown(w)])
        return found


def _of_unknown(w: np.ndarray) -> float:
    """The probability of a text without known words.

    Later models get earlier probabilities less this, so such a text stays at the bias in every category.
    """
    return 1 / (1 + np.exp(-w[-1]))


def _probability(w: np.ndarray, rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    k = earlier.shape[1]
    words = np.bincount(rows, w[: len(w) - k - 1][columns], len(earlier))
    z = words + earlier @ w[len(w) - k - 1 : -1] + w[-1]
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


class Sample(NamedTuple):
    """Encoded training texts: the features of text i are columns[ends[i]:ends[i + 1]]."""

    columns: np.ndarray
    ends: np.ndarray

    def blocks(self, size: int = 2048) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """A few texts at a time: which, and the row and column of each of their features."""
        for at in range(0, len(self.ends) - 1, size):
            ends = self.ends[at : at + size + 1]
            rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            yield slice(at, at + len(ends) - 1), rows, self.columns[ends[0] : ends[-1]].astype(np.int64)


def _train(
    sample: Sample, earlier: np.ndarray, y: np.ndarray, used: np.ndarray, size: int,
    steps: int = 150, decay: float = 1e-4,
) -> np.ndarray:
    """Logistic regression on the ``used`` texts, by steps scaled to each weight's own slopes.

    The bias is the share of texts in the category and stays so: a text of which
    no word is known must not be flagged for what it lacks.
    """
    k, n = earlier.shape[1], max(int(used.sum()), 1)
    w, speed, slope = (np.zeros(size + k + 1) for _ in range(3))
    inside = (y * used).sum()
    w[-1] = np.log((inside + 0.5) / (n - inside + 0.5))
    for step in range(1, steps + 1):
        g = decay * w
        for own, rows, columns in sample.blocks():
            error = (_probability(w, rows, columns, earlier[own]) - y[own]) * used[own] / n
            g[:size] += np.bincount(columns, error[rows], size)
            g[size:-1] += error @ earlier[own]
        g[-1] = 0
        slope = 0.9 * slope + 0.1 * g
        speed = 0.99 * speed + 0.01 * g * g
        w = w - 0.2 * (slope / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-9)
    return w


def _train_folds(
    spark: SparkSession, sample: Broadcast[tuple], earlier: np.ndarray, y: np.ndarray, size: int, last: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Weights learnt from all texts, and for each text a probability by a model that had not seen it.

    The ``last`` category needs no such probabilities; they are 0 there.

    Each model is trained in a task of its own.
    """

    def train(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, fold = Sample(*sample.value), np.arange(len(y)) % FOLDS
        for part in data:
            for f in part.column("id").to_pylist():
                w = _train(texts, earlier, y, fold != f, size)
                found = np.zeros(len(y))
                for own, rows, columns in texts.blocks():
                    found[own] = _probability(w, rows, columns, earlier[own])
                out = {"id": [f], "w": [w.tobytes()], "unseen": [found[fold == f].tobytes()]}
                yield pa.RecordBatch.from_pydict(out)

    tasks = spark.range(FOLDS if last else 0, FOLDS + 1, 1, FOLDS + 1)  # number FOLDS leaves out no text
    unseen = np.zeros(len(y))
    for row in tasks.mapInArrow(train, "id long, w binary, unseen binary").collect():
        if row.id < FOLDS:
            unseen[row.id :: FOLDS] = np.frombuffer(row.unseen)
        else:
            weights = np.frombuffer(row.w)
    return weights, unseen


def text_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: whole words, and words' first four and six bytes.

    Returns row numbers and hashes, or with ``known`` (sorted) places in it.
    """
    rows, values = [], []
    for head in (0, 4, 6):
        hashes, bounds = split(texts, ALNUM, head)
        hashes = hashes ^ np.uint64(head)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        if known is not None and len(known):
            at = np.searchsorted(known, hashes)
            at[at == len(known)] = 0
            keep = known[at] == hashes
            row, hashes = row[keep], at[keep].astype(np.uint64)
        elif known is not None:
            row, hashes = row[:0], hashes[:0]
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
        rows.append(row[new])
        values.append(hashes[new])
    return np.concatenate(rows), np.concatenate(values)


def _kinds(sample: Sample, label: np.ndarray, marks: np.ndarray, size: int) -> np.ndarray:
    """Group the toxic texts by the ``marks`` they share; one column per kind, 1 for its texts.

    Each kind starts from the texts with one mark: the most frequent one first, then
    those that rarely stand beside the marks chosen before. Texts then move to the
    kind whose texts they resemble most. Toxic texts without a mark have no kind.
    """
    kinds = len(CATEGORIES) - 1
    y = np.zeros((len(label), kinds), np.int8)
    place = np.full(size, -1)
    place[marks] = np.arange(len(marks))
    table = np.zeros((len(label), len(marks)), np.float32)
    for own, rows, columns in sample.blocks():
        at = place[columns]
        table[own.start + rows[at >= 0], at[at >= 0]] = 1
    some = np.flatnonzero((label > 0) & table.any(axis=1))
    if not len(some):
        return y
    texts = table[some]
    count = texts.sum(axis=0)
    together = texts.T @ texts / np.sqrt(np.outer(count, count) + 1e-9)
    texts /= np.linalg.norm(texts, axis=1, keepdims=True)
    apart, centres = np.ones(len(marks)), []
    for _ in range(kinds):
        seed = int(np.argmax(count * apart))
        apart = np.minimum(apart, 1 - together[seed])
        centres.append(texts[table[some, seed] > 0].mean(axis=0))
    centres = np.array(centres)
    for _ in range(10):
        kind = np.argmax(texts @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T, axis=1)
        for k in np.unique(kind):
            centres[k] = texts[kind == k].mean(axis=0)
    y[some, kind] = 1
    return y


def fit(
    docs: DataFrame, labels: DataFrame, most_rows: int = 40_000, most_features: int = 4096
) -> Chain:
    """Learn the chain from at most ``most_rows`` labelled documents, picked by a hash of the id.

    ``labels`` holds ``doc_id`` and ``label`` (1: toxic, 0: not). The features
    kept are the ``most_features`` (65,536 at most) whose share among toxic documents differs
    most surely from that among the others.
    """
    sample = labels.where("label in (0, 1)").select(F.col("doc_id").cast("long"), F.col("label").cast("long"))
    sample = checkpoint(sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    text = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")

    def count(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in data:
            for part in batches(whole, most=4 << 20):
                row, value = text_features(part.column("text"))
                label = part.column("label").to_numpy()[row]
                found, at = np.unique(value, return_inverse=True)
                n, toxic = np.bincount(at), np.bincount(at, label).astype(np.int64)
                columns = [pa.array(found.view(np.int64)), pa.array(n), pa.array(toxic)]
                yield pa.RecordBatch.from_arrays(columns, ["feature", "n", "toxic"])

    size, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    rate = (toxic or 0) / max(size, 1)
    surprise = F.abs(F.col("toxic") - rate * F.col("n")) / F.sqrt(F.col("n") * rate * (1 - rate) + 1)
    picked = (
        text.mapInArrow(count, "feature long, n long, toxic long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .where("n >= 3")
        .orderBy(surprise.desc(), "feature")
        .limit(most_features)
        .collect()
    )
    features = np.sort(np.array([r.feature for r in picked], np.int64).view(np.uint64))

    def encode(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in data:
            for part in batches(whole, most=4 << 20):
                row, value = text_features(part.column("text"), features)
                value = value[np.argsort(row, kind="stable")].astype(np.uint16)
                ends = np.cumsum(np.bincount(row, minlength=len(part)))[:-1]
                coded = pa.array([x.tobytes() for x in np.split(value, ends)], pa.binary())
                columns = [part.column("doc_id"), coded, part.column("label")]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "features", "label"])

    # An id on many rows gives one, so that no more rows than labels reach the driver.
    encoded = text.mapInArrow(encode, "doc_id long, features binary, label long")
    rows = encoded.groupBy("doc_id").agg(F.min(F.struct("features", "label")).alias("row")).select("doc_id", "row.*").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("features", "ascending")])
    found = rows["features"].to_pylist()
    spark = docs.sparkSession
    coded = Sample(np.frombuffer(b"".join(found), np.uint16), np.cumsum([0, *(len(x) // 2 for x in found)]))
    shared = spark.sparkContext.broadcast(tuple(coded))
    label = rows["label"].to_numpy()
    marks = np.array([r.feature for r in picked if r.toxic > rate * r.n][:MARKS], np.int64).view(np.uint64)
    y = np.column_stack([_kinds(coded, label, np.searchsorted(features, marks), len(features)), label])
    earlier, weights = np.zeros((len(y), 0)), []
    for k in range(len(CATEGORIES)):
        w, unseen = _train_folds(spark, shared, earlier, y[:, k], len(features), k == len(CATEGORIES) - 1)
        weights.append(w)
        earlier = np.column_stack([earlier, unseen - _of_unknown(w)])
    return Chain(features, weights)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The probability of each toxicity category for every whole text.

    Returns ``doc_id``, one column per category and ``flagged``, whether the
    last category, ``toxic``, reaches ``threshold``. Null and empty texts get
    the probabilities of a text without known words; without any toxic labels
    nothing is flagged. Rows that repeat a ``doc_id`` are scored one by one.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def score(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = Chain(*model.value)
        for whole in data:
            for part in batches(whole, most=4 << 20):
                row, value = text_features(part.column("text"), chain.features)
                found = chain.predict(row, value.astype(np.int64), len(part))
                columns = [part.column("doc_id"), *(pa.array(p) for p in found.T)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *CATEGORIES])

    kinds = ", ".join(f"{c} double" for c in CATEGORIES)
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, f"doc_id long, {kinds}")
    return scored.withColumn("flagged", F.col("toxic") >= threshold)


def keep_clean(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, whose ``toxic`` probability is below ``threshold``."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def decide(texts: pa.Array) -> np.ndarray:
        chain = Chain(*model.value)
        row, value = text_features(texts, chain.features)
        return chain.predict(row, value.astype(np.int64), len(texts))[:, -1] < threshold

    return keep_rows(docs, decide)
