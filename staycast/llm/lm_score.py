"""Log-probabilities of whole texts under a word-level language model.

The model has two parts. Counts of every word of all training documents give
the probability of rare words; they are kept as a table and joined. A small
gated recurrent network, trained on all these documents, predicts the frequent
words and where a rare one comes next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import gru
from staycast.llm.shared import checkpoint
from staycast.llm.text import SPACED, batches, split

#: Stands for the end of a text, which counts as a word.
END = np.uint64(1)
#: A word is common if it makes up more than this share of all; at most 500,000 words can.
COMMON = 2e-6
#: The training documents are dealt to rounds in these shares; networks are averaged after each.
ROUNDS = (0.1, 0.3, 0.6)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the end of each text, and where each text starts."""
    hashes, bounds = split(texts, SPACED)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word hash occurs in all texts: ``word``, ``c``."""

    def count(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in data:
            for part in batches(whole, most=32 << 20):
                word, c = np.unique(_words(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(c)], ["word", "c"])

    partial = docs.select("text").mapInArrow(count, "word long, c long")
    return partial.groupBy("word").agg(F.sum("c").alias("c"))


def _lookup(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``known``, and whether each hash is there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def _average(trained: DataFrame) -> np.ndarray | None:
    """The mean of trained weights, by the words they learnt from; groups are averaged first."""

    def mean(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = None, 0
        for part in data:
            for n, blob in zip(part.column("words").to_pylist(), part.column("weights").to_pylist()):
                own = np.frombuffer(blob, np.float32).astype(float) * n
                total, words = own if total is None else total + own, words + n
        if words:
            out = {"words": [words], "weights": [(total / words).astype(np.float32).tobytes()]}
            yield pa.RecordBatch.from_pydict(out)

    trained = checkpoint(trained)
    groups = math.ceil(math.sqrt(trained.count()))
    if not groups:
        return None
    for n in (groups, 1):
        trained = trained.repartition(n).mapInArrow(mean, "words long, weights binary")
    row = trained.first()
    return None if row is None else np.frombuffer(row.weights, np.float32)


def train(docs: DataFrame, words: np.ndarray, shares: np.ndarray) -> gru.Weights:
    """A network trained on all texts. ``words`` are the sorted hashes with an id of their own.

    ``shares`` are those of all word ids. Each partition trains on its own documents; after each round the networks'
    mean is where the next round starts.
    """
    ids, start = words["id"], gru.fresh_weights(shares)
    end = int(ids[_lookup(words["word"], np.array([END]))[0]][0]) if len(ids) else 0

    def learn(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = gru.Trainer(gru.Weights(*now.value))
        for whole in data:
            for part in batches(whole, most=16 << 20):
                hashes, bounds = _words(part.column("text"))
                at, found = _lookup(words["word"], hashes)
                trainer.learn(gru.Lanes(np.where(found, ids[at], gru.SIZE - 1), bounds, end))
        if trainer.words:
            blob = b"".join(x.astype(np.float32).tobytes() for x in trainer.weights)
            yield pa.RecordBatch.from_pydict({"words": [trainer.words], "weights": [blob]})

    at = F.pmod(F.xxhash64("text"), F.lit(1000)) / 1000
    for i, share in enumerate(ROUNDS):
        low = sum(ROUNDS[:i])
        now = docs.sparkSession.sparkContext.broadcast(tuple(start))
        part = docs.where((at >= low) & (at < low + share)) if i < len(ROUNDS) - 1 else docs.where(at >= low)
        mean = _average(part.select("text").mapInArrow(learn, "words long, weights binary"))
        if mean is not None:
            edges = np.cumsum([0, *(x.size for x in start)])
            start = gru.Weights(*(mean[a:b].reshape(x.shape) for a, b, x in zip(edges, edges[1:], start)))
    return start


def text_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text by a model of the ``training`` texts.

    Words are runs of anything but ASCII white space, A-Z lower-cased; the end
    of a text counts as one more. Returns per row of ``docs``: ``doc_id``,
    ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` (in all),
    ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the whole model). A null or empty text is just an end; without
    training texts every word has the same probability.
    """
    counts = checkpoint(word_counts(training))
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("c") > COMMON * total).toArrow().sort_by([("c", "descending"), ("word", "ascending")])
    table = np.zeros(len(common), [("word", np.uint64), ("c", np.int64), ("id", np.int64)])
    table["word"] = common["word"].to_numpy().view(np.uint64)
    table["c"] = common["c"].to_numpy()
    table["id"] = np.minimum(np.arange(len(table)), gru.SIZE - 1)
    own = table[: gru.SIZE - 1]
    named = int(own["c"].sum())
    shares = np.zeros(gru.SIZE)
    shares[: len(own)] = own["c"] / max(total, 1)
    shares[-1] = 1 - named / max(total, 1)
    own, table = np.sort(own, order="word"), np.sort(table, order="word")
    weights = train(training, own, shares)
    shared = docs.sparkSession.sparkContext.broadcast((table, tuple(weights)))
    end = int(own["id"][_lookup(own["word"], np.array([END]))[0]][0]) if len(own) else 0

    def score(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, network = shared.value[0], gru.Weights(*shared.value[1])
        logs = np.log10(table["c"] + 0.5)
        for whole in data:
            for part in batches(whole, most=32 << 20):
                hashes, bounds = _words(part.column("text"))
                at, found = _lookup(table["word"], hashes)
                ids = np.where(found, table["id"][at] if len(table) else 0, gru.SIZE - 1)
                log = np.where(found, logs[at] if len(table) else 0.0, 0.0)
                rest = ids == gru.SIZE - 1
                network_log = gru.log_probabilities(network, gru.Lanes(ids, bounds, end)) / math.log(10)
                heads, other = bounds[:-1], np.flatnonzero(~found)
                edges = np.searchsorted(other, bounds)
                columns = {
                    "doc_id": part.column("doc_id"),
                    "n_tokens": np.diff(bounds),
                    "n_common": np.add.reduceat(found.astype(np.int64), heads),
                    "n_rest": np.add.reduceat(rest.astype(np.int64), heads),
                    "log_common": np.add.reduceat(log, heads),
                    "log_rest": np.add.reduceat(np.where(rest, log, 0), heads),
                    "log_network": np.add.reduceat(network_log.astype(float), heads),
                    "others": pa.ListArray.from_arrays(
                        pa.array(edges, pa.int32()), pa.array(hashes[other].view(np.int64))
                    ),
                }
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))

    kinds = (
        "doc_id long, n_tokens long, n_common long, n_rest long, log_common double, "
        "log_rest double, log_network double, others array<long>"
    )
    read = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, kinds)
    read = checkpoint(read.withColumn("row", F.monotonically_increasing_id()))
    # Words that are not common are counted in the table; none of them has a large share of the rows.
    others = (
        read.select("row", F.explode("others").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_other"), F.sum(F.log10(F.col("c") + 0.5)).alias("log_other"))
    )
    n_other, log_other = F.coalesce("n_other", F.lit(0)), F.coalesce("log_other", F.lit(0.0))
    n_new = F.col("n_tokens") - F.col("n_common") - n_other
    seen = log_other + n_new * math.log10(0.5)
    rest_size = math.log10(total - named + 0.5 * (distinct - len(own) + 1))
    return read.join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + n_other).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_common") + seen - F.col("n_tokens") * math.log10(total + 0.5 * (distinct + 1))).alias("base_score"),
        (F.col("log_network") + F.col("log_rest") + seen - F.col("n_rest") * rest_size).alias("score"),
    )
