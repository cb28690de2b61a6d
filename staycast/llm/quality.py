"""Score document quality with a regularised quadratic discriminant.

Each document becomes a few transformed statistics of its text. Both quality
classes get a mean and a covariance, shrunk towards a common diagonal; a score
compares the two Gaussian densities at a document's statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.shared import checkpoint, keep_rows
from staycast.llm.text import SPACED, batches, buffers, split, windows

STATISTICS = (
    "words",
    "word_length",
    "upper_case",
    "digits",
    "sentence_marks",
    "symbols",
    "line_breaks",
    "new_words",
    "top_word",
    "echoes",
    "new_phrases",
    "new_lines",
    "letter_spread",
)
_LINES = np.arange(1, 257, dtype=np.uint64)
_LINES[10] = 0


def _of(*chars: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in "".join(chars)])


_UPPER, _DIGIT, _MARK = _of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _of("0123456789"), _of(".,;:?'\"-()")
_BREAK, _SPACE = _of("\n"), _of(" \t\r\n\v\f")
_LETTER = _of("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") | (np.arange(256) > 127)
_SYMBOL = ~(_DIGIT | _MARK | _SPACE | _LETTER)


def _logit(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log-odds of a share, kept finite by half a count on either side."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, how many hashes are distinct and how often the most frequent occurs."""
    distinct, most = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if b > a:
            own = np.sort(hashes[a:b])
            edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
            distinct[i], most[i] = len(edges) - 1, np.diff(edges).max()
    return distinct, most


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed ``STATISTICS`` per text; null counts as empty."""
    data, offsets = buffers(texts)
    size = np.diff(offsets).astype(float)

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        return np.diff(total[offsets]).astype(float)

    words = split(texts, SPACED)
    n = np.diff(words.bounds).astype(float)
    distinct, most = _distinct(*words)
    phrases, lines = windows(words, 3), split(texts, _LINES)
    echo = np.zeros(len(words.hashes) + 2)  # how many of the first i words repeat the one before
    echo[2:-1] = np.cumsum(words.hashes[1:] == words.hashes[:-1])
    echoes = np.where(n > 1, echo[words.bounds[1:]] - echo[words.bounds[:-1] + 1], 0)
    letters = count(_LETTER)
    spread = np.zeros(len(n))  # entropy of the letters, whatever their case
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        if b > a:
            share = np.bincount(data[a:b] & 31, minlength=32) / (b - a)
            spread[i] = -(share[share > 0] * np.log(share[share > 0])).sum()
    return np.stack(
        [
            np.log1p(n),
            np.log1p(size / np.maximum(n, 1)),
            _logit(count(_UPPER), letters),
            _logit(count(_DIGIT), size),
            _logit(count(_MARK), size),
            _logit(count(_SYMBOL), size),
            _logit(count(_BREAK), n),
            _logit(distinct, n),
            _logit(most, n),
            _logit(echoes, n),
            _logit(_distinct(*phrases)[0], np.diff(phrases.bounds)),
            _logit(_distinct(*lines)[0], np.diff(lines.bounds)),
            spread,
        ],
        axis=1,
    )


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each whole text, as ``x``."""

    def measure(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in data:
            for part in batches(whole, most=2 << 20):
                x = pa.array(list(text_statistics(part.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), x], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, x array<double>"
    )


class Discriminant(NamedTuple):
    """Per class: mean, inverse Cholesky factor of the covariance, log of density and share."""

    means: np.ndarray
    inverses: np.ndarray
    constants: np.ndarray
    temperature: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely each row belongs to class 1, between 0 and 1."""
        logs = [
            c - 0.5 * np.square((x - m) @ w.T).sum(axis=1)
            for m, w, c in zip(self.means, self.inverses, self.constants)
        ]
        return 1 / (1 + np.exp(-np.clip((logs[1] - logs[0]) / self.temperature, -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = 0.05, temperature: float = 32.0) -> Discriminant:
    """Fit on rows with statistics ``x`` and a ``label`` of 0 or 1.

    Only counts, sums and products of each partition reach the driver. A share
    ``shrinkage`` of each covariance is replaced by the diagonal of the pooled
    one, so a class of few or equal rows still has a density. A class without
    rows gets the pooled one and even odds. The statistics depend on each other
    and short texts have extreme ones, so log-density differences overstate how
    sure a verdict is; they are divided by ``temperature``.
    """
    d = len(STATISTICS)

    def sums(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for part in data:
            x = part.column("x").flatten().to_numpy().reshape(-1, d)
            label = part.column("label").to_numpy()
            for k in (0, 1):
                own = x[label == k]
                total[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_pydict({"label": [0, 1], "sums": list(total)})

    rows = labelled.where("label in (0, 1)").select("x", F.col("label").cast("int"))
    parts = rows.mapInArrow(sums, "label long, sums array<double>")
    summed = parts.select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("s"))
    total = np.zeros((2, 1 + d + d * d))
    for row in summed.collect():
        total[row.label, row.pos] = row.s

    def moments(t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(t[0], 1)
        mean = t[1 : d + 1] / n
        return mean, t[d + 1 :].reshape(d, d) / n - np.outer(mean, mean)

    pooled_mean, pooled = moments(total.sum(axis=0))
    diagonal = np.diag(np.maximum(np.diag(pooled), 1e-3))
    means, inverses, constants = [], [], []
    for t in total:
        mean, covariance = moments(t) if t[0] else (pooled_mean, pooled)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal)
        means.append(mean)
        inverses.append(np.linalg.inv(factor))
        share = t[0] / total[:, 0].sum() if total[:, 0].all() else 0.5
        constants.append(np.log(share) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(inverses), np.array(constants), temperature)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id`` and ``score``, higher for better quality.

    ``labels`` holds ``doc_id`` and ``label`` (1: good, 0: poor) for the rows to
    learn from; other values and ids without a document are ignored. Scores come
    from the text alone. Empty and null texts have a score like any other, and
    rows that repeat a ``doc_id`` have one each.
    """
    measured = checkpoint(statistics(docs))
    model = fit(measured.join(labels.select("doc_id", "label"), "doc_id"))

    def judge(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in data:
            x = part.column("x").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"]
            )

    return measured.mapInArrow(judge, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score at least ``threshold``.

    ``labels`` are those of :func:`quality_scores`; without any, all documents stay.
    """
    model = fit(statistics(docs).join(labels.select("doc_id", "label"), "doc_id"))
    return keep_rows(docs, lambda texts: model.score(text_statistics(texts)) >= threshold)
