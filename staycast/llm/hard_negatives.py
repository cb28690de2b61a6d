"""Mine hard negatives: rows of another label that score almost as high as a positive.

The search is a threshold join of anchors with all rows. An index keeps only as many
dimensions of its vectors as the threshold needs: what the left-out ones can add is
bounded by the norms of both vectors' remainders. Scores add up over the indexed
dimensions, pairs that cannot reach the threshold are pruned by these norms, and only
the others get their exact score. Thresholds start high and are lowered until every
window of scores is filled or searched whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.shared import checkpoint
from staycast.llm.vectors import HIGHEST, LOWEST, inner_products, pack_blocks, size_of, visit_all, whole_vector

#: The part of each window, from its top, that successive thresholds open.
OPENED = (1 / 16, 1 / 4, 1.0)
ROWS_PER_TILE = 2048
#: After so many dimensions an index can leave out the rest.
CUTS = 8

#: The same result in DuckDB.
HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE label IS NOT NULL AND embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id AS vec_id, a.label = b.label AS same,
           list_inner_product(a.v, b.v)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id % 100 = 0 AND a.vec_id <> b.vec_id
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT same AND 80 * positive_score <= 100 * score AND score <= positive_score
QUALIFY rank <= 5
"""


class Tile:
    """Rows of one label by rising id, with the norm that each vector has left after every cut."""

    def __init__(self, ids: np.ndarray, label: int, vectors: np.ndarray):
        self.ids, self.label, self.vectors = ids, label, vectors
        self.rest = rests(vectors)


def rests(vectors: np.ndarray) -> np.ndarray:
    """Norms of what is left of each vector after each of ``CUTS`` cuts; the first is the whole norm."""
    edges = np.arange(CUTS) * vectors.shape[1] // CUTS
    parts = np.add.reduceat(np.square(vectors), edges, axis=1)
    return np.sqrt(parts[:, ::-1].cumsum(axis=1)[:, ::-1]) * (1 + 1e-9)


class Index:
    """A shard of all rows in tiles, heaviest dimensions first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.dims = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        order = np.lexsort((ids, labels))
        heads = np.flatnonzero(np.diff(labels[order], prepend=labels[order[0]] - 1))
        self.tiles = []
        for own in np.split(order, heads[1:]):
            for at in range(0, len(own), ROWS_PER_TILE):
                part = own[at : at + ROWS_PER_TILE]
                self.tiles.append(Tile(ids[part], int(labels[part[0]]), vectors[part][:, self.dims]))

    def search(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` rows of every anchor in each of its windows ``low <= score <= high``.

        ``same`` asks for rows with the anchor's label, else for all others. Returns ids and
        scores by anchor, window and rank; a score of ``LOWEST`` fills up.
        """
        vectors = vectors[:, self.dims]
        rest = rests(vectors)
        most = rest[:, :1] * max(tile.rest[:, 0].max() for tile in self.tiles) + 1
        top, bottom = np.minimum(high, most), np.maximum(low, -most)
        best = np.full((*low.shape, k), LOWEST)
        named = np.full((*low.shape, k), np.iinfo(np.int64).max)
        open_ = (low <= high) & (bottom <= top)
        for part in OPENED:
            opened = np.ceil(top - part * (top - bottom)).clip(LOWEST, HIGHEST).astype(np.int64)
            least = low if part == 1 else np.maximum(low, opened)
            best[open_] = LOWEST
            for tile in self.tiles:
                own = np.flatnonzero(((labels == tile.label) == same) & open_.any(axis=1))
                if len(own):
                    self._visit(tile, own, ids, vectors, rest, least, high, open_, best, named)
            open_ &= best[:, :, -1] == LOWEST
            if not open_.any():
                break
        return named, best

    @staticmethod
    def _visit(tile, own, ids, vectors, rest, least, high, open_, best, named) -> None:
        """Let the anchors ``own`` take better rows from a tile into ``best`` and ``named``."""
        wanted = np.maximum(least[own], best[own, :, -1])
        threshold = np.where(open_[own], wanted, HIGHEST).min(axis=1).astype(float)
        # The index ends where nothing that is left out could reach a threshold by itself.
        beyond = (rest[own] * tile.rest.max(axis=0)) < threshold[:, None]
        if beyond[:, 0].all():
            return
        cut = int(beyond.all(axis=0).argmax())
        if cut:
            end = cut * vectors.shape[1] // CUTS
            reach = vectors[own, :end] @ tile.vectors[:, :end].T + np.outer(rest[own, cut], tile.rest[:, cut])
            reach += 1 + 1e-9 * np.outer(rest[own, 0], tile.rest[:, 0])
            hopeful = reach >= threshold[:, None]
            own, wanted, rows = own[hopeful.any(axis=1)], wanted[hopeful.any(axis=1)], hopeful.any(axis=0)
        else:
            rows = np.ones(len(tile.ids), bool)
        if not (len(own) and rows.any()):
            return
        names = tile.ids[rows]
        score = inner_products(vectors[own], tile.vectors[rows], rest[own, 0].max() * tile.rest[:, 0].max())
        score[ids[own, None] == names] = LOWEST
        for w in range(least.shape[1]):
            asks = np.flatnonzero(open_[own, w])
            inside = (score[asks] >= wanted[asks, w, None]) & (score[asks] <= high[own[asks], w, None])
            asks, inside = asks[inside.any(axis=1)], inside[inside.any(axis=1)]
            left = np.where(inside, score[asks], LOWEST)
            for _ in range(best.shape[2]):
                pick = left.argmax(axis=1)  # the first of equal scores has the smallest id
                value = left[np.arange(len(asks)), pick]
                if not (value > LOWEST).any():
                    break
                left[np.arange(len(asks)), pick] = LOWEST
                at = own[asks]
                every = np.concatenate([best[at, w], value[:, None]], axis=1)
                name = np.concatenate([named[at, w], names[pick, None]], axis=1)
                first = np.lexsort((name, ~every), axis=1)[:, :-1]
                best[at, w] = np.take_along_axis(every, first, 1)
                named[at, w] = np.take_along_axis(name, first, 1)


def _search(rows: DataFrame, anchors: DataFrame, size, windows: int, same: bool, k: int, percent: int) -> DataFrame:
    """Each anchor's best ``k`` rows for each of its positives: ``anchor_id, positive_id, positive_score, vec_id, score``.

    ``anchors`` holds ``positive_ids`` and ``tops``, the positives' scores.
    """

    def content(block: dict) -> tuple[np.ndarray, ...]:
        vectors = np.frombuffer(block["vector"]).reshape(-1, size.width)
        return np.frombuffer(block["vec_id"], np.int64), np.frombuffer(block["label"], np.int64), vectors

    def build(blocks: list[dict]) -> Index:
        return Index(*(np.concatenate(x) for x in zip(*map(content, blocks))))

    def ask(index: Index, block: dict) -> pa.RecordBatch:
        ids, labels, vectors = content(block)
        high, positive = (np.frombuffer(block[name], np.int64).reshape(-1, windows) for name in ("tops", "positive_ids"))
        # percent / 100 of the top, rounded up, without leaving 64 bits; all of a window without a lower end
        low = percent * (high // 100) - (-percent * (high % 100)) // 100 if percent else np.full_like(high, LOWEST + 1)
        named, best = index.search(ids, labels, vectors, low, high, same, k)
        anchor, window, rank = np.nonzero(best > LOWEST)
        return pa.RecordBatch.from_pydict(
            {
                "anchor_id": ids[anchor],
                "positive_id": positive[anchor, window],
                "positive_score": high[anchor, window],
                "vec_id": named[anchor, window, rank],
                "score": best[anchor, window, rank],
            }
        )

    blocks = pack_blocks(anchors, vector=(size.width, 0.0), tops=(windows, LOWEST), positive_ids=(windows, 0))
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    found = visit_all(rows, blocks, size.shards, build, ask, schema)
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    Takes ``vec_id``, ``label`` (a whole number) and ``embedding``; ``is_anchor`` picks
    anchors by the id. Scores are inner products of ``floor(scale * x)``. An anchor's
    positives are the ``positives`` other rows of its label that score highest, its
    negatives rows of other labels whose scores reach ``percent`` % of the positive's and
    do not exceed it. The highest ``negatives`` of them are returned: ``anchor_id,
    positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``. Ties go
    to the smaller id.

    Rows without an id, a label or a vector take no part, nor do vectors with null or
    non-finite components. A shorter vector counts as continued with zeros. Rows that
    share an id count as one, the smallest by label and vector. A positive that scores
    below 0 has no negatives. An empty table gives an empty result.
    """
    whole = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_vector("embedding", scale).alias("vector")
    ).where("vec_id is not null and label is not null and vector is not null")
    whole = checkpoint(whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    size = size_of(whole)
    size = size._replace(width=max(size.width, CUTS))
    rows = checkpoint(pack_blocks(whole, vector=(size.width, 0.0)))
    anchors = whole.where(is_anchor)
    anything = F.array(F.lit(HIGHEST)).alias("tops"), F.array(F.lit(0).cast("long")).alias("positive_ids")
    near = _search(rows, anchors.select("*", *anything), size, 1, True, positives, 0)
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score", "vec_id"))).alias("near"))
    paired = anchors.join(windows, anchors.vec_id == windows.anchor_id).select(
        *anchors.columns, F.col("near.score").alias("tops"), F.col("near.vec_id").alias("positive_ids")
    )
    found = _search(rows, paired, size, positives, False, negatives, percent)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
