"""Mine phrases whose words stand together more often than apart.

Phrases of one to four words are counted per language. Rare ones are ruled out as the
phrases grow: a phrase cannot be more frequent than its parts, so hashes of frequent
parts, kept as bits, sieve longer phrases before these are counted by their words.

The counts then form two sorted streams. In the order of their words a phrase follows
its first parts, in the order of the words read backwards it follows its last parts, so
one pass over each stream gives every phrase the counts of all its parts. Merging the
two streams puts left and right counts side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.shared import checkpoint
from staycast.llm.text import SPACED, batches, buffers, mix, split

LONGEST = 4
#: Bits of a sieve for each frequent phrase, and the most that a sieve may have.
BITS_PER_PHRASE, MOST_BITS = 16, 1 << 31
_CHUNK = 1 << 15

_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))

#: The same result in DuckDB.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(string_split_regex(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), places AS (
    SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i : i + size - 1])) AS words
    FROM words, (SELECT unnest([1, 2, 3, 4]) AS size)
), counts AS (
    SELECT lang, words, size, count(*) AS f FROM places GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), frequent AS (
    SELECT * FROM counts WHERE f >= 30
), cuts AS (
    SELECT p.lang, p.words, p.f AS a, k, l.f AS l, r.f AS r, 2000000::HUGEINT * p.f // (l.f + r.f) AS score
    FROM frequent p JOIN (SELECT unnest([1, 2, 3]) AS k) ON k < size
    JOIN frequent l ON l.lang = p.lang AND l.words = p.words[:k]
    JOIN frequent r ON r.lang = p.lang AND r.words = p.words[k + 1 :]
), lowest AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, k) = 1
), longer AS (
    SELECT lang, f, words[i : i + n - 1] AS words
    FROM frequent, (SELECT unnest([1, 2, 3]) AS i), (SELECT unnest([2, 3]) AS n)
    WHERE size > n AND i + n - 1 <= size
), absorbed AS (
    SELECT lang, words, max(f) AS most FROM longer GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a, l, r, n, score::BIGINT AS score
FROM lowest JOIN totals USING (lang) LEFT JOIN absorbed USING (lang, words)
WHERE coalesce(100 * most < 80 * a, true)
QUALIFY rank <= 2000
"""


class Places:
    """The words of a batch of texts: what they are, and where phrases may start."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = buffers(batch.column("text"))
        inside = ~_ENDS_WORD[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        text = np.searchsorted(offsets, first, "right") - 1
        self.piece = np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), first) + text
        ends = np.concatenate([[0], np.cumsum(last - first)])
        words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(_FOLD[data[inside]]))
        encoded = words.dictionary_encode()
        self.words, self.ids = encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()
        langs = pc.fill_null(batch.column("lang").cast(pa.string()), "und").dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[text]
        named = pa.array([f"language:{name.encode().hex()}" for name in self.langs.to_pylist()], pa.string())
        self.plain = split(self.words, SPACED).hashes[self.ids]
        self.hashes = [mix(self.plain + split(named, SPACED).hashes[self.lang])]

    def starts(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each word on stand in one piece."""
        n = max(len(self.ids) - size + 1, 0)
        return self.piece[:n] == self.piece[size - 1 :][:n]

    def hashed(self, size: int) -> np.ndarray:
        """A hash of the language and ``size`` words from each word on."""
        while len(self.hashes) < size:
            shorter, k = self.hashes[-1], len(self.hashes)
            self.hashes.append(mix(shorter[: max(len(self.ids) - k, 0)] * np.uint64(3) + self.plain[k:]))
        return self.hashes[size - 1]

    def hopeful(self, size: int, sieves: dict[int, np.ndarray]) -> np.ndarray:
        """Where phrases of ``size`` words start that can be frequent, judging by their parts."""
        at = np.flatnonzero(self.starts(size))
        part = max((n for n in sieves if n <= size), default=0)
        if part:
            hashes, bits = self.hashed(part), sieves[part]
            for step in range(size - part + 1):
                where = hashes[at + step] & np.uint64(8 * len(bits) - 1)
                at = at[(bits[where >> np.uint64(3)] >> (where & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        return at

    def phrases(self, size: int, at: np.ndarray) -> pa.Array:
        words = [self.words.take(pa.array(self.ids[at + step])) for step in range(size)]
        return pc.binary_join_element_wise(*words, " ") if size > 1 else words[0]


def _frequent_hashes(docs: DataFrame, size: int, sieves: Broadcast, least: int) -> DataFrame:
    """Hashes of phrases of ``size`` words that stand at ``least`` places or more."""

    def count(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in data:
            for part in batches(whole):
                places = Places(part)
                at = places.hopeful(size, sieves.value)
                hashes, n = np.unique(places.hashed(size)[at], return_counts=True)
                yield pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "f": n})

    counts = docs.mapInArrow(count, "hash long, f long").groupBy("hash").agg(F.sum("f").alias("f"))
    return counts.where(F.col("f") >= least).select("hash")


def _sieve(hashes: DataFrame) -> np.ndarray:
    """One bit for every hash, in an array whose size follows their number up to a limit.

    Other phrases may share a bit; they are counted without need, but never wrongly.
    """
    hashes = checkpoint(hashes)
    size = _CHUNK
    while size < min(hashes.count() * BITS_PER_PHRASE, MOST_BITS):
        size *= 2
    place = F.col("hash").bitwiseAND(F.lit(size - 1))
    chunks = hashes.groupBy(F.shiftright(place, 15).alias("chunk")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(_CHUNK - 1))).alias("bits")
    )
    bits = np.zeros((size // _CHUNK, _CHUNK // 8), np.uint8)
    for row in chunks.toLocalIterator():
        bits[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """How often phrases of up to four words stand in each language: ``lang``, ``phrase``, ``f``.

    Holds every single word and all longer phrases that stand at ``least`` places or
    more; of the rarer ones it may hold some.
    """
    docs = docs.select("text", "lang")
    context = docs.sparkSession.sparkContext
    sieves = context.broadcast({})
    for size in range(2, LONGEST + 1):
        found = _sieve(_frequent_hashes(docs, size, sieves, least))
        sieves = context.broadcast({**sieves.value, size: found})

    def count(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in data:
            for part in batches(whole):
                places = Places(part)
                for size in range(1, LONGEST + 1):
                    at = places.hopeful(size, sieves.value)
                    found = pa.table([places.langs.take(pa.array(places.lang[at])), places.phrases(size, at)], ["lang", "phrase"])
                    yield from found.group_by(["lang", "phrase"]).aggregate([([], "count_all")]).rename_columns(names).to_batches()

    names = ["lang", "phrase", "f"]
    rows = docs.mapInArrow(count, "lang string, phrase string, f long")
    return rows.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def part_counts(counts: DataFrame, order: str) -> DataFrame:
    """The counts of every phrase's first one, two and three words in the order of a column.

    ``order`` names the column with each phrase's words as a list. Sorted by it, the last
    row of ``k`` words before a phrase is the phrase's own beginning. Range partitions cut
    the sorted stream anywhere, also within the phrases of one first word; what the
    partitions before one end with is carried into it. Returns ``lang``, ``phrase`` and
    the list ``parts``.
    """
    sizes = range(1, LONGEST)
    n = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(n, "lang", order).select("lang", "phrase", order, "f", F.spark_partition_id().alias("part"))
    stream = checkpoint(ranged)

    def only(size: int, value: Column) -> Column:
        return F.when(F.size(order) == size, value)

    so_far = Window.partitionBy("part").orderBy("lang", order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = stream.select("*", *(F.last(only(k, F.col("f")), True).over(so_far).alias(f"own_{k}") for k in sizes))
    ends = stream.groupBy("part").agg(
        *(F.max_by(only(k, F.col("f")), only(k, F.struct("lang", order))).alias(f"end_{k}") for k in sizes)
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    carried = ends.select("part", *(F.last(f"end_{k}", True).over(earlier).alias(f"end_{k}") for k in sizes))
    parts = F.array(*(F.coalesce(f"own_{k}", f"end_{k}") for k in sizes))
    return within.join(carried, "part").select("lang", "phrase", parts.alias("parts"))


def collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of two to four words that hold together best, for every language.

    Takes ``text`` and ``lang``. A-Z count as a-z; words are separated by spaces and
    tabs, and phrases do not cross ``.,;:!?`` or line ends. Columns of the result:

    * ``lang``: null becomes ``und``; ``n``: all words of the language;
    * ``phrase`` with its count ``a``, at least ``least``;
    * ``score``: 2,000,000 ``a`` / (``l`` + ``r``), rounded down, where ``l`` and ``r``
      count the two parts of the phrase at the cut that gives the lowest score, the first
      of equal ones;
    * ``rank`` from 1 to ``top``, by score, count and phrase.

    A phrase is left out if a longer one around it, of up to four words, stands at
    ``share`` % of its places or more. Null and empty texts have no words; repeated rows
    all count. An empty table gives an empty result.
    """
    counts = checkpoint(phrase_counts(docs, least))
    totals = counts.where(~F.contains("phrase", F.lit(" "))).groupBy("lang").agg(F.sum("f").alias("n"))
    words = F.split("phrase", " ")
    frequent = counts.where(F.col("f") >= least).select("*", words.alias("words"), F.reverse(words).alias("backwards"))
    left = part_counts(frequent, "words").withColumnRenamed("parts", "firsts")
    right = part_counts(frequent, "backwards").withColumnRenamed("parts", "lasts")
    merged = checkpoint(frequent.join(left.hint("merge"), ["lang", "phrase"]).join(right.hint("merge"), ["lang", "phrase"]))

    size = F.size("words")

    def cut(k: int) -> Column:
        l, r = F.col("firsts")[k - 1], F.get("lasts", size - k - 1)
        exact = [x.cast("decimal(20,0)") for x in (F.col("f"), l, r)]
        score = F.call_function("div", exact[0] * 2_000_000, exact[1] + exact[2])
        return F.when(size > k, F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))

    lowest = F.array_min(F.array(*map(cut, range(1, LONGEST))))
    shorter = F.explode(
        F.array(
            F.struct(F.slice("words", 1, size - 1).alias("part"), F.get("firsts", size - 2).alias("of")),
            F.struct(F.slice("words", 2, size - 1).alias("part"), F.get("lasts", size - 2).alias("of")),
        )
    )
    # A longer phrase around one holds a phrase with one more word that is no rarer, so these are enough.
    absorbed = merged.where(size > 2).select("lang", "f", shorter.alias("x"))
    absorbed = absorbed.where(F.col("f").cast("decimal(20,0)") * 100 >= F.col("x.of").cast("decimal(20,0)") * share)
    absorbed = absorbed.select("lang", F.array_join("x.part", " ").alias("phrase"))
    held = merged.where(size > 1).join(absorbed, ["lang", "phrase"], "left_anti").select("lang", "phrase", "f", lowest.alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    ranked = held.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )
