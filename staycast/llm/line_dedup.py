"""Find lines that several documents share and keep each in one document only.

Lines travel as hashes with their document and place. A range partition holds
whole hashes, sorted by document from the largest down, so one pass over it meets
the document that keeps a line first and marks the line in all others. What comes
back to the documents is a bitmap of the lines to keep, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.shared import checkpoint

_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["hash", "check"]

#: The same result in DuckDB: every document's line counts and the digest of what stays.
SHARED_LINES_SQL = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        '{_UPPER}', '{_UPPER.lower()}') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
    SELECT keyed.*, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _places(docs: DataFrame, least_chars: int) -> DataFrame:
    """Every long enough line as a 128-bit hash with its document and place.

    ``version`` tells rows apart that share an id but not their text.
    """
    lines = docs.select(
        "doc_id", F.xxhash64(_text()).alias("version"), F.posexplode(F.split(_text(), "\n", -1)).alias("line", "content")
    )
    trimmed = F.btrim("content", F.lit(_SPACE))
    keys = lines.where(F.char_length(trimmed) >= least_chars).withColumn(
        "key", F.translate(trimmed, _UPPER, _UPPER.lower())
    )
    return keys.select(
        F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), "doc_id", "version", "line"
    )


def keep_bitmaps(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Which lines stay, for every document that loses some: ``doc_id``, ``version``, ``keep``.

    Bit ``i % 64`` of ``keep[i div 64]`` is set if line ``i`` (from 0) stays; lines
    beyond the last word all stay. See :func:`drop_shared_lines` for the rules.

    A line with more than one partition's share of all places is decided apart: its
    largest document is found by a distributed aggregation and broadcast. There are
    fewer such lines than partitions.
    """
    places = checkpoint(_places(docs, least_chars))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = places.count() // partitions
    frequent = checkpoint(places.groupBy(*_KEY).count().where(F.col("count") > max(share, least_docs)).select(*_KEY))
    holders = places.join(F.broadcast(frequent), _KEY, "left_semi").select(*_KEY, "doc_id").distinct()
    keepers = holders.groupBy(*_KEY).agg(F.max("doc_id").alias("keeper"), F.count("*").alias("n_docs"))
    of_frequent = places.join(F.broadcast(keepers), _KEY).where(
        (F.col("n_docs") >= least_docs) & ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )

    same = Window.partitionBy(*_KEY)
    turn = F.dense_rank().over(same.orderBy(F.desc("doc_id")))
    ranged = places.join(F.broadcast(frequent), _KEY, "left_anti").repartitionByRange(partitions, *_KEY)
    others = ranged.withColumn("turn", turn).withColumn("n_docs", F.max("turn").over(same))
    of_others = others.where((F.col("turn") > 1) & (F.col("n_docs") >= least_docs))

    place = ["doc_id", "version", "line"]
    dropped = of_frequent.select(*place).unionByName(of_others.select(*place))
    bit = F.expr("shiftleft(1L, line % 64)")
    words = dropped.groupBy("doc_id", "version", F.expr("line div 64").cast("int").alias("at")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits")
    )
    sparse = words.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("at", "bits"))).alias("words"))

    def filled(word: Column, i: Column) -> Column:
        before = F.coalesce(F.get("words", i - 1)["at"], F.lit(-1))
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), word["at"] - before - 1), F.array(word["bits"]))

    return sparse.select("doc_id", "version", F.flatten(F.transform("words", filled)).alias("keep"))


def drop_shared_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Every document without the lines that others keep: ``doc_id``, ``n_lines``, ``n_dropped``, ``text``.

    Lines end at a line feed. They are compared without ASCII white space at their
    ends and with A-Z lower-cased. A line of at least ``least_chars`` characters in at
    least ``least_docs`` documents stays only in the largest ``doc_id`` that holds it,
    there at all its places. All other lines stay as they are.

    A null or empty text is one empty line. Rows with the same ``doc_id`` count as one
    document; a null id is smaller than all others. Other columns are ignored, and an
    empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.xxhash64(_text()).alias("version"), F.split(_text(), "\n", -1).alias("lines"))
    kept = keep_bitmaps(docs, least_chars, least_docs).withColumnsRenamed({"doc_id": "id", "version": "of"})
    found = texts.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")

    def stays(_: Column, i: Column) -> Column:
        word = F.get("keep", F.shiftright(i, 6))
        return F.coalesce(F.getbit(word, i.bitwiseAND(63)) == 1, F.lit(True))

    left = F.when(F.col("keep").isNull(), F.col("lines")).otherwise(F.filter("lines", stays))
    return found.withColumn("left", left).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("left")).cast("long").alias("n_dropped"),
        F.array_join("left", "\n").alias("text"),
    )
