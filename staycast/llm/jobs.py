"""Each operator applied to its whole table in a source folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm import (
    collocations,
    hard_negatives,
    license_scan,
    line_dedup,
    link_trust,
    lm_score,
    near_dup,
    packing,
    phrase_index,
    pivot_search,
    quality,
    tokens,
    toxicity,
)
from staycast.sources.tables import read_table

#: The longest document, in tokens, that fits one training sample.
TOKEN_LIMIT = 512
#: Documents below this quality score count as poor.
GOOD_ENOUGH = 0.3
#: Addresses decided beforehand, each with everything below it.
ADDRESS_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Licence phrases whose every place is reported.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = tokens.token_counts(read_table(spark, source_dir, "documents"), vocabulary_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token pieces with their places in 2,048-token sequences."""
    docs = read_table(spark, source_dir, "documents")
    return packing.pack(packing.token_pieces(docs, vocabulary_path()))


def find_test_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each document consists of passages of the benchmark's items.

    ``n_near_items`` also counts items whose passages occur with words moved by a place.
    """
    found = phrase_index.contamination(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), slack=1
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.size("near_ids").cast("long").alias("n_near_items"),
    )


def is_contaminated() -> Column:
    """At least a twentieth of the words come from test items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one to keep."""
    return near_dup.near_duplicates(read_table(spark, source_dir, "documents"))


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold("doc_id") == 0
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    scored = quality.quality_scores(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"),
    )


def fold(column: str) -> Column:
    """One of five parts that a row belongs to by its id; -1 without one."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5, F.lit(-1))


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity category probabilities and a verdict for every document."""
    labels = read_table(spark, source_dir, "labels")
    return toxicity.toxicity_scores(
        read_table(spark, source_dir, "documents"),
        labels.select("doc_id", F.col("toxic").alias("label")),
    )


def judge_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page may be used, by its address or its host's standing among links."""
    return link_trust.judge(read_table(spark, source_dir, "pages"), ADDRESS_RULES)


def nearest_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read_table(spark, source_dir, "embeddings")
    return pivot_search.nearest(vectors, F.col("vec_id") % 50 == 0)


def scan_licenses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document names, and where the fixed phrases stand."""
    found = license_scan.scan(read_table(spark, source_dir, "documents"), LICENSE_PHRASES)
    phrases = F.filter("found", lambda x: x.form == "phrase")

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: x.label))), ",")

    return found.withColumn("base", phrases).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"),
    )


def score_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable a language model of four fifths of the documents finds each of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold("doc_id") == 1
    training = docs.where(~held_out)
    scored = lm_score.text_scores(docs, training)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def drop_shared_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses to others that hold them too, and a digest of the rest."""
    left = line_dedup.drop_shared_lines(read_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def hard_negatives_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of other labels close behind the positives of every hundredth vector.

    Every seventh vector first moves to the next of the ten labels.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, source_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations.collocations(read_table(spark, source_dir, "documents"))
