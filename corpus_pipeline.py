"""Turn a document table into packed training sequences.

Five stages follow each other. Every stage reads what the one before it wrote:
poor documents go, then toxic ones, then all but one of each group of near
duplicates, then those that repeat benchmark items; what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm import near_dup, packing, phrase_index, quality, toxicity
from staycast.llm.jobs import GOOD_ENOUGH, fold, is_contaminated, vocabulary_path
from staycast.sources.tables import fresh_dir, read_table


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """Store the rows with a number each, since ``doc_id`` may be null or repeated.

    Also returns the number's column, whose name no other column has.
    """
    name, taken = "row", {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    folder = fresh_dir(spark, "numbered")
    docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder), name


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id") != 0)
    return quality.keep_good(docs, labels.select("doc_id", F.col("quality").alias("label")), GOOD_ENOUGH)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier does not flag."""
    labels = read_table(spark, sf_dir, "labels")
    return toxicity.keep_clean(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and all without one."""
    rows, number = _numbered(spark, docs)
    found = near_dup.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"))
    first = found.where("kept").select(F.col("doc_id").alias(number))
    return rows.join(first, number, "left_semi").select(*docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents of which less than a twentieth comes from benchmark items."""
    rows, number = _numbered(spark, docs)
    found = phrase_index.contamination(
        rows.select(F.col(number).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark")
    )
    dirty = found.where(is_contaminated()).select(F.col("doc_id").alias(number))
    return rows.join(dirty, number, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token pieces of all documents in sequences of 2,048 tokens."""
    return packing.pack(packing.token_pieces(docs, vocabulary_path()))


STAGES = [
    ("quality", drop_poor),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_test_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed pieces.

    Each stage's rows are written to a new folder under ``spark.checkpoint.dir``.
    """
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
