"""All pipeline stages, one after the other, on a small folder."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, data_root, vocabulary, scratch):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{scratch}/pipeline/{name}")
        kept = spark.read.parquet(f"{scratch}/pipeline/{name}")
        assert kept.columns == docs.columns
        assert 0 < kept.count() < docs.count() and kept.exceptAll(docs).isEmpty()
        docs = kept
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.where("start = 0").count() == docs.count()


def test_clashing_names_repeated_ids_and_empty_tables(spark, data_root, vocabulary, scratch):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "doc_id AS row", "text AS word", "lang AS hash")
    docs = docs.unionByName(docs.where("doc_id % 3 = 0").selectExpr("* EXCEPT (doc_id)", "CAST(null AS BIGINT) AS doc_id"))
    for name, table in (("clashing", docs), ("empty", docs.limit(0))):
        for step, stage in corpus_pipeline.STAGES[:-1]:
            stage(spark, table, folder).write.parquet(f"{scratch}/{name}/{step}")
            kept = spark.read.parquet(f"{scratch}/{name}/{step}")
            assert kept.columns == docs.columns and kept.where("NOT row <=> doc_id AND doc_id IS NOT NULL").isEmpty()
            table = kept
        assert table.isEmpty() == (name == "empty")
        assert corpus_pipeline.pack_sequences(spark, table, folder).isEmpty() == (name == "empty")
