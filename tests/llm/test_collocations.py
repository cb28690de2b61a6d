"""Phrases that hold together, against the SQL statement. All texts are made up."""

from __future__ import annotations

import random

import duckdb

from staycast.llm import collocations

ENDS = [" ", "  ", "\t", ", ", ". ", "\n", "; "]


def _texts(spark, n: int):
    pick = random.Random(12)
    vocabulary = [f"W{i}" for i in range(25)] + ["été", "Äx", "x\x00y", " "]
    rows = []
    for i in range(n):
        words = []
        for _ in range(pick.randrange(60)):
            words += pick.choice([["New", "York"], ["state", "of", "the", "art"], ["on", "the"], [pick.choice(vocabulary)]])
        text = "".join(w + pick.choice(ENDS if i % 5 else [" "]) for w in words)
        rows.append((i, text, pick.choice(["en", "de", None, "und"]), "r", "w"))
    rows += [(1, None, "en", "r", "w"), (1, "", "xx", "r", "w"), (2, "aa " * 4000, "fr", "r", "w"), (3, "..", None, "r", "w")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, f string").repartition(5)


def test_collocations_match_sql(spark):
    docs = _texts(spark, 500)
    found = collocations.collocations(docs).collect()
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    expected = con.execute(collocations.COLLOCATIONS_SQL).fetchall()
    assert {"new york", "state of the art"} <= {r.phrase for r in found}
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_texts_have_no_collocations(spark):
    assert collocations.collocations(_texts(spark, 0).where("doc_id = 9")).count() == 0
