"""Lines shared by several documents, against the SQL statement and worked cases. Texts are made up."""

from __future__ import annotations

import random

import duckdb

from staycast.llm import line_dedup

LONG = "This line is long enough to count"


def test_shared_lines_match_sql(documents):
    pick = random.Random(8)
    pool = [f"shared line number {i} of the pool" for i in range(40)] + ["short", "", "Ä" * 19, "É" * 20, "é" * 20]
    texts = []
    for i in range(400):
        lines = [pick.choice(pool) for _ in range(pick.randrange(12))]
        if i % 3 == 0:  # one line in a third of all documents, often twice
            lines += [LONG, f" \t{LONG.upper()}\x0b\r"]
        pick.shuffle(lines)
        texts.append((i, "\n".join(lines)))
    texts += [(900, None), (901, ""), (902, "\n\n"), (903, "\n".join([LONG] * 300 + ["own line"] + [LONG] * 2))]
    table = documents(texts)
    found = line_dedup.drop_shared_lines(table).selectExpr("doc_id", "n_lines", "n_dropped", "sha2(text, 256)")
    con = duckdb.connect()
    con.register("documents", table.select("doc_id", "text").toArrow())
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(line_dedup.SHARED_LINES_SQL).fetchall())


def test_repeated_and_missing_ids(documents):
    text = f"{LONG}\nown"
    texts = [(None, text), (1, text), (1, text), (2, f"{LONG}\n{LONG}"), (1, f"other\n{LONG}")]
    found = sorted((str(r.doc_id), r.n_dropped, r.text) for r in line_dedup.drop_shared_lines(documents(texts)).collect())
    assert found == [("1", 1, "other"), ("1", 1, "own"), ("1", 1, "own"), ("2", 0, f"{LONG}\n{LONG}"), ("None", 1, "own")]
    two = documents([(1, text), (1, text), (2, text)])  # two documents only, although three rows
    assert {r.text for r in line_dedup.drop_shared_lines(two).collect()} == {text}


def test_bitmaps_cover_lines_up_to_the_last_dropped(documents):
    texts = [(i, "\n".join(["x"] * 130 * i + [LONG, "end"])) for i in range(3)]
    found = {r.doc_id: r.keep for r in line_dedup.keep_bitmaps(documents(texts)).collect()}
    assert found == {0: [~1], 1: [-1, -1, ~(1 << 2)]}
    assert line_dedup.drop_shared_lines(documents([])).count() == 0
