"""Exact vector search and address verdicts on small made-up tables."""

from __future__ import annotations

import duckdb
import numpy as np
from pyspark.sql import functions as F

from staycast.llm import hard_negatives, link_trust, pivot_search

VECTORS = "vec_id long, embedding array<float>, score string"


def test_nearest_matches_all_inner_products(spark):
    random = np.random.default_rng(4)
    centres = random.normal(0, 0.2, (8, 16))
    x = (centres[random.integers(0, 8, 3000)] + random.normal(0, 0.05, (3000, 16))).astype(np.float32)
    x[::3] = x[0]  # a third of all rows are the same vector, so most scores tie
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    odd = [(5000, None, "a"), (5050, [None] * 16, "a"), (5100, [float("nan")] * 16, "a"), (None, x[1].tolist(), "a")]
    table = spark.createDataFrame([*rows, *odd], VECTORS)
    found = pivot_search.nearest(table, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * x.astype(float)).astype(int)
    expected = []
    for q in range(0, 3000, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(3000), -score))[:6] if i != q][:5]
        expected += [(q, k + 1, i, score[i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_few_or_no_vectors(spark):
    is_query = F.col("vec_id") % 50 == 0
    two = spark.createDataFrame([(0, [1.0, 0.0], "a"), (1, [0.5, 0.0], "a")], VECTORS)
    assert [tuple(r) for r in pivot_search.nearest(two, is_query).collect()] == [(0, 1, 1, 256 * 128)]
    assert pivot_search.nearest(two.limit(0), is_query).count() == 0


def test_large_short_and_empty_vectors_take_part(spark):
    big = [2.0**40 + 2**20, 3.0, -(2.0**30)]
    vectors = {0: big, 1: big, 2: [2.0**40, 0.0, 0.0], 3: [], 4: [2.0**40], 5: [1e30, 0.0, 0.0], 6: [0.5, 0.25, 1.0], 50: [0.5]}
    table = spark.createDataFrame([(i, v, "a") for i, v in vectors.items()], VECTORS)
    found = pivot_search.nearest(table, F.col("vec_id") % 50 == 0).collect()
    whole = {i: [int(np.float32(x)) * 256 if abs(x) > 4 else int(256 * x) for x in v] for i, v in vectors.items()}
    expected = []
    for q in (0, 50):
        scores = {i: min(sum(a * b for a, b in zip(whole[q], v)), 2**63 - 1) for i, v in whole.items() if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        expected += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_hard_negatives_match_sql(spark):
    random = np.random.default_rng(6)
    centres = random.normal(0, 0.2, (6, 12))
    x = (centres[random.integers(0, 6, 1500)] + random.normal(0, 0.08, (1500, 12))).astype(np.float32)
    x[::3] = x[0]  # a third of all rows tie
    x[5::40] *= 2.0**22  # some exceed the exact range of plain products
    rows = [(i, v.tolist(), int(random.integers(0, 10))) for i, v in enumerate(x)]
    rows += [(2000, None, 1), (2100, x[3].tolist(), None), (2200, [None] * 12, 1), (2300, [float("inf")] * 12, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    moved = F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)")
    found = hard_negatives.mine(table.withColumn("label", moved), F.col("vec_id") % 100 == 0).collect()
    con = duckdb.connect()
    con.register("embeddings", table.toArrow())
    small = con.execute(hard_negatives.HARD_NEGATIVES_SQL.replace("list_inner_product(a.v, b.v)::BIGINT", EXACT)).fetchall()
    assert len(found) > 100 and sorted(map(tuple, found)) == sorted(small)


#: Inner products in whole numbers, since those of doubles are rounded.
EXACT = "list_sum(list_transform(a.v, lambda x, i: x::BIGINT::HUGEINT * b.v[i]::BIGINT))::HUGEINT::BIGINT"


def test_hard_negatives_of_few_or_no_rows(spark):
    schema = "vec_id long, embedding array<float>, label int, row string"
    rows = [(0, [1.0], 1, "r"), (0, [1.0], 1, "r"), (1, [0.5], 1, "r"), (2, [0.45], 2, "r"), (3, [0.1], 2, "r"), (4, [0.6], 2, "r")]
    table = spark.createDataFrame(rows, schema)
    assert [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 32768, 29440)]
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") == 0).count() == 0


RULES = {"com/": "allow", "a.com/en/": "block", "net/es/": "block"}


def test_addresses_rules_and_standing(spark):
    bad = '<a href="http://bad.net/es/1">x</a>'
    rows = [
        (1, "https://WWW.A.com/en/x?q=1#z", None),
        (2, "https://www.a.com/de", ""),
        (3, "http://notcom/en/", "<a href='/here'>"),
        (4, "http://bad.net/es/1", "<a href=//worse.org/>"),
        (5, "http://friend.org/p", bad * 3),
        (6, "http://fine.org?x=://y.com/", None),
        (7, None, bad),
        (8, "no address", bad),
        (8, "no address", bad),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:5] for r in link_trust.judge(pages, RULES).collect()}
    assert found[1] == ("www.a.com", "/en/x", "a.com/en/", "block")
    assert found[2] == ("www.a.com", "/de", "com/", "allow")
    assert found[3] == ("notcom", "/en/", None, "allow")
    assert found[4] == ("bad.net", "/es/1", "net/es/", "block")
    assert found[5] == ("friend.org", "/p", None, "block")  # it links to a blocked host
    assert found[6] == ("fine.org", "", None, "allow")
    assert found[7] == found[8] == ("", "", None, "allow")
    assert link_trust.judge(pages, RULES).count() == len(rows)
    assert link_trust.judge(pages.limit(0), RULES).count() == 0


def test_one_bad_host_leaves_its_neighbours_allowed(spark):
    rows = [(1, "http://bad.hosting.net/es/1", None), (2, "http://alice.hosting.net/", None), (3, "http://hosting.net/", None)]
    rows += [(4, "http://a.co.uk/", "<a href='http://bad.hosting.net/'>"), (5, "http://b.co.uk/", None)]
    rows += [(10 + i, "http://large.net/de", None) for i in range(9)] + [(20, "http://large.net/es/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    blocked = {r.page_id for r in link_trust.judge(pages, RULES).collect() if r.verdict == "block"}
    assert blocked == {1, 4, 20}


def test_standing_matches_a_plain_pagerank(spark):
    random = np.random.default_rng(2)
    n = 30
    weight = random.integers(0, 4, (n, n)) * (random.random((n, n)) < 0.2)
    np.fill_diagonal(weight, 0)
    weight[:, 0] = 1  # all hosts link to one
    weight[0, 0] = 0
    seed = random.random((2, n)) * (random.random((2, n)) < 0.3)
    links = [(f"h{a}", f"h{b}", float(weight[a, b])) for a, b in zip(*weight.nonzero())]
    seeds = [(f"h{i}", float(seed[0, i]), float(seed[1, i])) for i in range(n)]
    found = link_trust.standing(
        spark.createDataFrame(seeds, "host string, trusted double, blocked double"),
        spark.createDataFrame(links, "source string, target string, weight double"),
    )
    found = {r.host: (r.trust, r.distrust) for r in found.collect()}
    for kind, ways in enumerate((weight, weight.T)):
        passed = ways / np.maximum(ways.sum(axis=1, keepdims=True), 1)
        score = np.linalg.solve(np.eye(n) - 0.85 * passed.T, 0.15 * seed[kind])
        assert np.allclose([found[f"h{i}"][kind] for i in range(n)], score, atol=1e-4)
