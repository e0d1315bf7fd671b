"""URL verdicts and nearest neighbours against brute force, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np

from candlewick.llm.nearest_neighbours import nearest_neighbours
from candlewick.llm.url_filter import PAGE_RULES, judge_urls


def test_longest_rule_wins(spark):
    cases = {
        "http://a.example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "//example.com/de/": ("", "", None, "allow"),
        "s://example.com/de/://net/": ("example.com", "/de/://net/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.net?/": ("x.net", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k % 7, url, "clash") for k, url in enumerate([*cases] * 2)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(PAGE_RULES, "address string, verdict string")
    rows = judge_urls(pages, rules).collect()
    want = dict(enumerate(cases.values()))
    assert len(rows) == 14 and all(tuple(r[1:]) == want[r.page_id] for r in rows)


def test_hosts_of_very_many_labels(spark):
    long = "a." * 60_000 + "example.net"
    pages = spark.createDataFrame([(1, f"http://{long}/en/"), (2, "http://net/")], "page_id long, url string")
    rules = spark.createDataFrame(PAGE_RULES, "address string, verdict string")
    assert {r.page_id: r.rule for r in judge_urls(pages, rules).collect()} == {1: "example.net/en/", 2: "net/"}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_recall_and_ties(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(1500, 16))
    vectors[700:1000] = vectors[7]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (5004, [None] * 16)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort([np.arange(1500), -scores.round(9)])[:20]
        hits += len(set(best) & set(group.vec_id))
        assert len(group) == 20 and np.allclose(scores[group.sort_values("rank").vec_id], group.sort_values("rank").score)
    assert hits >= 0.9 * 20 * 75
    assert nearest_neighbours(table.limit(0), table, 20).count() == 0


def test_neighbours_outside_of_a_tight_group(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(2000, 16))
    vectors[:1200] = vectors[0] + 0.01 * vectors[:1200]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for rows, queries in ((2000, 2000), (15, 15)):
        found = nearest_neighbours(table.where(f"vec_id >= {2000 - rows}"), table.where(f"vec_id >= {2000 - queries}"), 20).toPandas()
        scores = vectors[-rows:] @ vectors[-rows:].T
        np.fill_diagonal(scores, -np.inf)
        wanted = min(20, rows - 1)
        best = np.argsort(-scores, axis=1)[:, :wanted] + 2000 - rows
        groups = found.groupby("query_id").vec_id.agg(set)
        assert len(found) == rows * wanted
        recall = np.array([len(groups[q + 2000 - rows] & set(b)) / wanted for q, b in enumerate(best)])
        assert recall.mean() >= 0.9 and recall[-800:].mean() >= 0.9


def test_one_longer_vector_leaves_the_others_in(spark):
    rows = [(k, [1.0, k + 1.0]) for k in range(5)] + [(9, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {(r.query_id, r.vec_id) for r in nearest_neighbours(table, table, 1).collect()} == {(0, 4), (1, 4), (2, 4), (3, 4), (4, 3)}
    assert nearest_neighbours(table, table.where("vec_id in (3, 9)"), 4).count() == 4


def test_equal_scores_of_different_vectors_go_to_smaller_ids(spark):
    # Every vector has the same product with the query, and no two are alike.
    random = np.random.default_rng(5)
    others = random.permutation(3000)
    rows = [(int(k) + 1, [1.0, float(x), 0.5 * float(x)], "clash") for k, x in enumerate(others)] + [(0, [1.0, 0.0, 0.0], "clash")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string").repartition(3)
    found = nearest_neighbours(table, table.where("vec_id = 0"), 20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 21)) and {r.score for r in found} == {1.0}
