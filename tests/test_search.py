"""Terms are counted inside each row, and exchanged once for each document."""

from __future__ import annotations

from collections import Counter

from labelwise.operators.search import keyword_search, term_counts


def test_term_counts(spark):
    texts = ["b a B, été a a", "x", "", " !", None, "one two " * 2000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", term_counts("t").alias("c")).collect()
    found = {r["i"]: None if r["c"] is None else {c["term"]: c["tf"] for c in r["c"]} for r in rows}
    assert found == {
        0: {"a": 3, "b": 2, "été": 1},
        1: {"x": 1},
        2: None,
        3: None,
        4: None,
        5: dict(Counter("one two ".split() * 2000)),
    }


def test_a_repeated_term_is_one_posting(spark):
    docs = spark.createDataFrame([(1, "spark spark spark"), (2, "spark fire"), (3, "other")], "id long, text string")
    requests = spark.createDataFrame([(7, "Spark"), (8, "?")], "request_id long, query string")
    found = [(r["request_id"], r["rank"], r["id"]) for r in keyword_search(docs, requests).orderBy("rank").collect()]
    assert found == [(7, 1, 1), (7, 2, 2)]
