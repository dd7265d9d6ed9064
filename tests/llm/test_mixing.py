"""Targets and words taken for each source."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from labelwise.llm import mixing


def plain_targets(sizes: dict, share: float = 1.5, cap: int = 2) -> dict:
    """Share out by weight, stop sources at their cap, and share out the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets, left, open_names = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_names:
        total = sum(weights[n] for n in open_names)
        over = 0.0
        for n in list(open_names):
            targets[n] += left * weights[n] / total
            if targets[n] >= cap * sizes[n]:
                over += targets[n] - cap * sizes[n]
                targets[n] = cap * sizes[n]
                open_names.discard(n)
        left = over
    return targets


def test_equal_and_missing_ids_meet_their_targets(spark):
    rows = [(None if i % 2 else 7, f"w{i} " * 6, "ab"[i % 4 == 0]) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, targets = defaultdict(int), {}
    for row in mixing.mix(docs).collect():
        taken[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    assert all(abs(taken[source] - target) <= 3 for source, target in targets.items())


def test_better_documents_come_first(spark):
    texts = [("good word " if i % 2 else "5%$#@! 77{}[] ") * 5 for i in range(4000)]
    rows = [(i, t, "a" if i < 2000 else "b") for i, t in enumerate(texts)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1.0, 3.0), share=0.6)
    taken = [r["doc_id"] % 2 for r in mixed.collect() if r["taken"] and r["source"] == "a"]
    assert sum(taken) > 0.55 * len(taken)


def test_no_words_and_no_rows(spark, no_docs):
    rows = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert {r["taken"] for r in mixing.mix(rows).collect()} == {0}
    assert mixing.mix(no_docs).count() == 0
