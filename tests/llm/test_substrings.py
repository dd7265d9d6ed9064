"""Removed passages against a search of every window."""

from __future__ import annotations

import re

import pytest

from labelwise.llm import substrings


def plain_removal(rows: list[tuple]) -> list[tuple]:
    """Words, removed words and remaining text of every row."""
    split = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    first: dict[tuple, float] = {}
    for doc_id, words in split:
        for i in range(len(words) - 12):
            window = tuple(words[i : i + 13])
            first[window] = min(order(doc_id), first.get(window, float("inf")))
    found = []
    for doc_id, words in split:
        gone = {i + j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < order(doc_id) for j in range(13)}
        found.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return found


def removal(df) -> list[tuple]:
    return sorted(tuple(r["unique"]) for r in substrings.without_repeats(df).collect())


def test_passages_from_several_sources_and_missing_ids(spark):
    a, b = ([f"{x}{i}" for i in range(40)] for x in "ab")
    rows = [
        (1, " ".join(a)),
        (2, " ".join(b)),
        (3, " ".join(a[5:25] + b[3:16] + a[25:37])),
        (3, " ".join(["new"] * 3 + b[:20])),
        (3, " ".join(a[5:25] + b[3:16] + a[25:37])),
        (None, " ".join(["x"] + a[:13])),
        (None, " ".join(f"c{i}" for i in range(20))),
        (None, " ".join(f"c{i}" for i in range(20))),
        (-4, " ".join(b[30:] + a[:3])),
        (-5, "z " * 30),
        (9, "z " * 14),
        (10, " ".join(a)),
        (11, " ".join(a)),
        (11, " ".join(["y"] + b[:14])),
        (12, "too short to matter"),
        (13, "too short to matter"),
    ]
    assert removal(spark.createDataFrame(rows, "doc_id long, text string")) == sorted(plain_removal(rows))


@pytest.mark.parametrize("shared_id", [None, 7])
def test_many_texts_with_one_id_are_judged_one_by_one(spark, shared_id):
    # Made-up texts: each repeats another stretch of the first one, at adjoining or overlapping places.
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words))]
    rows += [(shared_id, " ".join([f"n{i}"] * (i % 20) + words[i % 40 : i % 40 + 14] + [f"m{i}"])) for i in range(1500)]
    assert removal(spark.createDataFrame(rows, "doc_id long, text string")) == sorted(plain_removal(rows))


def test_spans_name_their_source(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join(["new"] * 4 + words[10:50]))]
    found = substrings.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["id"], [(s["start"], s["end"], s["source"], s["source_start"]) for s in r["spans"]]) for r in found] == [
        (2, [(4, 44, 1, 10)])
    ]


def test_empty_table(no_docs):
    assert substrings.without_repeats(no_docs).count() == 0
