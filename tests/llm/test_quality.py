"""Repetition measures against a plain count."""

from __future__ import annotations

import re
from collections import Counter

from labelwise.llm.quality import repetition


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_verdicts(spark):
    varied = " ".join(f"w{i}" for i in range(300))
    long_line = " ".join(f"v{i}" for i in range(20))
    rows = [(0, varied), (1, "few words"), (2, "\n".join([long_line] * 5)), (3, None)]
    kept = {r["id"]: r["repetition"]["kept"] for r in repetition(spark.createDataFrame(rows, "id int, text string")).collect()}
    assert kept == {0: True, 1: False, 2: False, 3: False}


def test_empty_table(no_docs):
    assert repetition(no_docs).count() == 0
