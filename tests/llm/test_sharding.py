"""Shards of nearly equal bytes."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from labelwise.llm import sharding


def by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    return shards


def check(rows, shards: int) -> None:
    sizes = [len((r["text"] or "").encode()) + 16 for r in rows]
    groups = by_shard(rows)
    assert all(0 <= s < shards for s in groups)
    for group in groups.values():
        assert sorted(r["slot"] for r in group) == list(range(len(group)))
    per_shard = [sum(len((r["text"] or "").encode()) + 16 for r in groups.get(s, [])) for s in range(shards)]
    target = sum(sizes) / shards
    assert max(abs(s - target) for s in per_shard) <= max(sizes) + 0.05 * target


def test_one_text_in_most_rows_is_divided(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "copy " * 20).otherwise(F.col("id").cast("string")).alias("text")
    )
    check(sharding.shard(rows, 8).collect(), 8)


def test_copies_stay_together_where_sizes_allow(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.floor(F.col("id") / 3)).alias("text"))
    shards = defaultdict(set)
    for row in sharding.shard(rows, 6).collect():
        shards[row["text"]].add(row["shard"])
    assert all(len(s) == 1 for s in shards.values())


def test_slots_run_on_over_parts(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BYTES_PER_PART", 9000)
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), (F.col("id") % 50).cast("int")).alias("text"))
    check(sharding.shard(rows, 3).collect(), 3)


def test_repeated_rows_and_empty_table(spark, no_docs):
    rows = spark.createDataFrame([(None, "a"), (1, None), (1, None), (2, "b")], "doc_id long, text string")
    assert sharding.shard(rows, 2).count() == 4
    assert sharding.shard(no_docs, 3).count() == 0
