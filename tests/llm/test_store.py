"""Joins of texts with tables of a few keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelwise.llm.store import sifted


@pytest.mark.parametrize("n", [0, 1, 3000, 60_000])
def test_sieve_keeps_every_key_and_few_other_rows(spark, n):
    rows = spark.range(60_000).select("id", F.xxhash64("id").alias("row"))
    kept = sifted(rows, rows.where(F.col("id") < n).select("row"), "row")
    own, others = kept.agg(F.count_if(F.col("id") < n), F.count_if(F.col("id") >= n)).first()
    assert own == n
    assert others < 0.1 * 60_000


def test_rows_are_not_exchanged_by_the_sieve(spark):
    rows = spark.range(1000).select("id", F.xxhash64("id").alias("row"))
    plan = sifted(rows, rows.select("row"), "row")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
