"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.sources.tables import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _least(links: DataFrame) -> DataFrame:
    """For each ``a`` the smallest value among it and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node in a link.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Two steps
    alternate until nothing changes: every node first links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each step
    keeps the components, and the links end as one star around each smallest
    node. The number of links never grows beyond the input, and each round is
    stored, so a lost executor repeats one round only.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = _least(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(
            smaller.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        )
        if (now := _state(links)) == state:
            break
        state = now
    heads = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(heads)
