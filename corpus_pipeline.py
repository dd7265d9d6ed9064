"""Turn raw documents into shards of training text.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the
next one works on. ``run`` writes every stage's result as Parquet to the
session's shared checkpoint folder and reads it back, so a lost executor never
sends the job further back than to the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm import contamination, mixing, quality, sharding, simhash
from labelwise.llm.store import stored

SHARDS = 40


def reject_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    judged = quality.repetition(docs, out="__repetition")
    return judged.where("__repetition.kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return contamination.without_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    times = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    # Columns of the documents that are named like results step aside.
    own = {name: f"__own_{name}" for name in mixing.RESULTS if name in docs.columns}
    mixed = mixing.mix(docs.withColumnsRenamed(own)).withColumn("__turn", F.explode(F.array_repeat(F.lit(1), times)))
    return mixed.drop(*mixing.RESULTS).withColumnsRenamed({new: name for name, new in own.items()}).select(*docs.columns)


def shard_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its position there."""
    return sharding.shard(docs, SHARDS)


STAGES = [
    ("quality rules", reject_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
