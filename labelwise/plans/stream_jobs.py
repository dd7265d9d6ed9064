"""Jobs that consume the test topic with Structured Streaming.

Here the topic is read from its message files (the columns a Kafka source
yields); ``labelwise.streaming.messages.read_message_stream`` reads the same
shape from Kafka when given broker options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.operators import corpus as corpus_ops
from labelwise.operators import model as model_ops
from labelwise.operators.features import tfidf_pipeline
from labelwise.operators.sampling import take_smallest
from labelwise.plans import context
from labelwise.plans.corpus_jobs import test_message_ids
from labelwise.sources import tables
from labelwise.streaming import messages as stream_ops


def _drain(spark: SparkSession, data_dir: str, name: str, write) -> DataFrame:
    """Run the topic through a file-sink stream and return what it wrote, which may be nothing."""
    out = tables.fresh_path(spark, name)
    rows = write(stream_ops.decode(context.message_stream(spark, data_dir)))
    query = (
        rows.writeStream.format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{out}/data")


def stream_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drain(spark, data_dir, "decoded-messages", stream_ops.valid_rows)


def stream_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drain(spark, data_dir, "rejected-messages", stream_ops.rejected_rows)


def ingest_test_stream(spark: SparkSession, data_dir: str) -> stream_ops.TestTableIngest:
    ingest = stream_ops.TestTableIngest(tables.fresh_path(spark, "test-table"))
    ingest.run(context.message_stream(spark, data_dir))
    return ingest


def ingest_test_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_test_stream(spark, data_dir).table(spark)


def resume_test_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first half of each partition, stop, then resume over everything.

    The message files for the second run are the first half plus a new file
    with the rest, as a topic looks after more messages arrive. The table is
    snapshotted between the runs, so the final read merges that snapshot with
    the second run's batches.
    """
    messages = context.messages(spark, data_dir)
    # One number per topic partition, worked out once, so both halves agree.
    ranges = messages.groupBy("partition").agg(F.min("offset"), F.max("offset")).collect()
    early = F.lit(False)
    for partition, first, last in ranges:
        early |= (F.col("partition") == partition) & (F.col("offset") < (first + last + 1) // 2)
    source = tables.fresh_path(spark, "topic-files")
    messages.where(early).write.mode("overwrite").parquet(f"{source}/part=1")
    ingest = stream_ops.TestTableIngest(tables.fresh_path(spark, "test-table"))
    ingest.run(stream_ops.read_message_stream(spark, folder=f"{source}/*"))
    ingest.snapshot(spark)
    messages.where(~early).write.mode("overwrite").parquet(f"{source}/part=2")
    ingest.run(stream_ops.read_message_stream(spark, folder=f"{source}/*"))
    return ingest.table(spark)


def topic_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition of the test topic: volume, nulls, late and repeated messages."""
    return stream_ops.topic_health(context.messages(spark, data_dir))


def stream_class_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table = ingest_test_stream(spark, data_dir).table(spark)
    return table.groupBy("target").agg(F.count(F.lit(1)).alias("n_ids"))


def stream_score_test_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = context.seed_model(spark, data_dir)
    scorer = stream_ops.StreamScorer(
        tables.fresh_path(spark, "stream-scores"),
        featurize=fitted.featurize,
        score=lambda df: model_ops.positive_probability(fitted.classifier, df),
    )
    scorer.run(context.message_stream(spark, data_dir))
    return scorer.scores(spark)


def evaluate_on_streamed_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the smallest-id valid posts that never arrived as test messages; test on the stream."""
    test = ingest_test_stream(spark, data_dir).table(spark).where(corpus_ops.is_labelled("target"))
    valid = corpus_ops.valid_posts(context.posts(spark, data_dir))
    candidates = valid.join(test_message_ids(spark, data_dir), "id", "left_anti")
    train_rows = tables.materialize(take_smallest(candidates, "id", context.SEED_SIZE))
    feature_model = tfidf_pipeline(context.cleaner(spark, data_dir)).fit(train_rows)
    train = feature_model.transform(train_rows).select(
        "features", model_ops.binary_label().alias("label")
    )
    classifier = model_ops.fit_classifier(train, context.DEFAULT_C)
    scored = model_ops.positive_probability(
        classifier, feature_model.transform(context.with_text(test)).select("target", "features")
    )
    return model_ops.evaluate(scored)


# Expected-result SQL (DuckDB) for topic_health; tests compare the job with it.

TOPIC_HEALTH_SQL = """
WITH m AS (
    SELECT "partition", "offset", value, "timestamp",
           lag("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset") AS previous,
           row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS turn
    FROM post_messages
)
SELECT "partition", count(*) AS n_messages, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       count(*) FILTER (WHERE "timestamp" < previous) AS n_late,
       count(*) FILTER (WHERE value IS NOT NULL AND turn > 1) AS n_repeats
FROM m
GROUP BY "partition"
"""
