"""The test set as a message stream: publish, decode, reject, upsert and score.

Messages carry one post as a UTF-8 JSON object. Decoding has to tell JSON
types apart exactly (an id of ``123`` is valid, ``"123"`` is not) and accept
the bare ``NaN`` token producers write for missing values. Spark's JSON
functions coerce numbers into string fields and quoted numbers into numeric
ones, so the decision is made by a small Arrow-batched pandas function over
the ``value`` column. Everything around it (reading, keeping the latest
version per id, writing) is Structured Streaming and DataFrame work.

Upserts go to a change log (see ``labelwise.sources.changelog``): each
micro-batch writes its own folder with overwrite, so a batch replayed after a
failure rewrites the same rows, and the checkpoint makes a restart resume
where the last committed batch ended.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from labelwise.sources import changelog

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
DECODED_TYPE = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("date", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)
POST_FIELDS = ["target", "id", "date", "flag", "user", "text"]
STRING_FIELDS = ["date", "flag", "user", "text"]
VERSION_ORDER = ["timestamp", "partition", "offset"]
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_INT64 = (-(2**63), 2**63 - 1)


def _reject(reason: str) -> tuple:
    return (reason, None, None, None, None, None, None)


def _clean_string(s: str) -> str:
    return _LONE_SURROGATE.sub("\ufffd", s)


def _json_integer(digits: str) -> int | float:
    """An integer; one with more digits than 64 bits can hold becomes a float, which no id may be."""
    return int(digits) if len(digits) <= 20 else float(digits)


def _json_constant(name: str) -> float:
    """Of the bare number tokens only NaN is accepted."""
    if name != "NaN":
        raise ValueError(name)
    return math.nan


def decode_message(value: bytes | None) -> tuple:
    """(reason, id, target, date, flag, user, text); reason is None for a valid message.

    Reasons, first that applies: null_value, not_utf8, bad_json (not exactly
    one JSON object), no_id, bad_id (not a JSON integer within 64 bits),
    bad_field (a known field of the wrong type). NaN and absent fields are null.
    """
    if value is None:
        return _reject("null_value")
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return _reject("not_utf8")
    try:
        obj = json.loads(text, parse_int=_json_integer, parse_constant=_json_constant)
    except (ValueError, RecursionError):
        return _reject("bad_json")
    if not isinstance(obj, dict):
        return _reject("bad_json")
    ident = obj.get("id")
    if ident is None:
        return _reject("no_id")
    if isinstance(ident, bool) or not isinstance(ident, int) or not _INT64[0] <= ident <= _INT64[1]:
        return _reject("bad_id")
    target = obj.get("target")
    if target is not None:
        if isinstance(target, bool) or not isinstance(target, (int, float)):
            return _reject("bad_field")
        target = None if math.isnan(target) else float(target)
    fields = []
    for name in STRING_FIELDS:
        v = obj.get(name)
        if isinstance(v, float) and math.isnan(v):
            v = None
        if v is not None and not isinstance(v, str):
            return _reject("bad_field")
        fields.append(None if v is None else _clean_string(v))
    return (None, ident, target, *fields)


@F.pandas_udf(DECODED_TYPE)
def decode_values(values: pd.Series) -> pd.DataFrame:
    rows = [decode_message(v) for v in values]
    cols = list(zip(*rows)) if rows else [[] for _ in range(7)]
    return pd.DataFrame(
        {
            "reason": pd.array(cols[0], dtype="string"),
            "id": pd.array(cols[1], dtype="Int64"),
            "target": pd.array(cols[2], dtype="Float64"),
            "date": pd.array(cols[3], dtype="string"),
            "flag": pd.array(cols[4], dtype="string"),
            "user": pd.array(cols[5], dtype="string"),
            "text": pd.array(cols[6], dtype="string"),
        }
    )


def decode(messages: DataFrame) -> DataFrame:
    """Messages plus a ``decoded`` struct (reason and post fields)."""
    return messages.withColumn("decoded", decode_values("value"))


def valid_rows(decoded: DataFrame) -> DataFrame:
    """(partition, offset, timestamp, id, target, date, flag, user, text) per valid message."""
    return decoded.where(F.col("decoded.reason").isNull()).select(
        "partition",
        "offset",
        "timestamp",
        *[F.col(f"decoded.{c}").alias(c) for c in ["id", "target", "date", "flag", "user", "text"]],
    )


def rejected_rows(decoded: DataFrame) -> DataFrame:
    """(partition, offset, value, reason) per message that cannot be decoded."""
    return decoded.where(F.col("decoded.reason").isNotNull()).select(
        "partition", "offset", "value", F.col("decoded.reason").alias("reason")
    )


def encode_messages(posts: DataFrame, key_by_id: bool = True) -> DataFrame:
    """(key, value): one UTF-8 JSON object per row with the six post fields.

    Nulls are written as JSON null; the key is the id's decimal digits.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in POST_FIELDS]), {"ignoreNullFields": "false"})
    key = F.col("id").cast("string").cast("binary") if key_by_id else F.lit(None).cast("binary")
    return posts.select(key.alias("key"), F.encode(value, "UTF-8").alias("value"))


def publish(posts: DataFrame, topic: str, kafka_options: dict | None = None, folder: str | None = None) -> None:
    """Send each row as one message: to a Kafka topic, or to a folder of message files."""
    messages = encode_messages(posts)
    if kafka_options is not None:
        messages.withColumn("topic", F.lit(topic)).write.format("kafka").options(**kafka_options).save()
    elif folder is not None:
        messages.withColumn("topic", F.lit(topic)).write.mode("append").parquet(folder)
    else:
        raise ValueError("give kafka_options or a folder")


def read_message_stream(
    spark: SparkSession,
    folder: str | None = None,
    topic: str | None = None,
    kafka_options: dict | None = None,
    max_files_per_trigger: int | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """A streaming DataFrame of raw messages from Kafka (earliest offset) or from message files.

    ``file_name`` (a glob) keeps only matching files of ``folder``.
    """
    if kafka_options is not None:
        return (
            spark.readStream.format("kafka")
            .options(**kafka_options)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(folder)


def run_to_end(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``batch_fn``, then stop."""
    query = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class TestTableIngest:
    """Upserts decoded messages by id into a test table and quarantines the rest.

    Layout under ``root``: ``table/`` (change log of posts), ``rejects/``
    (rejected messages, one folder per batch) and ``checkpoint/``.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.table_path = f"{self.root}/table"
        self.rejects_path = f"{self.root}/rejects"
        self.checkpoint = f"{self.root}/checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).persist()
        try:
            latest = changelog.latest_per_key(valid_rows(decoded), ["id"], VERSION_ORDER)
            changelog.write_batch(latest, self.table_path, batch_id)
            changelog.write_batch(rejected_rows(decoded), self.rejects_path, batch_id)
        finally:
            decoded.unpersist()

    def run(self, stream: DataFrame) -> None:
        run_to_end(stream, self.process_batch, self.checkpoint)

    def table(self, spark: SparkSession) -> DataFrame:
        """The test table: one row per id, the latest valid version."""
        latest = changelog.read_latest(spark, self.table_path, ["id"], VERSION_ORDER)
        if latest is None:
            return spark.createDataFrame([], "id bigint, target double, date string, flag string, user string, text string")
        return latest.select("id", "target", "date", "flag", "user", "text")

    def snapshot(self, spark: SparkSession) -> int | None:
        """Store the test table as of the last batch; later reads start from it."""
        return changelog.snapshot(spark, self.table_path, ["id"], VERSION_ORDER)

    def rejects(self, spark: SparkSession) -> DataFrame:
        log = changelog.read_log(spark, self.rejects_path)
        if log is None:
            return spark.createDataFrame([], "partition int, offset bigint, value binary, reason string")
        return log.select("partition", "offset", "value", "reason")


class StreamScorer:
    """Scores each valid message's text with fixed models, keeping the latest score per id."""

    def __init__(self, root: str, featurize: Callable[[DataFrame], DataFrame], score: Callable[[DataFrame], DataFrame]):
        self.root = root.rstrip("/")
        self.scores_path = f"{self.root}/scores"
        self.checkpoint = f"{self.root}/checkpoint"
        self.featurize = featurize
        self.score = score

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = valid_rows(decode(batch))
        latest = changelog.latest_per_key(rows, ["id"], VERSION_ORDER)
        scored = self.score(self.featurize(latest.withColumn("text", F.coalesce("text", F.lit("")))))
        changelog.write_batch(
            scored.select("id", "p_positive", *VERSION_ORDER), self.scores_path, batch_id
        )

    def run(self, stream: DataFrame) -> None:
        run_to_end(stream, self.process_batch, self.checkpoint)

    def scores(self, spark: SparkSession) -> DataFrame:
        latest = changelog.read_latest(spark, self.scores_path, ["id"], VERSION_ORDER)
        if latest is None:
            return spark.createDataFrame([], "id bigint, p_positive double")
        return latest.select("id", "p_positive")


# Offsets that one task puts in order to find late messages.
OFFSETS_PER_SLICE = 1_000_000


def topic_health(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, null values, late and repeated messages.

    A message is late when its timestamp is earlier than that of the message
    before it in the same partition, whatever offsets are missing in between.
    Partitions are ordered in slices of offsets; a slice's first message is
    compared with the last one of the slice before. A message is a repeat when
    the same value appeared at a smaller (partition, offset) anywhere in the
    topic, so the repeats of a partition are its values less those seen there first.
    """
    sliced = messages.withColumn("_slice", F.floor(F.col("offset") / OFFSETS_PER_SLICE))
    ends = sliced.groupBy("partition", "_slice").agg(F.max_by("timestamp", "offset").alias("_last"))
    before = ends.select(
        "partition", "_slice", F.lag("_last").over(Window.partitionBy("partition").orderBy("_slice")).alias("_before")
    )
    previous = F.lag("timestamp").over(Window.partitionBy("partition", "_slice").orderBy("offset"))
    late = F.col("timestamp") < F.coalesce("_previous", "_before")
    counts = (
        sliced.select("partition", "_slice", "offset", "timestamp", F.col("value").isNull().alias("_null"))
        .withColumn("_previous", previous)
        .join(before, ["partition", "_slice"])
        .groupBy("partition")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count_if("_null").alias("n_null_values"),
            F.count_if(late).alias("n_late"),
        )
    )
    first_seen = (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min(F.struct("partition", "offset")).alias("_first"))
        .groupBy(F.col("_first.partition").alias("partition"))
        .agg(F.count("*").alias("_new"))
    )
    repeats = F.col("n_messages") - F.col("n_null_values") - F.coalesce("_new", F.lit(0))
    return counts.join(first_seen, "partition", "left").select(*counts.columns, repeats.alias("n_repeats"))
