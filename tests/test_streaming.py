"""Decoding the test topic, upserting by id, rejects, and restarting from a checkpoint."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from labelwise.sources import tables
from labelwise.streaming import messages as stream_ops


# Made-up message values, several deliberately broken, one per reject reason.
@pytest.mark.parametrize(
    "value, reason",
    [
        (None, "null_value"),
        (b"\xff\xfe{}", "not_utf8"),
        (b'{"id": 1, "text": "cut', "bad_json"),
        (b"[1, 2]", "bad_json"),
        (b'{"id": 1} {"id": 2}', "bad_json"),
        (b'{"text": "x"}', "no_id"),
        (b'{"id": null}', "no_id"),
        (b'{"id": "12"}', "bad_id"),
        (b'{"id": 1.5}', "bad_id"),
        (b'{"id": 99999999999999999999}', "bad_id"),
        (b'{"id": ' + b"9" * 5000 + b"}", "bad_id"),
        (b'{"id": 1, "target": Infinity}', "bad_json"),
        (b'{"id": 1, "x": ' + b"[" * 100_000 + b"]" * 100_000 + b"}", "bad_json"),
        (b'{"id": 1, "target": 100000000000000000000000}', None),
        (b'{"id": 1, "target": "4"}', "bad_field"),
        (b'{"id": 1, "text": 5}', "bad_field"),
        (b'{"id": 1, "target": NaN, "text": NaN, "extra": [1]}', None),
        (b'{"id": -3, "target": 4, "text": "\\u00e9\\n"}', None),
    ],
)
def test_decode_rules(value, reason):
    assert stream_ops.decode_message(value)[0] == reason


def test_decoded_fields():
    reason, ident, target, date, flag, user, text = stream_ops.decode_message(
        b'{"id": 7, "target": NaN, "date": "d", "user": null, "text": "\\u00e9\\n"}'
    )
    assert (reason, ident, target, date, flag, user, text) == (None, 7, None, "d", None, None, "é\n")


def _message(partition, offset, ts, value):
    return (None, value, "posts-test", partition, offset, ts, 0)


def _write(spark, folder, rows):
    df = spark.createDataFrame(rows, stream_ops.MESSAGE_SCHEMA)
    df.write.mode("append").parquet(folder)


def test_upsert_fixture_and_restart(spark):
    import datetime as dt

    def t(second):
        return dt.datetime(2026, 1, 1, 0, 0, second)

    def enc(fields):
        return json.dumps(fields).encode()

    # Made-up messages: an edit, a cut-off object, one without an id, and a late edit.
    source = tables.fresh_path(spark, "topic")
    _write(spark, source, [
        _message(0, 0, t(1), enc({"id": 1, "text": "old"})),
        _message(0, 1, t(2), enc({"id": 2, "text": "x"})),
    ])
    ingest = stream_ops.TestTableIngest(tables.fresh_path(spark, "table"))
    ingest.run(stream_ops.read_message_stream(spark, folder=source))
    _write(spark, source, [
        _message(2, 0, t(3), b'{"id": 1, "x": ' + b"[" * 100_000),
        _message(2, 1, t(3), b'{"id": 1, "target": -Infinity}'),
        _message(1, 0, t(3), enc({"id": 1, "text": "new"})),
        _message(1, 1, t(4), b"{oops"),
        _message(0, 2, t(5), enc({"text": "no id"})),
        _message(0, 3, t(0), enc({"id": 2, "text": "late edit loses"})),
    ])
    ingest.run(stream_ops.read_message_stream(spark, folder=source))
    table = {r["id"]: r["text"] for r in ingest.table(spark).collect()}
    assert table == {1: "new", 2: "x"}
    assert sorted(r["reason"] for r in ingest.rejects(spark).collect()) == ["bad_json"] * 3 + ["no_id"]
    ingest.run(stream_ops.read_message_stream(spark, folder=source))
    assert {r["id"]: r["text"] for r in ingest.table(spark).collect()} == table
    assert ingest.rejects(spark).count() == 4


def test_publish_then_decode_round_trip(spark, sf0001):
    from labelwise.plans import context

    posts = context.posts(spark, sf0001)
    encoded = stream_ops.encode_messages(posts)
    decoded = stream_ops.decode(encoded.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("long")).withColumn("timestamp", F.current_timestamp()))
    assert decoded.where("decoded.reason IS NOT NULL").count() == 0
    back = stream_ops.valid_rows(decoded).select("target", "id", "date", "flag", "user", "text")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, posts.collect()), key=repr)


def test_resume_equals_single_run(spark, sf001):
    from labelwise.plans import stream_jobs

    once = stream_jobs.ingest_test_stream_job(spark, sf001)
    resumed = stream_jobs.resume_test_stream_job(spark, sf001)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, resumed.collect()), key=repr)


def test_stream_scores_match_batch_scoring(spark, sf001):
    from labelwise.operators import model as model_ops
    from labelwise.plans import context, stream_jobs

    fitted = context.seed_model(spark, sf001)
    scorer = stream_ops.StreamScorer(
        tables.fresh_path(spark, "scores"),
        featurize=fitted.featurize,
        score=lambda df: model_ops.positive_probability(fitted.classifier, df),
    )
    scorer.run(context.message_stream(spark, sf001))
    streamed = {r["id"]: r["p_positive"] for r in scorer.scores(spark).collect()}
    table = context.with_text(stream_jobs.ingest_test_stream(spark, sf001).table(spark))
    batch = {r["id"]: r["p_positive"] for r in fitted.score(table).select("id", "p_positive").collect()}
    assert streamed.keys() == batch.keys() and len(batch) > 0
    assert all(abs(streamed[i] - batch[i]) <= 1e-9 + 1e-6 * abs(batch[i]) for i in batch)


def made_up_topic(spark, name: str, values: list[list[bytes]]) -> None:
    """Registers a stream source with partitions and offsets; ``upto`` limits how many messages of each are there yet."""
    from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

    schema = stream_ops.MESSAGE_SCHEMA

    class Offsets(InputPartition):
        def __init__(self, partition: int, start: int, end: int):
            self.partition, self.start, self.end = partition, start, end

    class Reader(DataSourceStreamReader):
        def __init__(self, upto: list[int]):
            self.upto = upto

        def initialOffset(self) -> dict:
            return {str(p): 0 for p in range(len(values))}

        def latestOffset(self) -> dict:
            return {str(p): min(n, len(values[p])) for p, n in enumerate(self.upto)}

        def partitions(self, start: dict, end: dict) -> list:
            return [Offsets(int(p), start[p], end[p]) for p in end if end[p] > start[p]]

        def read(self, part):
            import datetime as dt

            for offset in range(part.start, part.end):
                time = dt.datetime(2026, 1, 1, 0, 0, offset)
                yield (None, values[part.partition][offset], "made-up", part.partition, offset, time, 0)

    class Topic(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self):
            return schema

        def streamReader(self, schema):
            return Reader(json.loads(self.options["upto"]))

    spark.dataSource.register(Topic)


def test_restart_in_the_middle_of_a_partition(spark):
    # Made-up posts: later offsets edit earlier ones, and one message of each partition is broken.
    values = [
        [json.dumps({"id": i % 4 + 10 * p, "text": f"{p}-{i}"}).encode() if i != 3 else b"{broken" for i in range(9)]
        for p in range(3)
    ]
    made_up_topic(spark, "made-up-topic", values)

    def ingested(*stops: list[int]) -> stream_ops.TestTableIngest:
        ingest = stream_ops.TestTableIngest(tables.fresh_path(spark, "topic-table"))
        for upto in stops:
            ingest.run(spark.readStream.format("made-up-topic").option("upto", json.dumps(upto)).load())
        return ingest

    once, resumed = ingested([9, 9, 9]), ingested([2, 5, 0], [4, 5, 7], [9, 9, 9])
    for table in ("table", "rejects"):
        a, b = (sorted(map(tuple, getattr(i, table)(spark).collect()), key=repr) for i in (once, resumed))
        assert a == b
    assert [(r["partition"], r["offset"]) for r in resumed.rejects(spark).orderBy("partition").collect()] == [(0, 3), (1, 3), (2, 3)]
    # Every message was read exactly once.
    versions = resumed.table(spark).collect()
    assert {r["id"]: r["text"] for r in versions} == {i + 10 * p: f"{p}-{max(k for k in range(9) if k % 4 == i and k != 3)}" for p in range(3) for i in range(4)}


@pytest.fixture(scope="module")
def topic_in_files(spark, sf0001, tmp_path_factory) -> str:
    """A data folder whose tables are folders of several files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("posts", "post_messages", "slang_terms", "emoticons"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_topic_of_several_files_is_decoded(spark, sf0001, topic_in_files):
    from labelwise.plans import stream_jobs

    decoded = stream_jobs.stream_decode_job(spark, topic_in_files)
    assert decoded.count() > 0
    assert sorted(map(str, decoded.collect())) == sorted(map(str, stream_jobs.stream_decode_job(spark, sf0001).collect()))


def test_a_topic_of_several_files_has_its_rejects(spark, sf0001, topic_in_files):
    from labelwise.plans import stream_jobs

    rejected = stream_jobs.stream_rejects_job(spark, topic_in_files)
    n_valid = stream_jobs.stream_decode_job(spark, topic_in_files).count()
    assert rejected.count() + n_valid == spark.read.parquet(f"{sf0001}/post_messages.parquet").count()
    assert sorted(map(str, rejected.collect())) == sorted(map(str, stream_jobs.stream_rejects_job(spark, sf0001).collect()))


def test_a_topic_of_several_files_is_scored(spark, topic_in_files):
    from labelwise.plans import stream_jobs

    ids = {r["id"] for r in stream_jobs.ingest_test_stream_job(spark, topic_in_files).collect()}
    scores = stream_jobs.stream_score_test_messages_job(spark, topic_in_files).collect()
    assert ids and {r["id"] for r in scores} == ids and len(scores) == len(ids)


def test_a_scorer_that_saw_no_message_has_no_scores(spark):
    scorer = stream_ops.StreamScorer(tables.fresh_path(spark, "scores"), featurize=None, score=None)
    assert scorer.scores(spark).count() == 0
