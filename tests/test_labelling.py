"""Jobs that label the corpus and watch the model, on made-up posts whose words give their class away."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labelwise.functions.cleaner import TextCleaner
from labelwise.plans import corpus_jobs, labelling_jobs
from labelwise.sources import tables
from labelwise.streaming import messages as stream_ops

POSTS = "target double, id long, date string, flag string, user string, text string"
CLEANER = TextCleaner.with_lexicons([], [])


def made_up_posts(spark, n: int, first: int = 0):
    words = (("sad", "awful", "worst"), ("happy", "great", "best"))
    rows = [(4.0 * (i % 2), i, "d", "NO_QUERY", f"u{i}", f"{words[i % 2][i % 3]} day {words[i % 2][i // 3 % 3]}") for i in range(first, first + n)]
    return spark.createDataFrame(rows, POSTS)


def test_labels_from_annotators_and_model(spark, tmp_path):
    posts = made_up_posts(spark, 60)
    labels = [(4.0 * (i % 2), i, f"u{i}") for i in range(30)]
    labels += [(0.0, 1, "u1"), (4.0, 2, "U2"), (4.0, 31, None), (None, 33, "u33"), (0.0, 4, "u4")]
    labels = spark.createDataFrame(labels, "target double, id long, user string")
    rows = {r["id"]: r for r in labelling_jobs.label_documents(posts, labels, CLEANER, str(tmp_path / "m")).collect()}
    assert len(rows) == 60
    assert {i for i, r in rows.items() if r["source"] == "annotator"} == set(range(30)) - {1}
    assert all(r["label"] == 4.0 * (i % 2) for i, r in rows.items())
    with pytest.raises(ValueError):
        labelling_jobs.label_documents(posts, labels.where("target = 0"), CLEANER, str(tmp_path / "n"))


def test_a_wrong_label_is_doubtful(spark):
    posts = made_up_posts(spark, 60).withColumn("label", F.when(F.col("id") == 7, 0.0).otherwise(F.col("target")))
    rows = {r["id"]: r["p_label"] for r in labelling_jobs.doubtful_labels(posts, CLEANER, parts=4).collect()}
    assert len(rows) == 60
    assert min(rows, key=rows.get) == 7
    right = {r["id"]: r["p_label"] for r in labelling_jobs.doubtful_labels(posts.withColumn("label", F.col("target")), CLEANER, parts=4).collect()}
    assert rows[7] == pytest.approx(1 - right[7], rel=1e-3)


def test_written_days(spark):
    cases = {
        "Mon Apr 06 22:19:45 PDT 2009": dt.date(2009, 4, 6),
        "2009-04-06 22:19:45": dt.date(2009, 4, 6),
        "Mon Feb 30 22:19:45 PDT 2009": None,
        "Mon Foo 03 22:19:45 PDT 2009": None,
        "2009-04-06": None,
        "yesterday": None,
        None: None,
    }
    rows = spark.createDataFrame([(d,) for d in cases], "date string").select("date", labelling_jobs.written_day("date")).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_strategies_end_alike(spark):
    result = labelling_jobs.compare_strategies(made_up_posts(spark, 120), made_up_posts(spark, 20, 500), CLEANER, rounds=3)
    rows = {(r["strategy"], r["round"]): r for r in result.collect()}
    assert [rows["random", i]["n_new_samples"] for i in range(4)] == [10, 47, 84, 120]
    assert [rows["uncertain", i]["n_new_samples"] for i in range(4)] == [10, 47, 84, 120]
    for i in (0, 3):
        assert rows["random", i]["loss"] == pytest.approx(rows["uncertain", i]["loss"], rel=1e-3)


def test_strategies_store_each_training_row_once(spark, monkeypatch):
    written = []

    def counting(write):
        def counted(df, *args):
            table = write(df, *args)
            if table.columns == ["features", "label"]:
                written.append(table.count())
            return table

        return counted

    for name in ("stored", "materialize"):
        monkeypatch.setattr(tables, name, counting(getattr(tables, name)))
    labelling_jobs.compare_strategies(made_up_posts(spark, 120), made_up_posts(spark, 20, 500), CLEANER, rounds=3)
    assert sum(written) == 2 * (120 - 10)


def test_each_part_of_the_labels_is_read_alone(spark):
    posts = made_up_posts(spark, 40).withColumn("label", F.col("target"))
    scored = labelling_jobs.doubtful_labels(posts, CLEANER, parts=3)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "_part" in plan.split("PartitionFilters: [", 1)[1].split("]")[0]


def test_delivery_status(spark):
    posts = spark.createDataFrame([(4.0, 1, "d", "f", "u", "a"), (None, 2, "d", "f", "u", None), (0.0, 3, "d", "f", "u", "c")] * 2, POSTS)
    delivered = [(4.0, 1, "d", "f", "u", "a"), (float("nan"), 2, "d", "f", "u", None), (0.0, 3, "d", "f", "u", "C"), (0.0, 4, "d", "f", "u", "x")]
    counts = spark.createDataFrame([(i, i) for i in range(1, 5)], "id long, n_messages long")
    found = labelling_jobs.check_delivery(spark.createDataFrame(delivered, POSTS), counts, posts).collect()
    assert sorted(map(tuple, found)) == [(1, "same", 1), (2, "same", 2), (3, "changed", 3), (4, "unknown", 4)]


def test_drift_is_counted_once(spark):
    source = tables.fresh_path(spark, "topic")

    def send(offset: int, texts: list[str]) -> None:
        rows = [(None, f'{{"id": 1, "text": "{t}"}}'.encode(), "t", 0, offset + i, dt.datetime(2026, 1, 1 + i), 0) for i, t in enumerate(texts)]
        spark.createDataFrame(rows, stream_ops.MESSAGE_SCHEMA).write.mode("append").parquet(source)

    monitor = labelling_jobs.DriftMonitor(tables.fresh_path(spark, "drift"), lambda df: df.withColumn("p_positive", F.col("text").cast("double")))
    for offset, texts in ((0, ["0.5", "0.9"]), (2, ["0.7"])):
        send(offset, texts)
        monitor.run(stream_ops.read_message_stream(spark, folder=source))
    rows = sorted(tuple(r) for r in monitor.by_day(spark).collect())
    assert rows == [(dt.date(2026, 1, 1), 2, pytest.approx(0.6), 0.5), (dt.date(2026, 1, 2), 1, pytest.approx(0.9), 0.0)]


def test_raw_import(spark, tmp_path):
    text = 'none,1,d,"é ""q"", x",u,"a\r\nb"\n4.0,x2,d,f,u,\n0.0,3,d,f,u,""\n'
    (tmp_path / "raw.csv").write_bytes(text.encode("iso-8859-1"))
    rows = corpus_jobs.import_raw_corpus(spark, str(tmp_path / "raw.csv"), str(tmp_path / "bad")).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [
            (None, 1, "d", 'é "q", x', "u", "a\r\nb", ["target"]),
            (4.0, None, "d", "f", "u", None, ["id"]),
            (0.0, 3, "d", "f", "u", "", []),
        ],
        key=str,
    )
    assert sorted(r["id"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == ["1", "x2"]
    with pytest.raises(Exception, match="target does not parse"):
        corpus_jobs.import_raw_corpus(spark, str(tmp_path / "raw.csv"), str(tmp_path / "bad"), strict=True).collect()


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    from labelwise.plans.labelling_jobs import written_day

    dates = ["2009-04-06 22:19:45", "2009-04-06 22:19:45\n", "Mon Apr 06 22:19:45 PDT 2009", "Mon Apr 06 22:19:45 PDT 2009\n"]
    rows = spark.createDataFrame([(d,) for d in dates], "d string").select(written_day("d")).collect()
    assert [str(r[0]) for r in rows] == ["2009-04-06", "None", "2009-04-06", "None"]
