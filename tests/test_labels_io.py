"""Label joins and table round trips (CSV, JSON Lines, keyed change log)."""

from __future__ import annotations

import datetime as dt


from helpers import assert_same_rows, spark_rows
from labelwise.operators import metrics as metric_ops
from labelwise.plans import corpus_jobs, context
from labelwise.sources import changelog, tables


def test_csv_round_trip_keeps_text(spark, odd):
    posts = context.posts(spark, odd)
    back = corpus_jobs.csv_round_trip_strings_job(spark, odd)
    assert_same_rows(spark_rows(back), spark_rows(tables.as_strings(posts)))
    typed = corpus_jobs.csv_read_typed_job(spark, odd)
    assert_same_rows(spark_rows(typed), spark_rows(posts))


def test_made_up_tricky_values_round_trip(spark, tmp_path):
    # Made-up rows with quotes, separators and blank values.
    rows = [(0.0, 1, ' lead', 'q"uote', None, 'a,b\r\nc\rd\ne\tf\x1f  '), (4.0, 2, "", "", " ", '"'), (2.0, 3, "x", "é中😊", "u", "  ")]
    df = spark.createDataFrame(rows, tables.POST_SCHEMA)
    path = str(tmp_path / "csv")
    tables.write_csv(df, path)
    tables.write_csv(df, path)
    back = tables.read_csv(spark, path, tables.POST_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_json_lines_load_appends(spark, sf0001):
    path = tables.fresh_path(spark, "search")
    posts = context.posts(spark, sf0001)
    tables.write_json_lines(posts, path)
    once = tables.read_json_lines(spark, path, tables.POST_STRING_SCHEMA)
    want = spark_rows(tables.as_strings(posts).na.fill(""))
    assert_same_rows(spark_rows(once), want)
    tables.write_json_lines(posts, path)
    assert tables.read_json_lines(spark, path, tables.POST_STRING_SCHEMA).count() == 2 * posts.count()


def test_pool_load_replaces_table(spark, sf0001):
    out = corpus_jobs.load_pool_index_job(spark, sf0001)
    posts = context.posts(spark, sf0001)
    assert out.columns == ["id", "date", "flag", "user", "text"]
    assert_same_rows(spark_rows(out), spark_rows(tables.as_strings(posts.drop("target"))))


def test_changelog_latest_wins_and_replays_are_harmless(spark, tmp_path):
    path = str(tmp_path / "log")
    first = spark.createDataFrame([(1, "old", 1), (2, "x", 1)], "k long, v string, ver long")
    second = spark.createDataFrame([(1, "new", 2)], "k long, v string, ver long")
    changelog.write_batch(first, path, 0)
    changelog.write_batch(second, path, 1)
    changelog.write_batch(second, path, 1)
    got = dict((r["k"], r["v"]) for r in changelog.read_latest(spark, path, ["k"], ["ver"]).collect())
    assert got == {1: "new", 2: "x"}


def test_learning_curve_fixture(spark):
    rows = [(1, r, n, 0.5 + r / 100, 0.4, None if r == 3 else 0.3, 0.1, dt.datetime(2026, 1, 1)) for r, n in enumerate(range(10, 130, 10))]
    rows.append((2, 0, 10, 0.9, 0.1, 0.95, 0.1, dt.datetime(2026, 1, 2)))
    df = spark.createDataFrame(rows, "run_id long, round_no int, n_new_samples long, acc float, f1_neg float, f1_pos float, loss float, logged_at timestamp")
    got = metric_ops.learning_curve(df).orderBy("n_new_samples").collect()
    assert [r["n_new_samples"] for r in got] == list(range(10, 120, 10))
    first = got[0]
    assert abs(first["acc_max"] - 0.9) < 1e-6 and abs(first["f1_neg_max"] - 0.4) < 1e-6 and abs(first["f1_pos_max"] - 0.95) < 1e-6
    assert got[3]["f1_pos_max"] is None


def test_changelog_snapshot_gives_the_same_view(spark, tmp_path):
    path = str(tmp_path / "log")

    def rows(items):
        return spark.createDataFrame(items, "k long, v string, ver long")

    changelog.write_batch(rows([(1, "a", 1), (2, "b", 1)]), path, 0)
    changelog.write_batch(rows([(1, "c", 2)]), path, 1)
    assert changelog.snapshot(spark, path, ["k"], ["ver"]) == 1
    changelog.write_batch(rows([(2, "d", 3), (3, "e", 1)]), path, 2)
    changelog.write_batch(rows([(1, "late", 0)]), path, 3)
    got = {r["k"]: r["v"] for r in changelog.read_latest(spark, path, ["k"], ["ver"]).collect()}
    assert got == {1: "c", 2: "d", 3: "e"}
    assert changelog.snapshot(spark, path, ["k"], ["ver"]) == 3
    again = {r["k"]: r["v"] for r in changelog.read_latest(spark, path, ["k"], ["ver"]).collect()}
    assert again == got


def test_large_csv_files_are_divided_where_values_hold_no_line_breaks(spark, tmp_path):
    from labelwise.sources import tables

    path = str(tmp_path / "plain")
    tables.write_csv(spark.range(50_000).selectExpr("id", "'some text' as text").coalesce(1), path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        whole, divided = (tables.read_csv(spark, path, "id long, text string", line_breaks=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and divided.rdd.getNumPartitions() > 3
        assert whole.exceptAll(divided).count() == 0 and divided.count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
