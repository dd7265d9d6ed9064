"""Jobs over a data folder, each against a plain pandas version of what it should return."""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pytest

from labelwise.operators import model as model_ops
from labelwise.plans import context, corpus_jobs, model_jobs, stream_jobs
from labelwise.sources import tables
from labelwise.streaming.messages import decode_message

SEED = 300


@pytest.fixture(scope="module")
def valid(spark, sf0001) -> pd.DataFrame:
    """Distinct labelled posts whose id is on no other such row."""
    posts = context.posts(spark, sf0001).toPandas()
    labelled = posts[posts["target"].isin([0.0, 4.0])].drop_duplicates()
    return labelled[~labelled["id"].duplicated(keep=False)].sort_values("id")


@pytest.fixture(scope="module")
def decoded(spark, sf0001) -> pd.DataFrame:
    rows = context.messages(spark, sf0001).toPandas()
    fields = [decode_message(v) for v in rows["value"]]
    return rows.join(pd.DataFrame(fields, columns=["reason", "id", "target", "date", "flag", "user", "text"]))


@pytest.fixture
def small_seed(monkeypatch):
    """A seed set that leaves labelled posts in the pool."""
    monkeypatch.setattr(context, "seed_model", functools.partial(context.seed_model, seed_size=SEED))
    monkeypatch.setattr(context, "SEED_SIZE", SEED)
    monkeypatch.setattr(context, "BATCH_SIZE", 50)


def test_split_corpus_writes_all_sets(spark, sf0001, valid, tmp_path):
    posts = context.posts(spark, sf0001)
    stored, counts = corpus_jobs.split_corpus(posts, str(tmp_path), size_rule=corpus_jobs.whole_corpus_sizes)
    part = len(valid) // 12
    split = stored.toPandas().set_index("id")["split"]
    assert split.value_counts().to_dict() == {"seed": part, "test": part, "pool": len(valid) - 2 * part}
    assert set(split[split == "seed"].index) == set(valid["id"][:part])
    assert counts.groupBy().sum("n_rows").first()[0] == len(valid)
    for name in ("seed", "test", "pool"):
        ids = {r["id"] for r in tables.read_csv(spark, f"{tmp_path}/{name}.csv", tables.POST_SCHEMA).collect()}
        assert ids == set(split[split == name].index)
    labels = tables.read_csv(spark, f"{tmp_path}/labels.csv", "target double, id long, user string").toPandas()
    assert labels.set_index("id")["target"].to_dict() == valid.set_index("id")["target"].to_dict()


def test_too_few_posts_write_nothing(spark, sf0001, tmp_path):
    with pytest.raises(ValueError):
        corpus_jobs.split_corpus(context.posts(spark, sf0001), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_exclude_test_rows(spark, sf0001, valid, decoded):
    arrived = set(decoded["id"][decoded["reason"].isna()])
    found = {r["id"] for r in corpus_jobs.exclude_test_rows_job(spark, sf0001).collect()}
    assert found == set(valid["id"]) - arrived


def test_decoded_and_rejected_messages(spark, sf0001, decoded):
    valid_messages = stream_jobs.stream_decode_job(spark, sf0001).toPandas()
    rejects = stream_jobs.stream_rejects_job(spark, sf0001).toPandas()
    assert len(valid_messages) + len(rejects) == len(decoded)
    want = decoded[decoded["reason"].notna()].set_index(["partition", "offset"])["reason"]
    assert rejects.set_index(["partition", "offset"])["reason"].to_dict() == want.to_dict()
    texts = decoded[decoded["reason"].isna()].set_index(["partition", "offset"])["text"]
    assert valid_messages.set_index(["partition", "offset"])["text"].to_dict() == texts.to_dict()


def test_streamed_class_distribution(spark, sf0001, decoded):
    latest = decoded[decoded["reason"].isna()].sort_values(["timestamp", "partition", "offset"]).drop_duplicates("id", keep="last")
    want = latest["target"].fillna(-1).value_counts().to_dict()
    rows = stream_jobs.stream_class_distribution_job(spark, sf0001).collect()
    assert {-1 if r["target"] is None else r["target"]: r["n_ids"] for r in rows} == want


def test_evaluation_outside_the_seed(spark, sf0001, valid, small_seed):
    scored = model_jobs.predict_sentiment_job(spark, sf0001).toPandas().set_index("id")
    posts = context.posts(spark, sf0001).toPandas().drop_duplicates()
    alone = posts[~posts["id"].duplicated(keep=False)].set_index("id")["target"]
    assert set(scored.index) == set(alone.index) - set(valid["id"][:SEED])
    pairs = scored.join(alone)
    pairs = pairs[pairs["target"].isin([0.0, 4.0])]
    assert len(pairs) > 300
    row = model_jobs.evaluate_model_job(spark, sf0001).first()
    assert row["n"] == len(pairs)
    assert row["acc"] == pytest.approx((pairs["prediction"] == pairs["target"]).mean())
    p_true = np.where(pairs["target"] == 4.0, pairs["p_positive"], 1 - pairs["p_positive"])
    assert row["loss"] == pytest.approx(-np.log(np.maximum(p_true, 1e-15)).mean())


def test_picked_and_remaining(spark, sf0001, small_seed):
    scores = model_jobs.uncertainty_scores_job(spark, sf0001).toPandas()
    want = scores.sort_values(["uncertainty", "id"], ascending=[False, True])["id"][:50]
    rows = model_jobs.split_picked_remaining_job(spark, sf0001).toPandas()
    assert len(rows) == len(scores)
    assert set(rows["id"][rows["picked"]]) == set(want)


def test_teaching_adds_labelled_picks(spark, sf0001, small_seed, monkeypatch):
    sizes = []
    fit = model_ops.fit_classifier
    monkeypatch.setattr(model_ops, "fit_classifier", lambda train, *a, **k: sizes.append(train.count()) or fit(train, *a, **k))
    weights = model_jobs.teach_model_job(spark, sf0001)
    assert weights.count() == 1001
    assert SEED == sizes[0] < sizes[1] <= SEED + 60


def test_refit_uses_the_whole_seed_with_the_best_strength(spark, sf0001, small_seed):
    best = model_jobs.tune_regularization_job(spark, sf0001, trials=2).where("best").first()["c"]
    refitted = model_jobs.refit_best_job(spark, sf0001, trials=2).toPandas().set_index("bucket")["weight"]
    direct = model_ops.weights_table(spark, context.seed_model(spark, sf0001, c=best).classifier).toPandas()
    assert np.allclose(refitted.sort_index(), direct.set_index("bucket")["weight"].sort_index(), rtol=1e-3, atol=1e-6)


def test_evaluation_on_the_streamed_test_set(spark, sf0001, decoded):
    latest = decoded[decoded["reason"].isna()].sort_values(["timestamp", "partition", "offset"]).drop_duplicates("id", keep="last")
    row = stream_jobs.evaluate_on_streamed_test_job(spark, sf0001).first()
    assert row["n"] == latest["target"].isin([0.0, 4.0]).sum()
    assert 0.4 < row["acc"] <= 1
