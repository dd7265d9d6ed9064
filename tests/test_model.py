"""The classifier against an exact Newton solution, and the metrics on fixed scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from labelwise.operators import model as model_ops
from labelwise.plans import context


def newton(X: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Minimiser of 0.5|w|^2 + c * sum log(1 + exp(-s (w.x + b))), intercept unpenalised."""
    Xa = np.hstack([X, np.ones((len(X), 1))])
    reg = np.ones(Xa.shape[1])
    reg[-1] = 0.0
    theta = np.zeros(Xa.shape[1])
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(Xa @ theta)))
        grad = reg * theta + c * Xa.T @ (p - y)
        hess = np.diag(reg) + c * (Xa.T * (p * (1 - p))) @ Xa + 1e-12 * np.eye(len(theta))
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta


@pytest.mark.parametrize("c", [1.0, 0.05])
def test_fit_matches_exact_minimiser(spark, sf0001, c):
    fitted = context.seed_model(spark, sf0001, c=c)
    train = fitted.featurize(fitted.seed).select(
        vector_to_array("features").alias("x"), model_ops.binary_label().alias("label")
    ).toPandas()
    X = np.stack(train["x"].to_numpy())
    y = train["label"].to_numpy()
    want = newton(X, y, c)
    got = np.append(fitted.classifier.coefficients.toArray(), fitted.classifier.intercept)
    scale = np.maximum(np.abs(want), 1e-3)
    assert np.max(np.abs(got - want) / scale) < 1e-3


def test_single_class_fails(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0]), 1.0), (Vectors.dense([2.0]), 1.0)], ["features", "label"])
    with pytest.raises(ValueError, match="one class"):
        model_ops.fit_classifier(df, 1.0)


def test_metrics_fixture(spark):
    df = spark.createDataFrame([(4.0, 0.9), (4.0, 0.4), (0.0, 0.2), (0.0, 0.3)], "target double, p_positive double")
    m = model_ops.evaluate(df).first()
    assert m["n"] == 4
    assert math.isclose(m["acc"], 0.75)
    assert math.isclose(m["f1_neg"], 0.8)
    assert math.isclose(m["f1_pos"], 2 / 3)
    assert math.isclose(m["loss"], 0.400367, rel_tol=1e-5)


def test_f1_is_zero_when_undefined(spark):
    df = spark.createDataFrame([(0.0, 0.1), (0.0, 0.2)], "target double, p_positive double")
    m = model_ops.evaluate(df).first()
    assert m["f1_pos"] == 0.0 and m["f1_neg"] == 1.0


def test_strengths_are_reproducible_and_in_range():
    a, b = model_ops.draw_strengths(5, 7), model_ops.draw_strengths(5, 7)
    assert a == b
    assert all(math.exp(-6) <= c <= math.exp(1) for c in a)


def test_tuning_marks_one_best(spark, sf0001):
    from labelwise.plans import model_jobs

    rows = model_jobs.tune_regularization_job(spark, sf0001, trials=3).collect()
    assert [r["trial"] for r in sorted(rows, key=lambda r: r["trial"])] == [1, 2, 3]
    assert sum(r["best"] for r in rows) == 1
    best = min(rows, key=lambda r: (r["val_loss"], r["trial"]))
    assert best["best"]


def test_predictions_follow_the_weights(spark, sf0001):
    """p_positive = sigmoid(w.x + b) with x the seed-fitted TF-IDF rows; metrics follow p."""
    import pandas as pd

    from labelwise.plans import feature_jobs, model_jobs

    weights = {r["bucket"]: r["weight"] for r in model_jobs.train_classifier_job(spark, sf0001).collect()}
    rows = feature_jobs.tfidf_seed_fitted_job(spark, sf0001).toPandas()
    margin = rows.assign(w=rows["bucket"].map(weights) * rows["value"]).groupby("id")["w"].sum()
    preds = model_jobs.predict_sentiment_job(spark, sf0001).toPandas().set_index("id")
    assert len(preds) > 0
    for ident, row in preds.iterrows():
        p = 1 / (1 + math.exp(-(margin.get(ident, 0.0) + weights[-1])))
        assert math.isclose(row["p_positive"], p, rel_tol=1e-3)
        assert row["prediction"] == (4.0 if row["p_positive"] > 0.5 else 0.0)

    from labelwise.plans import context

    targets = context.posts(spark, sf0001).select("id", "target").dropDuplicates(["id"]).toPandas()
    scored = preds.join(targets.set_index("id"), how="inner")
    scored = scored[scored["target"].isin([0.0, 4.0])]
    m = model_jobs.evaluate_model_job(spark, sf0001).first()
    assert m["n"] == len(scored)
    if len(scored):
        acc = (scored["prediction"] == scored["target"]).mean()
        p_true = scored["p_positive"].where(scored["target"] == 4.0, 1 - scored["p_positive"])
        loss = (-p_true.clip(lower=1e-15).map(math.log)).mean()
        assert math.isclose(m["acc"], acc, rel_tol=1e-9)
        assert math.isclose(m["loss"], loss, rel_tol=1e-6)
    assert isinstance(scored, pd.DataFrame)


def test_trials_side_by_side_give_the_same_table(spark, sf0001):
    from labelwise.operators import model as model_ops
    from labelwise.plans import context

    fitted = context.seed_model(spark, sf0001)
    rows = fitted.featurize(context.posts(spark, sf0001).where("target in (0.0, 4.0)")).select(
        "id", "target", "features", model_ops.binary_label().alias("label")
    )
    train, validation = rows.where("id % 5 > 0"), rows.where("id % 5 = 0")
    one, four = (model_ops.tune_strength(train, validation, trials=5, side_by_side=n).collect() for n in (1, 4))
    assert [r["trial"] for r in one] == [1, 2, 3, 4, 5]
    for a, b in zip(one, four, strict=True):
        assert (a["trial"], a["c"], a["best"]) == (b["trial"], b["c"], b["best"])
        assert math.isclose(a["val_loss"], b["val_loss"], rel_tol=1e-6)
