"""The sentiment classifier: L2 logistic regression, its predictions and metrics.

The model minimises ``0.5 * |w|^2 + C * sum_i log(1 + exp(-s_i (w.x_i + b)))``
with a free intercept and unscaled features. MLlib's objective is the same
divided by ``C * n``: ``mean loss + regParam / 2 * |w|^2`` with
``regParam = 1 / (C * n)`` and standardisation off, so ``regParam`` is
recomputed whenever the training size changes.

Labels stay in the corpus's own values (0.0 negative, 4.0 positive) at the
edges; inside, MLlib sees a 0/1 ``label`` column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.operators.corpus import NEGATIVE, POSITIVE

MAX_ITER = 1000
TOLERANCE = 1e-10
# Each solver iteration is one pass over the training rows; partitions much
# smaller than this spend more time scheduling than computing.
ROWS_PER_FIT_PARTITION = 100_000
LOG_LOSS_EPS = 1e-15


def binary_label(target: Column | str = "target") -> Column:
    """1.0 for the positive class, 0.0 for the negative one, null otherwise."""
    c = F.col(target) if isinstance(target, str) else target
    return F.when(c == F.lit(POSITIVE), F.lit(1.0)).when(c == F.lit(NEGATIVE), F.lit(0.0))


def fit_classifier(
    train: DataFrame,
    c: float = 1.0,
    features_col: str = "features",
    label_col: str = "label",
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
    cached: bool = True,
) -> LogisticRegressionModel:
    """Fit the L2 logistic regression with inverse strength ``c``.

    The solver keeps its own copy of the rows in memory. Without ``cached`` there is
    no other one, which suits features that are stored already.

    Raises if the training rows hold fewer than two classes, since the
    optimum then does not exist (the intercept runs off to infinity).
    """
    return fit_classifier_sized(train, c, features_col, label_col, max_iter, tol, cached)[0]


def fit_classifier_sized(
    train: DataFrame,
    c: float = 1.0,
    features_col: str = "features",
    label_col: str = "label",
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
    cached: bool = True,
) -> tuple[LogisticRegressionModel, int]:
    """``fit_classifier`` that also returns the number of training rows."""
    with _ready_to_fit(train, features_col, label_col, max_iter, tol, cached) as (lr, data, n):
        return lr.setRegParam(1.0 / (c * n)).fit(data), n


@contextmanager
def _ready_to_fit(
    train: DataFrame,
    features_col: str,
    label_col: str = "label",
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
    cached: bool = True,
) -> Iterator[tuple[LogisticRegression, DataFrame, int]]:
    """The estimator without its strength, the training rows, and their number."""
    data = train.select(features_col, label_col)
    if cached:
        data.persist()
    try:
        stats = data.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(label_col) == 1.0).alias("pos"),
            F.count_if(F.col(label_col) == 0.0).alias("neg"),
        ).first()
        if stats["pos"] == 0 or stats["neg"] == 0:
            raise ValueError(
                f"training rows hold one class only ({stats['pos']} positive, {stats['neg']} negative)"
            )
        parts = -(-stats["n"] // ROWS_PER_FIT_PARTITION)
        lr = LogisticRegression(
            featuresCol=features_col,
            labelCol=label_col,
            family="binomial",
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=max_iter,
            tol=tol,
        )
        yield lr, data.coalesce(parts), int(stats["n"])
    finally:
        if cached:
            data.unpersist()


def weights_table(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """(bucket, weight) for each feature, plus bucket -1 holding the intercept."""
    coef = model.coefficients.toArray().tolist()
    rows = [(-1, float(model.intercept))] + [(b, float(w)) for b, w in enumerate(coef)]
    schema = T.StructType(
        [T.StructField("bucket", T.IntegerType(), False), T.StructField("weight", T.DoubleType(), False)]
    )
    return spark.createDataFrame(rows, schema)


def positive_probability(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``p_positive``, the model's probability of the positive class."""
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    keep = [c for c in df.columns]
    return scored.select(*keep, p.alias("p_positive"))


def predicted_target(p_positive: Column | str = "p_positive") -> Column:
    c = F.col(p_positive) if isinstance(p_positive, str) else p_positive
    return F.when(c > 0.5, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))


def uncertainty(p_positive: Column | str = "p_positive") -> Column:
    """Least confidence: 1 minus the larger class probability."""
    c = F.col(p_positive) if isinstance(p_positive, str) else p_positive
    return F.lit(1.0) - F.greatest(c, F.lit(1.0) - c)


def evaluate(
    scored: DataFrame,
    target_col: str = "target",
    p_col: str = "p_positive",
    prediction_col: str | None = None,
) -> DataFrame:
    """One row: n, acc, f1_neg, f1_pos, loss over rows labelled 0.0 or 4.0.

    F1 of a class is 2TP / (2TP + FP + FN) with that class as positive, 0 when
    undefined; loss is the mean of -ln(max(p_true, 1e-15)). One aggregation.
    """
    truth = F.col(target_col)
    pred = F.col(prediction_col) if prediction_col else predicted_target(p_col)
    p = F.col(p_col)
    p_true = F.when(truth == F.lit(POSITIVE), p).otherwise(F.lit(1.0) - p)
    rows = scored.where(truth.isin(NEGATIVE, POSITIVE)).select(
        truth.alias("t"), pred.alias("y"), p_true.alias("pt")
    )
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("t") == F.col("y")).alias("hits"),
        F.count_if((F.col("t") == POSITIVE) & (F.col("y") == POSITIVE)).alias("tp"),
        F.count_if((F.col("t") == NEGATIVE) & (F.col("y") == NEGATIVE)).alias("tn"),
        F.count_if((F.col("t") == NEGATIVE) & (F.col("y") == POSITIVE)).alias("fp"),
        F.count_if((F.col("t") == POSITIVE) & (F.col("y") == NEGATIVE)).alias("fn"),
        F.avg(-F.log(F.greatest(F.col("pt"), F.lit(LOG_LOSS_EPS)))).alias("loss"),
    )

    def f1(tp: str, fp: str, fn: str) -> Column:
        denom = 2 * F.col(tp) + F.col(fp) + F.col(fn)
        return F.when(denom > 0, (2 * F.col(tp)) / denom).otherwise(F.lit(0.0))

    return agg.select(
        "n",
        F.when(F.col("n") > 0, F.col("hits") / F.col("n")).alias("acc"),
        f1("tn", "fn", "fp").alias("f1_neg"),
        f1("tp", "fp", "fn").alias("f1_pos"),
        F.col("loss").cast("double").alias("loss"),
    )


def draw_strengths(trials: int, seed: int = 7, low: float = -6.0, high: float = 1.0) -> list[float]:
    """``trials`` values of C drawn log-uniformly from [e^low, e^high], reproducibly."""
    rng = np.random.default_rng(seed)
    return [float(math.exp(x)) for x in rng.uniform(low, high, size=trials)]


def tune_strength(
    train: DataFrame,
    validation: DataFrame,
    trials: int = 1,
    seed: int = 7,
    features_col: str = "features",
    side_by_side: int = 4,
) -> DataFrame:
    """One row per trial: trial, c, val_loss, val_acc, val_f1_pos, best.

    Each trial fits on ``train`` and scores ``validation`` (both with a 0/1
    ``label`` and the corpus ``target``); log loss clips probabilities to
    [1e-15, 1 - 1e-15]. ``best`` marks the lowest loss, ties to the smaller trial.
    Up to ``side_by_side`` trials run at once on the same cached rows, since the
    small jobs of one fit leave most of a cluster idle.
    """
    spark = train.sparkSession
    strengths = draw_strengths(trials, seed)
    validation = validation.select(features_col, "target").persist()

    def result(fitted: tuple[int, LogisticRegressionModel]) -> tuple:
        i, model = fitted
        scored = positive_probability(model, validation)
        clipped = scored.withColumn(
            "p_positive", F.least(F.greatest("p_positive", F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
        )
        m = evaluate(clipped).first()
        return i + 1, strengths[i], float(m["loss"]), float(m["acc"]), float(m["f1_pos"])

    try:
        with _ready_to_fit(train, features_col) as (lr, data, n), ThreadPool(min(side_by_side, trials)) as pool:
            models = lr.fitMultiple(data, [{lr.regParam: 1.0 / (c * n)} for c in strengths])
            run = inheritable_thread_target(spark)(lambda _: result(next(models)))
            results = sorted(pool.map(run, range(trials), chunksize=1))
    finally:
        validation.unpersist()
    best = min(results, key=lambda r: (r[2], r[0]))[0]
    schema = (
        "trial int, c double, val_loss double, val_acc double, val_f1_pos double, best boolean"
    )
    return spark.createDataFrame([r + (r[0] == best,) for r in results], schema)
