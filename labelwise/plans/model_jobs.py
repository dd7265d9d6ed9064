"""Jobs around the classifier: train, tune, refit, predict, evaluate and select.

Unless said otherwise the model is the one trained on the seed set (the
valid posts with the smallest ids) with C = 1, and the features are the
TF-IDF stages fitted on that seed set.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.operators import labels as label_ops
from labelwise.operators import model as model_ops
from labelwise.operators import sampling, selection
from labelwise.operators.corpus import POST_COLUMNS, is_labelled
from labelwise.plans import context
from labelwise.plans.active_learning import query_round
from labelwise.sources import tables
from labelwise.sources.tables import materialize, stored

log = logging.getLogger(__name__)


def train_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = context.seed_model(spark, data_dir)
    return model_ops.weights_table(spark, fitted.classifier)


def _predictions(fitted: context.SeedModel) -> DataFrame:
    return fitted.score(fitted.outside_seed())


def predict_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _predictions(context.seed_model(spark, data_dir))
    return scored.select("id", "p_positive", model_ops.predicted_target().alias("prediction"))


def evaluate_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_ops.evaluate(_predictions(context.seed_model(spark, data_dir)))


def uncertainty_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _predictions(context.seed_model(spark, data_dir))
    return scored.select("id", model_ops.uncertainty().alias("uncertainty"))


def _pool_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _predictions(context.seed_model(spark, data_dir))
    return scored.select("id", "user", "text", model_ops.uncertainty().alias("uncertainty"))


def select_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = materialize(_pool_scores(spark, data_dir))
    return selection.select_batch(scored, context.BATCH_SIZE)


def select_per_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = materialize(_pool_scores(spark, data_dir))
    return selection.select_per_group(scored, context.BATCH_SIZE, group_col="user")


def batchwise_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = materialize(_pool_scores(spark, data_dir))
    return selection.batchwise_selection(scored, context.BATCH_SIZE)


def split_picked_remaining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = materialize(_pool_scores(spark, data_dir))
    picks = selection.select_batch(scored, context.BATCH_SIZE).select(
        "id", F.lit(True).alias("picked")
    )
    return scored.join(picks, "id", "left").select(
        "id", "user", "text", F.coalesce(F.col("picked"), F.lit(False)).alias("picked")
    )


def _query_round(spark: SparkSession, data_dir: str):
    """One selection round over the pool outside the seed set.

    Logs the picked and remaining counts and stores the remaining pool, with
    its features, as the next round's input.
    """
    fitted = context.seed_model(spark, data_dir)
    pool = stored(fitted.featurize(fitted.outside_seed()).select(*POST_COLUMNS, "features"), "pool")
    labels = context.post_labels(spark, data_dir)
    pool_size = pool.count()
    result = query_round(pool, fitted.classifier, labels, context.BATCH_SIZE, pool_size)
    remaining_path = tables.fresh_path(spark, "remaining-pool")
    tables.write_table(result.remaining, remaining_path)
    # Every id is in the pool once, so both numbers follow from its size.
    picked = min(context.BATCH_SIZE, pool_size)
    log.info("query_round: picked %d rows, %d remain in the pool at %s", picked, pool_size - picked, remaining_path)
    return fitted, pool, result.labelled


def query_round_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, labelled = _query_round(spark, data_dir)
    return labelled


def teach_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed plus the labelled picks of one round, refit with the same C."""
    fitted, pool, labelled = _query_round(spark, data_dir)
    seed_rows = fitted.seed.select(*POST_COLUMNS)
    union = seed_rows.unionByName(labelled.where(is_labelled("target")).select(*POST_COLUMNS))
    train = fitted.featurize(union).select("features", model_ops.binary_label().alias("label"))
    return model_ops.weights_table(spark, model_ops.fit_classifier(train, context.DEFAULT_C))


def _seed_parts(spark: SparkSession, data_dir: str):
    corpus = context.posts(spark, data_dir)
    seed = materialize(sampling.seed_slice(corpus, context.SEED_SIZE))
    feature_model, _ = context.fit_seed_features(spark, seed, context.cleaner(spark, data_dir), save=False)
    parts = sampling.stratified_split(seed, 0.1, 7)
    rows = feature_model.transform(seed.join(parts.select("id", "is_validation"), "id")).select(
        "id", "target", "is_validation", "features", model_ops.binary_label().alias("label")
    )
    return materialize(rows)


def tune_regularization_job(spark: SparkSession, data_dir: str, trials: int = 1) -> DataFrame:
    rows = _seed_parts(spark, data_dir)
    return model_ops.tune_strength(
        rows.where(~F.col("is_validation")), rows.where(F.col("is_validation")), trials, 7
    )


def refit_best_job(spark: SparkSession, data_dir: str, trials: int = 1) -> DataFrame:
    rows = _seed_parts(spark, data_dir)
    trials_df = model_ops.tune_strength(
        rows.where(~F.col("is_validation")), rows.where(F.col("is_validation")), trials, 7
    )
    best_c = float(trials_df.where("best").first()["c"])
    return model_ops.weights_table(spark, model_ops.fit_classifier(rows, best_c))


def annotator_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = label_ops.annotator_pairs(context.posts(spark, data_dir), context.post_labels(spark, data_dir))
    return model_ops.evaluate(pairs, prediction_col="label")


# Expected-result SQL (DuckDB) for the deterministic job above; tests compare the job with it.

ANNOTATOR_AGREEMENT_SQL = """
WITH p AS (SELECT DISTINCT target, id, date, flag, "user", text FROM posts WHERE target IN (0.0, 4.0)),
l AS (SELECT DISTINCT target AS label, id, "user" FROM post_labels WHERE target IN (0.0, 4.0)),
pairs AS (SELECT p.target, l.label FROM p JOIN l ON p.id = l.id AND p."user" = l."user"),
c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE target = label) AS hits,
           count(*) FILTER (WHERE target = 4.0 AND label = 4.0) AS tp,
           count(*) FILTER (WHERE target = 0.0 AND label = 0.0) AS tn,
           count(*) FILTER (WHERE target = 0.0 AND label = 4.0) AS fp,
           count(*) FILTER (WHERE target = 4.0 AND label = 0.0) AS fn
    FROM pairs
)
SELECT n, hits / n AS acc,
       CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0 END AS f1_neg,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1_pos,
       (n - hits) * -ln(1e-15) / n AS loss
FROM c
"""
