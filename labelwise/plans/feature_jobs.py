"""Jobs that turn documents into tokens, hashed counts and TF-IDF weights.

Documents are the distinct posts rows whose id is on no other distinct row;
a null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelwise.operators import features
from labelwise.operators.corpus import documents
from labelwise.operators.sampling import seed_slice
from labelwise.plans import context
from labelwise.sources.tables import materialize


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(context.posts(spark, data_dir))


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tokenize(_documents(spark, data_dir), context.cleaner(spark, data_dir))


def remove_stopwords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.remove_stopwords(tokenize_job(spark, data_dir))


def _hashed(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    """(id, hashed) per document; ``stored`` writes it once for jobs that read it twice."""
    model = features.hashing_model(context.cleaner(spark, data_dir))
    hashed = model.transform(_documents(spark, data_dir)).select("id", "hashed")
    return materialize(hashed) if stored else hashed


def hashed_tf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hashed_counts(_hashed(spark, data_dir))


def idf_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.idf_table(spark, features.fit_idf(_hashed(spark, data_dir)))


def _tfidf_all(spark: SparkSession, data_dir: str) -> DataFrame:
    hashed = _hashed(spark, data_dir, stored=True)
    return features.fit_idf(hashed).transform(hashed)


def tfidf_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tfidf_rows(_tfidf_all(spark, data_dir))


def dense_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.dense_features(_tfidf_all(spark, data_dir))


def tfidf_seed_fitted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF fitted once on the seed set, saved, reloaded and applied to every document."""
    corpus = context.posts(spark, data_dir)
    seed = seed_slice(corpus, context.SEED_SIZE)
    model, _ = context.fit_seed_features(spark, seed, context.cleaner(spark, data_dir))
    return features.tfidf_rows(model.transform(documents(corpus)))
