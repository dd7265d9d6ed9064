"""Shared inputs of the jobs: the tables of a data folder, the cleaner, the seed model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions.cleaner import TextCleaner
from labelwise.functions.lexicons import emoticon_pairs, slang_pairs
from labelwise.operators import model as model_ops
from labelwise.operators.corpus import documents
from labelwise.operators.features import tfidf_pipeline
from labelwise.operators.sampling import seed_slice
from labelwise.sources.tables import fresh_path, read_table, stored

SEED_SIZE = 10_000
BATCH_SIZE = 5000
DEFAULT_C = 1.0


def posts(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """The corpus. Jobs that start with a shuffle read it as it is; row-wise
    jobs (cleaning, exports) pass ``spread`` to use every core on a small file."""
    return read_table(spark, data_dir, "posts", spread=spread)


def post_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annotator's labels; only ever joined, so the scan is not spread."""
    return read_table(spark, data_dir, "post_labels", spread=False)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test topic's messages; decoding them is row-wise Python work, so the scan is spread."""
    return read_table(spark, data_dir, "post_messages")


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test topic of a data folder as a stream, from its first message.

    The table is one file or a folder of files. A stream takes a single file only
    by a pattern, and a pattern matches folders too.
    """
    from labelwise.streaming.messages import read_message_stream

    return read_message_stream(spark, folder=f"{data_dir.rstrip('/')}/[p]ost_messages.parquet")


def cleaner(spark: SparkSession, data_dir: str) -> TextCleaner:
    """The text cleaner built from the data folder's slang and emoticon lexicons."""
    return TextCleaner.with_lexicons(
        slang_pairs(read_table(spark, data_dir, "slang_terms", spread=False)),
        emoticon_pairs(read_table(spark, data_dir, "emoticons", spread=False)),
    )


@dataclass
class SeedModel:
    """The seed set, its saved feature stages and the classifier trained on it."""

    posts: DataFrame
    seed: DataFrame
    features: PipelineModel
    classifier: LogisticRegressionModel
    feature_path: str | None

    def documents(self) -> DataFrame:
        return documents(self.posts)

    def outside_seed(self) -> DataFrame:
        """Documents whose id is not in the seed set."""
        return self.documents().join(self.seed.select("id"), "id", "left_anti")

    def featurize(self, df: DataFrame) -> DataFrame:
        return self.features.transform(df)

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` (with post columns) plus ``p_positive``."""
        featurized = self.featurize(df)
        return model_ops.positive_probability(self.classifier, featurized).drop(
            "text_clean", "tokens", "hashed", "features"
        )


def fit_seed_features(
    spark: SparkSession, seed: DataFrame, text_cleaner: TextCleaner, save: bool = True
) -> tuple[PipelineModel, str | None]:
    """Fit the feature stages on the seed set; with ``save``, store them and load the stored copy."""
    model = tfidf_pipeline(text_cleaner).fit(seed)
    if not save:
        return model, None
    path = fresh_path(spark, "seed-features")
    model.write().overwrite().save(path)
    return PipelineModel.load(path), path


def seed_model(spark: SparkSession, data_dir: str, c: float = DEFAULT_C, seed_size: int = SEED_SIZE) -> SeedModel:
    corpus = posts(spark, data_dir)
    seed = stored(seed_slice(corpus, seed_size), "seed-set")
    feature_model, path = fit_seed_features(spark, seed, cleaner(spark, data_dir), save=False)
    train = feature_model.transform(seed).select(
        "id", "features", model_ops.binary_label().alias("label")
    )
    classifier = model_ops.fit_classifier(train, c)
    return SeedModel(corpus, seed, feature_model, classifier, path)


def with_text(df: DataFrame) -> DataFrame:
    """Null text read as the empty string."""
    return df.withColumn("text", F.coalesce(F.col("text"), F.lit("")))
