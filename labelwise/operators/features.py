"""Text features: tokens, hashed term counts and TF-IDF, built from MLlib stages.

The feature pipeline is TextCleaner -> Tokenizer -> HashingTF -> IDF. Tokens
are split at each single white-space character (so 'a  b' yields an empty
token), stop words stay in the counts by default, and buckets come from
MurmurHash3 (seed 42) of each token's UTF-8 bytes, as HashingTF computes them.

For tabular output, sparse vectors are turned into (index, value) rows with
``sparse_entries``, which costs time in proportion to the non-zero entries,
never to the vector size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.functions.cleaner import TextCleaner

NUM_FEATURES = 1000

def sparse_entries(vector: Column | str, index_name: str = "index", value_name: str = "value") -> Column:
    """An array of (index, value) structs holding a vector's stored entries.

    A dense vector yields every position.
    """
    v = F.col(vector) if isinstance(vector, str) else vector
    # The SQL form of a vector: type 0 is sparse, type 1 dense and without indices.
    parsed = F.unwrap_udt(v)
    indices = F.when(
        parsed["type"] == 0, parsed["indices"]
    ).otherwise(F.sequence(F.lit(0), parsed["size"] - 1))
    return F.arrays_zip(indices.alias(index_name), parsed["values"].alias(value_name))


def explode_entries(
    df: DataFrame, keys: Sequence[str], vector: str, index_name: str, value_name: str
) -> DataFrame:
    """One row per key and stored vector entry."""
    return df.select(*keys, F.inline(sparse_entries(vector, index_name, value_name)))


def text_stages(
    cleaner: TextCleaner,
    num_features: int = NUM_FEATURES,
    remove_stopwords: bool = False,
) -> list:
    """Cleaner, tokenizer, optional stop-word filter and term hashing (no fitting needed)."""
    stages: list = [cleaner, Tokenizer(inputCol=cleaner.getOutputCol(), outputCol="tokens")]
    hashed_from = "tokens"
    if remove_stopwords:
        stages.append(StopWordsRemover(inputCol="tokens", outputCol="filtered"))
        hashed_from = "filtered"
    stages.append(HashingTF(inputCol=hashed_from, outputCol="hashed", numFeatures=num_features))
    return stages


def tfidf_pipeline(
    cleaner: TextCleaner,
    num_features: int = NUM_FEATURES,
    remove_stopwords: bool = False,
) -> Pipeline:
    """Text stages followed by IDF (no normalisation), writing ``features``."""
    return Pipeline(
        stages=text_stages(cleaner, num_features, remove_stopwords)
        + [IDF(inputCol="hashed", outputCol="features")]
    )


def hashing_model(cleaner: TextCleaner, num_features: int = NUM_FEATURES) -> PipelineModel:
    """The unfitted part of the pipeline as a model (every stage is a transformer)."""
    return PipelineModel(stages=text_stages(cleaner, num_features))


def tokenize(docs: DataFrame, cleaner: TextCleaner, id_col: str = "id") -> DataFrame:
    """(id, tokens): cleaned, lower-cased text split at each white-space character."""
    tokenizer = Tokenizer(inputCol=cleaner.getOutputCol(), outputCol="tokens")
    return tokenizer.transform(cleaner.transform(docs.select(id_col, "text"))).select(id_col, "tokens")


def remove_stopwords(tokens: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, filtered): tokens minus the default English stop words, case-insensitively."""
    remover = StopWordsRemover(inputCol="tokens", outputCol="filtered", caseSensitive=False)
    return remover.transform(tokens).select(id_col, "filtered")


def hashed_counts(hashed: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, bucket, count) rows from a ``hashed`` term-count vector column."""
    entries = explode_entries(hashed, [id_col], "hashed", "bucket", "value")
    return entries.select(id_col, F.col("bucket").cast("int"), F.col("value").cast("long").alias("count"))


def fit_idf(hashed: DataFrame) -> IDFModel:
    return IDF(inputCol="hashed", outputCol="features").fit(hashed)


def idf_table(spark: SparkSession, model: IDFModel) -> DataFrame:
    """(bucket, df, idf) for every bucket of a fitted IDF model.

    The model holds one weight per bucket, so this table is bounded by the
    number of features, not by the data.
    """
    idf = model.idf.toArray().tolist()
    doc_freq = list(model.docFreq)
    rows = [(b, int(doc_freq[b]), float(idf[b])) for b in range(len(idf))]
    schema = T.StructType(
        [
            T.StructField("bucket", T.IntegerType(), False),
            T.StructField("df", T.LongType(), False),
            T.StructField("idf", T.DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def tfidf_rows(featurized: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, bucket, value) for each bucket the document uses; value = count * idf."""
    entries = explode_entries(featurized, [id_col], "features", "bucket", "value")
    return entries.select(id_col, F.col("bucket").cast("int"), "value")


def dense_features(featurized: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, features) with the TF-IDF vector as an array of single-precision floats."""
    return featurized.select(id_col, vector_to_array("features", "float32").alias("features"))
