"""Tokens, hashed counts and IDF weights, checked against a plain Python implementation."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.feature import HashingTF, Tokenizer

from labelwise.operators import features
from labelwise.plans import feature_jobs


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, as a signed 32-bit integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * n :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str, n: int = 1000) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def test_known_buckets():
    assert [bucket(t) for t in ["", "a", "good", "hello", "été"]] == [372, 467, 168, 889, 461]


def test_tokenizer_splits_at_each_space(spark):
    df = spark.createDataFrame([(1, "a  b "), (2, ""), (3, " a"), (4, "   ")], "id long, t string")
    got = dict(Tokenizer(inputCol="t", outputCol="tokens").transform(df).select("id", "tokens").collect())
    assert got == {1: ["a", "", "b"], 2: [""], 3: ["", "a"], 4: []}


def test_sparse_entries_round_trip(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a", ""]), (2, []), (3, [""])], "id long, tokens array<string>")
    hashed = HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=1000).transform(df)
    rows = features.hashed_counts(hashed).collect()
    got = sorted((r["id"], r["bucket"], r["count"]) for r in rows)
    want = sorted([(1, bucket("a"), 2), (1, bucket("b"), 1), (1, bucket(""), 1), (3, bucket(""), 1)])
    assert got == want


def test_hashed_tf_matches_python(spark, sf001):
    tokens = {r["id"]: r["tokens"] for r in feature_jobs.tokenize_job(spark, sf001).collect()}
    got = sorted(tuple(r) for r in feature_jobs.hashed_tf_job(spark, sf001).collect())
    want = sorted(
        (i, b, c) for i, toks in tokens.items() for b, c in Counter(bucket(t) for t in toks).items()
    )
    assert got == want


def test_idf_weights_match_counts(spark, sf001):
    tokens = [r["tokens"] for r in feature_jobs.tokenize_job(spark, sf001).collect()]
    n = len(tokens)
    df = Counter(b for toks in tokens for b in {bucket(t) for t in toks})
    rows = feature_jobs.idf_weights_job(spark, sf001).collect()
    assert len(rows) == 1000
    for r in rows:
        assert r["df"] == df.get(r["bucket"], 0)
        assert math.isclose(r["idf"], math.log((n + 1) / (df.get(r["bucket"], 0) + 1)), rel_tol=1e-12)


def test_idf_fixture(spark):
    df = spark.createDataFrame([(1, ["good", "good", "sad"]), (2, ["good"]), (3, ["hello"])], "id long, tokens array<string>")
    hashed = HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=1000).transform(df)
    weights = {r["bucket"]: r["idf"] for r in features.idf_table(spark, features.fit_idf(hashed)).collect()}
    assert math.isclose(weights[bucket("good")], math.log(4 / 3))
    assert math.isclose(weights[bucket("sad")], math.log(2))
    assert math.isclose(weights[0], math.log(4))


def test_tfidf_rows_keep_zero_weights(spark):
    df = spark.createDataFrame([(1, ["x", "y"]), (2, ["x"])], "id long, tokens array<string>")
    hashed = HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=1000).transform(df)
    out = features.fit_idf(hashed).transform(hashed)
    rows = sorted(tuple(r) for r in features.tfidf_rows(out).collect())
    assert rows[0] == (1, bucket("x"), 0.0) or (1, bucket("x"), 0.0) in rows
    dense = dict(features.dense_features(out).collect())
    assert len(dense[2]) == 1000 and dense[2][bucket("x")] == 0.0


def test_stopwords_keep_empty_and_repeats(spark):
    df = spark.createDataFrame([(1, ["I", "love", "", "love", "the", "not", "rain"])], "id long, tokens array<string>")
    assert features.remove_stopwords(df).first()["filtered"] == ["love", "", "love", "rain"]
