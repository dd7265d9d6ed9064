"""The corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import corpus_pipeline


def prose(i: int) -> str:
    return " ".join(f"w{(i * 7919 + j * j * 31) % 100_003}" for j in range(40))


def test_no_documents(spark, tmp_path, no_docs):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
