"""Jobs that load, check, export and split the labelled corpus.

Jobs that write keep their output in fresh folders under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.operators import corpus as corpus_ops
from labelwise.operators import sampling
from labelwise.plans import context
from labelwise.sources import tables
from labelwise.streaming import messages as stream_ops

log = logging.getLogger(__name__)

SPLIT_SIZES = (10_000, 10_000, 100_000)
SAMPLE_SIZE = 1000
SAMPLE_SEED = 7
SPLIT_SEED = 7


def csv_round_trip_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posts as CSV twice into one folder (the second replaces the first), read as text."""
    posts = context.posts(spark, data_dir, spread=True)
    path = tables.fresh_path(spark, "posts-csv")
    tables.write_csv(posts, path)
    tables.write_csv(posts, path)
    return tables.read_csv(spark, path, tables.POST_STRING_SCHEMA)


def csv_read_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tables.fresh_path(spark, "posts-csv")
    tables.write_csv(context.posts(spark, data_dir, spread=True), path)
    return tables.read_csv(spark, path, tables.POST_SCHEMA, strict=True)


def import_raw_corpus(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    header: bool = False,
    encoding: str = "ISO-8859-1",
    multi_line: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Typed posts from a raw CSV file, with ``bad_columns`` naming values that did not parse.

    Rows with such values are also written, as read, to ``quarantine_path``.
    With ``strict`` the first of them fails the job. ``multi_line=False`` lets many
    tasks share a large file whose values hold no line breaks.
    """
    options = {"header": str(header).lower(), "encoding": encoding}
    rows = tables.read_csv(spark, path, tables.POST_STRING_SCHEMA, line_breaks=multi_line, **options)
    kinds = {"target": "double", "id": "bigint"}
    if strict:
        return tables.cast_columns(rows, kinds, strict=True)
    typed = tables.cast_columns(rows.withColumn("_read", F.struct("*")), kinds)
    tables.write_table(typed.where(F.size("bad_columns") > 0).select("_read.*", "bad_columns"), quarantine_path)
    return typed.drop("_read")


def load_pool_index(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Load a CSV of posts as text into the document table, label removed, replacing it."""
    rows = corpus_ops.hide_label(tables.read_csv(spark, csv_path))
    tables.write_table(rows, table_path, mode="overwrite")
    return tables.read_stored(spark, table_path)


def load_pool_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    csv_path = tables.fresh_path(spark, "pool-csv")
    tables.write_csv(context.posts(spark, data_dir, spread=True), csv_path)
    table_path = tables.fresh_path(spark, "pool-index")
    load_pool_index(spark, csv_path, table_path)
    return load_pool_index(spark, csv_path, table_path)


def bulk_load_search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tables.fresh_path(spark, "search-index")
    tables.write_json_lines(context.posts(spark, data_dir, spread=True), path, mode="append")
    return tables.read_json_lines(spark, path, tables.POST_STRING_SCHEMA)


def publish_test_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = tables.fresh_path(spark, "posts-topic")
    stream_ops.publish(context.posts(spark, data_dir, spread=True), "posts-test", folder=folder)
    return spark.read.parquet(folder).select("key", "value")


def validate_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = tables.fresh_path(spark, "validated-posts")
    return corpus_ops.write_validated(
        context.posts(spark, data_dir), f"{root}/valid", f"{root}/quarantine"
    )


def hide_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_ops.hide_label(context.posts(spark, data_dir))


def class_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_ops.class_distribution(context.posts(spark, data_dir))


def seed_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.seed_slice(context.posts(spark, data_dir), context.SEED_SIZE)


def exact_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.exact_sample(context.posts(spark, data_dir), SAMPLE_SIZE, SAMPLE_SEED)


def test_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every valid message on the test topic."""
    decoded = stream_ops.decode(context.messages(spark, data_dir))
    return stream_ops.valid_rows(decoded).select("id").distinct()


def exclude_test_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = corpus_ops.valid_posts(context.posts(spark, data_dir))
    return sampling.exclude_ids(valid, test_message_ids(spark, data_dir))


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    seed = sampling.seed_slice(context.posts(spark, data_dir), context.SEED_SIZE)
    return sampling.stratified_split(seed, 0.1, 7)


def sampled_stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    seed = sampling.seed_slice(context.posts(spark, data_dir), context.SEED_SIZE)
    return sampling.sampled_stratified_split(seed, 0.1, 7)


def whole_corpus_sizes(valid_rows: int) -> tuple[int, int, int]:
    """Sizes that use every valid row: a twelfth each for seed and test, the rest for the pool."""
    part = valid_rows // 12
    return part, part, valid_rows - 2 * part


def split_corpus(
    posts: DataFrame,
    out_dir: str,
    seed_size: int = SPLIT_SIZES[0],
    test_size: int = SPLIT_SIZES[1],
    pool_size: int = SPLIT_SIZES[2],
    seed: int = SPLIT_SEED,
    size_rule=None,
) -> tuple[DataFrame, DataFrame]:
    """Split, then write seed/test/pool CSVs, the label table and the split table.

    Fails before writing anything when the valid rows are too few. Returns the
    stored split table and the class counts per set. ``size_rule`` may choose
    the sizes from the number of valid rows.
    """
    splits = sampling.assign_splits(posts, seed_size, test_size, pool_size, seed, size_rule)
    spark = posts.sparkSession
    out = out_dir.rstrip("/")
    splits.write.mode("overwrite").partitionBy("split").parquet(f"{out}/splits")
    stored = spark.read.parquet(f"{out}/splits").select("split", *corpus_ops.POST_COLUMNS)
    for name in ("seed", "test", "pool"):
        tables.write_csv(stored.where(F.col("split") == name).drop("split"), f"{out}/{name}.csv")
    tables.write_csv(stored.select("target", "id", "user"), f"{out}/labels.csv")
    counts = stored.groupBy("split", "target").agg(F.count(F.lit(1)).alias("n_rows"))
    return stored, counts


def split_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = context.posts(spark, data_dir)
    out = tables.fresh_path(spark, "corpus-split")
    stored, counts = split_corpus(posts, out, size_rule=whole_corpus_sizes)
    for row in counts.orderBy("split", "target").collect():
        log.info("split_corpus: %s target %s: %d rows", row["split"], row["target"], row["n_rows"])
    return stored


# Expected-result SQL (DuckDB) for the deterministic jobs above; tests compare the jobs with it.

CLASS_DISTRIBUTION_SQL = """
SELECT target, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) / (SELECT count(*) FROM posts) AS share
FROM posts
GROUP BY target
"""

HIDE_LABEL_SQL = """
SELECT id, date, flag, "user", text FROM posts
"""

SEED_SLICE_SQL = """
WITH labelled AS (
    SELECT DISTINCT target, id, date, flag, "user", text
    FROM posts
    WHERE target IN (0.0, 4.0) AND id IS NOT NULL
),
valid AS (
    SELECT * FROM labelled
    WHERE id IN (SELECT id FROM labelled GROUP BY id HAVING count(*) = 1)
)
SELECT * FROM valid ORDER BY id LIMIT 10000
"""

VALIDATE_POSTS_SQL = """
WITH d AS (SELECT DISTINCT target, id, date, flag, "user", text FROM posts),
per_id AS (SELECT id, count(*) AS n FROM d GROUP BY id)
SELECT d.*,
       CASE WHEN d.target IS NULL OR d.target NOT IN (0.0, 4.0) THEN 'bad_target'
            WHEN d.text IS NULL THEN 'null_text'
            WHEN per_id.n >= 2 THEN 'duplicate_id'
            ELSE 'valid' END AS status
FROM d JOIN per_id USING (id)
"""
