"""Rules that turn the raw post corpus into usable rows.

Three views of the corpus are used throughout:

* documents: distinct rows whose id is on no other distinct row, whatever the
  label. These are the texts that get features and scores.
* valid posts: distinct rows labelled 0.0 or 4.0 whose id is on no other such
  row. These are the rows that may train or test a model.
* validate_posts: every distinct row with a status explaining why it is, or
  is not, usable.

Rows are told apart by a fingerprint, in aggregations that combine map-side, so a
key held by a large share of rows is collapsed before it is shuffled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

POST_COLUMNS = ["target", "id", "date", "flag", "user", "text"]
CLASS_VALUES = (0.0, 4.0)
NEGATIVE, POSITIVE = CLASS_VALUES


def is_labelled(target: Column | str = "target") -> Column:
    c = F.col(target) if isinstance(target, str) else target
    return c.isin(*CLASS_VALUES)


def row_fingerprint(cols: list[str]) -> Column:
    """A 96-bit fingerprint of a row: two independent hashes over every column.

    Each column's null flag is hashed next to its value, so a value moving to
    another column, or a null, changes the fingerprint.
    """
    parts = [x for c in cols for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*parts).alias("h64"), F.hash(*parts).alias("h32"))


def ids_on_one_distinct_row(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids held by exactly one distinct row of ``rows`` (one narrow column out).

    Only (id, fingerprint) pairs are shuffled, never whole rows, and both
    aggregations combine map-side, so a hot id collapses before the shuffle.
    """
    fingerprinted = rows.select(id_col, row_fingerprint(rows.columns).alias("_fp")).distinct()
    return (
        fingerprinted.groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") == 1)
        .select(id_col)
    )


def _rows_alone_on_their_id(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """Distinct rows with a non-null id that no other distinct row has.

    One aggregation per id keeps a row and the range of fingerprints; it
    combines map-side, so repeats of an id collapse before the shuffle.
    """
    kept = (
        rows.where(F.col(id_col).isNotNull())
        .select(id_col, row_fingerprint(rows.columns).alias("_fp"), F.struct(*rows.columns).alias("_row"))
        .groupBy(id_col)
        .agg(F.min("_fp").alias("_least"), F.max("_fp").alias("_most"), F.first("_row").alias("_row"))
    )
    return kept.where(F.col("_least") == F.col("_most")).select("_row.*")


def documents(posts: DataFrame) -> DataFrame:
    """Distinct posts rows whose id is on no other distinct row."""
    return _rows_alone_on_their_id(posts.select(*POST_COLUMNS))


def labelled_rows(posts: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows labelled 0.0 or 4.0 with a non-null id, repeats kept."""
    return posts.select(*POST_COLUMNS).where(is_labelled("target") & F.col(id_col).isNotNull())


def valid_ids(posts: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids of the valid posts, as one narrow column."""
    return ids_on_one_distinct_row(labelled_rows(posts, id_col), id_col)


def valid_posts(posts: DataFrame) -> DataFrame:
    """Distinct rows labelled 0.0 or 4.0 with a non-null id held by no other such row."""
    return _rows_alone_on_their_id(labelled_rows(posts))


def validate_posts(posts: DataFrame) -> DataFrame:
    """Every distinct row with status valid, bad_target, null_text or duplicate_id.

    The first rule that applies wins, in that order: bad_target, null_text,
    duplicate_id (the id is on two or more distinct rows, whatever their
    status), valid.
    """
    rows = posts.select(*POST_COLUMNS)
    # Distinct rows per id, counted on the narrow (id, fingerprint) table.
    per_id = (
        rows.select("id", row_fingerprint(POST_COLUMNS).alias("_fp"))
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    status = (
        F.when(~is_labelled("target") | F.col("target").isNull(), F.lit("bad_target"))
        .when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.coalesce(F.col("_rows"), F.lit(1)) >= 2, F.lit("duplicate_id"))
        .otherwise(F.lit("valid"))
    )
    joined = rows.join(per_id, "id", "left").distinct()
    return joined.select(*POST_COLUMNS, status.alias("status"))


def write_validated(posts: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows to one table and quarantined rows with their reason to another.

    The classification is kept on executor disk while both tables are written,
    so the corpus is deduplicated once. Returns the two tables read back as one.
    """
    checked = validate_posts(posts).persist(StorageLevel.DISK_ONLY)
    try:
        checked.where(F.col("status") == "valid").drop("status").write.mode("overwrite").parquet(
            valid_path
        )
        checked.where(F.col("status") != "valid").write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()
    spark = posts.sparkSession
    valid = spark.read.parquet(valid_path).withColumn("status", F.lit("valid"))
    quarantined = spark.read.parquet(quarantine_path).select(*POST_COLUMNS, "status")
    return valid.unionByName(quarantined)


def hide_label(df: DataFrame, label_col: str = "target") -> DataFrame:
    """Drop the label column; a table without it passes unchanged."""
    return df.drop(label_col) if label_col in df.columns else df


def class_distribution(posts: DataFrame) -> DataFrame:
    """Rows, distinct ids and share of all rows per target value (null is a value)."""
    per_class = posts.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
    )
    # The grouped result has one row per class, so a global window over it is cheap.
    total = F.sum("n_rows").over(Window.partitionBy())
    return per_class.select(
        "target", "n_rows", "n_ids", (F.col("n_rows") / total).alias("share")
    )


def author_balance(valid: DataFrame) -> DataFrame:
    """Per author (null is one author): valid posts, positives, positive share, corpus share.

    Authors can number in the millions, so the corpus total comes from its own
    aggregation rather than a window over the per-author table.
    """
    per_author = valid.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("target") == POSITIVE).alias("n_pos"),
    )
    total = valid.count()
    return per_author.select(
        "user",
        "n_posts",
        "n_pos",
        (F.col("n_pos") / F.col("n_posts")).alias("pos_share"),
        (F.col("n_posts") / F.lit(max(total, 1))).alias("corpus_share"),
    )
