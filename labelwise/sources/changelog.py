"""Keyed tables kept as an append-only change log with a latest-per-key view.

Plain Parquet has no upsert, so a keyed table is a folder of write batches
(``log/batch=N``). Each batch goes to its own sub-folder with overwrite, which
makes a retried batch harmless, and readers take the latest version of each
key. The view is one aggregation whose partial step runs before the shuffle,
so a hot key never gathers all its versions in one task. ``snapshot`` stores
that view as of a batch (``snapshots/upto=N``) so readers of a long-running log
merge one snapshot with the newer batches instead of the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _log(path: str) -> str:
    return f"{path.rstrip('/')}/log"


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}/snapshots"


def write_batch(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Write one batch of versions; writing the same batch again replaces it."""
    df.write.mode("overwrite").parquet(f"{_log(path)}/batch={batch_id}")


def append_versions(df: DataFrame, path: str) -> None:
    """Append versions to the log, creating it on first use."""
    df.write.mode("append").parquet(_log(path))


def latest_per_key(versions: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the version largest by ``order`` (compared left to right)."""
    values = [c for c in versions.columns if c not in keys]
    best = F.max_by(
        F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])
    ).alias("_best")
    return versions.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])


def _read(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_log(spark: SparkSession, path: str, schema=None, after_batch: int | None = None) -> DataFrame | None:
    """All versions in the log (those of batches after ``after_batch``), or None before the first write."""
    log = _read(spark, _log(path), schema)
    if log is not None and after_batch is not None and "batch" in log.columns:
        log = log.where(F.col("batch") > F.lit(after_batch))
    return log


def latest_snapshot(spark: SparkSession, path: str) -> tuple[int, DataFrame] | None:
    """(batch, rows) of the newest stored snapshot, or None when there is none."""
    snaps = _read(spark, _snapshots(path))
    if snaps is None:
        return None
    upto = snaps.agg(F.max("upto")).first()[0]
    return int(upto), snaps.where(F.col("upto") == F.lit(upto)).drop("upto")


def read_latest(
    spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], schema=None
) -> DataFrame | None:
    """The latest version per key: the newest snapshot merged with the batches after it."""
    snap = latest_snapshot(spark, path)
    log = read_log(spark, path, schema, after_batch=snap[0] if snap else None)
    if log is not None and "batch" in log.columns and "batch" not in order:
        log = log.drop("batch")
    parts = [p for p in ((snap[1] if snap else None), log) if p is not None]
    if not parts:
        return None
    versions = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_per_key(versions, keys, order)


def snapshot(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]) -> int | None:
    """Store the latest view as of the newest batch, so later reads skip the batches before it.

    Nothing is deleted: readers take the newest snapshot and only the batches
    written after it. Returns the batch id the snapshot covers.
    """
    log = read_log(spark, path)
    if log is None or "batch" not in log.columns:
        return None
    upto = int(log.agg(F.max("batch")).first()[0])
    snap = latest_snapshot(spark, path)
    if snap is not None and snap[0] >= upto:
        return snap[0]
    versions = log.where(F.col("batch") <= F.lit(upto)).drop("batch")
    if snap is not None:
        versions = snap[1].unionByName(
            log.where((F.col("batch") > F.lit(snap[0])) & (F.col("batch") <= F.lit(upto))).drop("batch")
        )
    latest_per_key(versions, keys, order).write.mode("overwrite").parquet(f"{_snapshots(path)}/upto={upto}")
    return upto
