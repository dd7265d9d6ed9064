"""Reports over the log of metrics that training runs write after each round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.operators.sampling import take_smallest
from labelwise.sources.changelog import latest_per_key

METRIC_KEYS = ["run_id", "n_new_samples"]
METRIC_COLUMNS = [
    "run_id",
    "n_new_samples",
    "round_no",
    "acc",
    "f1_neg",
    "f1_pos",
    "loss",
    "logged_at",
]


def learning_curve(metrics: DataFrame, size: int = 11) -> DataFrame:
    """Max of acc, f1_neg and f1_pos per training size, for the ``size`` smallest sizes.

    Each maximum is taken separately and ignores nulls.
    """
    per_size = metrics.groupBy("n_new_samples").agg(
        F.max("acc").alias("acc_max"),
        F.max("f1_neg").alias("f1_neg_max"),
        F.max("f1_pos").alias("f1_pos_max"),
    )
    return take_smallest(per_size, "n_new_samples", size, tiebreak="n_new_samples")


def run_summary(metrics: DataFrame) -> DataFrame:
    """One row per run: writes, rounds, size range, best and final accuracy.

    final_acc is the acc of the row with the largest n_new_samples, then the
    latest logged_at, then the larger acc.
    """
    final = F.max_by(
        F.col("acc"), F.struct("n_new_samples", "logged_at", F.coalesce(F.col("acc"), F.lit(float("-inf"))))
    )
    return metrics.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.count_distinct("round_no").alias("n_rounds"),
        F.min("n_new_samples").alias("first_n"),
        F.max("n_new_samples").alias("last_n"),
        F.max("acc").alias("best_acc"),
        final.alias("final_acc"),
    )


def latest_metrics(writes: DataFrame) -> DataFrame:
    """The metrics table after all writes: per (run_id, n_new_samples) the latest write."""
    return latest_per_key(writes.select(*METRIC_COLUMNS), METRIC_KEYS, ["logged_at"])
