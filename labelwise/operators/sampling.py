"""Exact, reproducible splits and samples of the labelled corpus.

Every sample here is defined by an order: rows sorted by a seeded 64-bit hash of
their id (ties broken by id) form a uniformly random permutation that does not
depend on partitioning or input order. Taking the first n rows of that order is
an exact uniform sample without replacement.

Taking "the first n rows" of a large table with ``orderBy().limit()`` funnels
n rows from every partition into one task. ``rank_cutoff`` instead finds the
n-th value between two approximate quantiles, counts exactly inside that band,
and the table is then filtered, so the work stays distributed at every size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelwise.operators.corpus import POST_COLUMNS, labelled_rows, valid_ids
from labelwise.sources.tables import materialize, stored

QUANTILE_ACCURACY = 100_000


def hash_order(seed: int, id_col: str = "id", salt: str = "") -> Column:
    """A seeded pseudo-random 64-bit key for each id."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(id_col))


def unit_interval(seed: int, id_col: str = "id", salt: str = "") -> Column:
    """A seeded pseudo-random number in [0, 1) for each id."""
    return F.pmod(hash_order(seed, id_col, salt), F.lit(1 << 53)).cast("double") / float(1 << 53)


def _le(key: str, tiebreak: str, cut: tuple) -> Column:
    k, t = cut
    return (F.col(key) < F.lit(k)) | ((F.col(key) == F.lit(k)) & (F.col(tiebreak) <= F.lit(t)))


def _nth_value(df: DataFrame, column: str, n: int, total: int) -> tuple:
    """The n-th smallest value of ``column``, how many rows are below it, and how many have it."""
    slack = 3.0 / QUANTILE_ACCURACY
    while True:
        q = n / total
        if slack < 1:
            bounds = F.percentile_approx(column, [max(0.0, q - slack), min(1.0, q + slack)], QUANTILE_ACCURACY)
        else:
            # Quantiles are worked out in doubles, which cannot tell very large integers apart.
            bounds = F.array(F.min(column), F.max(column))
        low, high = df.agg(bounds).first()[0]
        below, up_to = df.agg(
            F.count_if(F.col(column) < F.lit(low)), F.count_if(F.col(column) <= F.lit(high))
        ).first()
        if below < n <= up_to:
            break
        slack *= 100
    per_value = df.where(F.col(column).between(F.lit(low), F.lit(high))).groupBy(column).agg(F.count("*").alias("_rows"))
    value, rows, reached = (
        per_value.withColumn("_reached", F.sum("_rows").over(Window.orderBy(column)))
        .where(F.col("_reached") >= n - below)
        .orderBy(column)
        .first()
    )
    return value, below + reached - rows, rows


def rank_cutoff(df: DataFrame, key: str, n: int, tiebreak: str = "id", total: int | None = None) -> tuple | None:
    """The (key, tiebreak) value of the n-th smallest row, or None if n covers all rows.

    ``key`` must be a numeric column and (key, tiebreak) must be unique. ``df``
    is read several times, so it should read from storage.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    total = df.count() if total is None else total
    if n >= total:
        return None
    value, below, rows = _nth_value(df, key, n, total)
    tied = df.where(F.col(key) == F.lit(value))
    last = tied.first()[tiebreak] if rows == 1 else _nth_value(tied, tiebreak, n - below, rows)[0]
    return (value, last)


def split_smallest(
    rows: DataFrame, key: str, n: int, tiebreak: str = "id", total: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Exactly the min(n, rows) rows smallest by (key, tiebreak), and all others.

    Both are filters on ``rows``, which should read from storage: nothing is joined or copied.
    """
    cut = rank_cutoff(rows, key, n, tiebreak, total)
    smallest = F.lit(True) if cut is None else F.coalesce(_le(key, tiebreak, cut), F.lit(False))
    return rows.where(smallest), rows.where(~smallest)


def take_smallest(df: DataFrame, key: str, n: int, tiebreak: str = "id", total: int | None = None) -> DataFrame:
    """Exactly the min(n, rows) rows smallest by (key, tiebreak); ``df`` is stored and computed once."""
    return split_smallest(stored(df, "ordered-rows"), key, n, tiebreak, total)[0]


def seed_slice(posts: DataFrame, n: int = 10_000) -> DataFrame:
    """The n valid posts with the smallest ids (all of them if fewer).

    The cutoff id is found on the narrow table of valid ids; only rows at or
    below it are then read (the bound reaches the Parquet scan) and deduplicated.
    """
    ids = stored(valid_ids(posts), "valid-ids")
    cut = rank_cutoff(ids.withColumn("_tie", F.col("id")), "id", n, "_tie")
    rows = labelled_rows(posts)
    if cut is not None:
        rows = rows.where(F.col("id") <= F.lit(cut[0]))
        ids = ids.where(F.col("id") <= F.lit(cut[0]))
    return rows.join(ids, "id", "left_semi").distinct().select(*POST_COLUMNS)


def exact_sample(posts: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly n distinct valid posts, uniformly without replacement; fails if too few.

    The sample is drawn on the stored narrow table of valid ids; only the n
    sampled rows are then fetched and deduplicated.
    """
    keys = materialize(
        valid_ids(posts).select(
            "id", hash_order(seed, salt="sample").alias("_order"), F.col("id").alias("_tie")
        )
    )
    total = keys.count()
    if total < n:
        raise ValueError(f"asked for {n} rows but only {total} valid rows exist")
    sampled = keys.where(_smallest_rows(keys, "_order", n, total)).select("id")
    return labelled_rows(posts).join(sampled, "id", "left_semi").distinct().select(*POST_COLUMNS)


def split_sizes_check(total: int, seed_size: int, test_size: int, pool_size: int) -> None:
    need = seed_size + test_size + pool_size
    if total < need:
        raise ValueError(
            f"the corpus holds {total} valid rows, fewer than the {need} the split needs"
        )


def _smallest_rows(keys: DataFrame, key: str, n: int, total: int) -> Column:
    """A condition that holds on the n rows of stored ``keys`` smallest by (key, _tie)."""
    if n <= 0:
        return F.lit(False)
    cut = rank_cutoff(keys, key, n, "_tie", total)
    return F.lit(True) if cut is None else _le(key, "_tie", cut)


def assign_splits(
    posts: DataFrame,
    seed_size: int = 10_000,
    test_size: int = 10_000,
    pool_size: int = 100_000,
    seed: int = 7,
    size_rule: Callable[[int], tuple[int, int, int]] | None = None,
) -> DataFrame:
    """Valid posts with a ``split`` column: seed, test or pool; leftovers are absent.

    Seed: the seed_size smallest ids. Test and pool: consecutive runs of one
    seeded random order over the remaining rows, so test is a uniform sample of
    them and pool a uniform sample of what test leaves. ``size_rule``, when
    given, picks the three sizes from the number of valid rows.

    Every cutoff is found on a stored narrow table of (id, order) for the valid
    ids; whole rows are read and deduplicated once, when the split is applied.
    """
    order = hash_order(seed, salt="split")
    keys = materialize(
        valid_ids(posts).select("id", order.alias("_order"), F.col("id").alias("_tie"))
    )
    total = keys.count()
    if size_rule is not None:
        seed_size, test_size, pool_size = size_rule(total)
    split_sizes_check(total, seed_size, test_size, pool_size)
    in_seed = _smallest_rows(keys, "id", seed_size, total)
    rest = keys.where(~in_seed)
    rest_total = total - seed_size
    in_test = _smallest_rows(rest, "_order", test_size, rest_total)
    in_test_or_pool = _smallest_rows(rest, "_order", test_size + pool_size, rest_total)
    split = (
        F.when(in_seed, F.lit("seed"))
        .when(in_test, F.lit("test"))
        .when(in_test_or_pool, F.lit("pool"))
    )
    labelled = labelled_rows(posts).join(keys.select("id"), "id", "left_semi").distinct()
    labelled = labelled.withColumn("_order", order).withColumn("_tie", F.col("id"))
    return labelled.withColumn("split", split).where(F.col("split").isNotNull()).select(
        "split", *POST_COLUMNS
    )


def validation_quotas(class_counts: dict, fraction: float) -> dict:
    """Validation rows per class: ceil(fraction * m) shared by largest remainder."""
    m = sum(class_counts.values())
    if m == 0:
        return {c: 0 for c in class_counts}
    total = math.ceil(Fraction(str(fraction)) * m)
    shares = {c: Fraction(total * mc, m) for c, mc in class_counts.items()}
    quotas = {c: math.floor(s) for c, s in shares.items()}
    left = total - sum(quotas.values())
    by_remainder = sorted(class_counts, key=lambda c: (-(shares[c] - quotas[c]), str(c)))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    fraction: float = 0.1,
    seed: int = 7,
    id_col: str = "id",
    label_col: str = "target",
) -> DataFrame:
    """(id, label, is_validation) with exact per-class validation counts.

    Class counts come back to the driver (one number per class); within each
    class the validation rows are the first ones in a seeded hash order.
    """
    keyed = materialize(
        df.select(id_col, label_col).withColumn("_order", hash_order(seed, id_col, salt="validation"))
    )
    counts = {r[0]: r[1] for r in keyed.groupBy(label_col).count().collect()}
    quotas = validation_quotas(counts, fraction)
    picked = F.lit(False)
    for label, quota in quotas.items():
        if quota == 0:
            continue
        same_class = (
            F.col(label_col).isNull() if label is None else (F.col(label_col) == F.lit(label))
        )
        cut = rank_cutoff(keyed.where(same_class), "_order", quota, id_col, counts[label])
        picked = picked | (same_class & (F.lit(True) if cut is None else _le("_order", id_col, cut)))
    return keyed.select(id_col, label_col, picked.alias("is_validation"))


def sampled_stratified_split(
    df: DataFrame,
    fraction: float = 0.1,
    seed: int = 7,
    id_col: str = "id",
    label_col: str = "target",
) -> DataFrame:
    """Each row goes to validation independently with probability ``fraction``.

    One pass, no counts: the draw is a seeded hash of the id, so it is the same
    under any partitioning. Class sizes vary by sampling error.
    """
    u = unit_interval(seed, id_col, salt="validation-sample")
    return df.select(id_col, label_col, (u < F.lit(float(fraction))).alias("is_validation"))


def exclude_ids(posts: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of posts whose id is not among ``ids`` (an anti join on the key)."""
    return posts.join(ids.select(id_col).distinct(), id_col, "left_anti")
