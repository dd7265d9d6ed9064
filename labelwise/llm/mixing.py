"""Mix documents of several sources to target weights.

Every source gets a target in words: its weighted share of the budget, at most
a fixed multiple of its own size, with the excess shared out by weight among
the others. A source whose target is beyond its size gives all its documents
once for every complete epoch. The rest is a weighted random selection without
replacement: each document draws an exponential key divided by its quality
weight, and the documents with the smallest keys are taken until their words
reach the rest of the target.

The cut is found in two steps, so no task sorts a whole source: words are first
summed over narrow ranges of keys, and only the range in which the target is
reached is put in order, row by row. Draws come from a hash of the id, the text
and a seed, so reruns agree, and texts that share an id, or have none, are drawn
one by one.

Null text counts as no words, and a null source is a source of its own. Rows
with equal ids and texts draw the same key; each counts for itself. Sources without words have a
target of 0. An empty table gives an empty result. Existing columns named like
the results are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelwise.llm.store import stored
from labelwise.sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
# Ranges of sort keys in each source; only the rows of one are sorted.
KEY_RANGES = 4096
RESULTS = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Between 0.5 and 1: lower for texts with many digits and symbols."""
    odd = F.length(text) - F.length(F.translate(text, "0123456789#*$%&|<>{}[]=_\\/", ""))
    return F.coalesce(1 - 0.5 * odd / F.greatest(F.length(text), F.lit(1)), F.lit(1.0))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = BUDGET_SHARE, cap: float = MAX_EPOCHS
) -> DataFrame:
    """Targets from one row per source with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn. Capping
    and sharing out the excess again and again ends where every target is the
    smaller of its cap and its weight times one common level. That level is
    found in one pass over the sources in order of cap by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    until, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("most", F.col("source_size") * F.lit(float(cap)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(until), F.lit(0.0))) / F.sum("weight").over(after))
        # These levels rise while sources are still over their cap and fall after that.
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    seed: int = 17,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = BUDGET_SHARE,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``: words, and words taken with repeats."""
    # A hash with 53 bits as a number in (0, 1), then exponential with the quality weight as its rate.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11) + 0.5) / F.lit(float(1 << 53))
    rows = (
        docs.drop(*RESULTS)
        .withColumn("size", word_count(F.col(text)))
        .withColumn("__key", -F.log(draw) / quality_weight(F.col(text)))
        .withColumn("__range", F.floor((1 - F.exp(-F.col("__key"))) * KEY_RANGES))
    )
    drawn = materialize(rows.select(F.col(source).alias("source"), "__key", "__range", "size"))
    cuts = stored(_cuts(drawn, weights, share), "source-cuts")
    chosen = (F.col("__range") < F.col("__cut_range")) | (
        (F.col("__range") == F.col("__cut_range")) & (F.col("__key") <= F.col("__cut_key"))
    )
    return (
        rows.join(cuts, F.col(source).eqNullSafe(F.col("__source")))
        .withColumn("taken", F.col("size") * (F.col("__epochs") + F.coalesce(chosen, F.lit(False)).cast("long")))
        .drop("__source", "__epochs", "__cut_range", "__cut_key", "__key", "__range")
    )


def _cuts(drawn: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """For each source its target, complete epochs, and the key up to which documents are taken once more."""
    ranges = drawn.groupBy("source", "__range").agg(F.sum("size").alias("words"))
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = (
        source_targets(sizes, weights, share)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "__source")
    )
    of_source = F.col("source").eqNullSafe(F.col("__source"))
    # The range in which the rest of the target is reached.
    reached = (
        ranges.withColumn("below", F.sum("words").over(Window.partitionBy("source").orderBy("__range")) - F.col("words"))
        .join(targets, of_source)
        .where(F.col("below") < F.col("rest"))
        .groupBy("__source")
        .agg(F.max(F.struct(F.col("__range").alias("at"), "below", "rest")).alias("cut"))
        .select("__source", "cut.*")
    )
    # In that range, the document that crosses the target is taken if that comes nearer to it.
    key_order = Window.partitionBy("source").orderBy("__key")
    last = (
        drawn.join(reached, of_source & (F.col("__range") == F.col("at")))
        .groupBy("source", "__key", "at", "below", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("up_to", F.col("below") + F.sum("words").over(key_order))
        .groupBy("source", "at")
        .agg(F.max(F.when(2 * F.col("up_to") - F.col("words") <= 2 * F.col("rest"), F.col("__key"))).alias("__cut_key"))
    )
    return targets.join(last, of_source, "left").select(
        "__source",
        "source_size",
        "target",
        F.col("epochs").alias("__epochs"),
        F.col("at").alias("__cut_range"),
        "__cut_key",
    )
