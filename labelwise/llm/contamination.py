"""Find benchmark passages in documents by winnowing.

A window is ten consecutive words of a benchmark item, or the whole item if it
is shorter. Of the five-word grams in every window only the one with the
smallest hash is kept, in documents and items alike. A passage that both share
has the same words in its windows, so both keep the same gram of it. Grams with
equal hashes are therefore joined, and each hit is extended word by word to both
sides. The words of a document are hit where such a run reaches ten words.
Items shorter than a window are looked up as a whole at every position. Documents
are compared with the different passages of all items; which items have a passage
is looked up once for each document, so repeated items cost no more than one.

Most documents share nothing with any item. A bitmap of the items' gram hashes,
of one fixed size however many items there are, keeps their grams from leaving
the scan; it never misses a shared gram.

Null and empty texts have no words and no hits. Repeated rows are judged one by
one; repeated items count once for each id. With an empty benchmark nothing is
hit.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwise.llm.store import stored
from labelwise.llm.words import WordHashes, alphanumeric_words, per_text, rolling_hashes
from labelwise.sources.tables import materialize

WINDOW = 10
GRAM = 5
# Bits of a hash that choose its place in the bitmap: 2 MB in all.
BITMAP_BITS = 24

_MARK = pa.struct(
    [
        ("length", pa.int32()),
        ("gram", pa.int64()),
        ("at", pa.int32()),
        ("left", pa.list_(pa.int64())),
        ("right", pa.list_(pa.int64())),
    ]
)
_RETURNS = (
    "struct<n_words:long,marks:array<struct<length:int,gram:long,at:int,left:array<long>,right:array<long>>>>"
)


def _winnowed(grams: np.ndarray) -> np.ndarray:
    """Positions of the smallest gram hash in every window, the last one of equals."""
    span = min(WINDOW - GRAM + 1, len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams[::-1], span)
    chosen = np.arange(len(windows)) + windows.argmin(axis=1)
    return np.unique(len(grams) - 1 - chosen)


def _mark(length: int, gram: np.uint64, at: int, hashes: np.ndarray) -> dict:
    reach = WINDOW - GRAM if length == GRAM else 0
    return {
        "length": length,
        "gram": int(gram.view(np.int64)),
        "at": at,
        "left": hashes[max(0, at - reach) : at][::-1].view(np.int64).tolist(),
        "right": hashes[at + length : at + length + reach].view(np.int64).tolist(),
    }


def _item_marks(hashes: np.ndarray) -> list[dict]:
    """Winnowed grams of an item; an item shorter than a window is one gram, marked by its negative length."""
    if len(hashes) < WINDOW:
        return [_mark(-len(hashes), rolling_hashes(hashes, len(hashes))[0], 0, hashes)] if len(hashes) else []
    grams = rolling_hashes(hashes, GRAM)
    return [_mark(GRAM, grams[at], at, hashes) for at in _winnowed(grams).tolist()]


def _marks(text: Column, choose) -> Column:
    """Words and marks of each text; ``choose`` turns the word hashes of one text into marks."""

    def evaluate(texts: Iterable[bytes]) -> pa.Array:
        known = WordHashes()
        counts, marks = [], []
        for data in texts:
            words = alphanumeric_words(data)
            counts.append(len(words))
            marks.append(choose(known.of(words)))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(marks, pa.list_(_MARK))], ["n_words", "marks"]
        )

    return per_text(evaluate, _RETURNS)(text)


def _bitmap(items: DataFrame) -> np.ndarray:
    """Which leading bits occur among the items' gram hashes, as packed bits; at most 2^18 rows are collected."""
    place = F.shiftrightunsigned("gram", 64 - BITMAP_BITS)
    rows = (
        items.groupBy(F.shiftright(place, 6).alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits"))
        .collect()
    )
    words = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    for word, bits in rows:
        words[word] = bits
    return words.astype("<i8").view(np.uint8)


def _leading_edge(ours: str, theirs: str) -> Column:
    """How many first elements of two arrays agree."""
    equal = F.zip_with(ours, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_other = F.array_position(equal, False)
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(equal)).cast("int")


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_text: str = "text",
    item_id: str = "item_id",
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """For every row of ``docs`` the columns ``keep``, ``n_words``, ``n_hit`` and ``item_ids``.

    ``item_ids`` is the sorted array of items of which a window occurs in the text.
    """
    passage = F.struct("length", "gram", F.col("left").alias("l"), F.col("right").alias("r"))
    item_grams = materialize(
        benchmark.select(F.col(item_id).cast("string").alias("item_id"), _marks(benchmark[item_text], _item_marks).alias("m"))
        .select("item_id", F.explode("m.marks").alias("mark"))
        .select("item_id", "mark.*")
        .select("item_id", "length", "gram", passage.alias("passage"))
        .distinct()
    )
    bitmap = _bitmap(item_grams)
    short = sorted(-row[0] for row in item_grams.where("length < 0").select("length").distinct().collect())

    def known(grams: np.ndarray) -> np.ndarray:
        place = grams >> np.uint64(64 - BITMAP_BITS)
        return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def document_marks(hashes: np.ndarray) -> list[dict]:
        marks = []
        for length in short:
            grams = rolling_hashes(hashes, length)
            marks += [_mark(-length, grams[at], at, hashes[:0]) for at in np.flatnonzero(known(grams)).tolist()]
        if len(hashes) >= WINDOW:
            grams = rolling_hashes(hashes, GRAM)
            if (shared := known(grams)).any():
                marks += [_mark(GRAM, grams[at], at, hashes) for at in _winnowed(grams).tolist() if shared[at]]
        return marks

    # The row number tells repeated rows apart; storing the table makes it final.
    marked = materialize(
        docs.select(*keep, _marks(docs[text], document_marks).alias("m")).select(
            F.monotonically_increasing_id().alias("__row"), *keep, "m.*"
        )
    )
    runs = materialize(
        marked.select("__row", F.explode("marks").alias("d"))
        .select("__row", "d.*")
        .join(item_grams.select("length", "gram", "passage").distinct(), ["length", "gram"])
        .withColumn("before", _leading_edge("left", "passage.l"))
        .withColumn("after", _leading_edge("right", "passage.r"))
        .where(f"length < 0 or before + length + after >= {WINDOW}")
        .select(
            "__row",
            "passage",
            (F.col("at") - F.col("before")).alias("first"),
            (F.col("at") + F.abs("length") + F.col("after") - 1).alias("last"),
        )
    )
    positions = (
        runs.select("__row", F.explode(F.sequence("first", "last")).alias("position"))
        .groupBy("__row")
        .agg(F.countDistinct("position").alias("n_hit"))
    )
    items = (
        runs.select("__row", "passage")
        .distinct()
        .join(item_grams.select("item_id", "passage"), "passage")
        .groupBy("__row")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    # An item without an id counts its words but is not named.
    found = positions.join(items, "__row", "left")
    return marked.join(found, "__row", "left").select(
        *keep,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that contain a window of a benchmark item."""
    digest = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    hits = benchmark_hits(docs.select(F.col(doc_id).alias("__id"), text, digest.alias("__digest")), benchmark, text, keep=("__id", "__digest"))
    # A stored table has a known size: while it is small, the texts stay where they are.
    found = stored(hits.where("n_hit > 0").select("__id", "__digest"), "contaminated")
    return docs.join(found, docs[doc_id].eqNullSafe(F.col("__id")) & (digest == F.col("__digest")), "left_anti")
