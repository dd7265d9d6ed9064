"""Remove passages that an earlier document already has.

Texts are compared by windows of consecutive words. A window that also starts in a
document with a smaller id is repeated, and every word in it is removed.

Most windows occur once, so they are not exchanged at all. First, every window
names its five-word gram with the smallest hash. Two equal windows name the same
gram, so only windows that name a gram found twice can be repeated. Of equal
texts only the first takes part; the others are repeated as a whole. The windows
are then grouped by content, and each group keeps its smallest document and the
place there. Repeated windows that follow one another in a document and in that
source are joined into one span with its source coordinates. Spans are checked
against the words of their document by a second, independent hash before they
take effect.

Null and empty texts have no words. Documents without an id count as last, and
never as earlier than one another. Repeated rows have equal results; rows that
share an id but not their text are told apart by a hash of the text and judged
one by one. An existing column named like a result is replaced. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwise.llm.store import small_or_exchanged, stored
from labelwise.llm.words import WordHashes, per_text, rolling_hashes
from labelwise.sources.tables import materialize

WINDOW = 13
GRAM = 5

# Sorts after every id.
_NO_ID = (1 << 63) - 1
_SECOND = np.uint64(0xD1342543DE82EF95)
_CHECK_BITS = 16
# The end of a span that covers a whole text.
WHOLE_TEXT = -1

_GRAM_TYPE = "array<struct<gram:long,windows:int>>"
_EDGE_TYPE = "array<struct<edge:long,place:long>>"
_RUN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_RUN_TYPE = "array<struct<start:int,end:int>>"
_RANGE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("check", pa.int64())])
_SPAN = pa.struct(
    [
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("check", pa.int64()),
        ("source", pa.int64()),
        ("source_start", pa.int32()),
    ]
)
_SPAN_TYPE = "array<struct<start:int,end:int,check:long,source:long,source_start:int>>"


def _checks(hashes: np.ndarray) -> np.ndarray:
    """A second, short hash of every window, from word hashes mixed in another way."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * _SECOND
    rolled = rolling_hashes(mixed ^ (mixed >> np.uint64(29)), WINDOW)
    return (rolled >> np.uint64(64 - _CHECK_BITS)).astype(np.int64)


def _lists(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Array:
    """One list of records for each part, straight from arrays."""
    ends = np.cumsum([0, *(len(part[0]) for part in parts)])
    columns = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names))


def _named_grams(texts: Iterable[bytes]) -> pa.Array:
    """The grams that windows name, the first of equals, and which windows: 16 times the first one plus how many more."""
    known, found = WordHashes(), [(np.empty(0, np.int64), np.empty(0, np.int32))]
    for data in texts:
        grams = rolling_hashes(known.of(data.split()), GRAM)
        span = WINDOW - GRAM + 1
        if len(grams) < span:
            found.append(found[0])
            continue
        windows = np.lib.stride_tricks.sliding_window_view(grams, span)
        at, first, count = np.unique(np.arange(len(windows)) + windows.argmin(axis=1), return_index=True, return_counts=True)
        found.append((grams[at].view(np.int64), (16 * first + count - 1).astype(np.int32)))
    return _lists(found, ["gram", "windows"])[1:]


def _window_runs(codes: list[int]) -> list[dict]:
    """Ranges of windows from what ``_named_grams`` says about them."""
    runs: list[dict] = []
    for code in sorted(codes):
        first, end = code // 16, code // 16 + code % 16 + 1
        if runs and first <= runs[-1]["end"]:
            runs[-1]["end"] = end
        else:
            runs.append({"start": first, "end": end})
    return runs


def _edges(texts: Iterable[bytes], runs: Iterable[list[dict]]) -> pa.Array:
    """Hash and place of the windows in the given ranges. A place holds the first word's position, then the second hash."""
    known, found = WordHashes(), [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for data, own in zip(texts, runs, strict=True):
        hashes = known.of(data.split())
        edges, checks = rolling_hashes(hashes, WINDOW).view(np.int64), _checks(hashes)
        at = np.concatenate([np.arange(r["start"], min(r["end"], len(edges))) for r in own])
        found.append((edges[at], (at << _CHECK_BITS) | checks[at]))
    return _lists(found, ["edge", "place"])[1:]


def _paths(windows: list[dict]) -> list[dict]:
    """Repeated windows joined into spans wherever both the document and the source go on by one word."""
    spans: list[dict] = []
    for window in sorted(windows, key=lambda w: w["place"]):
        at, check = divmod(window["place"], 1 << _CHECK_BITS)
        there = window["source_place"] >> _CHECK_BITS
        last = spans[-1] if spans else None
        if (
            last
            and last["source"] == window["source"]
            and last["end"] - WINDOW + 1 == at
            and last["source_start"] - last["start"] == there - at
        ):
            last["end"] += 1
            last["check"] += check
        else:
            spans.append(
                {
                    "start": at,
                    "end": at + WINDOW,
                    "check": check,
                    "source": window["source"],
                    "source_start": there,
                }
            )
    return spans


def _for_each(function: Callable[[list], list[dict]], kind: pa.DataType, returns: str) -> Callable[[str], Column]:
    """A column function that turns each array of a column into an array of ``kind``."""

    def evaluate(arrays: pa.Array) -> pa.Array:
        return pa.array([function(array.as_py()) for array in arrays], pa.list_(kind))

    return F.arrow_udf(evaluate, returns)


def _identified(docs: DataFrame, text: str, doc_id: str) -> list[Column]:
    return [F.coalesce(docs[doc_id].cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(docs[text]).alias("digest")]


def _with_variant(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """``rows`` with a ``variant``: the text's hash if other texts have the same id, else 0, which takes no space in long tables."""
    # Rows without an id always need the hash; they look for it instead of the id, so that they do not all meet in one place.
    sought = F.when(F.col("id") == _NO_ID, F.col("digest")).otherwise(F.col("id"))
    needed = (F.col("id") == _NO_ID) | F.col("shared_id").isNotNull()
    variant = F.when(needed, F.col("digest")).otherwise(F.lit(0).cast("long"))
    return rows.join(shared, sought == F.col("shared_id"), "left").withColumn("variant", variant).drop("shared_id")


def repeated_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``id``, ``digest`` of the text and its ``spans`` of words that start in a document with a smaller id.

    A span has ``start`` and ``end`` (words, end exclusive), the ``source``
    document and the place ``source_start`` there. ``check`` sums up its windows'
    second hashes. A copy of a whole text has one span with the end
    ``WHOLE_TEXT``. Texts without any span are left out.
    """
    rows = docs.select(*_identified(docs, text, doc_id), docs[text].alias("text"))
    texts = materialize(rows.where(F.length("text") > 0).select("id", "digest").distinct())
    shared = texts.where(F.col("id") != _NO_ID).groupBy("id").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = stored(shared.select(F.col("id").alias("shared_id")), "shared-ids")
    rows, texts = _with_variant(rows, shared).drop("digest"), _with_variant(texts, shared)
    first_of_text = texts.groupBy("digest").agg(F.min("id").alias("source"), F.count("*").alias("times")).where("times > 1")
    copies = materialize(texts.join(first_of_text, "digest").where("source < id").select("id", "variant", "digest", "source"))
    key = ["id", "variant"]

    # Parquet holds these long tables in far less space than a checkpoint would.
    grams = rows.select(*key, F.explode(per_text(_named_grams, _GRAM_TYPE)("text")).alias("g")).select(*key, "g.*")
    grams = stored(grams, "named-grams")
    twice = grams.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1").select("gram")
    # Sets, as repeated rows say the same again.
    named = grams.join(twice, "gram").groupBy(*key).agg(F.collect_set("windows").alias("windows"))
    runs = named.join(copies.select(*key), key, "left_anti").select(*key, _for_each(_window_runs, _RUN, _RUN_TYPE)("windows").alias("runs"))
    runs = small_or_exchanged(runs, "repeat-candidates", "runs")

    edges = rows.join(runs, key).select(*key, F.explode(per_text(_edges, _EDGE_TYPE)("text", "runs")).alias("e")).select(*key, "e.*")
    edges = stored(edges, "word-windows")
    first = (
        edges.groupBy("edge")
        .agg(F.count("*").alias("times"), F.min("id").alias("source"), F.min_by("place", "id").alias("source_place"))
        .where("times > 1")
    )
    same_check = F.col("place").bitwiseXOR(F.col("source_place")).bitwiseAND(F.lit((1 << _CHECK_BITS) - 1)) == 0
    repeated = edges.join(first, "edge").where((F.col("source") < F.col("id")) & same_check)
    spans = (
        repeated.groupBy(*key)
        .agg(F.collect_set(F.struct("place", "source", "source_place")).alias("windows"))
        .select(*key, _for_each(_paths, _SPAN, _SPAN_TYPE)("windows").alias("spans"))
        .join(texts, key)
        .select("id", "digest", "spans")
    )
    whole = F.struct(
        F.lit(0).alias("start"), F.lit(WHOLE_TEXT).alias("end"), F.lit(0).cast("long").alias("check"), "source", F.lit(0).alias("source_start")
    )
    return spans.unionByName(copies.select("id", "digest", F.array(whole).alias("spans")))


def _ranges(spans: list[dict]) -> list[dict]:
    """Spans joined wherever their windows follow one another, whatever their sources."""
    ranges: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if ranges and span["start"] == ranges[-1]["end"] - WINDOW + 1:
            ranges[-1]["end"] = span["end"]
            ranges[-1]["check"] += span["check"]
        else:
            ranges.append({name: span[name] for name in ("start", "end", "check")})
    return ranges


def _kept(texts: Iterable[bytes], spans: Iterable[list[dict] | None]) -> pa.Array:
    """Words, removed words and the remaining text."""
    known, counts, removed, kept = WordHashes(), [], [], []
    for data, own in zip(texts, spans, strict=True):
        words = data.split()
        gone = 0
        if own and own[0]["end"] == WHOLE_TEXT:
            if len(words) >= WINDOW:
                gone, words = len(words), []
        elif own:
            sums = np.concatenate([[0], np.cumsum(_checks(known.of(words)))])
            right = [
                (s["start"], s["end"]) for s in own if s["end"] <= len(words) and sums[s["end"] - WINDOW + 1] - sums[s["start"]] == s["check"]
            ]
            mask = np.zeros(len(words), bool)
            for start, end in right:
                mask[start:end] = True
            gone = int(mask.sum())
            words = [word for word, drop in zip(words, mask.tolist(), strict=True) if not drop]
        counts.append(len(words) + gone)
        removed.append(gone)
        kept.append(b" ".join(words).decode("utf-8", "replace"))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"]
    )


def without_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", out: str = "unique") -> DataFrame:
    """``docs`` with a struct column ``out``: ``n_words``, ``n_removed`` and the text ``kept``, words joined by one space."""
    ranges_of = _for_each(_ranges, _RANGE, "array<struct<start:int,end:int,check:long>>")
    ranges = repeated_spans(docs, text, doc_id).select(
        F.col("id").alias("__id"), F.col("digest").alias("__digest"), ranges_of("spans").alias("__ranges")
    )
    ranges = small_or_exchanged(ranges, "repeats", "__ranges")
    own_id, digest = _identified(docs, text, doc_id)
    same = (own_id == F.col("__id")) & (digest == F.col("__digest"))
    kept = per_text(_kept, "struct<n_words:long,n_removed:long,kept:string>")
    return docs.drop(out).join(ranges, same, "left").withColumn(out, kept(text, "__ranges")).drop("__id", "__digest", "__ranges")
