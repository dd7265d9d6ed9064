"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles of the text. Documents are linked when their fingerprints differ
in few bits, and a component holds all documents that links connect.

Candidates come from a table of distances: every distinct fingerprint is
compared with fixed reference fingerprints. The distances to references that
differ from zero in one block of bits tell how many bits are set in that block.
Two fingerprints that differ in k bits differ in at most k of these counts. So
if the blocks are divided into k + 3 groups, three whole groups agree, and it is
enough to look among fingerprints that agree in some three groups. Candidates
whose distances to any further reference differ by more than k are discarded,
and the survivors are compared bit by bit.

Where very many fingerprints agree (variants of one text), listing pairs would
grow with the square of their number. There every fingerprint instead names all
values one bit away from it; two that are at most two bits apart share one. If
links may span one bit only, these values are looked up among the fingerprints.

Null and empty texts have fingerprint zero and are linked like any other text.
Null ids take part, but never name a component that has another id. Repeated
rows each give a row. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwise.llm.components import components
from labelwise.llm.words import per_text
from labelwise.sources.tables import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCK_BITS = 2
# Further references, far from each other: alternating runs of 4, 8, 16 and 32 bits.
FAR_REFERENCES = (0x0F0F0F0F0F0F0F0F, 0x00FF00FF00FF00FF, 0x0000FFFF0000FFFF, 0x00000000FFFFFFFF)
# Beyond this many fingerprints with one key, links are found through shared neighbours.
PAIRWISE_KEY_SIZE = 64

_CHUNK = 1 << 16


def _fingerprint(data: bytes, length: int) -> int:
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    count = len(words) - length + 1
    digest = xxhash.xxh64_intdigest
    if count <= 1:
        hashes = np.array([digest(joined, HASH_SEED)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[: count - 1].tolist()]
        hashes = np.fromiter(
            (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[length - 1 :] - 1).tolist(), strict=True)),
            np.uint64,
            count,
        )
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i : i + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * set_bits > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint(text: Column | str, length: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text as a signed 64-bit number."""

    def evaluate(texts: Iterable[bytes]) -> pa.Array:
        return pa.array([_fingerprint(data, length) for data in texts], pa.int64())

    return per_text(evaluate, "long")(text)


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _keys(value: Column, max_bits: int) -> Column:
    """Three of ``max_bits`` + 3 groups of block counts, for every choice of three, as numbers."""
    to_zero = F.bit_count(value)
    blocks = [((1 << BLOCK_BITS) - 1) << i for i in range(0, 64, BLOCK_BITS)]
    # From the distances to zero and to the block's reference follows the number of bits set in the block.
    counts = [(to_zero + BLOCK_BITS - _distance(value, _signed(block))) / 2 for block in blocks]
    groups = [counts[i :: max_bits + 3] for i in range(max_bits + 3)]
    base = BLOCK_BITS + 1
    packed = [reduce(lambda a, b: a * base + b, group).cast("long") for group in groups]
    span = base ** max(map(len, groups))
    chosen = combinations(range(len(groups)), 3)
    return F.array(
        *(((F.lit(n).cast("long") * span + packed[i]) * span + packed[j]) * span + packed[k] for n, (i, j, k) in enumerate(chosen))
    )


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` at most ``max_bits`` (1 or 2) bits apart."""
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2")
    keyed = fingerprints.select("fingerprint", F.explode(_keys(F.col("fingerprint"), max_bits)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(keyed.join(sizes, "key"))

    few = shared.where(F.col("size") <= PAIRWISE_KEY_SIZE)
    a, b = F.col("x.fingerprint"), F.col("y.fingerprint")
    near_references = [
        F.abs(_distance(a, _signed(r)) - _distance(b, _signed(r))) <= max_bits for r in FAR_REFERENCES
    ]
    candidates = few.alias("x").join(few.alias("y"), (F.col("x.key") == F.col("y.key")) & (a < b))
    pairs = candidates.where(reduce(Column.__and__, near_references)).where(_distance(a, b) <= max_bits)

    many = shared.where(F.col("size") > PAIRWISE_KEY_SIZE).select("fingerprint").distinct()
    one_off = F.array(_signed(0), *(_signed(1 << i) for i in range(64)))
    around = many.select("fingerprint", F.explode(one_off).alias("bit")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("between")
    )
    if max_bits == 1:
        others = many.select(F.col("fingerprint").alias("b"))
        beside = around.join(others, F.col("between") == F.col("b")).where(F.col("fingerprint") < F.col("b"))
        return pairs.select(a.alias("a"), b.alias("b")).unionByName(beside.select(F.col("fingerprint").alias("a"), "b")).distinct()
    # At most 65 fingerprints share a value one bit away.
    stars = (
        around.groupBy("between")
        .agg(F.collect_list("fingerprint").alias("near"))
        .where(F.size("near") > 1)
        .select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
        .where(F.col("a") != F.col("b"))
    )
    return pairs.select(a.alias("a"), b.alias("b")).unionByName(stars).distinct()


def _digest(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _grouped(docs: DataFrame, text: str, doc_id: str, length: int, max_bits: int) -> DataFrame:
    marked = materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"), _digest(text).alias("digest"), fingerprint(docs[text], length).alias("fingerprint")
        )
    )
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = components(linked_fingerprints(distinct, max_bits))
    grouped = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint")


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    length: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links lead to, for every row."""
    return _grouped(docs, text, doc_id, length, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_one_each(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    length: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Repeated rows are kept once. Rows without an id are kept once for each text
    if their component has no id at all.
    """
    groups = _grouped(docs, text, doc_id, length, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("__kept"), F.col("digest").alias("__digest")
    )
    same = docs[doc_id].eqNullSafe(F.col("__kept")) & (_digest(text) == F.col("__digest"))
    return docs.join(kept, same, "left_semi").dropDuplicates([doc_id, text])
