"""Near-duplicate documents by MinHash signatures, checked on their full word-pair sets.

A document stands for the set of its distinct shingles of two words. Two
documents are linked when the intersection of their sets is at least 80% of the
union, and a component holds all documents that links connect.

1. Documents with equal sets count as one from here on.
2. A signature has one byte for each of 240 hash functions. Documents that agree
   in one of 40 bands of six bytes are candidates. A pair at the limit shares no
   band with a probability of five in a million, a more similar pair with less.
3. Candidates are compared in batches of signature bytes. After every batch, a
   pair is given up if the chance that it reaches the limit, given the matches
   so far, is below ``MISS``.
4. Survivors are compared on their full sets, so no link is an estimate.

Groups of copies can be large. So every document is first compared only with
the document that leads most of its bands, which joins most of a group at a cost
that grows with its size. Only documents that share a band and are not connected
yet are then compared with each other, in blocks inside the tasks. Signatures come
first and give clusters of documents that may be similar. Most clusters turn up in
many bands, but texts are fetched and compared once for each. A task returns just
enough links to connect what it found linked, so there are fewer links than documents.

A text of one word is a set of that word. Null and empty texts have an empty set
and are linked with nothing. Null ids take part, but never name a component that
has another id. Repeated rows each give a row. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.llm.components import components
from labelwise.llm.store import sifted, stored
from labelwise.llm.words import ROLL, WordHashes, text_bytes
from labelwise.sources.tables import materialize

SHINGLE_WORDS = 2
PERCENT = 80
BANDS, BAND_BYTES = 40, 6
# Signature bytes compared before each decision.
BATCH = 24
# A pair is given up when it is less likely than this to reach the limit.
MISS = 1e-6
# Rounds in which documents are compared with one leader each, before the remaining pairs are formed.
LEADER_ROUNDS = 2

_HASHES = BANDS * BAND_BYTES
_FACTORS = (np.arange(1, _HASHES + 1, dtype=np.uint64) * ROLL ^ np.uint64(0x5851F42D4C957F2D)) * ROLL | np.uint64(1)
_PART = 1024
# Documents of a crowded band that are compared with as many others at once.
BLOCK = 1000
_COLUMNS = 4096
_SKETCH = T.StructType().add("n_shingles", T.LongType()).add("set", T.BinaryType()).add("signature", T.BinaryType())


def _shingles(data: bytes, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    words = hashes.of(data.lower().split())
    if len(words) >= SHINGLE_WORDS:
        words = words[:-1] * ROLL + words[1:]
    return np.unique(words)


def _signature(shingles: np.ndarray) -> bytes:
    least = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), _PART):
        np.minimum(least, (_FACTORS[:, None] * shingles[i : i + _PART]).min(axis=1), out=least)
    return (least * ROLL >> np.uint64(56)).astype(np.uint8).tobytes()


@F.arrow_udf(_SKETCH)
def _sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = WordHashes()
    for batch in texts:
        sets = [_shingles(data, hashes) for data in text_bytes(batch)]
        yield pa.StructArray.from_arrays(
            [
                pa.array(map(len, sets), pa.int64()),
                pa.array((xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets), pa.binary()),
                pa.array((_signature(s) if len(s) else None for s in sets), pa.binary()),
            ],
            ["n_shingles", "set", "signature"],
        )


def fewest_matches(compared: int, percent: int = PERCENT, miss: float = MISS) -> int:
    """The number of matches among ``compared`` bytes below which a pair is given up.

    With every similarity equally likely beforehand, the similarity after m
    matches in n is Beta(m + 1, n - m + 1) distributed. It exceeds t as often as
    n + 1 draws with probability t give m successes or fewer.
    """
    t, below = percent / 100, 0.0
    for matches in range(compared + 1):
        below += comb(compared + 1, matches) * t**matches * (1 - t) ** (compared + 1 - matches)
        if below >= miss:
            return matches
    return compared + 1


_FEWEST = [(end, fewest_matches(end)) for end in range(BATCH, _HASHES + 1, BATCH)]


def _survivors(signatures: np.ndarray, others: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows ``a`` of one table and ``b`` of the other are not given up after any batch."""
    left, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for end, fewest in _FEWEST:
        batch = slice(end - BATCH, end)
        matches = matches + (signatures[a[left], batch] == others[b[left], batch]).sum(axis=1)
        left, matches = left[matches >= fewest], matches[matches >= fewest]
    return left


def _table(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, _HASHES)


@F.arrow_udf(T.BooleanType())
def _may_be_similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether pairs of signatures survive all batches."""
    rows, survives = np.arange(len(a)), np.zeros(len(a), bool)
    survives[_survivors(_table(a), _table(b), rows, rows)] = True
    return pa.array(survives)


@F.arrow_udf(T.BooleanType())
def _are_similar(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Whether the full sets of two texts overlap enough."""
    hashes = WordHashes()
    last, last_set = None, None
    for a, b in pairs:
        verdicts = []
        for one, other in zip(text_bytes(a), text_bytes(b), strict=True):
            # Pairs come ordered by their second text, which is often the same.
            if other != last:
                last, last_set = other, _shingles(other, hashes)
            own = _shingles(one, hashes)
            both = len(np.intersect1d(own, last_set, assume_unique=True))
            verdicts.append(100 * both >= PERCENT * (len(own) + len(last_set) - both))
        yield pa.array(verdicts, pa.bool_())


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that are links."""

    def beside(table: DataFrame, side: str, column: str) -> DataFrame:
        return table.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}"))

    for side in "ab":
        pairs = pairs.join(beside(sets, side, "signature"), side)
    pairs = stored(pairs.where(_may_be_similar("signature_a", "signature_b")).select("a", "b"), "similar-pairs")
    for side in "ab":
        pairs = pairs.join(beside(texts, side, "text"), side)
    return materialize(pairs.where(_are_similar("text_a", "text_b")).select("a", "b"))


def _row_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def _mixed(groups: DataFrame, turn: int) -> DataFrame:
    """Members of bands that hold several components, each with a leader from another component than its own."""
    # The order of members changes with every turn, and so do the leaders.
    member = F.struct("component", F.xxhash64("node", F.lit(turn)).alias("order"), "node")
    ends = groups.groupBy("band").agg(F.min(member).alias("low"), F.max(member).alias("high"))
    other = F.when(F.col("component") == F.col("low.component"), F.col("high.node")).otherwise(F.col("low.node"))
    return groups.join(ends.where("low.component <> high.component"), "band").select("node", "band", "component", other.alias("leader"))


def _to_leaders(groups: DataFrame, turn: int) -> DataFrame:
    """Each document with the leader that it shares most bands with."""
    shared = _mixed(groups, turn).groupBy("node", "leader").count()
    return shared.groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("b")).select(F.col("node").alias("a"), "b")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of the intersections of all sets with each other."""
    members = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one set only is in no intersection.
    common = np.flatnonzero(counts > 1)
    column = np.full(len(counts), -1)
    column[common] = np.arange(len(common))
    overlaps = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(common), _COLUMNS):
        inside = (column[shingle] >= start) & (column[shingle] < start + _COLUMNS)
        holds = np.zeros((len(sets), _COLUMNS), np.float32)
        holds[members[inside], column[shingle[inside]] - start] = 1
        overlaps += holds @ holds.T
    sizes = np.array(list(map(len, sets)), np.float32)
    overlaps[np.diag_indices(len(sets))] = sizes
    return overlaps


def _heads(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` numbers the smallest one that the pairs ``a``, ``b`` connect it with."""
    heads = np.arange(size)
    while True:
        least = np.minimum(heads[a], heads[b])
        if np.array_equal(least, heads[a]) and np.array_equal(least, heads[b]):
            return heads
        np.minimum.at(heads, a, least)
        np.minimum.at(heads, b, least)
        heads = heads[heads]


def _cell_clusters(cell: pa.Table) -> pa.Table:
    """The documents of one cell that may be similar to one of another component, in clusters that such pairs connect.

    A cluster is named by its members, so it has the same name in every cell.
    """
    nodes, component = (cell.column(c).to_numpy() for c in ("node", "component"))
    signatures = _table(cell.column("signature").combine_chunks())
    a, b = np.nonzero(component[:, None] < component)
    kept = _survivors(signatures, signatures, a, b)
    heads = _heads(a[kept], b[kept], len(nodes))
    used = np.unique(np.concatenate([a[kept], b[kept]]))
    used = used[np.lexsort((nodes[used], heads[used]))]
    clusters = np.split(used, np.flatnonzero(np.diff(heads[used])) + 1)
    names = np.array([xxhash.xxh3_64_intdigest(nodes[members].tobytes()) for members in clusters], np.uint64).view(np.int64)
    return pa.table({"cluster": np.repeat(names, list(map(len, clusters))), "node": nodes[used], "component": component[used]})


def _cluster_links(cluster: pa.Table) -> pa.Table:
    """Links that connect the components of one cluster: one for each component that is joined to a smaller one."""
    nodes, component = (cluster.column(c).to_numpy() for c in ("node", "component"))
    hashes = WordHashes()
    both = _overlaps([_shingles(data, hashes) for data in text_bytes(cluster.column("text").combine_chunks())]).astype(np.int64)
    sizes = np.diag(both)
    a, b = np.nonzero((component[:, None] < component) & (100 * both >= PERCENT * (sizes[:, None] + sizes - both)))
    _, first, number = np.unique(component, return_index=True, return_inverse=True)
    heads = _heads(number[a], number[b], len(first))
    joined = np.flatnonzero(heads < np.arange(len(first)))
    return pa.table({"a": nodes[first[joined]], "b": nodes[first[heads[joined]]]})


def _links_between(groups: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between documents that share a band but no component.

    The members of a band are compared with each other inside a task. Those of a
    crowded band are dealt into blocks, and each task compares two blocks.
    """
    mixed = materialize(_mixed(groups, 0).select("node", "band", "component"))
    blocks = mixed.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # A single block is compared with itself; of several, each meets every other one, which includes itself.
    others = F.explode(F.when(F.col("blocks") == 1, F.array(own)).otherwise(F.array_except(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.array(own))))
    cells = mixed.join(blocks, "band").select("node", "component", "band", own.alias("own"), others.alias("other"))
    cells = cells.select("node", "component", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    signed = cells.join(sets.select("node", "signature"), "node")
    clusters = signed.groupBy("cell").applyInArrow(_cell_clusters, "cluster long, node long, component long").distinct()
    whole = stored(clusters, "clusters").join(texts, "node")
    return materialize(whole.groupBy("cluster").applyInArrow(_cluster_links, "a long, b long").distinct())


def _named(marked: DataFrame, sets: DataFrame, connected: DataFrame) -> DataFrame:
    """Every row with the smallest id of its component."""
    grouped = sets.join(connected, "node", "left").select("set", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("set", "component_id")
    return marked.join(named, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for every row."""
    row = F.xxhash64(F.col(doc_id), F.col(text))
    marked = stored(
        docs.select(F.col(doc_id).alias("doc_id"), row.alias("row"), _sketch(text).alias("sketch")).select("doc_id", "row", "sketch.*"),
        "signatures",
    )
    sets = materialize(
        marked.where("n_shingles > 0")
        .groupBy("set")
        .agg(F.min("doc_id").alias("first_id"), F.min("row").alias("row"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    keys = (F.xxhash64(F.lit(i), F.substring("signature", i * BAND_BYTES + 1, BAND_BYTES)) for i in range(BANDS))
    keyed = sets.select("node", F.explode(F.array(*keys)).alias("band"))
    members = F.count("*").over(Window.partitionBy("band"))
    shared = stored(keyed.withColumn("members", members).where("members > 1").select("node", "band"), "bands")
    compared = stored(sets.join(shared.select("node").distinct(), "node").select("node", "row", "signature"), "compared-sets")
    # Stored without signatures, this table stays small enough to be broadcast for longer.
    rows = stored(compared.select("node", "row"), "compared-rows")
    whole = sifted(docs.select(row.alias("row"), F.col(text).alias("text")), rows, "row")
    texts = stored(whole.join(rows, "row").select("node", "text"), "compared-texts")

    links, groups = None, shared.withColumn("component", F.col("node"))
    for turn in range(LEADER_ROUNDS + 1):
        last = turn == LEADER_ROUNDS
        found = _links_between(groups, compared, texts) if last else _linked(_to_leaders(groups, turn), compared, texts)
        links = found if links is None else links.unionByName(found)
        connected = components(links)
        if not last:
            labels = shared.join(connected, "node", "left")
            groups = labels.select("node", "band", F.coalesce("component", "node").alias("component"))
    return _named(marked, sets, connected)
