"""The prefix tree of conversations: which beginnings conversations share, and what sharing them saves.

Every distinct sequence of first turns is a node. Its members are the
conversations that start with it, and its parent is the sequence without the last
turn. The root is the empty beginning, of which every conversation is a member.

1. Turns are sorted over all conversations, so that one long conversation is
   spread over many tasks. Running totals start anew in every part, and what
   earlier parts hold is added afterwards. The running ``bit_xor`` of hashes that
   depend on a turn and its position identifies each beginning.
2. Totals over subtrees move from children to parents by time-forward
   processing: nodes are sorted by reverse level order, and each finished node
   sends its totals ahead to its parent through a priority queue, which writes
   sorted runs to disk when it grows. A shard is the subtree of a node with few
   members, so hot beginnings are split further down. Then the same is done for
   the nodes above all shards, which receive the totals of the shard roots.

Rows without an id belong to no conversation. Null roles and texts are empty, a
null turn number comes first, and turns of equal number are ordered by a hash of
role and text. An empty table gives no nodes.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelwise.llm.mixing import word_count
from labelwise.llm.store import stored
from labelwise.sources.tables import materialize

# Each conversation is rebuilt so that families of this many share their first turns.
FAMILY, SHARED_TURNS = 20, 3
# Finished nodes that a task keeps in memory while their parents are not reached yet.
QUEUE_ITEMS = 500_000

_NODE = "k1 long, k2 long, p1 long, p2 long, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_KEY, _PARENT = ["k1", "k2"], ["p1", "p2"]


def _sorted_turns(conversations: DataFrame) -> DataFrame:
    """Hashes and word counts of all turns in order; ``part`` and ``place`` tell where each is stored."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(role, text).alias("h1"),
        F.xxhash64(text, F.lit(1), role).alias("h2"),
        word_count(text).alias("words"),
    )
    order = ["conv_id", "turn", "h1", "h2"]
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        placed.drop("turn").withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    )


def _running(turns: DataFrame, columns: dict[str, Column], total, add) -> DataFrame:
    """``total`` of each of ``columns`` over a conversation's turns so far.

    Totals run within each part of a conversation. The few conversations that
    are spread over several parts add the totals of their earlier parts.
    """
    turns = turns.withColumns(columns)
    within = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "part").agg(*(total(c).alias(c) for c in columns))
    before = parts.select("conv_id", "part", *(total(c).over(earlier).alias(f"{c}_before") for c in columns))
    before = before.where(F.col(f"{next(iter(columns))}_before").isNotNull())
    return (
        turns.withColumns({c: total(c).over(within) for c in columns})
        .join(before, ["conv_id", "part"], "left")
        .withColumns({c: add(F.col(c), F.coalesce(f"{c}_before", F.lit(0))) for c in columns})
    )


def _marks(position: Column, h1: Column, h2: Column) -> tuple[Column, Column]:
    return F.xxhash64(position.cast("long"), h1), F.xxhash64(h2, position.cast("long"))


def beginnings(conversations: DataFrame) -> DataFrame:
    """One row for each beginning of each rebuilt conversation: keys of it and its parent, depth, and words of its last turn.

    A rebuilt conversation starts with up to three turns of the first
    conversation of its family; how many follows from a checksum of its id. Its
    own later turns come after them.
    """
    turns = _sorted_turns(conversations)
    ranked = materialize(_running(turns, {"rank": F.lit(1).cast("long")}, F.sum, Column.__add__).select(*turns.columns, "rank"))
    family = F.col("conv_id") - F.pmod("conv_id", F.lit(FAMILY))
    first = (
        ranked.where((F.col("rank") <= SHARED_TURNS) & (F.col("conv_id") == family))
        .groupBy(F.col("conv_id").alias("family"))
        .agg(F.sort_array(F.collect_list(F.struct("rank", "h1", "h2", "words"))).alias("first"))
    )
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (SHARED_TURNS + 1)
    whole = ranked.where("rank = 1").select("conv_id", family.alias("family"), shared.cast("int").alias("replaced")).join(first, "family", "left")
    whole = whole.withColumn("head", F.coalesce(F.slice("first", F.lit(1), F.col("replaced")), F.array()))

    def head_key(which: int, turns: Column) -> Column:
        return F.aggregate(turns, F.lit(0).cast("long"), lambda key, t: key.bitwiseXOR(_marks(t["rank"], t["h1"], t["h2"])[which]))

    whole = materialize(
        whole.select("conv_id", "replaced", "head", head_key(0, F.col("head")).alias("head1"), head_key(1, F.col("head")).alias("head2"))
    )
    upto = F.explode(F.sequence(F.lit(0), F.size("head"))).alias("depth")
    heads = whole.select("conv_id", upto, "head").select(
        "conv_id",
        F.col("depth").cast("long"),
        *(head_key(i, F.slice("head", F.lit(1), F.col("depth"))).alias(k) for i, k in enumerate(_KEY)),
        F.try_element_at("head", F.greatest("depth", F.lit(1))).alias("turn"),
    )
    heads = heads.select("conv_id", "depth", *_KEY, "turn.h1", "turn.h2", F.when(F.col("depth") > 0, F.col("turn.words")).otherwise(0).alias("words"))

    own = ranked.join(whole.select("conv_id", "replaced", F.size("head").alias("kept"), "head1", "head2"), "conv_id").where("rank > replaced")
    own = own.withColumn("depth", F.col("rank") - F.col("replaced") + F.col("kept"))
    marks = dict(zip(_KEY, _marks(F.col("depth"), F.col("h1"), F.col("h2")), strict=True))
    own = _running(own, marks, F.bit_xor, Column.bitwiseXOR)
    own = own.withColumns({"k1": F.col("k1").bitwiseXOR(F.col("head1")), "k2": F.col("k2").bitwiseXOR(F.col("head2"))})

    rows = heads.unionByName(own.select(*heads.columns))
    last = _marks(F.col("depth"), F.col("h1"), F.col("h2"))
    parents = {p: F.when(F.col("depth") > 0, F.col(k).bitwiseXOR(mark)) for p, k, mark in zip(_PARENT, _KEY, last, strict=True)}
    return rows.withColumns(parents).select("conv_id", "depth", *_KEY, *_PARENT, "words")


class SpillingQueue:
    """A priority queue of tuples that writes sorted runs to the task's own temporary files when it grows."""

    def __init__(self, in_memory: int):
        self.in_memory, self.heap, self.runs = in_memory, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.in_memory:
            run = tempfile.TemporaryFile()
            for item in sorted(self.heap):
                pickle.dump(item, run)
            run.seek(0)
            self.heap.clear()
            self._advance(run)

    def _advance(self, run) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def pop_all(self, key: tuple) -> Iterator[tuple]:
        """Removes and returns the items that begin with ``key``, which no smaller item may precede."""
        while self.heap and self.heap[0][0] == key:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][0] == key:
            item, _, run = heapq.heappop(self.runs)
            self._advance(run)
            yield item


def _settled(nodes: DataFrame) -> DataFrame:
    """Subtree totals and ``parent_conv_id`` for nodes that carry their shard's root as ``s1``, ``s2``.

    A shard root's own parent is elsewhere: it comes out with ``is_root`` and no ``parent_conv_id``.
    """
    names = [field.split()[0] for field in _NODE.split(", ")]
    schema = f"{_NODE}, parent_conv_id long, is_root boolean"

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, done = SpillingQueue(QUEUE_ITEMS), []

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [[]] * (len(names) + 2)
            done.clear()
            kinds = [pa.int64()] * (len(names) + 1) + [pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*names, "parent_conv_id", "is_root"])

        for batch in batches:
            for k1, k2, p1, p2, conv_id, depth, n_convs, n_children, n_leaves, saved, s1, s2 in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for _, child in queue.pop_all((s1, s2, -depth, k1, k2)):
                    n_children, n_leaves, saved = n_children + 1, n_leaves + child[8], saved + child[9]
                    done.append((*child, conv_id, False))
                    if len(done) >= 10_000:
                        yield flushed()
                node = (k1, k2, p1, p2, conv_id, depth, n_convs, n_children, n_leaves or 1, saved)
                if (k1, k2) == (s1, s2):
                    done.append((*node, None, True))
                else:
                    queue.push(((s1, s2, 1 - depth, p1, p2), node))
        yield flushed()

    ordered = nodes.repartition("s1", "s2").sortWithinPartitions("s1", "s2", F.desc("depth"), "k1", "k2")
    return ordered.select(*names, "s1", "s2").mapInArrow(settle, schema)


def _end_hashes(rows: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the sorted ids of conversations that end there, joined by commas.

    Ids are joined in ranges first, so a node where very many conversations end is read as a few long pieces.
    """
    ends = rows.groupBy("conv_id").agg(F.max(F.struct("depth", *_KEY)).alias("end")).select("conv_id", "end.k1", "end.k2")
    ranges = ends.repartitionByRange(*_KEY, "conv_id").withColumn("part", F.spark_partition_id())
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ranges.groupBy(*_KEY, "part").agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            found = []
            for k1, k2, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (k1, k2) == last:
                    state.update(b",")
                else:
                    if last:
                        found.append((*last, state.hexdigest()))
                    last, state = (k1, k2), sha256()
                state.update(ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), [*_KEY, "ends_sha256"])
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*last, state.hexdigest())], [*_KEY, "ends_sha256"])

    ordered = pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "part").select(*_KEY, "ids")
    return ordered.mapInArrow(digest, "k1 long, k2 long, ends_sha256 string")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each node of the prefix tree of the rebuilt conversations.

    ``conv_id`` is the node's smallest member, ``parent_conv_id`` its parent's.
    ``n_convs`` counts members, ``n_children`` children, and ``n_leaves`` the
    nodes without children in the subtree. ``saved_tokens`` adds up, over the
    subtree, the words that need not be read again when each beginning is
    processed once. ``ends_sha256`` hashes the ids of the members that end here.
    """
    rows = materialize(beginnings(conversations))
    nodes = rows.groupBy(*_KEY).agg(
        *(F.min(c).alias(c) for c in (*_PARENT, "conv_id", "depth")),
        F.count("*").alias("n_convs"),
        F.lit(0).cast("long").alias("n_children"),
        F.lit(0).cast("long").alias("n_leaves"),
        ((F.count("*") - 1) * F.min("words")).alias("saved_tokens"),
    )
    nodes = materialize(nodes)
    # The nodes above all shards have more members than this. Their members add up to no more than all
    # rows, so there are at most as many such nodes: few enough for one task and for a broadcast.
    members = isqrt(rows.count())
    above = stored(nodes.where(F.col("n_convs") > members), "nodes-above-shards")

    below = rows.join(F.broadcast(above.select(*_KEY)), _KEY, "left_anti")
    shards = below.groupBy("conv_id").agg(F.min(F.struct("depth", *_KEY)).alias("root"))
    shards = shards.select("conv_id", F.col("root.k1").alias("s1"), F.col("root.k2").alias("s2"))
    settled = stored(_settled(nodes.where(F.col("n_convs") <= members).join(shards, "conv_id")), "shards")

    roots = settled.where("is_root")
    received = roots.groupBy(*_PARENT).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    received = received.select(F.col("p1").alias("k1"), F.col("p2").alias("k2"), "children", "leaves", "saved")
    top = above.join(received, _KEY, "left").withColumns(
        {
            "n_children": F.coalesce("children", F.lit(0)),
            "n_leaves": F.coalesce("leaves", F.lit(0)),
            "saved_tokens": F.col("saved_tokens") + F.coalesce("saved", F.lit(0)),
            "s1": F.lit(0).cast("long"),
            "s2": F.lit(0).cast("long"),
        }
    )
    parents = above.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent"))
    roots = roots.join(F.broadcast(parents), _PARENT, "left").withColumn("parent_conv_id", F.col("parent")).drop("parent")
    tree = settled.where("not is_root").unionByName(roots).unionByName(_settled(top))
    return tree.join(_end_hashes(rows), _KEY, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
