"""Near-equal shards by histogram sort.

Every document gets a 64-bit sort key: the high bits come from its text, so
equal texts lie side by side, and the low bits from its id, so that a very
common text can still be divided. The boundaries between shards are found by
counting: each pass adds up the exact bytes below evenly spaced probes between
the boundaries known so far, until every boundary is as close to its target as
asked for or no closer boundary exists. Then the rows are exchanged once.

Null text counts as empty; a null id sorts like any other value. Repeated rows
share a key and stay together. An empty table gives an empty result. Existing
columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelwise.sources.tables import materialize

ROW_OVERHEAD_BYTES = 16
PROBES = 64
# Allowed distance of a boundary from its target, as a share of one part.
TOLERANCE = 0.001
# Copies of a text are not divided between shards if a boundary beside them is
# off by no more than this share of one part.
SPLIT_TOLERANCE = 0.02
# A shard beyond so many bytes is put in order in several parts, by one task each,
# as long as all shards together have no more than MAX_PARTS.
BYTES_PER_PART = 128 << 20
MAX_PARTS = 1024

_ID_BITS = 24
_KEY_RANGE = 1 << 63


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus a fixed overhead for each row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(ROW_OVERHEAD_BYTES)


def _sort_key(text: Column, doc_id: Column) -> Column:
    by_text = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), _ID_BITS + 1)
    return F.shiftleft(by_text, _ID_BITS) + F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _ID_BITS)


def find_boundaries(keyed: DataFrame, total: int, parts: int) -> list[int]:
    """Keys that start the second and later of ``parts`` parts of nearly equal bytes.

    ``keyed`` has columns ``__key`` (0 to 2^63 - 1) and ``__bytes``. Only the sums
    between probes reach the driver: at most ``PROBES`` for each open boundary.
    """
    targets = [total * i // parts for i in range(1, parts)]
    # For each boundary: the keys it lies between and the bytes below either.
    bounds = [(0, 0, _KEY_RANGE, total)] * len(targets)
    allowed = TOLERANCE * total / parts
    while True:
        open_ranges = sorted(
            {
                (low, high)
                for (low, below, high, up_to), target in zip(bounds, targets, strict=True)
                if high - low > 1 and min(target - below, up_to - target) > allowed
            }
        )
        if not open_ranges:
            break
        # The open ranges do not overlap, so the first range that ends above a key is the only one that may hold it.
        starts = F.array(*(F.lit(low).cast("long") for low, _ in open_ranges))
        ends = F.array(*(F.lit(high - 1).cast("long") for _, high in open_ranges))
        steps = [max(1, -(-(high - low) // PROBES)) for low, high in open_ranges]
        place = _count_not_above(F.col("__key"), [low for low, _ in open_ranges])
        sums = (
            keyed.withColumn("_range", place)
            .where("_range > 0")
            .withColumn("_low", F.element_at(starts, F.col("_range")))
            .where(F.col("__key") <= F.element_at(ends, F.col("_range")))
            .withColumn("_step", F.element_at(F.array(*(F.lit(s).cast("long") for s in steps)), F.col("_range")))
            .withColumn("_probe", F.expr("(__key - _low) div _step"))
            .groupBy("_range", "_probe")
            .agg(F.sum("__bytes").alias("bytes"), F.min("__key").alias("least"), F.max("__key").alias("most"))
            .orderBy("_range", "_probe")
            .collect()
        )
        between: dict[int, list] = {}
        for row in sums:
            between.setdefault(row["_range"] - 1, []).append(row)
        index = {r: i for i, r in enumerate(open_ranges)}
        for b, (low, below, high, up_to) in enumerate(bounds):
            if (i := index.get((low, high))) is None:
                continue
            for row in between[i]:
                if below + row["bytes"] > targets[b]:
                    bounds[b] = (row["least"], below, row["most"] + 1, below + row["bytes"])
                    break
                below += row["bytes"]
    nearest = [
        (low, below) if target - below <= up_to - target else (high, up_to)
        for (low, below, high, up_to), target in zip(bounds, targets, strict=True)
    ]
    return _between_texts(keyed, nearest, targets, SPLIT_TOLERANCE * total / parts)


def _between_texts(
    keyed: DataFrame, boundaries: list[tuple[int, int]], targets: list[int], allowed: float
) -> list[int]:
    """Move boundaries that divide the copies of one text to its start or end, if that stays near the target."""
    inside = sorted({key for key, _ in boundaries if key % (1 << _ID_BITS)})
    if not inside:
        return [key for key, _ in boundaries]
    text_of = F.shiftright("__key", _ID_BITS)
    edge = F.element_at(F.array(*(F.lit(k).cast("long") for k in inside)), F.col("edge"))
    # The last boundary before the end of the row's text; it counts where it lies in that text.
    place = _count_not_above(F.shiftleft(text_of, _ID_BITS) + F.lit((1 << _ID_BITS) - 1), inside)
    parts_of_text = {
        row["edge"]: row
        for row in keyed.withColumn("edge", place)
        .where("edge > 0")
        .where(F.shiftright(edge, _ID_BITS) == text_of)
        .groupBy("edge")
        .agg(
            F.coalesce(F.sum(F.when(F.col("__key") < edge, F.col("__bytes"))), F.lit(0)).alias("before"),
            F.coalesce(F.sum(F.when(F.col("__key") >= edge, F.col("__bytes"))), F.lit(0)).alias("after"),
        )
        .collect()
    }
    moved = []
    for (key, below), target in zip(boundaries, targets, strict=True):
        row = parts_of_text.get(inside.index(key) + 1) if key in inside else None
        if row and row["before"] and row["after"]:
            start = key >> _ID_BITS << _ID_BITS
            off_start, off_end = abs(below - row["before"] - target), abs(below + row["after"] - target)
            if min(off_start, off_end) <= allowed:
                key = start if off_start <= off_end else start + (1 << _ID_BITS)
        moved.append(key)
    return moved


def _count_not_above(key: Column, starts: list[int]) -> Column:
    """How many of the sorted ``starts`` are not above ``key``, by nested halving."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < F.lit(starts[middle]).cast("long"), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(starts))


def shard(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1, nearly equal bytes) and ``slot`` (0, 1, ... within the shard)."""
    docs = docs.drop("shard", "slot")
    key, size = _sort_key(docs[text], docs[doc_id]), document_bytes(docs[text])
    keyed = materialize(docs.select(key.alias("__key"), size.alias("__bytes")))
    rows, total = keyed.agg(F.count("*"), F.coalesce(F.sum("__bytes"), F.lit(0))).first()
    parts_each = max(1, min(-(-total // (shards * BYTES_PER_PART)), MAX_PARTS // shards))
    boundaries = sorted(find_boundaries(keyed, total, shards * parts_each)) if rows else []

    # Each part's first slot: the rows of the earlier parts of its shard.
    counted = keyed.groupBy(_count_not_above(F.col("__key"), boundaries).alias("__part")).count().collect()
    first, before = {}, {}
    for part, count in sorted(map(tuple, counted)):
        first[part] = before.get(part // parts_each, 0)
        before[part // parts_each] = first[part] + count
    first_slots = F.array(*(F.lit(first.get(p, 0)).cast("long") for p in range(shards * parts_each)))

    within = Window.partitionBy("__part").orderBy("__key", doc_id)
    return (
        docs.withColumn("__key", key)
        .withColumn("__part", _count_not_above(F.col("__key"), boundaries))
        .withColumn("shard", F.expr(f"__part div {parts_each}").cast("int"))
        .withColumn("slot", F.row_number().over(within) - 1 + F.element_at(first_slots, F.col("__part") + 1))
        .drop("__key", "__part")
    )
