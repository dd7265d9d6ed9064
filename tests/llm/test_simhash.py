"""Fingerprints and near-duplicate groups against plain versions."""

from __future__ import annotations

import random

import xxhash

from labelwise.llm import simhash
from labelwise.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], bits: int) -> list[int]:
    """The smallest position that each value is connected with."""
    group = list(range(len(values)))

    def head(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= bits:
                x, y = sorted((head(i), head(j)))
                group[y] = x
    return [head(i) for i in range(len(values))]


def linked(spark, values: list[int], bits: int) -> list[int]:
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits)
    place = {v: i for i, v in enumerate(signed)}
    found = list(range(len(values)))
    groups: dict[int, list[int]] = {}
    for row in components(links).collect():
        groups.setdefault(row["component"], []).append(place[row["node"]])
    for members in groups.values():
        for member in members:
            found[member] = min(members)
    return found


def test_links_of_scattered_and_crowded_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRWISE_KEY_SIZE", 8)
    chance = random.Random(1)
    values = {0, (1 << 64) - 1}
    for size in (3, 150):
        centre = chance.getrandbits(64)
        for _ in range(size):
            value = centre
            for _ in range(chance.randint(0, 5)):
                value ^= 1 << chance.randrange(64)
            values.add(value)
    for _ in range(200):
        value = chance.getrandbits(64)
        values |= {value, value ^ 1 << chance.randrange(64) ^ 1 << chance.randrange(64)}
    values = sorted(values)
    for bits in (1, 2):
        assert linked(spark, values, bits) == plain_groups(values, bits)


def test_crowded_fingerprints_one_bit_apart(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRWISE_KEY_SIZE", 1)
    values = [5, 8, 12, 13]
    assert linked(spark, values, 1) == [0, 0, 0, 0]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(300, 301)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 300: 300, 301: 300}


def test_one_document_of_each_group_stays(spark, no_docs):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text), (1, text), (1, text), (2, "something else entirely here"), (None, text), (None, "no id and alone in this")]
    kept = simhash.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted(
        [(1, text), (2, "something else entirely here"), (0, "no id and alone in this")]
    )
    assert simhash.keep_one_each(no_docs).count() == 0
