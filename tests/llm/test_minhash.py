"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from labelwise.llm import minhash
from test_simhash import plain_groups


def shingles(text: str | None) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return frozenset(zip(words, words[1:], strict=False)) or frozenset(words)


def near_copies_of(chance: random.Random, words: list[str], n: int, most: int) -> list[str]:
    copies = []
    for _ in range(n):
        copy = list(words)
        for _ in range(chance.randint(0, most)):
            copy[chance.randrange(len(copy))] = f"w{chance.randrange(10**6)}"
        copies.append(" ".join(copy))
    return copies


def test_repeated_rows_null_ids_and_no_rows(spark, no_docs):
    rows = [(4, "a b c"), (4, "a b c"), (None, "a b c"), (None, "alone here"), (7, None), (None, "")]
    found = minhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in found) == [
        (0, 0, 0),
        (0, 1, 0),
        (0, 2, 4),
        (4, 2, 4),
        (4, 2, 4),
        (7, 0, 7),
    ]
    assert minhash.near_copies(no_docs).count() == 0


def test_pairs_at_the_limit_survive_the_batches():
    chance = np.random.default_rng(4)
    matches = chance.random((20_000, 240)) < 0.8
    lost = np.zeros(len(matches), bool)
    for end in range(minhash.BATCH, 241, minhash.BATCH):
        lost |= matches[:, :end].sum(axis=1) < minhash.fewest_matches(end)
    assert lost.mean() < 1e-3
    assert minhash.fewest_matches(240) > 240 * 0.6


def test_links_of_a_large_group_are_fewer_than_its_documents():
    # Made-up texts that all are similar to each other, each a component of its own.
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words, f"x{i}"]) for i in range(60)]
    sets = [minhash._shingles(t.encode(), minhash.WordHashes()) for t in texts]
    nodes = pa.array(range(60), pa.int64())
    signed = pa.table({"node": nodes, "component": nodes, "signature": pa.array(map(minhash._signature, sets), pa.binary())})
    clusters = minhash._cell_clusters(signed)
    assert clusters.num_rows == 60 and len(set(clusters["cluster"].to_pylist())) == 1
    # The same documents in another order and another cell are the same cluster.
    assert set(minhash._cell_clusters(signed.take(list(range(59, -1, -1))))["cluster"].to_pylist()) == set(clusters["cluster"].to_pylist())
    members = clusters["node"].to_pylist()
    links = minhash._cluster_links(clusters.append_column("text", pa.array([texts[i] for i in members])))
    assert links.num_rows == 59 and set(links["b"].to_pylist()) == {0}


def test_texts_without_a_candidate_are_not_exchanged(spark, monkeypatch):
    # Made-up texts: 300 without a common word, and one that comes twice with another last word.
    words = " ".join(f"w{i}" for i in range(100))
    texts = [*(" ".join(f"t{i}x{j}" for j in range(20)) for i in range(300)), f"{words} a", f"{words} b"]
    sifted, left = minhash.sifted, []
    monkeypatch.setattr(minhash, "sifted", lambda *args: left.append(sifted(*args)) or left[0])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["component_id"] for r in minhash.near_copies(docs).collect()}
    assert rows == {i: min(i, 300) for i in range(302)}
    assert 2 <= left[0].count() < 30
