"""The prefix tree of conversations against a plain version in memory."""

from __future__ import annotations

import random
from hashlib import sha256
from zlib import crc32

import pytest

from labelwise.llm import conversations
from labelwise.llm.conversations import SpillingQueue, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, part string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(rows: list[tuple]) -> list[tuple]:
    turns: dict[int, list] = {}
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for c, own in turns.items():
        h = crc32(str(c).encode()) % 4
        whole = tuple(turns.get(c - c % 20, [])[:h] + own[h:])
        ends.setdefault(whole, []).append(c)
        for d in range(len(whole) + 1):
            members.setdefault(whole[:d], []).append(c)
    nodes = {}
    for node in sorted(members, key=len, reverse=True):
        children = [n for n in nodes if len(n) == len(node) + 1 and n[: len(node)] == node]
        words = len(node[-1][1].split()) if node else 0
        nodes[node] = (
            len(children),
            sum(nodes[n][1] for n in children) or 1,
            (len(members[node]) - 1) * words + sum(nodes[n][2] for n in children),
        )
    return sorted(
        (
            (
                min(members[n]),
                len(n),
                min(members[n[:-1]]) if n else -1,
                len(members[n]),
                *nodes[n],
                sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest(),
            )
            for n in nodes
        )
    )


def made_up_turns() -> list[tuple]:
    """Short invented chat turns: shared beginnings, copies, one long conversation, nulls and missing families."""
    chance = random.Random(5)
    rows = []
    for c in [*range(60), *range(85, 95), *range(400, 440)]:
        length = 150 if c == 7 else chance.randint(1, 6)
        words = ["a", "b b", None] if c < 400 else ["same"]
        rows += [(c, t, chance.choice(["user", None]) if c < 400 else "user", chance.choice(words), "x", "y") for t in range(length)]
    rows += [(3, None, "user", "before all others", "x", "y"), (None, 1, "user", "no conversation", "x", "y")]
    chance.shuffle(rows)
    return rows


def found(spark, rows: list[tuple]) -> list[tuple]:
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA)).select(COLUMNS).collect()
    return sorted(tuple(-1 if v is None else v for v in row) for row in tree)


@pytest.mark.parametrize("in_memory", [1, 500_000])
def test_tree_equals_plain_version(spark, monkeypatch, in_memory):
    monkeypatch.setattr(conversations, "QUEUE_ITEMS", in_memory)
    rows = made_up_turns()
    assert found(spark, rows) == plain_tree(rows)


def test_one_conversation_and_none(spark):
    rows = [(20, 0, "user", "hello there", "x", "y")]
    assert found(spark, rows) == plain_tree(rows)
    assert found(spark, []) == []


def test_queue_keeps_order_when_it_spills():
    queue, chance = SpillingQueue(3), random.Random(1)
    items = [((chance.randint(0, 9),), i) for i in range(50)]
    for item in items:
        queue.push(item)
    assert [sorted(queue.pop_all((key,))) for key in range(10)] == [sorted(i for i in items if i[0] == (key,)) for key in range(10)]
