"""Main text of made-up pages whose layouts and names differ from those the model is fitted on."""

from __future__ import annotations

import itertools
import random

import numpy as np

from labelwise.llm import pages

WORDS = "stone river morning light carries every small boat toward harbour while people wait along old walls".split()


def sentence(chance: random.Random) -> str:
    return " ".join(chance.choices(WORDS, k=chance.randint(6, 14))).capitalize() + "."


def paragraphs(chance: random.Random) -> list[str]:
    return [" ".join(sentence(chance) for _ in range(chance.randint(2, 6))) for _ in range(chance.randint(3, 8))]


def training_page(seed: int) -> str:
    chance = random.Random(seed)
    links = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in chance.sample(WORDS, 5))
    body = "".join(f"<p>{p}</p>" for p in paragraphs(chance))
    return f"<html><head><title>t</title></head><body><nav><ul>{links}</ul></nav><article><h1>{sentence(chance)}</h1>{body}</article><footer>&copy; {sentence(chance)}</footer></body></html>"


def other_page(seed: int) -> tuple[str, str]:
    """A page built from plain divisions, and its main text."""
    chance = random.Random(seed)
    title, main = sentence(chance), paragraphs(chance)
    links = "".join(f"<div><a href='/{w}'>{w}</a></div>" for w in chance.sample(WORDS, 6))
    comments = "".join(f"<div><p>{sentence(chance)}" for _ in range(3))
    body = "".join(f"<p>{p}" for p in main)
    html = (
        f"<body><div class='top-menu'>{links}</div><div class='cookie-notice'>{sentence(chance)}<button>OK</button></div>"
        f"<div id='content'><h2>{title}</h2>{body}</div><div class='comments'>{comments}</div></div>"
        f"<div class='sidebar'>{links}</div><form>Search <input></form><script>var x = '</p>';</script>"
    )
    return html, " ".join([title, *main])


def test_other_layouts(spark):
    schema = "page_id int, html string, text string"
    model = pages.fit(spark.createDataFrame([(i, training_page(i), "") for i in range(150)], schema))
    held_out = [other_page(i) for i in range(1000, 1100)]
    rows = spark.createDataFrame([(i, html, "old") for i, (html, _) in enumerate(held_out)], schema)
    found = {r["page_id"]: r["text"] for r in pages.main_text(rows, model).collect()}
    right = sum(found[i] == text for i, (_, text) in enumerate(held_out))
    assert right >= 90


def test_references_spaces_and_markup():
    root = pages.read_page("<div>a &amp; b&nbsp;&#99;<b>d</b>\n\n e<br>f<p>g<p>h</div><li>i<li>j<style>p{}</style> k &lt;p&gt;")
    assert [n.text for n in pages.nodes_of(root) if n.text] == ["a & b cd e f", "g", "h", "i", "j", "k <p>"]


def test_unclosed_elements():
    # Each new element looks for an open one to end, at any depth.
    root = pages.read_page("<p>a<table>" + "<div>" * 200_000 + "deep</table>b")
    assert [n.text for n in pages.nodes_of(root) if n.text] == ["a", "deep", "b"]
    items = pages.read_page("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>").children[0].children
    assert [n.tag for n in items] == ["li", "li"]


def test_decisions_are_the_best_of_all():
    chance = random.Random(5)
    for _ in range(60):
        root = pages.Node("#page", frozenset(), None)
        made = [root]
        for _ in range(chance.randint(0, 9)):
            made.append(pages.Node("div", frozenset(), chance.choice(made)))
        nodes = pages.nodes_of(root)
        scores = np.array([chance.uniform(-1, 1) for _ in nodes])
        above = [nodes.index(n.parent) if n.parent else 0 for n in nodes]
        choices = ([True, *rest] for rest in itertools.product((False, True), repeat=len(nodes) - 1))
        allowed = [kept for kept in choices if all(kept[above[i]] for i, keep in enumerate(kept) if keep)]
        assert pages.decide(nodes, scores) == max(allowed, key=lambda kept: scores[kept].sum())


def test_odd_pages(spark, no_docs):
    odd = [None, "", "plain words only", "<p>", "</div></p>", "<" * 5000, "<div>" * 3000 + "deep", "<!-- open", "a" * 100_000]
    rows = spark.createDataFrame(list(enumerate(odd)), "page_id int, html string")
    assert pages.fit(rows.where("page_id < 2")) is None
    found = {r["page_id"]: r["text"] for r in pages.main_text(rows, None).collect()}
    assert (found[0], found[1], found[2], found[3], found[6]) == ("", "", "plain words only", "", "deep")
    assert pages.main_text(rows.limit(0), None).count() == 0
