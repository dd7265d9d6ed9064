"""The main text of web pages.

A page is read into a tree of its block elements. Text between blocks becomes a
node of its own. Gradient-boosted trees score each node from its text density, the tokens
of its tag and attributes and those above it, its depth and its siblings: does
it hold main text? The decisions are then made together. A node can only be
kept if everything above it is kept, and among all choices that obey this the
one with the highest total score is taken. So no paragraph survives in a
dropped menu, and no container stays for the sake of nothing.

The model is fitted on a bounded sample of about ``SAMPLE_PAGES`` pages, with at
most ``SAMPLE_NODES`` nodes of each. Labels come from telling tags and attribute
tokens (``nav``, ``comments``, ``article``). Every sampled page is used a second
time with further blocks of the unwanted kinds and with most telling names taken
away, so that the model also learns to go by structure.

Null and empty pages have an empty text. Every row is read on its own, so
repeated rows get equal results; an existing column named like the result is
replaced. An empty table gives an empty result.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.llm.boosting import BoostedTrees
from labelwise.llm.words import per_text

SAMPLE_PAGES = 600
SAMPLE_NODES = 150
# Pages are scored together up to about so many bytes.
SCORED_BYTES = 1 << 20

# Elements that only mark up words within a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of the page's prose.
HIDDEN = frozenset("head title script style noscript template svg iframe object select option button textarea datalist".split())
# What a new element of one kind ends, and the elements beyond which it does not reach.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, set()),
}
# Tokens of tags and attributes that tell what a block is for.
UNWANTED = (
    "nav menu navbar navigation breadcrumb breadcrumbs header masthead topbar footer aside sidebar widget ad ads advert "
    "advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup modal overlay newsletter "
    "subscribe signup form login search share sharing social related recommended more tags comment comments disqus "
    "respond reply replies discussion copyright legal pagination pager toolbar"
).split()
WANTED = "article main content post entry story body text prose blog page".split()

_UNWANTED, _WANTED = frozenset(UNWANTED), frozenset(WANTED)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
TEXT = "#text"


class Node:
    __slots__ = ("tag", "tokens", "parent", "children", "text", "linked")

    def __init__(self, tag: str, tokens: frozenset[str], parent: Node | None, text: str = "", linked: int = 0) -> None:
        self.tag, self.tokens, self.parent, self.text, self.linked = tag, tokens, parent, text, linked
        self.children: list[Node] = []
        if parent:
            parent.children.append(self)


class _Reader(HTMLParser):
    """Builds the tree of blocks; inline markup only adds to the text around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#page", frozenset(), None)
        # The open elements from the page down, and for each tag the places where it stands among them.
        self.path = [self.root]
        self.places: dict[str, list[int]] = {}
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False

    def end_run(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and self.path[-1].tag not in HIDDEN:
            Node(TEXT, frozenset(), self.path[-1], text, min(self.linked, len(text)))
        self.parts, self.linked, self.in_link = [], 0, False

    def innermost(self, tags: set[str]) -> int:
        """The place of the innermost open element with one of the tags; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close_to(self, tags: set[str], limits: set[str]) -> None:
        """Close the innermost element with one of ``tags``, unless one of ``limits`` was opened in it."""
        place = self.innermost(tags)
        if place > self.innermost(limits):
            while len(self.path) > place:
                self.places[self.path.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag in INLINE:
            self.in_link |= tag == "a"
        else:
            self.end_run()
            self.close_to({"p"}, {"table", "button", "object"})
            if tag in ENDS:
                self.close_to(*ENDS[tag])
            if tag not in VOID:
                named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
                self.places.setdefault(tag, []).append(len(self.path))
                self.path.append(Node(tag, frozenset(t.lower() for t in _TOKEN.findall(named)) | {tag}, self.path[-1]))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link &= tag != "a"
        elif tag != "br":
            self.end_run()
            self.close_to({tag}, set())

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.in_link:
            self.linked += len(data)


def read_page(html: str) -> Node:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_run()
    _absorb(reader.root)
    return reader.root


def _absorb(root: Node) -> None:
    """Give blocks that hold nothing but text that text, so that both are decided as one."""
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if node.children and all(child.tag == TEXT for child in node.children) and node.tag not in HIDDEN:
            node.text = " ".join(child.text for child in node.children)
            node.linked = sum(child.linked for child in node.children)
            node.children = []
        waiting += node.children


def nodes_of(root: Node) -> list[Node]:
    """All nodes in page order, without those under hidden elements."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node.tag not in HIDDEN:
            found.append(node)
            waiting.extend(reversed(node.children))
    return found


def _step(value: float) -> int:
    """Size in steps of doubling, 15 at most."""
    return min(int(value).bit_length(), 15)


def features(nodes: list[Node]) -> np.ndarray:
    """A row of whole numbers from 0 to 15 for each node; ``nodes`` has parents before children."""
    place = {id(node): i for i, node in enumerate(nodes)}
    count = len(nodes)
    parents = [place.get(id(node.parent), -1) for node in nodes]
    chars, linked = [len(n.text) for n in nodes], [n.linked for n in nodes]
    stops = [n.text.count(".") + n.text.count("!") + n.text.count("?") if n.text else 0 for n in nodes]
    runs = [int(n.text != "") for n in nodes]
    blocks = [1] * count
    for i in range(count - 1, 0, -1):
        parent = parents[i]
        for values in (chars, linked, stops, runs, blocks):
            values[parent] += values[i]
    unwanted = [len(n.tokens & _UNWANTED) for n in nodes]
    wanted = [len(n.tokens & _WANTED) for n in nodes]
    depth, unwanted_above, wanted_above = [0] * count, [0] * count, [0] * count
    rows = np.zeros((count, 20), np.uint8)
    for i, node in enumerate(nodes):
        parent = parents[i]
        before = after = 0
        siblings, same = 1, 1
        if parent >= 0:
            depth[i] = depth[parent] + 1
            unwanted_above[i] = unwanted_above[parent] + unwanted[parent]
            wanted_above[i] = wanted_above[parent] + wanted[parent]
            siblings = len(node.parent.children)
        rows[i, :17] = (
            min(depth[i], 15),
            _step(chars[i]),
            15 * linked[i] // (chars[i] + 1),
            _step(stops[i]),
            min(1000 * stops[i] // (chars[i] + 1), 15),
            _step(blocks[i]),
            _step(chars[i] // runs[i] if runs[i] else 0),
            min(unwanted[i], 3),
            min(wanted[i], 3),
            min(unwanted_above[i], 3),
            min(wanted_above[i], 3),
            _step(siblings),
            15 * chars[i] // (chars[parent] + 1) if parent >= 0 else 15,
            node.tag == TEXT,
            node.tag in _HEADINGS,
            node.tag in ("li", "td", "th", "dd", "dt"),
            node.tag == "p",
        )
    # Text of the siblings beside each node, and how many siblings are alike.
    for node in nodes:
        if len(node.children) > 1:
            shown = [place[id(c)] for c in node.children if id(c) in place]
            tags = [nodes[i].tag for i in shown]
            alike = {tag: _step(tags.count(tag)) for tag in set(tags)}
            sizes = [_step(chars[i]) for i in shown]
            for at, i in enumerate(shown):
                rows[i, 17] = sizes[at - 1] if at else 0
                rows[i, 18] = sizes[at + 1] if at + 1 < len(shown) else 0
                rows[i, 19] = alike[tags[at]]
    return rows


def decide(nodes: list[Node], scores: np.ndarray) -> list[bool]:
    """The choice of nodes with the highest total score in which everything above a kept node is kept."""
    place = {id(node): i for i, node in enumerate(nodes)}
    best = scores.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        if best[i] > 0:
            best[place[id(nodes[i].parent)]] += best[i]
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = best[i] > 0 and kept[place[id(nodes[i].parent)]]
    return kept


def _labels(nodes: list[Node]) -> list[int]:
    """1 for nodes with main text by their telling names, 0 for others, as far as names tell."""
    place = {id(node): i for i, node in enumerate(nodes)}
    state, labels = [0] * len(nodes), [0] * len(nodes)
    for i, node in enumerate(nodes):
        above = state[place[id(node.parent)]] if i else 0
        named = node.tag != "body"
        # Once unwanted, always unwanted.
        state[i] = -1 if above < 0 or (named and node.tokens & _UNWANTED) else 1 if above or (named and node.tokens & _WANTED) else 0
    plain = 1 not in state
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        if node.text:
            labels[i] = int(state[i] > 0 or (plain and state[i] == 0 and len(node.text) > 80 and 3 * node.linked < len(node.text)))
        if i and labels[i]:
            labels[place[id(node.parent)]] = 1
    return labels


def _disguise(root: Node, nodes: list[Node], labels: list[int], chance: random.Random) -> None:
    """Add unwanted blocks with text of the page, and take most telling names away."""
    texts = [n.text for n in nodes if n.text] or ["text"]
    hosts = [n for n, label in zip(nodes, labels, strict=True) if label and not n.text] or [root]
    unwanted = []
    for _ in range(chance.randint(2, 6)):
        host, name = chance.choice(hosts), chance.choice(UNWANTED)
        block = Node(chance.choice(("div", "section", "aside", "ul", "form")), frozenset((name,)), host)
        host.children.insert(chance.choice((0, len(host.children))), host.children.pop())
        for _ in range(chance.randint(1, 6)):
            Node(chance.choice(("p", "div", "li")), frozenset(), block, chance.choice(texts))
        unwanted.append(block)
    for node, label in zip(nodes, labels, strict=True):
        if node.tokens and chance.random() < 0.7:
            node.tokens = frozenset((chance.choice(WANTED),)) if label and chance.random() < 0.3 else frozenset()


def _examples(html: str) -> list[dict]:
    chance = random.Random(zlib.crc32(html.encode("utf-8", "replace")))
    root = read_page(html)
    nodes = nodes_of(root)
    labels = _labels(nodes)
    if not any(labels):
        return []
    sets = [(features(nodes), labels)]
    by_node = {id(n): label for n, label in zip(nodes, labels, strict=True)}
    _disguise(root, nodes, labels, chance)
    changed = nodes_of(root)
    sets.append((features(changed), [by_node.get(id(n), 0) for n in changed]))
    examples = []
    for rows, values in sets:
        chosen = range(len(values)) if len(values) <= SAMPLE_NODES else sorted(chance.sample(range(len(values)), SAMPLE_NODES))
        examples += [{"features": rows[i].tobytes(), "label": values[i]} for i in chosen]
    return examples


def fit(pages: DataFrame, html: str = "html") -> BoostedTrees | None:
    """Fit the model on a bounded sample of ``pages``; None if no sampled page has any main text."""
    share = min(1.0, SAMPLE_PAGES / max(pages.count(), 1))

    def evaluate(texts: Iterable[bytes]) -> pa.Array:
        kind = pa.list_(pa.struct([("features", pa.binary()), ("label", pa.int32())]))
        return pa.array([_examples(data.decode("utf-8", "replace")) for data in texts], kind)

    order = F.xxhash64(F.coalesce(F.col(html), F.lit("")))
    examples_of = per_text(evaluate, "array<struct<features:binary,label:int>>")
    sample = (
        pages.select(order.alias("order"), F.col(html).alias("html"))
        .where(F.pmod("order", F.lit(1_000_000)) < int(share * 1_000_000))
        .dropDuplicates(["order"])
        .select("order", examples_of("html").alias("examples"))
        .orderBy("order")
        .limit(2 * SAMPLE_PAGES)
        .collect()
    )
    examples = [e for row in sample for e in row["examples"]]
    if not examples:
        return None
    rows = np.frombuffer(b"".join(bytes(e["features"]) for e in examples), np.uint8).reshape(len(examples), -1)
    return BoostedTrees.fit(rows, np.array([e["label"] for e in examples], float))


def main_text(pages: DataFrame, model: BoostedTrees | None, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each page: its blocks in page order, joined by one space.

    Without a model all visible text is kept.
    """

    def extract(batch: list[str]) -> list[str]:
        trees = [nodes_of(read_page(page)) for page in batch]
        if model:
            # Scoring many pages at once costs little more than scoring one.
            ends = np.cumsum([len(nodes) for nodes in trees])
            scores = np.split(model.scores(np.concatenate([features(nodes) for nodes in trees])), ends[:-1])
            kept = [decide(nodes, own) for nodes, own in zip(trees, scores, strict=True)]
        else:
            kept = [[True] * len(nodes) for nodes in trees]
        return [
            " ".join(node.text for node, keep in zip(nodes, keeps, strict=True) if keep and node.text)
            for nodes, keeps in zip(trees, kept, strict=True)
        ]

    def evaluate(texts: Iterable[bytes]) -> pa.Array:
        found, batch, size = [], [], 0
        for data in texts:
            batch.append(data.decode("utf-8", "replace"))
            size += len(data)
            if size > SCORED_BYTES:
                found += extract(batch)
                batch, size = [], 0
        return pa.array(found + extract(batch) if batch else found, pa.string())

    return pages.withColumn(out, per_text(evaluate, "string")(pages[html]))
