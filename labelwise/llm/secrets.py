"""Passwords, keys and tokens in texts.

Patterns find assignments to telling names, access key ids and long runs of hex
digits. A linear-chain conditional random field finds further secrets by how
they look and where they stand: it labels every token as the beginning, inside
or outside of a secret, from the token's shape, the words before and after it
and the make-up of the whole text.

The model is fitted on at most ``SAMPLE_WINDOWS`` stretches of tokens, chosen by a
hash of the document's id. One half holds what the patterns find in all documents,
however rare it is, and is labelled as secret. The other half holds no secret and
comes from about ``SAMPLE_DOCS`` documents. Each stretch with a secret is
used twice, the second time with a random value of another alphabet in place of
the secret, and half of the time without the telling word before it, so that the
model learns more than the patterns know. Texts of fewer than ``WINDOW`` tokens
are not learned from. Without any secret in the others nothing can be learned,
and only the patterns apply.

Null text counts as empty. Every row is searched on its own, so repeated rows
get equal results. An existing column named like the result is replaced. An
empty table gives an empty result.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from labelwise.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainModel
from labelwise.llm.words import per_text

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
MIN_VALUE = 6
KINDS = ("assign", "access", "hex", "learned")

SAMPLE_DOCS = 20_000
SAMPLE_WINDOWS = 3_000
WINDOW = 15
NEIGHBOURS = 200

_NAMES = (b"passw", b"secret", b"token", b"api_key", b"apikey")
# Tokens end at white space and at these characters.
_BETWEEN = b"=:\"',;<>()|{}[]#*$%&!?"
_TO_TOKENS = bytes(0x20 if b in _BETWEEN else b for b in range(256))
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_WINDOW_TYPE = pa.struct([("tokens", pa.list_(pa.binary())), ("labels", pa.list_(pa.int8())), ("text_class", pa.int32())])

# Digits, small letters (with all of other scripts), capital letters, the rest.
_CLASSES = bytes(
    1 if 48 <= b <= 57 else 2 if 97 <= b <= 122 or b >= 128 else 3 if 65 <= b <= 90 else 4 for b in range(256)
)
# Numbers of values of each shape feature, in the order of _shape.
_SHAPE_SIZES = (1, 16, 16, 6, 8, 8, 6, 3)
_SHAPE_STARTS = np.concatenate([[0], np.cumsum(_SHAPE_SIZES)])[:-1].tolist()
_TEXT_CLASSES = 6
_TEXT_START = sum(_SHAPE_SIZES)
_WORD_START = _TEXT_START + _TEXT_CLASSES


def _shape(token: bytes) -> list[int]:
    """Numbers of the features that describe a token's looks."""
    size = len(token)
    classes = token.translate(_CLASSES)
    digits = classes.count(1)
    kinds = sum(1 << (c - 1) for c in set(classes))
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    vowels = sum(map(token.lower().count, (b"a", b"e", b"i", b"o", b"u")))
    values = (
        0,
        min(size // 3, 15),
        kinds,
        5 * digits // size,
        min(changes, 7),
        min(8 * len(set(token)) // (size + 1), 7),
        5 * vowels // size,
        (size >= 16) + (size >= 16 and not token.strip(b"0123456789abcdefABCDEF")),
    )
    return [start + value for start, value in zip(_SHAPE_STARTS, values, strict=True)]


def _text_class(data: bytes) -> int:
    """How often assignments and quotes occur in a text, in steps."""
    marks = data.count(b"=") + data.count(b'"') + data.count(b":")
    return min(int(np.log2(1 + 2000 * marks / (len(data) + 1000))), _TEXT_CLASSES - 1)


def pattern_spans(data: bytes) -> list[tuple[int, int, str, int]]:
    """Start, end and kind of every pattern match, and where its secret value starts, in bytes and in order."""
    found = []
    lowered = data.lower()
    if any(name in lowered for name in _NAMES):
        found += [(m.start(), m.end(), "assign", m.start(2)) for m in ASSIGN.finditer(data) if len(m[2]) >= MIN_VALUE]
    if b"AKIA" in data:
        found += [(*m.span(), "access", m.start()) for m in ACCESS.finditer(data)]
    found += [(*m.span(), "hex", m.start()) for m in HEX.finditer(data)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _places(spaced: bytes, tokens: list[bytes]) -> list[int]:
    """Where each token starts."""
    places, at = [], 0
    for token in tokens:
        at = spaced.index(token, at)
        places.append(at)
        at += len(token)
    return places


def _training_windows(data: bytes, secret: bool) -> Iterator[dict]:
    """Stretches of tokens around pattern matches and from the middle of the text: those with a secret, or those without."""
    spans = pattern_spans(data)
    if secret and not spans:
        return
    spaced = data.translate(_TO_TOKENS)
    tokens = spaced.split()
    if len(tokens) < WINDOW:
        return
    labels = [OUTSIDE] * len(tokens)
    middles = {len(tokens) // 2}
    if spans:
        places = _places(spaced, tokens)
        for _, end, _, value in spans:
            inside = [i for i in range(len(tokens)) if places[i] < end and places[i] + len(tokens[i]) > value]
            for i in inside:
                labels[i] = BEGIN if i == inside[0] else INSIDE
            middles.add(inside[0])
    for middle in sorted(middles):
        first = min(max(0, middle - WINDOW // 2), len(tokens) - WINDOW)
        cut = slice(first, first + WINDOW)
        if any(labels[cut]) == secret:
            yield {"tokens": tokens[cut], "labels": labels[cut], "text_class": _text_class(data)}


@dataclass
class SecretModel:
    """The fitted chain model with its list of neighbouring words. Token scores are remembered while in use."""

    chain: ChainModel
    neighbours: dict[bytes, int]
    known: dict[bytes, int] = field(default_factory=dict)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((1 << 18, 3, 3)))

    def __getstate__(self) -> dict:
        return {"chain": self.chain, "neighbours": self.neighbours}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _number(self, token: bytes) -> int:
        """The row of ``scores`` with what a token says about itself, the next one and the one before."""
        if (row := self.known.get(token)) is None:
            row = self.known[token] = len(self.known)
            word = self.neighbours.get(token.lower(), 0)
            weights = self.chain.weights
            self.scores[row, 0] = weights[_shape(token)].sum(axis=0)
            self.scores[row, 1] = weights[_WORD_START + word]
            self.scores[row, 2] = weights[_WORD_START + NEIGHBOURS + 1 + word]
        return row

    def spans(self, data: bytes) -> list[tuple[int, int]]:
        spaced = data.translate(_TO_TOKENS)
        tokens = spaced.split()
        if not tokens:
            return []
        emissions = []
        for i in range(0, len(tokens), 1 << 17):
            # One token more on either side, for its neighbours' sake.
            first, part = max(i - 1, 0), tokens[max(i - 1, 0) : i + (1 << 17) + 1]
            if len(self.known) + len(part) > len(self.scores):
                self.known.clear()
            rows = np.fromiter(map(self._number, part), np.int64, len(part))
            scores = self.scores[rows, 0]
            scores[1:] += self.scores[rows[:-1], 1]
            scores[:-1] += self.scores[rows[1:], 2]
            emissions.append(scores[i - first : i - first + (1 << 17)])
        scores = np.concatenate(emissions) + self.chain.weights[_TEXT_START + _text_class(data)]
        labels = self.chain.decode(scores)
        if not labels.any():
            return []
        places, found = _places(spaced, tokens), []
        for i in np.flatnonzero(labels).tolist():
            end = places[i] + len(tokens[i])
            if labels[i] == INSIDE and i and labels[i - 1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((places[i], end))
        return found


def _features(tokens: list[bytes], text_class: int, neighbours: dict[bytes, int]) -> list[list[int]]:
    words = [neighbours.get(token.lower(), 0) for token in tokens]
    none = _WORD_START + 2 * (NEIGHBOURS + 1)
    return [
        [
            *_shape(token),
            _TEXT_START + text_class,
            _WORD_START + words[i - 1] if i else none,
            _WORD_START + NEIGHBOURS + 1 + words[i + 1] if i + 1 < len(tokens) else none,
        ]
        for i, token in enumerate(tokens)
    ]


def fit(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> SecretModel | None:
    """Fit the model on a bounded number of stretches of ``docs``; None if the patterns find no secret to learn from."""

    def windows(rows: DataFrame, secret: bool) -> list[Row]:
        def evaluate(texts: Iterable[bytes]) -> pa.Array:
            return pa.array([list(_training_windows(data, secret)) for data in texts], pa.list_(_WINDOW_TYPE))

        windows_of = per_text(evaluate, "array<struct<tokens:array<binary>,labels:array<byte>,text_class:int>>")
        found = rows.select("order", F.explode(windows_of("text")).alias("w")).select("order", "w.*", F.lit(secret).alias("secret"))
        return found.orderBy("order", "tokens").limit(SAMPLE_WINDOWS // 2).collect()

    ordered = docs.select(F.xxhash64(F.lit("secrets"), F.col(doc_id)).alias("order"), F.col(text).alias("text"))
    rows = windows(ordered, secret=True)
    if not rows:
        return None
    share = min(1.0, SAMPLE_DOCS / docs.count())
    rows += windows(ordered.where(F.pmod("order", F.lit(1_000_000)) < int(share * 1_000_000)), secret=False)

    chance = random.Random(5)
    alphabets = (string.ascii_letters + string.digits, "0123456789ABCDEF", string.ascii_letters + string.digits + "-_+/")
    windows, beside = [], Counter()
    for row in rows:
        tokens, labels = [bytes(t) for t in row["tokens"]], list(row["labels"])
        windows.append((tokens, labels, row["text_class"]))
        if row["secret"]:
            beside.update(t.lower() for i, t in enumerate(tokens) if not labels[i] and any(labels[max(i - 1, 0) : i + 2]))
            alphabet = chance.choice(alphabets)
            other = [
                "".join(chance.choices(alphabet, k=chance.randint(16, 48))).encode() if y else t
                for t, y in zip(tokens, labels, strict=True)
            ]
            if chance.random() < 0.5:
                # Without the telling word before it, looks alone have to do.
                outside = [t for t, y in zip(tokens, labels, strict=True) if not y]
                other = [
                    chance.choice(outside) if not y and any(labels[i + 1 : i + 2]) else t
                    for i, (t, y) in enumerate(zip(other, labels, strict=True))
                ]
            windows.append((other, labels, chance.choice(rows)["text_class"]))
    common = sorted(beside.items(), key=lambda item: (-item[1], item[0]))[:NEIGHBOURS]
    neighbours = {word: n for n, (word, count) in enumerate(common, 1) if count > 2}
    features = np.array([_features(tokens, text_class, neighbours) for tokens, _, text_class in windows])
    labels = np.array([labels for _, labels, _ in windows])
    return SecretModel(ChainModel.fit(features, labels, _WORD_START + 2 * (NEIGHBOURS + 1) + 1), neighbours)


def find_secrets(docs: DataFrame, model: SecretModel | None, text: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with an array of spans in ``out``: kind, start and end (code points, end exclusive), by start.

    What the model finds has the kind ``learned`` and never overlaps a pattern match.
    """

    def spans(data: bytes) -> list[dict]:
        found = [(start, end, kind) for start, end, kind, _ in pattern_spans(data)]
        if model:
            found += [
                (start, end, "learned")
                for start, end in model.spans(data)
                if not any(start < e and s < end for s, e, k in found if k != "learned")
            ]
            found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
        if found and not data.isascii():
            # Continuation bytes do not start a character.
            starts = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            found = [(int(starts[s]) - 1, int(starts[e - 1]), kind) for s, e, kind in found]
        return [{"kind": kind, "start": start, "end": end} for start, end, kind in found]

    def evaluate(texts: Iterable[bytes]) -> pa.Array:
        return pa.array([spans(data) for data in texts], pa.list_(_SPAN))

    return docs.withColumn(out, per_text(evaluate, "array<struct<kind:string,start:int,end:int>>")(docs[text]))
