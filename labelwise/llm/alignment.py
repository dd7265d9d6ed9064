"""Which tokens of two tokenizers stand for each other, counted over all documents.

Both tokenizers encode the same bytes: one space and the text. Where a token of
each ends at the same byte, the two are linked, and the bytes up to there form a
group. How often a pair of tokens is linked in all documents tells which tokens
correspond, for example to carry embeddings from one vocabulary to the other.

Of two linked tokens, the shorter one ends the longer one. So the vocabularies
alone bound the pairs that can occur: a few hundred thousand, however large the
corpus. They get a minimal perfect hash, and counts live in one dense vector
indexed by it. The first pass fills one vector per task, and the vectors are
summed as a tree. The second pass aligns the documents again and looks up the
counts. Every lookup checks the pair stored at its place. Encoding takes most of
the time, so it is done once, and both passes read the stored tokens.

Null and empty texts, and texts that a tokenizer does not give back unchanged,
have no tokens: all their counts are zero. Repeated rows each count and each give
a row. An empty table gives an empty result. Other columns of the documents do
not matter.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.sources.tables import fresh_path, materialize

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
RESULT = (
    T.StructType()
    .add("n_a", T.LongType())
    .add("n_b", T.LongType())
    .add("n_groups", T.LongType())
    .add("n_links", T.LongType())
    .add("n_best", T.LongType())
    .add("count_sum", T.LongType())
    .add("groups_sha256", T.StringType())
)

# How the byte-level tokenizer divides a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_SPACE = re.compile(r"\s{500}")

_PART_START = re.compile(r"(?<=\S) (?=\S)")
# Parts that one worker remembers, and the longest of them.
_CACHE_ENTRIES, _SHORT = 300_000, 64
# Texts encoded at once.
_TEXTS = 64
_NO_TOKENS = np.empty(0, np.int32)
_SUM_DEPTH = 4


def _byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, and the other bytes
    take the code points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Tokenizers:
    """The files of both tokenizers, read once and sent to the workers."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> Tokenizers:
        """From ``folder``, by default the one that TOKENIZER_DIR names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
            return cls(a.read(), b.read())

    def load(self) -> tuple:
        """A function that encodes a text, one that encodes several, and the bytes of every token, for each tokenizer."""
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        alphabet = _byte_level_alphabet()
        vocabulary = json.loads(self.byte_level)["model"]["vocab"]
        bytes_a = {i: bytes(map(alphabet.__getitem__, token)) for token, i in vocabulary.items()}

        @cache
        def whole() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self.byte_level)
            tokenizer.encode_special_tokens = True
            return tokenizer

        # Tokens are numbered in the order of their merges, so numbers serve as ranks. This encoder is
        # several times faster, but fails on very long runs of white space.
        ranks = {token: i for i, token in bytes_a.items()}
        fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

        def encode_a(text: str) -> list[int]:
            return whole().encode(text, add_special_tokens=False).ids if _LONG_SPACE.search(text) else fast.encode_ordinary(text)

        b = SentencePieceProcessor(model_proto=self.pieces)
        bytes_b = {}
        for i in range(b.get_piece_size()):
            piece = b.id_to_piece(i)
            if b.is_byte(i):
                bytes_b[i] = bytes([int(piece[3:-1], 16)])
            elif not (b.is_control(i) or b.is_unknown(i)):
                bytes_b[i] = piece.replace("▁", " ").encode()
        return encode_a, partial(b.encode, num_threads=1), bytes_a, bytes_b


def possible_pairs(bytes_a: dict[int, bytes], bytes_b: dict[int, bytes]) -> np.ndarray:
    """All pairs of tokens of which one ends the other, as ``a << 32 | b``."""

    def by_bytes(tokens: dict[int, bytes]) -> dict[bytes, list[int]]:
        ids: dict[bytes, list[int]] = {}
        for i, token in tokens.items():
            ids.setdefault(token, []).append(i)
        return ids

    ends_a, ends_b = by_bytes(bytes_a), by_bytes(bytes_b)
    pairs = {a << 32 | b for a, token in bytes_a.items() for i in range(len(token)) for b in ends_b.get(token[i:], ())}
    pairs |= {a << 32 | b for b, token in bytes_b.items() for i in range(len(token)) for a in ends_a.get(token[i:], ())}
    return np.array(sorted(pairs), np.uint64)


def _scrambled(keys: np.ndarray, level: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(level * 0x632BE59BD9B4E019 % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB) >> np.uint64(20)


class PerfectHash:
    """A minimal perfect hash: each of n known keys has its own place from 0 to n - 1.

    Every level has two slots for each key that is still without a place. Keys
    that are alone in their slot get the next free place; the rest try the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys, placed = np.zeros_like(keys), 0
        while len(keys):
            slots = (_scrambled(keys, len(self.levels)) % np.uint64(2 * len(keys))).astype(np.int64)
            alone = np.bincount(slots, minlength=2 * len(keys)) == 1
            places = np.where(alone, placed + np.cumsum(alone) - 1, -1).astype(np.int32)
            self.levels.append(places)
            has_place = alone[slots]
            self.keys[places[slots[has_place]]] = keys[has_place]
            keys, placed = keys[~has_place], placed + int(alone.sum())

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; an unknown key is an error."""
        found = np.full(len(keys), -1, np.int32)
        left = np.arange(len(keys))
        for level, places in enumerate(self.levels):
            found[left] = places[(_scrambled(keys[left], level) % np.uint64(len(places))).astype(np.int64)]
            left = left[found[left] < 0]
            if not len(left):
                break
        if not np.array_equal(self.keys[found] if len(self.keys) else [], keys):
            raise ValueError("a pair of tokens is not in the hash")
        return found


def _joined(tokens: list[int], table: dict[int, bytes]) -> bytes:
    return b"".join([table.get(i, b"") for i in tokens])


class _Encoder:
    """Encodes texts with both tokenizers.

    The second one never joins bytes across a single space between two other
    characters. It is fastest on short texts, so each text is divided there, and
    its tokens for frequent parts are remembered.
    """

    def __init__(self, tokenizers: Tokenizers):
        self.encode_a, self.encode_b, self.bytes_a, self.bytes_b = tokenizers.load()
        self.known: dict[str, bytes | None] = {}

    def _learn(self, parts: list[str]) -> None:
        for part, tokens in zip(parts, self.encode_b(parts), strict=True):
            same = _joined(tokens, self.bytes_b) == f" {part}".encode()
            self.known[part] = array("i", tokens).tobytes() if same else None

    def tokens(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's tokens under both tokenizers; none if one of them changes the text."""
        divided = [_PART_START.split(text) if text else [] for text in texts]
        if len(self.known) > _CACHE_ENTRIES:
            self.known.clear()
        missing = [part for part in set().union(*divided) if part not in self.known]
        self._learn(missing)
        for text, parts in zip(texts, divided, strict=True):
            found = [self.known[part] for part in parts]
            a = self.encode_a(f" {text}") if found and None not in found else []
            if _joined(a, self.bytes_a) == f" {text}".encode():
                yield np.array(a, np.int32), np.frombuffer(b"".join(found), np.int32)
            else:
                yield _NO_TOKENS, _NO_TOKENS
        for part in missing:
            if len(part) > _SHORT:
                del self.known[part]


class _Packed:
    """Tokens as bytes, with no more for each than the largest one needs.

    Spark hands thousands of texts to a task at once, so their tokens have to be small.
    """

    def __init__(self, *tokens: dict[int, bytes]):
        self.kind = np.min_scalar_type(max(map(max, tokens)))

    def pack(self, texts: list[np.ndarray]) -> pa.Array:
        return pa.array([tokens.astype(self.kind).tobytes() for tokens in texts], pa.binary())

    def unpack(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in a row, and how many each text has."""
        texts = column.to_pylist()
        return np.frombuffer(b"".join(texts), self.kind), np.array([*map(len, texts)], np.int64) // self.kind.itemsize


class _Lengths:
    """How many bytes each token has, for both tokenizers."""

    def __init__(self, *tokens: dict[int, bytes]):
        self.a, self.b = (np.zeros(max(table) + 1, np.int64) for table in tokens)
        for lengths, table in zip((self.a, self.b), tokens, strict=True):
            lengths[list(table)] = [len(token) for token in table.values()]

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where tokens of both kinds end at the same byte: positions among ``a`` and among ``b``.

        The tokens may be those of several texts in a row, since both kinds end together at the end of a text.
        """
        ends_a, ends_b = np.cumsum(self.a[a]), np.cumsum(self.b[b])
        place = np.searchsorted(ends_b, ends_a)
        together = ends_b[place] == ends_a if len(b) else place > 0
        return np.flatnonzero(together), place[together]


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


# Tokens are followed by a comma, or at the end of their group by these.
_AFTER_TOKEN = (",", "|", ";")


def _in_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """All tokens, group by group, each as three times its number plus the place of its separator in ``_AFTER_TOKEN``."""
    mixed = np.empty(len(a) + len(b), np.int64)
    after_a, after_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    after_a[last_a], after_b[last_b] = 1, 2
    # A token moves back by the tokens of the other kind that come before it.
    groups_a, groups_b = np.cumsum(after_a > 0) - (after_a > 0), np.cumsum(after_b > 0) - (after_b > 0)
    before_a = np.concatenate([[0], last_b + 1])[groups_a]
    before_b = (last_a + 1)[groups_b]
    mixed[np.arange(len(a)) + before_a] = 3 * a.astype(np.int64) + after_a
    mixed[np.arange(len(b)) + before_b] = 3 * b.astype(np.int64) + after_b
    return mixed


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in pieces, since the numbers worked out for each token take much more memory than the token."""
    for start in range(0, batch.num_rows, _TEXTS):
        yield batch.slice(start, _TEXTS)


def encoded(docs: DataFrame, text: str, tokenizers: Tokenizers, keep: tuple[str, ...], packed: _Packed) -> DataFrame:
    """The columns ``keep`` and the packed tokens ``__a`` and ``__b`` of every document, stored."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizers)
    columns = docs.select(*keep, F.col(text).cast("string").alias("__text"))
    kept = columns.schema.fields[:-1]
    names = [*(field.name for field in kept), "__a", "__b"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shared.value)
        for batch in batches:
            for part in _slices(batch):
                tokens = list(encoder.tokens(part.columns[-1].to_pylist()))
                sides = [packed.pack([pair[side] for pair in tokens]) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *sides], names)

    # About as many bytes as the text before compression, so compress well.
    path = fresh_path(spark, "tokens")
    table = columns.mapInArrow(encode, T.StructType([*kept, *(T.StructField(name, T.BinaryType()) for name in names[-2:])]))
    table.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def link_counts(tokens: DataFrame, packed: _Packed, lengths: _Lengths, hashed: PerfectHash) -> np.ndarray:
    """How often each pair of tokens is linked in all documents, by its place in the hash."""
    size = len(hashed.keys)
    shared = tokens.sparkSession.sparkContext.broadcast((lengths, hashed))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, hashed = shared.value
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for part in _slices(batch):
                (a, _), (b, _) = map(packed.unpack, part.columns)
                last_a, last_b = lengths.links(a, b)
                counts += np.bincount(hashed.places(_pairs(a[last_a], b[last_b])), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    vectors = materialize(tokens.select("__a", "__b").mapInArrow(count, "counts binary")).rdd
    return vectors.treeAggregate(
        np.zeros(size, np.int64), lambda total, row: total + np.frombuffer(row[0], np.int64), np.add, _SUM_DEPTH
    )


def token_alignment(
    docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), tokenizers: Tokenizers | None = None
) -> DataFrame:
    """The columns ``keep`` of every document, and those of ``RESULT``.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups and ``n_links`` the
    links. ``count_sum`` adds up how often the pair of each link is linked in all
    documents, and ``n_best`` counts the links whose pair is the most frequent one
    of its second token. ``groups_sha256`` is a hash of the token numbers of all
    groups; it is empty without tokens.
    """
    tokenizers = tokenizers or Tokenizers.read()
    vocabularies = tokenizers.load()[2:]
    lengths, hashed = _Lengths(*vocabularies), PerfectHash(possible_pairs(*vocabularies))
    packed = _Packed(*vocabularies)
    tokens = encoded(docs, text, tokenizers, keep, packed)
    counts = link_counts(tokens, packed, lengths, hashed)
    second = (hashed.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(int(second.max()) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    shared = docs.sparkSession.sparkContext.broadcast((lengths, hashed, counts, counts == highest[second]))

    def looked_up(sides: list[pa.Array], names: list[str]) -> list[tuple]:
        lengths, hashed, counts, is_best = shared.value
        (a, n_a), (b, n_b) = map(packed.unpack, sides)
        last_a, last_b = lengths.links(a, b)
        places = hashed.places(_pairs(a[last_a], b[last_b]))
        starts = np.searchsorted(last_a, np.concatenate([[0], np.cumsum(n_a)]))

        def per_text(values: np.ndarray) -> list[int]:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[starts]).tolist()

        n_links = np.diff(starts).tolist()
        listed, digests, start = _in_groups(a, b, last_a, last_b), [], 0
        for size in (n_a + n_b).tolist():
            groups = "".join(map(names.__getitem__, listed[start : start + size].tolist()))[:-1]
            digests.append(hashlib.sha256(groups.encode()).hexdigest() if size else "")
            start += size
        columns = (n_a.tolist(), n_b.tolist(), n_links, n_links, per_text(is_best[places]), per_text(counts[places]), digests)
        return list(zip(*columns, strict=True))

    names_out = [*keep, *RESULT.names]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = shared.value[0]
        names = [f"{i}{after}" for i in range(max(len(lengths.a), len(lengths.b))) for after in _AFTER_TOKEN]
        kinds = [pa.string() if f.name == "groups_sha256" else pa.int64() for f in RESULT]
        for batch in batches:
            for part in _slices(batch):
                columns = zip(*looked_up(part.columns[-2:], names), strict=True)
                results = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], *results], names_out)

    return tokens.mapInArrow(look_up, T.StructType([*tokens.schema.fields[:-2], *RESULT]))
