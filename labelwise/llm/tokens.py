"""Count the tokens of texts under a unigram vocabulary, without producing the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character, and dynamic programming carries two numbers: the best total score so
far and the pieces it took. Ties go to the piece that starts first, as in the
tokenizers that read these vocabularies. A character that no piece covers costs
ten points more than the worst piece and counts as its UTF-8 bytes if the
vocabulary has byte pieces; otherwise a run of such characters counts as one.

Spaces become a mark before each word. Where no piece reaches across such a
mark, words are segmented on their own and the counts of frequent words are
remembered; the total is the same.

Null and empty texts have no tokens. Every row is counted by its own text, so
ties, repeated rows and extra columns do not matter; an existing column named
like the result is replaced.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from labelwise.llm.words import per_text

MARK = "▁"
UNKNOWN_PENALTY = 10.0
DEFAULT_MODEL = "piece_bpe_32k.model"

_CACHE_ENTRIES = 400_000
_WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


@dataclass(frozen=True)
class Vocabulary:
    """Text pieces with their scores; ``has_bytes`` if any byte can be a token of its own."""

    pieces: tuple[tuple[str, float], ...]
    has_bytes: bool


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a SentencePiece model file; by default the one in the folder ``TOKENIZER_DIR`` names."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    ids = range(model.get_piece_size())
    text_ids = [i for i in ids if not (model.is_unknown(i) or model.is_control(i) or model.is_unused(i) or model.is_byte(i))]
    return Vocabulary(
        tuple((model.id_to_piece(i), model.get_score(i)) for i in text_ids), any(model.is_byte(i) for i in ids)
    )


class PieceCounter(dict):
    """Remembered piece counts of marked words; a word not seen yet is segmented on demand."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.matcher = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.has_bytes = vocabulary.has_bytes
        self.unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        self.splits = not any(re.search(f"[^{MARK}]{MARK}", piece) for piece, _ in vocabulary.pieces)

    def __missing__(self, word: str) -> int:
        count = self.segment(MARK + word)
        if len(self) >= _CACHE_ENTRIES:
            self.clear()
        self[word] = count
        return count

    def segment(self, text: str) -> int:
        """Pieces in the best segmentation of ``text``, which has marks in place of spaces."""
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        for last, piece in self.matcher.iter(text):
            ends[last].append(piece)
        scores, counts, after_unknown = [0.0], [0], [False]
        for end, pieces in enumerate(ends, 1):
            best, count, unknown = None, 0, False
            # The longest piece comes first, so an equal score does not replace it.
            for length, score in sorted(pieces, reverse=True):
                score += scores[end - length]
                if best is None or score > best:
                    best, count = score, counts[end - length] + 1
            if not any(length == 1 for length, _ in pieces):
                score = scores[end - 1] + self.unknown
                if best is None or score > best:
                    best, unknown = score, True
                    if self.has_bytes:
                        count = counts[end - 1] + len(text[end - 1].encode("utf-8", "replace"))
                    else:
                        count = counts[end - 1] + (not after_unknown[end - 1])
            scores.append(best)
            counts.append(count)
            after_unknown.append(unknown)
        return counts[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.splits:
            return self.segment(MARK + text.replace(" ", MARK))
        words = text.split(" ")
        if "" in words or MARK in text:
            return sum(map(self.segment, _WORDS.findall(MARK + text.replace(" ", MARK))))
        return sum(map(self.__getitem__, words))


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text."""
    counters: list[PieceCounter] = []

    def evaluate(texts: Iterable[bytes]) -> pa.Array:
        if not counters:
            counters.append(PieceCounter(vocabulary))
        return pa.array([counters[0].count(data.decode("utf-8", "replace")) for data in texts], pa.int64())

    return docs.withColumn(out, per_text(evaluate, "long")(docs[text]))
