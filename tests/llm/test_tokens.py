"""Token counts against a tokenizer library."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, decoders, models

from labelwise.llm import tokens
from labelwise.llm.tokens import MARK, PieceCounter, Vocabulary


def library_count(tokenizer: Tokenizer, text: str) -> int:
    return len(tokenizer.encode(MARK + text.replace(" ", MARK)).ids) if text else 0


@pytest.mark.parametrize("has_bytes", [False, True])
@pytest.mark.parametrize("crossing", [False, True])
def test_counts_match_library(has_bytes, crossing):
    chance = random.Random(2)
    # Few letters and whole scores make many ties.
    pieces = {MARK: -3.0, MARK * 2: -4.0, "a": -2.0, "b": -2.0, "é": -5.0}
    if crossing:
        pieces["a" + MARK + "b"] = -3.0
    while len(pieces) < 60:
        pieces[chance.choice(("", MARK)) + "".join(chance.choices("abcé", k=chance.randint(1, 5)))] = -float(chance.randint(1, 9))
    vocabulary = [("<unk>", 0.0), *pieces.items()]
    if has_bytes:
        vocabulary += [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    library = Tokenizer(models.Unigram(vocabulary, 0, has_bytes))
    library.decoder = decoders.Replace(MARK, " ")
    counter = PieceCounter(Vocabulary(tuple(pieces.items()), has_bytes))
    texts = ["".join(chance.choices("abcéxñ😀 ", [9, 9, 5, 2, 1, 1, 1, 6], k=chance.randint(0, 40))) for _ in range(3000)]
    assert [counter.count(t) for t in texts] == [library_count(library, t) for t in texts]


def test_empty_table(no_docs):
    assert tokens.with_token_counts(no_docs, tokens.read_vocabulary()).count() == 0
