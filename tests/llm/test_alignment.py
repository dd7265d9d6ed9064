"""Token alignment against the tokenizers themselves, one text at a time."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor

from labelwise.llm.alignment import  PerfectHash, token_alignment

ODD = ["a▁b", "x <s> </s> <|endoftext|> it's  12 345", " ", "  two  spaces \n\n\t end ", " 　x é é 漢字 🙂‍", " " * 3000 + "x", "\x00\x1c a"]


def test_hash_gives_every_key_its_own_place():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**60, 5_000, dtype=np.uint64))
    hashed = PerfectHash(keys)
    assert sorted(hashed.places(keys).tolist()) == list(range(len(keys)))


def test_texts_without_tokens_only(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {tuple(r) for r in token_alignment(docs).collect()} == {(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)}
