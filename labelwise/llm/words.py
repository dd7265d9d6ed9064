"""Word splitting and hashing shared by the text operators.

Texts arrive in Arrow batches and are handled as UTF-8 bytes: ``bytes.split``
separates exactly at space, tab, newline, vertical tab, form feed and carriage
return, and a byte table maps every other separator an operator needs to a
space. Word hashes are 64-bit XXH3 values, equal on every worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII letters to lower case; ASCII bytes other than digits and letters to a
# space. Bytes from 0x80 on belong to non-ASCII characters and stay.
_LETTERS_AND_DIGITS = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)

# Multiplier of the rolling hashes over word hashes.
ROLL = np.uint64(0x9E3779B97F4A7C15 | 1)

_CACHE_ENTRIES = 400_000


def text_bytes(values: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow batch as UTF-8 bytes, one at a time; null reads as empty."""
    for value in values.cast(pa.binary()):
        yield value.as_py() or b""


def alphanumeric_words(data: bytes) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters."""
    return data.translate(_LETTERS_AND_DIGITS).split()


class WordHashes(dict):
    """Word to 64-bit hash, remembered for frequent words up to a fixed number of entries."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE_ENTRIES:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; empty if there are fewer words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    rolled = hashes[:count].copy()
    for i in range(1, length):
        rolled *= ROLL
        rolled += hashes[i : i + count]
    return rolled


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Mask over ``size`` positions, true inside ``[start, start + length)`` of any start."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:-1]) > 0


def per_text(function: Callable[..., pa.Array], returns: str) -> Callable[..., Column]:
    """A column function from texts to ``returns``; only the text crosses to Python.

    ``function`` gets the texts as bytes, and any further columns as lists. It is
    marked as non-deterministic so that Spark evaluates it once even where a
    later filter uses its result.
    """

    # Spark reads the number of columns from the signature.
    def evaluate(values: pa.Array) -> pa.Array:
        return function(text_bytes(values))

    def evaluate_with(values: pa.Array, others: pa.Array) -> pa.Array:
        return function(text_bytes(values), (other.as_py() for other in others))

    def column(text: Column | str, *others: Column | str) -> Column:
        chosen = evaluate_with if others else evaluate
        return F.arrow_udf(chosen, returns).asNondeterministic()(text, *others)

    return column
