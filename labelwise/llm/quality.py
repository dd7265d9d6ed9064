"""Repetition rules: how much of a text lies inside repeated word runs and lines.

Rolling hashes of several run lengths find the runs that a text repeats. For
each length the characters covered by second and later occurrences are measured
as a share of all word characters, and likewise for repeated lines. A text is
rejected when it is very short, when many of its words lie in repeated
five-word windows, or when one of the shares is beyond its limit.

Null and empty texts have no words and are rejected. Ties, repeated rows and
extra columns do not matter: every row is judged by its own text alone. An
existing column named like the result is replaced.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labelwise.llm.words import covered, per_text, rolling_hashes

# Largest allowed share of characters in second and later occurrences of runs
# of so many words, and in repeated lines.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.30
MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"

_FIELDS = [
    ("n_words", pa.int64()),
    ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
    ("run_share", pa.float64()),
    ("line_share", pa.float64()),
    ("base_failed", pa.bool_()),
    ("kept", pa.bool_()),
]
_TYPES = {pa.int64(): "long", pa.float64(): "double", pa.bool_(): "boolean"}
SCHEMA = "struct<" + ",".join(f"{name}:{_TYPES[kind]}" for name, kind in _FIELDS) + ">"


def _repeats(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of runs that occur twice or more, and of those that are not the first of their kind."""
    ordered = np.sort(runs)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    later = order[1:][same]
    return np.union1d(later, order[:-1][same]), later


def _measure(data: bytes) -> tuple:
    words = data.split()
    n_words = len(words)
    if not n_words:
        symbols = len(data) - len(data.translate(None, _SYMBOLS))
        return 0, 0, symbols, 0, 0, 0.0, 0.0, True, False
    joined = b" ".join(words)
    parts = words if joined.isascii() else joined.decode("utf-8", "replace").split(" ")
    chars = np.fromiter(map(len, parts), np.int64, n_words)
    word_chars = int(chars.sum())

    lines = [line for line in data.split(b"\n") if line.strip(_SPACES)]
    seen: set[bytes] = set()
    repeated_line_chars = 0
    if len(set(lines)) < len(lines):
        for line in lines:
            if line in seen:
                repeated_line_chars += sum(len(w.decode("utf-8", "replace")) for w in line.split())
            seen.add(line)
    n_dup_lines = len(lines) - len(seen) if seen else 0

    # Python's own hash serves here because runs are compared within one text only.
    hashes = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
    n_repeat, run_share, run_failed = 0, 0.0, False
    for length, limit in RUN_LIMITS.items():
        any_place, later = _repeats(rolling_hashes(hashes, length))
        if not len(later):
            break  # a longer run cannot repeat either
        if length == WINDOW:
            n_repeat = int(covered(any_place, length, n_words).sum())
        share = float(chars[covered(later, length, n_words)].sum() / word_chars)
        run_share = max(run_share, share)
        run_failed |= share > limit
    line_share = repeated_line_chars / word_chars
    base_failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * n_words
    return (
        n_words,
        word_chars,
        len(data) - len(data.translate(None, _SYMBOLS)),
        n_dup_lines,
        n_repeat,
        run_share,
        line_share,
        base_failed,
        not (base_failed or run_failed or line_share > LINE_LIMIT),
    )


def _measure_all(texts: Iterable[bytes]) -> pa.Array:
    columns = list(zip(*map(_measure, texts), strict=True)) or [()] * len(_FIELDS)
    return pa.StructArray.from_arrays(
        [pa.array(values, kind) for values, (_, kind) in zip(columns, _FIELDS, strict=True)],
        [name for name, _ in _FIELDS],
    )


def repetition(docs: DataFrame, text: str = "text", out: str = "repetition") -> DataFrame:
    """``docs`` with a struct column of word, symbol and repetition measures and the verdict ``kept``."""
    return docs.withColumn(out, per_text(_measure_all, SCHEMA)(docs[text]))
