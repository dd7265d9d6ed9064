"""Column expressions that clean post text before it becomes features.

Every step is a built-in Spark SQL expression, so cleaning runs inside the
JVM (whole-stage code generation where Spark supports it) and scales with the
number of partitions. Patterns use Java regex syntax; the whitespace class is
Unicode white space plus the four ASCII separators U+001C to U+001F, which is
what Python's ``str.split()`` treats as white space.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: one white-space character (Unicode White_Space plus U+001C..U+001F).
WHITESPACE_CLASS = r"\s\x{1c}-\x{1f}"
WHITESPACE_RUN = r"(?U)[" + WHITESPACE_CLASS + r"]+"

# The shortest span from '<' to the next '>' that holds no line feed.
TAG_PATTERN = "<[^>\n]*>"

# 'http://', 'https://' or 'www.' followed by at least one non-white-space character.
URL_PATTERN = r"(?U)(?:https?://|www\.)[^" + WHITESPACE_CLASS + r"]+"

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ as four ranges.
PUNCTUATION_PATTERN = r"[!-/:-@\[-`{-~]"

EMOTICON_MARKER = "EMOJI"


def _text(col: Column | str) -> Column:
    """A text column with null read as the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def strip_tags(col: Column | str) -> Column:
    """Delete each shortest '<...>' span that does not cross a line feed."""
    return F.regexp_replace(_text(col), TAG_PATTERN, "")


def strip_urls(col: Column | str) -> Column:
    """Delete web addresses with the non-white-space run after their prefix."""
    return F.regexp_replace(_text(col), URL_PATTERN, "")


def tag_emoticons(col: Column | str, emoticons: Sequence[tuple[str, str]]) -> Column:
    """Replace each emoticon pattern, in the given order, by 'EMOJI' + name.

    Replacement is literal, case-sensitive and left to right without overlap;
    each pattern sees the text produced by the ones before it.
    """
    out = _text(col)
    for pattern, name in emoticons:
        if pattern:
            out = F.replace(out, F.lit(pattern), F.lit(EMOTICON_MARKER + name))
    return out


def _map_literal(entries: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(part) for entry in entries.items() for part in entry))


def split_whitespace(col: Column | str) -> Column:
    """Split at white-space runs and drop empty pieces."""
    return F.filter(F.split(_text(col), WHITESPACE_RUN, -1), lambda t: t != F.lit(""))


def expand_slang(col: Column | str, slang: Iterable[tuple[str, str]]) -> Column:
    """Expand whole tokens whose upper-case form is a term; rejoin with single spaces.

    Later pairs win on repeated terms. Looking up a map goes through its entries
    one by one, so a hashed membership test first lets ordinary words pass.
    """
    tokens = split_whitespace(col)
    entries = dict(slang)
    if entries:
        lookup = _map_literal(entries)
        tokens = F.transform(
            tokens,
            lambda t: F.when(F.upper(t).isin(*entries), F.element_at(lookup, F.upper(t))).otherwise(t),
        )
    return F.array_join(tokens, " ")


def strip_punctuation(col: Column | str) -> Column:
    """Delete the 32 ASCII punctuation characters, inserting nothing."""
    return F.regexp_replace(_text(col), PUNCTUATION_PATTERN, "")


def lowercase(col: Column | str) -> Column:
    """Full Unicode lower-case mapping."""
    return F.lower(_text(col))


def clean_text(
    col: Column | str,
    slang: Iterable[tuple[str, str]],
    emoticons: Sequence[tuple[str, str]],
) -> Column:
    """Tags, addresses, emoticons, slang, punctuation and case, in that order."""
    out = strip_tags(col)
    out = strip_urls(out)
    out = tag_emoticons(out, emoticons)
    out = expand_slang(out, slang)
    out = strip_punctuation(out)
    return lowercase(out)
