"""Slang and emoticon lexicons: resolving them as tables and loading them as settings.

A lexicon is configuration, not data: it is read once per job and turned into
literal expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def resolve_slang(slang_terms: DataFrame) -> DataFrame:
    """One row per distinct term (compared exactly): the expansion of its largest seq."""
    return slang_terms.groupBy("term").agg(
        F.max_by("expansion", "seq").alias("expansion"),
        F.max("seq").cast("int").alias("seq"),
    )


def slang_pairs(slang_terms: DataFrame) -> list[tuple[str, str]]:
    """(term, expansion) pairs with repeated terms resolved, ordered by seq."""
    rows = resolve_slang(slang_terms).orderBy("seq").collect()
    return [(r["term"], r["expansion"]) for r in rows]


def emoticon_pairs(emoticons: DataFrame) -> list[tuple[str, str]]:
    """(pattern, name) pairs in ascending seq, the order in which they apply."""
    rows = emoticons.select("seq", "pattern", "name").orderBy("seq").collect()
    return [(r["pattern"], r["name"]) for r in rows]
