"""Jobs that clean post text: each returns (id, text, result) for every posts row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions import text
from labelwise.functions.lexicons import emoticon_pairs, resolve_slang, slang_pairs
from labelwise.plans import context
from labelwise.sources.tables import read_table


def _per_post(spark: SparkSession, data_dir: str, result, name: str = "result") -> DataFrame:
    return context.posts(spark, data_dir, spread=True).select("id", "text", result.alias(name))


def strip_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, text.strip_tags("text"))


def strip_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, text.strip_urls("text"))


def tag_emoticons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = emoticon_pairs(read_table(spark, data_dir, "emoticons", spread=False))
    return _per_post(spark, data_dir, text.tag_emoticons("text", pairs))


def expand_slang_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = slang_pairs(read_table(spark, data_dir, "slang_terms", spread=False))
    return _per_post(spark, data_dir, text.expand_slang("text", pairs))


def strip_punctuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, text.strip_punctuation("text"))


def lowercase_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, text.lowercase("text"))


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full cleaner as a saved-and-reloaded pipeline stage, applied to every post."""
    from labelwise.functions.cleaner import TextCleaner
    from labelwise.sources.tables import fresh_path

    path = fresh_path(spark, "text-cleaner")
    context.cleaner(spark, data_dir).write().overwrite().save(path)
    cleaner = TextCleaner.load(path)
    return cleaner.transform(context.posts(spark, data_dir, spread=True).select("id", "text")).select(
        "id", "text", F.col(cleaner.getOutputCol()).alias("text_clean")
    )


def resolve_slang_lexicon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_slang(read_table(spark, data_dir, "slang_terms", spread=False))


# Expected-result SQL (DuckDB) for the deterministic jobs above; tests compare the jobs with it.
# DuckDB's regular expressions need the white-space class spelled out.

STRIP_TAGS_SQL = r"""
SELECT id, text, regexp_replace(coalesce(text, ''), '<[^>\n]*>', '', 'g') AS result FROM posts
"""

STRIP_URLS_SQL = r"""
SELECT id, text,
       regexp_replace(coalesce(text, ''),
                      '(https?://|www\.)[^\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+',
                      '', 'g') AS result
FROM posts
"""

STRIP_PUNCTUATION_SQL = r"""
SELECT id, text, regexp_replace(coalesce(text, ''), '[!-/:-@\[-`{-~]', '', 'g') AS result FROM posts
"""

TAG_EMOTICONS_SQL = r"""
WITH RECURSIVE lexicon AS (
    SELECT row_number() OVER (ORDER BY seq) AS step, pattern, name FROM emoticons
),
steps(row_no, id, text, result, step) AS (
    SELECT row_number() OVER (), id, text, coalesce(text, ''), 0 FROM posts
    UNION ALL
    SELECT s.row_no, s.id, s.text, replace(s.result, l.pattern, 'EMOJI' || l.name), s.step + 1
    FROM steps s JOIN lexicon l ON l.step = s.step + 1
)
SELECT id, text, result FROM steps WHERE step = (SELECT count(*) FROM emoticons)
"""

EXPAND_SLANG_SQL = r"""
WITH resolved AS (
    SELECT term, arg_max(expansion, seq) AS expansion FROM slang_terms GROUP BY term
),
numbered AS (SELECT row_number() OVER () AS row_no, id, text FROM posts),
tokens AS (
    SELECT row_no, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS pos
    FROM (
        SELECT row_no,
               string_split_regex(coalesce(text, ''),
                   '[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')
                   AS pieces
        FROM numbered
    )
),
expanded AS (
    SELECT t.row_no, string_agg(coalesce(r.expansion, t.token), ' ' ORDER BY t.pos) AS result
    FROM tokens t LEFT JOIN resolved r ON r.term = upper(t.token)
    WHERE t.token <> ''
    GROUP BY t.row_no
)
SELECT n.id, n.text, coalesce(e.result, '') AS result
FROM numbered n LEFT JOIN expanded e USING (row_no)
"""

RESOLVE_SLANG_LEXICON_SQL = """
SELECT term, arg_max(expansion, seq) AS expansion, max(seq)::INT AS seq FROM slang_terms GROUP BY term
"""
