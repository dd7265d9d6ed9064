"""Text cleaning: each step alone and the full cleaner, on decorated made-up posts."""

from __future__ import annotations

import pytest

from labelwise.functions import text
from labelwise.functions.cleaner import TextCleaner

# The last pattern is made up: a name put in for an earlier emoticon can complete it.
EMOTICONS = [(":)", "smile"), (":*", "kiss"), ("xD", "laugh"), ("O:)", "halo"), ("<(^_^)>", "cheer"), ("=EMOJI", "robot")]
SLANG = [("IDC", "I Do not Care"), ("GR", "Great")]

CLEAN_CASES = [
    ("<b>Good</b> day", "good day"),
    ("1 < 2 and 3 > 2", "1 2"),
    ("a<b\nc>d", "ab cd"),
    ("a<b\rc>d", "ad"),
    ("x &amp; y", "x amp y"),
    ("see http://e.com/a, ok", "see ok"),
    ("awww.so cute", "a cute"),
    ("HTTP://E.COM", "httpecom"),
    ("nice:)", "niceemojismile"),
    ("xD xd", "emojilaugh xd"),
    ("O:)", "oemojismile"),
    ("=:*", "emojirobotkiss"),
    ("<(^_^)>", ""),
    ("idc gr idc,", "i do not care great idc"),
    ("  a gr\tb ", "a great b"),
    ("a gr\u001fb", "a great b"),
    ("a - b", "a  b"),
    ("It's ÉTÉ’s", "its été’s"),
    (None, ""),
]


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_clean_text_cases(spark):
    got = _apply(spark, [c[0] for c in CLEAN_CASES], text.clean_text("t", SLANG, EMOTICONS))
    assert got == [c[1] for c in CLEAN_CASES]


def test_strip_tags_is_line_bound(spark):
    got = _apply(spark, ["1 < 2 and 3 > 2", "a<b\nc>d", "a<b\rc>d", "&lt;3 <3", "<a<b>c"], text.strip_tags("t"))
    assert got == ["1  2", "a<b\nc>d", "ad", "&lt;3 <3", "c"]


def test_strip_urls_rules(spark):
    got = _apply(
        spark,
        ["awww.so cute", "HTTP://E.COM", "www. x", "go https://a.b/c now", "http://"],
        text.strip_urls("t"),
    )
    assert got == ["a cute", "HTTP://E.COM", "www. x", "go  now", "http://"]


def test_emoticons_apply_in_order(spark):
    lexicon = [(":)", "smile"), ("O:)", "halo")]
    got = _apply(spark, ["O:)", "x:):)"], text.tag_emoticons("t", lexicon))
    assert got == ["OEMOJIsmile", "xEMOJIsmileEMOJIsmile"]
    got = _apply(spark, ["O:)"], text.tag_emoticons("t", list(reversed(lexicon))))
    assert got == ["EMOJIhalo"]


def test_slang_whole_tokens_and_last_entry_wins(spark):
    lexicon = [("LOL", "laughing out loud"), ("LOL", "lots of laughs")]
    got = _apply(spark, ["lol, Lol", "   ", "a\tlol b "], text.expand_slang("t", lexicon))
    assert got == ["lol, lots of laughs", "", "a lots of laughs b"]


def test_punctuation_and_case(spark):
    got = _apply(spark, ["It's ÉTÉ’s…!"], text.strip_punctuation("t"))
    assert got == ["Its ÉTÉ’s…"]
    got = _apply(spark, ["ÉTÉ ΣΟΦΙΑ İ"], text.lowercase("t"))
    assert got == ["été σοφια i̇"]


def test_cleaner_saves_and_loads_with_lexicons(spark, tmp_path):
    cleaner = TextCleaner.with_lexicons(SLANG, EMOTICONS, inputCol="t", outputCol="c")
    cleaner.write().overwrite().save(str(tmp_path / "cleaner"))
    loaded = TextCleaner.load(str(tmp_path / "cleaner"))
    assert loaded.slang_pairs() == SLANG and loaded.emoticon_pairs() == EMOTICONS
    df = spark.createDataFrame([("idc nice:)",)], "t string")
    assert loaded.transform(df).first()["c"] == "i do not care niceemojismile"


@pytest.mark.parametrize("n", [1, 3])
def test_cleaning_ignores_partitioning(spark, sf001, n):
    from labelwise.plans import text_jobs

    a = text_jobs.clean_text_job(spark, sf001)
    b = a.repartition(n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
