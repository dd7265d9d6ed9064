"""The Spark cleaner equals a direct Python version of the same rules on generated text."""

from __future__ import annotations

import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labelwise.functions import text

EMOTICONS = [(":)", "smile"), ("O:)", "halo"), ("<3", "heart"), ("</3", "brokenheart"), ("T_T", "weep"), ("=EMOJI", "robot")]
SLANG = [("IDC", "i do not care"), ("GR", "great"), ("LOL", "laughing"), ("LOL", "lots of laughs"), ("ß", "sharp")]

# Pieces the generated (made-up) posts are built from: tags, addresses, emoticons,
# slang, Unicode white space, punctuation, accents, Greek and emoji.
PIECES = [
    "<b>", "</b>", "<", ">", "a<b\nc>", "a<b\rc>d", "http://e.com/x", "https://", "www.", "awww.so",
    "HTTP://X", ":)", "O:)", "<3", "</3", "T_T", "t_t", "=", "=:)", "idc", "IDC,", "gr", "lol", "Lol", "ss", "ß",
    " ", "  ", "\t", "\n", "\r\n", " ", "\u001f", "　", "-", "'", "’", "…", "ÉTÉ", "ΣΟΦΙΑ",
    "ΟΔΟΣ", "İ", "😊", "word", "x", "&amp;", "#tag", "@user",
]


def clean_directly(s: str | None) -> str:
    s = "" if s is None else s
    s = re.sub(r"<[^>\n]*>", "", s)
    s = re.sub(r"(?:https?://|www\.)[^\s\x1c-\x1f]+", "", s)
    for pattern, name in EMOTICONS:
        s = s.replace(pattern, "EMOJI" + name)
    lookup = dict(SLANG)
    s = " ".join(lookup.get(w.upper(), w) for w in s.split())
    s = s.translate(str.maketrans("", "", string.punctuation))
    return s.lower()


texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=60)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_cleaner_matches_direct_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values + [None])], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(text.clean_text("t", SLANG, EMOTICONS)).collect()]
    assert got == [clean_directly(v) for v in values + [None]]
