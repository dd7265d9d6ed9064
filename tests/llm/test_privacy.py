"""Personal data against plain patterns, and words that reveal it. All addresses and names are invented."""

from __future__ import annotations

import re

from labelwise.llm import privacy

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str | None) -> list[tuple]:
    valid = {
        "email": lambda v: True,
        "ip": lambda v: all(int(p) <= 255 for p in v.split(".")),
        "card": lambda v: 13 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d),
        "phone": lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15,
    }
    patterns = zip(valid, (EMAIL, IP, CARD, PHONE), strict=True)
    return [(kind, *m.span(), m[0]) for kind, p in patterns for m in re.finditer(p, text or "") if valid[kind](m[0])]


def test_hard_cases(spark):
    cases = [
        "a@b.co_d@e.fr x@y z@.com @q.de é+b@c-d.e.f.",
        "1.2.3.4.5.6.7.8 001.02.0255.4 256.1.1.1 1.2.3",
        "4111-1111 1111--1111 4111 1111-1111 1111 5 é 4111111111111111é",
        "+49 (30) 1234-567. +1 ++12345678901 +1234567890123456 +1 2 3 4 5 6 7 8 9 - x",
        "😀 a@b.cd 😀 10.0.0.1",
        "9" * 20_000 + "@" + "a." * 10_000 + "a +" + "1 " * 9_000,
    ]
    rows = privacy.find_spans(spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")).collect()
    assert [[tuple(s) for s in r["spans"]] for r in sorted(rows)] == [plain_spans(c) for c in cases]


def test_revealing_words_are_found_and_redacted(spark):
    # Zebulon only ever appears beside one address; the other words are everywhere.
    rows = [(i, f"letter {i} went out to mister Zebulon at z.smith@mail.example.com on day {i}") for i in range(6)]
    rows += [(i, f"letter {i} went out to mister someone at the mail office on day {i}") for i in range(6, 60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    redacted = {r["doc_id"]: r["text"] for r in privacy.redact(docs).collect()}
    assert redacted[2] == "letter 2 went out to mister  at [email] on day 2"
    assert redacted[30] == rows[30][1]


def test_revealing_words_are_found_anywhere_in_the_document(spark):
    # Zebulon stands first, last and in the middle, always far from the address. All texts are made up.
    filler = "and then we went on with the usual work of the office until the evening came " * 3
    rows = [(i, f"Zebulon writes {filler}from z.smith@mail.example.com on day {i} {filler}as ZEBULON, {filler}says Zebulon") for i in range(6)]
    rows += [(i, f"someone writes {filler}from the mail office on day {i} as someone says") for i in range(6, 60)]
    found = {r["doc_id"]: r["spans"] for r in privacy.find_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for i, text in rows:
        words = [("remove", *m.span(), "zebulon") for m in re.finditer("(?i)zebulon", text)]
        assert [tuple(s) for s in found[i]] == plain_spans(text) + words


def test_one_document_does_not_condemn_its_own_words(spark):
    # Made-up text: three mentions of one address, in a document with words of its own.
    filler = "and then we went on with the usual work of the office until the evening came " * 3
    rows = [(0, f"xylophones {filler}" + "".join(f"{day} a.b@mail.example.com {filler}" for day in ("one", "two", "six")))]
    rows += [(i, filler) for i in range(1, 40)]
    found = privacy.find_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {s["kind"] for r in found for s in r["spans"]} == {"email"}


def test_copies_of_one_passage_reveal_nothing(spark):
    rows = [(i, "call mister Zebulon at z.smith@mail.example.com today") for i in range(10)] + [(i, "x") for i in range(10, 50)]
    found = privacy.find_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {s["kind"] for r in found for s in r["spans"]} == {"email"}


def test_long_log(spark):
    # A made-up server log: tens of thousands of addresses in one text.
    text = "\n".join(f"10.{i % 250}.{i // 250 % 250}.{i % 7} GET page" for i in range(50_000))
    docs = spark.createDataFrame([(1, text, "kept")], "doc_id int, text string, spans string")
    assert [tuple(s) for s in privacy.find_spans(docs).first()["spans"]] == plain_spans(text)
    assert privacy.redact(docs).first() == (1, "\n".join(["[ip] GET page"] * 50_000), "kept")


def test_directories_are_weighed_by_groups_of_addresses(spark):
    # Made-up directories: every name stands beside its address, in three different versions of the list.
    names = [f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}xo{chr(97 + i % 11)}" for i in range(600)]
    rows = [(v, " ".join(f"{name} v{v} {i}@mail.example.com" for i, name in enumerate(names))) for v in range(3)]
    rows += [(v, "an ordinary text") for v in range(3, 30)]
    found = {r["doc_id"]: r["spans"] for r in privacy.find_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for v in range(3):
        assert [s["value"] for s in found[v] if s["kind"] == "remove"] == names
    assert found[3] == []


def test_empty_table(no_docs):
    assert privacy.find_spans(no_docs).count() == 0
    assert privacy.redact(no_docs).columns == no_docs.columns
