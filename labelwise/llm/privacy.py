"""Personal data and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Each value
found is an entity to protect. A word that keeps turning up in documents with one
entity and hardly anywhere else, such as the name of an address's owner, still
reveals it when the value itself is gone. How much it reveals is measured over
the whole corpus: the pointwise mutual information of word and entity, as a share
of the entity's own information content, is 1 where every document with the word
has the entity and 0 where the two are independent. Wherever they stand in a
document with the entity, words beyond one limit are generalised, and words
beyond a second limit are removed.

Evidence must come from several different surroundings of the entity, so copies
of one passage alone never condemn a word. They count once for each document,
or, for words that stand right beside the entity, once for each mention.

Entities that stand in the same documents tell the same about every word there,
so they are weighed as one: a directory with thousands of addresses does not
pair each of its words with each address. Lists of hits are built in chunks, and
text around a hit is taken from short blocks, so the work grows with the text
however many hits it has.

Everything is built from column functions. Null text counts as empty. Repeated
rows are handled one by one. Existing columns named like the results are
replaced. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwise.sources.tables import materialize

# Kind and pattern, each written so that no part is tried twice on long runs of
# equal characters. \G lets a match begin right after the one before.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

# Characters on either side of an entity that count as its surroundings.
REACH = 80
_OTHER = r"[\x00-\x40\x5B-\x60\x7B-\x7F]"
# A word is at least three letters; any character beyond ASCII counts as one.
_LETTER = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]"
MIN_LETTERS = 3
TERM = rf"(?<!{_LETTER}){_LETTER}{{{MIN_LETTERS},}}+"
# In a stretch of text, a word at either end may be cut off.
_WHOLE_TERM = rf"(?<={_OTHER}){_LETTER}{{{MIN_LETTERS},}}+(?={_OTHER})"
MIN_SURROUNDINGS = 3
GENERALISE_FROM = 0.90
REMOVE_FROM = 0.98

# Lists are built in chunks of so many elements, and texts read in blocks of so many characters.
CHUNK = 512
BLOCK = 512
# Stands for a character of an address where words are sought; no word has it.
_MASK = "\uE000"

_SPANS = "array<struct<start:int,end:int,value:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """An array of the type ``kind`` with one element per item, while a position is carried from item to item.

    ``step`` takes the position and an item, and returns the next position and
    the element. Appending copies a list, so short lists are built and joined.
    """

    def add(state: Column, item: Column) -> Column:
        at, element = step(state["at"], item)
        return F.struct(at.alias("at"), F.array_append(state["list"], element).alias("list"))

    def add_chunk(parts: Column, chunk: Column) -> Column:
        reached = F.coalesce(F.get(parts, F.size(parts) - 1)["at"], F.lit(0))
        return F.array_append(parts, F.aggregate(chunk, F.struct(reached.alias("at"), F.array().cast(kind).alias("list")), add))

    def in_chunks(every: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(CHUNK))
        chunks = F.transform(firsts, lambda first: F.slice(every, first, F.lit(CHUNK)))
        nothing = F.array().cast(f"array<struct<at:int,list:{kind}>>")
        return F.aggregate(chunks, nothing, add_chunk, lambda parts: F.flatten(F.transform(parts, lambda part: part["list"])))

    return _with(items, in_chunks)


def _matches(text: Column, pattern: str) -> Column:
    """Start, end and value of every hit, from the lengths of hits and of the text between them."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + pair["gap"]
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        return end, F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("value"))

    def located(found: Column) -> Column:
        pairs = F.arrays_zip(gaps.alias("gap"), found.alias("hit"))
        # The text after the last hit is a gap without one.
        spans = F.filter(_running(pairs, _SPANS, step), lambda s: s["value"].isNotNull())
        return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPANS))

    return _with(hits, located)


def _blocks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def _part(blocks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, without counting characters from the beginning of the text."""
    first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
    near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return F.substring(near, start - first * BLOCK + 1, F.greatest(end - start, F.lit(0)))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _of_kind(kind: str, content: Column) -> Column:
    """The valid matches of one kind as spans."""
    found = F.filter(_matches(content, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["value"]))


def _words(text: Column) -> Column:
    """The different words of a text, in lower case."""
    words = F.array_distinct(F.transform(F.split(text, f"{_OTHER}+"), F.lower))
    return F.filter(words, lambda w: F.length(w) >= MIN_LETTERS)


def _mention(blocks: Column, span: Column) -> Column:
    """The entity of a span, a hash of its surroundings, and the different words there in lower case."""
    start, end = span["start"], span["end"]
    before = _part(blocks, F.greatest(start - REACH, F.lit(0)), start)
    after = _part(blocks, end, end + REACH)
    # With a space at either end of the text, its first and last word are not taken for cut off.
    sides = (
        F.concat(F.when(start < REACH, " ").otherwise(""), before, F.lit(" ")),
        F.concat(F.lit(" "), after, F.when(F.length(after) < REACH, " ").otherwise("")),
    )
    words = F.concat(*(F.regexp_extract_all(side, F.lit(_WHOLE_TERM), F.lit(0)) for side in sides))
    return F.struct(
        F.lower(span["value"]).alias("entity"),
        F.xxhash64(before, span["value"], after).alias("place"),
        F.array_distinct(F.transform(words, F.lower)).alias("beside"),
    )


def _located(docs: DataFrame, text: str, keep: list[Column]) -> DataFrame:
    """Every row with its base spans, the surroundings of each of them and, where there are any, the text."""
    content = F.coalesce(F.col(text), F.lit(""))
    spans = docs.select(F.struct(*keep).alias("__kept"), content.alias("__content")).withColumn(
        "__base", F.concat(*(_of_kind(kind, F.col("__content")) for kind in PATTERNS))
    )
    mentions = _with(_blocks(F.col("__content")), lambda blocks: F.transform("__base", lambda s: _mention(blocks, s)))
    found = F.size("__base") > 0
    return materialize(
        spans.select(
            F.monotonically_increasing_id().alias("__row"),
            "__kept",
            "__base",
            F.when(found, mentions).alias("__mentions"),
            F.when(found, F.col("__content")).alias("__content"),
        )
    )


def _groups(mentions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entities that stand in the same documents, as groups.

    The first table has the ``group`` of each ``entity``. The second has a row for
    each group and document: ``__row``, ``around``, equal where the surroundings
    are, and ``with_entity``, the documents of the group. Entities with too few
    surroundings in the whole corpus are left out.
    """
    places = mentions.groupBy("entity", "place").agg(F.count("*")).groupBy("entity").agg(F.count("*").alias("places"))
    varied = places.where(F.col("places") >= MIN_SURROUNDINGS).select("entity")
    around = F.xxhash64(F.array_sort(F.collect_set("place"))).alias("around")
    held = materialize(mentions.join(varied, "entity").groupBy("__row", "entity").agg(around))
    # Equal surroundings are named by the first row that has them, which does not depend on the entity.
    named = held.join(held.groupBy("entity", "around").agg(F.min("__row").alias("first")), ["entity", "around"])
    mark = F.xxhash64("__row", "first")
    documents = F.struct(F.count("*").alias("with_entity"), F.bit_xor(mark).alias("a"), F.bit_xor(F.xxhash64(mark, F.lit(1))).alias("b"))
    of_entity = materialize(named.groupBy("entity").agg(documents.alias("group")))
    speakers = of_entity.groupBy("group").agg(F.min("entity").alias("entity"))
    in_rows = named.join(speakers, "entity").select("__row", "group", F.col("first").alias("around"))
    return of_entity, in_rows


def _together(located: DataFrame, in_rows: DataFrame) -> DataFrame:
    """``__row``, ``group``, ``around`` and ``term`` for every word of a document and every group of entities there."""
    held = in_rows.groupBy("__row").agg(F.collect_list(F.struct("group", "around")).alias("held"))
    words = located.select("__row", "__content").join(held, "__row").select("__row", "held", F.explode(_words(F.col("__content"))).alias("term"))
    return words.select("__row", "term", F.explode("held").alias("h")).select("__row", "h.*", "term")


def _disclosing(together: DataFrame, mentions: DataFrame, of_entity: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``group``, ``term`` and ``disclosure`` of words that reveal an entity beyond the first limit."""
    beside = (
        mentions.select("entity", "place", F.explode("beside").alias("term"))
        .groupBy("entity", "term", "place")
        .agg(F.count("*"))
        .groupBy("entity", "term")
        .agg(F.count("*").alias("places"))
        .where(F.col("places") >= MIN_SURROUNDINGS)
        .join(of_entity, "entity")
        .groupBy("group", "term")
        .agg(F.max("places").alias("places"))
    )
    both = (
        together.groupBy("group", "term", "around")
        .agg(F.count("*").alias("times"))
        .groupBy("group", "term")
        .agg(F.sum("times").alias("with_both"), F.count("*").alias("arounds"))
        .join(beside, ["group", "term"], "left")
        .where((F.col("arounds") >= MIN_SURROUNDINGS) | F.col("places").isNotNull())
    )
    # Documents with each word, over the whole corpus; counts are added up before any exchange.
    with_term = docs.select(F.explode(_words(F.col(text))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    total = F.lit(float(docs.count()))
    with_entity = F.col("group.with_entity")
    information = F.log(total / with_entity)
    shared = F.log(F.col("with_both") * total / (with_entity * F.col("with_term")))
    return (
        both.join(with_term, "term")
        # An entity that every document has carries no information.
        .select("group", "term", F.try_divide(shared, information).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE_FROM)
    )


def _revealing_spans(located: DataFrame, revealing: DataFrame) -> DataFrame:
    """``__row`` and ``__more``: every place outside an address where a revealing word of the document stands."""
    content = F.col("__content")
    # Only addresses have letters in them.
    addresses = F.transform(F.regexp_extract_all(content, F.lit(PATTERNS["email"]), F.lit(0)), lambda hit: F.repeat(F.lit(_MASK), F.length(hit)))
    outside = F.array_join(F.flatten(F.zip_with(F.split(content, PATTERNS["email"], -1), addresses, lambda gap, mask: F.array(gap, mask))), "")
    words = (
        located.join(revealing.select("__row").distinct(), "__row", "left_semi")
        .select("__row", F.explode(_matches(outside, TERM)).alias("w"))
        .select("__row", F.lower("w.value").alias("term"), "w.start", "w.end")
    )
    span = F.struct("kind", "start", "end", F.col("term").alias("value"))
    return words.join(revealing, ["__row", "term"]).groupBy("__row").agg(F.array_sort(F.collect_list(span)).alias("__more"))


def _find(docs: DataFrame, text: str, keep: list[Column]) -> DataFrame:
    """``__kept``, a structure of the columns ``keep``, and ``__spans`` of every row."""
    located = _located(docs, text, keep)
    mentions = located.select("__row", F.explode("__mentions").alias("m")).select("__row", "m.*")
    of_entity, in_rows = _groups(mentions)
    together = _together(located, in_rows)
    kind = F.when(F.max("disclosure") >= REMOVE_FROM, "remove").otherwise("generalise")
    disclosing = _disclosing(together, mentions, of_entity, docs, text)
    revealing = materialize(together.join(disclosing, ["group", "term"]).groupBy("__row", "term").agg(kind.alias("kind")))
    spans = F.when(F.col("__more").isNotNull(), F.concat("__base", "__more")).otherwise(F.col("__base"))
    return located.join(_revealing_spans(located, revealing), "__row", "left").select("__kept", spans.alias("__spans"))


def find_spans(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row and ``spans``: kind, start, end (code points, end exclusive) and value.

    Spans come by kind in the order of ``PATTERNS``, then by start. The kinds
    ``generalise`` and ``remove`` follow, for words that reveal an entity of the document.
    """
    return _find(docs, text, [F.col(name) for name in keep]).select("__kept.*", F.col("__spans").alias("spans"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, or by nothing where it is to be removed."""
    content = F.coalesce(F.col(f"__kept.{text}"), F.lit(""))
    by_start = F.array_sort(F.transform("__spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replaced(blocks: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            label = F.when(span["kind"] == "remove", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
            # A span that begins inside the one before adds no label of its own.
            part = F.when(span["start"] < at, "").otherwise(F.concat(_part(blocks, at, span["start"]), label))
            return F.greatest(at, span["end"]), part

        last = F.array_max(F.transform("__spans", lambda s: s["end"]))
        return F.concat(F.array_join(_running(by_start, "array<string>", step), ""), _part(blocks, last, F.length(content)))

    redacted = F.when(F.size("__spans") > 0, _with(_blocks(content), replaced)).otherwise(F.col(f"__kept.{text}"))
    found = _find(docs, text, [F.col(name) for name in docs.columns])
    return found.select(*(redacted.alias(name) if name == text else F.col(f"__kept.{name}") for name in docs.columns))
