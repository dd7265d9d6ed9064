"""Keyword search over post text, ranked by BM25.

Terms are maximal runs of Unicode letters, combining marks and decimal digits,
lower-cased. A document matches a request when it holds any of the request's
terms; its score is the BM25 sum over those terms with k1 = 1.2 and b = 0.75.

Terms are counted inside each document's row, so a document sends one row for
each different term, and only terms that some request asks for go further. The
top 10 per request is a ``row_number`` filter, which Spark evaluates as a
partial limit on each map partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelwise.sources.tables import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
K1 = 1.2
B = 0.75
SCORE_DECIMALS = 9


def terms(text: Column | str) -> Column:
    """The lower-cased terms of a text, in order, repeats kept."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(c, F.lit(TERM_PATTERN), 0), lambda t: F.lower(t))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def term_counts(text: Column | str) -> Column:
    """The different terms of a text, each with the number of times it occurs (``term``, ``tf``); null without terms."""

    def counted(ordered: Column) -> Column:
        size = F.size(ordered)
        # Where a term stands for the first time among the sorted terms; the next start tells how often it does.
        starts = F.filter(
            F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1))
        )
        return _bound(
            starts,
            lambda starts: F.transform(
                starts,
                lambda start, i: F.struct(
                    F.get(ordered, start).alias("term"), (F.coalesce(F.get(starts, i + 1), size) - start).alias("tf")
                ),
            ),
        )

    return _bound(F.sort_array(terms(text)), lambda ordered: F.when(F.size(ordered) > 0, counted(ordered)))


def keyword_search(
    docs: DataFrame,
    requests: DataFrame,
    k: int = 10,
    id_col: str = "id",
    text_col: str = "text",
) -> DataFrame:
    """(request_id, rank, id, score): per request the k best documents with a positive score.

    ``docs`` rows are the documents (repeats count as separate documents);
    ties go to the smaller id, then to the text in code-point order.
    """
    # Documents with the same id and text score alike; count them once, with a multiplicity.
    # Stored once: the statistics pass and the postings both read it.
    counted = materialize(
        docs.where(F.col(text_col).isNotNull())
        .groupBy(id_col, text_col)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # From here on only numbers and terms travel; texts are fetched for the best documents.
    lengths = counted.select("copies", F.size(terms(text_col)).alias("_len"))
    stats = lengths.agg(
        F.sum("copies").alias("n_docs"), (F.sum(F.col("_len") * F.col("copies"))).alias("n_terms")
    ).first()
    n_docs = int(stats["n_docs"] or 0)
    if n_docs == 0:
        return requests.sparkSession.createDataFrame([], "request_id bigint, rank int, id bigint, score double")
    avg_len = float(stats["n_terms"]) / n_docs

    request_terms = (
        requests.select("request_id", F.explode(F.array_distinct(terms("query"))).alias("term"))
        .distinct()
    )
    wanted = request_terms.select("term").distinct()
    postings = (
        counted.select("_row", id_col, "copies", term_counts(text_col).alias("_counts"))
        .withColumn("_len", F.aggregate("_counts", F.lit(0), lambda total, c: total + c["tf"]))
        .select("_row", id_col, "copies", "_len", F.inline("_counts"))
        .join(wanted, "term", "left_semi")
    )
    doc_freq = postings.groupBy("term").agg(F.sum("copies").alias("df"))
    idf = F.log(F.lit(1.0) + (F.lit(float(n_docs)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weights = doc_freq.select("term", idf.alias("idf"))
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("_len") / F.lit(avg_len))
    contrib = postings.join(weights, "term").select(
        "_row",
        id_col,
        "copies",
        "term",
        (F.col("idf") * F.col("tf") * F.lit(K1 + 1) / (F.col("tf") + norm)).alias("w"),
    )
    scores = (
        contrib.join(request_terms, "term")
        .groupBy("request_id", "_row", id_col, "copies")
        .agg(F.sum("w").alias("score"))
        .where(F.col("score") > 0)
    )
    # Rank on the score rounded to 9 decimals: sums of the same terms in another
    # order differ in the last bits, and such near-ties must go to the smaller id.
    ranked_score = F.round(F.col("score"), SCORE_DECIMALS)
    order = Window.partitionBy("request_id").orderBy(ranked_score.desc(), F.col(id_col).asc())
    # Documents of one id with equal scores share a rank here; their texts decide below.
    best = scores.withColumn("_r", F.rank().over(order)).where(F.col("_r") <= k)
    expanded = best.join(counted.select("_row", text_col), "_row").select(
        "request_id", id_col, text_col, "score", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k)))).alias("_copy")
    )
    ranked = expanded.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("request_id").orderBy(
                ranked_score.desc(), F.col(id_col).asc(), F.col(text_col).asc(), F.col("_copy").asc()
            )
        ),
    ).where(F.col("rank") <= k)
    return ranked.select("request_id", F.col("rank").cast("int"), id_col, "score")
