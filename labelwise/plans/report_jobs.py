"""Jobs over labels, the metrics log and search requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from labelwise.operators import labels as label_ops
from labelwise.operators import metrics as metric_ops
from labelwise.operators.corpus import POST_COLUMNS, valid_posts
from labelwise.operators.search import keyword_search
from labelwise.plans import context
from labelwise.sources import changelog, tables

log = logging.getLogger(__name__)


def attach_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for every posts row (label hidden first), matched on id and author.

    Logs how many picked rows found no label.
    """
    picked = context.posts(spark, data_dir).drop("target")
    labels = context.post_labels(spark, data_dir)
    unmatched = label_ops.unmatched_picks(picked, labels).count()
    log.info("attach_labels: %d picked rows found no label", unmatched)
    return label_ops.attach_labels(picked, labels)


def label_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_posts(context.posts(spark, data_dir))
    return label_ops.label_coverage(valid, context.post_labels(spark, data_dir))


def conflicting_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_ops.conflicting_labels(context.post_labels(spark, data_dir))


def author_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the valid posts spread over authors, and each author's class mix."""
    from labelwise.operators.corpus import author_balance

    return author_balance(valid_posts(context.posts(spark, data_dir)))


def _metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "run_metrics")


def learning_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_ops.learning_curve(_metrics_log(spark, data_dir))


def run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_ops.run_summary(_metrics_log(spark, data_dir))


def record_round_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every metrics row into a keyed table created on first use, twice.

    The second, replayed write appends the same versions again; the table's
    latest-per-key view is unchanged by it.
    """
    path = tables.fresh_path(spark, "round-metrics")
    writes = _metrics_log(spark, data_dir).select(*metric_ops.METRIC_COLUMNS)
    changelog.append_versions(writes, path)
    changelog.append_versions(writes, path)
    stored = changelog.read_log(spark, path)
    return metric_ops.latest_metrics(stored)


def keyword_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = context.posts(spark, data_dir).select(*POST_COLUMNS).distinct()
    requests = tables.read_table(spark, data_dir, "search_requests", spread=False)
    return keyword_search(docs, requests)


# Expected-result SQL (DuckDB) for the deterministic jobs above; tests compare the jobs with it.

ATTACH_LABELS_SQL = """
SELECT DISTINCT l.target, p.id, p.date, p.flag, p."user", p.text
FROM post_labels l JOIN posts p ON l.id = p.id AND l."user" = p."user"
"""

LABEL_COVERAGE_SQL = """
WITH labelled AS (
    SELECT DISTINCT target, id, date, flag, "user", text
    FROM posts
    WHERE target IN (0.0, 4.0) AND id IS NOT NULL
),
valid AS (
    SELECT * FROM labelled
    WHERE id IN (SELECT id FROM labelled GROUP BY id HAVING count(*) = 1)
),
lab AS (SELECT id, "user", target FROM post_labels WHERE target IN (0.0, 4.0)),
per_post AS (
    SELECT v.id, v."user", v.target,
           count(lab.id) AS n_label_rows,
           count(*) FILTER (WHERE lab.target = 0.0) AS neg,
           count(*) FILTER (WHERE lab.target = 4.0) AS pos
    FROM valid v LEFT JOIN lab ON v.id = lab.id AND v."user" = lab."user"
    GROUP BY v.id, v."user", v.target
)
SELECT CASE WHEN n_label_rows = 0 THEN 'none'
            WHEN neg > 0 AND pos > 0 THEN 'conflict'
            WHEN (target = 0.0 AND neg > 0) OR (target = 4.0 AND pos > 0) THEN 'agree'
            ELSE 'disagree' END AS status,
       count(*) AS n_posts, sum(n_label_rows)::BIGINT AS n_label_rows
FROM per_post GROUP BY 1
"""

CONFLICTING_LABELS_SQL = """
SELECT id, "user", count(*) AS n_rows,
       count(*) FILTER (WHERE target = 0.0) AS n_neg,
       count(*) FILTER (WHERE target = 4.0) AS n_pos
FROM post_labels
GROUP BY id, "user"
HAVING count(*) FILTER (WHERE target = 0.0) > 0 AND count(*) FILTER (WHERE target = 4.0) > 0
"""

LEARNING_CURVE_SQL = """
SELECT n_new_samples, max(acc) AS acc_max, max(f1_neg) AS f1_neg_max, max(f1_pos) AS f1_pos_max
FROM run_metrics
GROUP BY n_new_samples
ORDER BY n_new_samples
LIMIT 11
"""

RUN_SUMMARY_SQL = """
SELECT run_id, count(*) AS n_writes, count(DISTINCT round_no) AS n_rounds,
       min(n_new_samples) AS first_n, max(n_new_samples) AS last_n, max(acc) AS best_acc,
       first(acc ORDER BY n_new_samples DESC, logged_at DESC, acc DESC NULLS LAST) AS final_acc
FROM run_metrics
GROUP BY run_id
"""

RECORD_ROUND_METRICS_SQL = """
SELECT DISTINCT ON (run_id, n_new_samples)
       run_id, n_new_samples, round_no, acc, f1_neg, f1_pos, loss, logged_at
FROM run_metrics
ORDER BY run_id, n_new_samples, logged_at DESC
"""

KEYWORD_SEARCH_SQL = """
WITH docs AS (
    SELECT id, text,
           list_transform(regexp_extract_all(text, '[\\p{L}\\p{M}\\p{Nd}]+'), lambda t: lower(t)) AS terms
    FROM (SELECT DISTINCT target, id, date, flag, "user", text FROM posts WHERE text IS NOT NULL)
),
numbered AS (SELECT row_number() OVER () AS doc, id, text, terms, len(terms) AS dl FROM docs),
stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM numbered),
req AS (
    SELECT DISTINCT request_id,
           unnest(list_transform(regexp_extract_all(query, '[\\p{L}\\p{M}\\p{Nd}]+'), lambda t: lower(t))) AS term
    FROM search_requests
),
postings AS (
    SELECT doc, term, count(*) AS tf
    FROM (SELECT doc, unnest(terms) AS term FROM numbered)
    WHERE term IN (SELECT term FROM req)
    GROUP BY doc, term
),
df AS (SELECT term, count(*) AS df FROM postings GROUP BY term),
scored AS (
    SELECT r.request_id, n.id, n.text, n.doc,
           sum(ln(1 + (s.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2
               / (p.tf + 1.2 * (0.25 + 0.75 * n.dl / s.avgdl))) AS score
    FROM req r JOIN postings p ON r.term = p.term JOIN df ON df.term = p.term
         JOIN numbered n ON n.doc = p.doc, stats s
    GROUP BY r.request_id, n.id, n.text, n.doc
),
ranked AS (
    SELECT request_id, id, score,
           row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, id, text, doc) AS rank
    FROM scored WHERE score > 0
)
SELECT request_id, rank::INT AS rank, id, score FROM ranked WHERE rank <= 10
"""

AUTHOR_BALANCE_SQL = """
WITH labelled AS (
    SELECT DISTINCT target, id, date, flag, "user", text
    FROM posts
    WHERE target IN (0.0, 4.0) AND id IS NOT NULL
),
valid AS (
    SELECT * FROM labelled
    WHERE id IN (SELECT id FROM labelled GROUP BY id HAVING count(*) = 1)
)
SELECT "user", count(*) AS n_posts, count(*) FILTER (WHERE target = 4.0) AS n_pos,
       count(*) FILTER (WHERE target = 4.0) / count(*) AS pos_share,
       count(*) / (SELECT count(*) FROM valid) AS corpus_share
FROM valid
GROUP BY "user"
"""
