"""Jobs that put labels and models to use on the whole corpus.

``label_documents`` is their common ground: the annotators' labels where they
agree, and a model trained on those for every other document.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions.cleaner import TextCleaner
from labelwise.operators import corpus as corpus_ops
from labelwise.operators import model as model_ops
from labelwise.operators import sampling, selection
from labelwise.operators.corpus import POSITIVE
from labelwise.operators.features import tfidf_pipeline
from labelwise.plans import context
from labelwise.plans.corpus_jobs import exclude_test_rows_job
from labelwise.plans.stream_jobs import ingest_test_stream
from labelwise.sources import changelog, tables
from labelwise.streaming import messages as stream_ops

PARTS = 10
UNCERTAIN_ABOVE = 0.4
ROUNDS = 10
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def with_agreed_labels(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with ``label``, set where all their labels of 0.0 or 4.0 agree; ``target`` is left out.

    Labels belong to a document by id and author.
    """
    matching = (
        labels.where(corpus_ops.is_labelled("target"))
        .groupBy("id", "user")
        .agg(F.min("target").alias("_least"), F.max("target").alias("_most"))
    )
    agreed = F.when(F.col("_least") == F.col("_most"), F.col("_least"))
    docs = corpus_ops.documents(posts).drop("target").join(matching, ["id", "user"], "left")
    return docs.withColumn("label", agreed).drop("_least", "_most")


def label_documents(posts: DataFrame, labels: DataFrame, cleaner: TextCleaner, model_path: str) -> DataFrame:
    """Documents with ``source`` (annotator or model), ``label`` and the model's ``p_positive``.

    The feature stages and the classifier are saved together under
    ``model_path``, and the documents are scored with what is loaded from there.
    """
    docs = tables.materialize(with_agreed_labels(posts, labels))
    labelled = docs.where(F.col("label").isNotNull())
    features = tfidf_pipeline(cleaner).fit(labelled)
    train = features.transform(labelled).select("features", model_ops.binary_label("label").alias("label"))
    classifier = model_ops.fit_classifier(train)
    PipelineModel([*features.stages, classifier]).write().overwrite().save(model_path)
    scored = model_ops.positive_probability(PipelineModel.load(model_path), docs)
    return scored.select(
        *[c for c in docs.columns if c != "label"],
        F.when(F.col("label").isNotNull(), "annotator").otherwise("model").alias("source"),
        F.coalesce("label", model_ops.predicted_target()).alias("label"),
        "p_positive",
    )


def _labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus, written as a table."""
    root = tables.fresh_path(spark, "labelled-corpus")
    labelled = label_documents(
        context.posts(spark, data_dir), context.post_labels(spark, data_dir), context.cleaner(spark, data_dir), f"{root}/model"
    )
    tables.write_table(labelled, f"{root}/documents")
    return tables.read_stored(spark, f"{root}/documents")


def label_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish the corpus: annotators' labels where known, the model's for every other document."""
    return _labelled_corpus(spark, data_dir).select("id", "label", "source", "p_positive")


def written_day(date: Column | str) -> Column:
    """The calendar date in ``Mon Apr 06 22:19:45 PDT 2009`` or ``2009-04-06 22:19:45``; null for anything else."""
    words = r"^[A-Za-z]{3} ([A-Z][a-z]{2}) (\d{2}) \d{2}:\d{2}:\d{2} [A-Z]+ (\d{4})\z"
    numbers = r"^(\d{4}-\d{2}-\d{2}) \d{2}:\d{2}:\d{2}\z"
    month = F.lpad(F.array_position(F.array(*map(F.lit, MONTHS)), F.regexp_extract(date, words, 1)).cast("string"), 2, "0")
    from_words = F.concat_ws("-", F.regexp_extract(date, words, 3), month, F.regexp_extract(date, words, 2))
    return F.coalesce(from_words.try_cast("date"), F.regexp_extract(date, numbers, 1).try_cast("date"))


def daily_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per day and how many of them are positive, by label where known and by probability elsewhere."""
    by_annotator = F.col("source") == "annotator"
    positive = F.when(by_annotator, (F.col("label") == POSITIVE).cast("double")).otherwise(F.col("p_positive"))
    return (
        _labelled_corpus(spark, data_dir)
        .groupBy(written_day("date").alias("day"))
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(by_annotator).alias("n_labelled"),
            F.avg(positive).alias("positive_share"),
        )
    )


def doubtful_labels(labelled: DataFrame, cleaner: TextCleaner, parts: int = PARTS, side_by_side: int = 2) -> DataFrame:
    """``p_label``: how likely each document's own label is to a model trained without its part of the documents."""
    rows = tfidf_pipeline(cleaner).fit(labelled).transform(labelled)
    rows = rows.select("id", "user", "text", "label", "features", F.pmod("id", F.lit(parts)).alias("_part"))
    # One folder for each part, so that its rows are read alone when they are scored.
    rows = tables.stored(rows, "labelled-features", partition_by="_part")

    def score(part: int) -> DataFrame:
        train = rows.where(F.col("_part") != part).select("features", model_ops.binary_label("label").alias("label"))
        return model_ops.positive_probability(model_ops.fit_classifier(train, cached=False), rows.where(F.col("_part") == part))

    # The small jobs of one fit leave most of a cluster idle.
    with ThreadPool(min(side_by_side, parts)) as pool:
        scored = pool.map(inheritable_thread_target(rows.sparkSession)(score), range(parts), chunksize=1)
    every = scored[0]
    for part in scored[1:]:
        every = every.unionByName(part)
    p_label = F.when(F.col("label") == POSITIVE, F.col("p_positive")).otherwise(1 - F.col("p_positive"))
    return every.select("id", "user", "text", "label", p_label.alias("p_label"))


def doubtful_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotators' labels with the probability that a model which never saw them gives to each."""
    docs = with_agreed_labels(context.posts(spark, data_dir), context.post_labels(spark, data_dir))
    return doubtful_labels(tables.stored(docs.where(F.col("label").isNotNull()), "labelled-documents"), context.cleaner(spark, data_dir))


def compare_strategies(
    candidates: DataFrame,
    test: DataFrame,
    cleaner: TextCleaner,
    labeller: Callable[[DataFrame], DataFrame] = lambda picked: picked.select("id", "target"),
    rounds: int = ROUNDS,
    seed: int = 7,
) -> DataFrame:
    """Test scores per round when the most uncertain or random candidates are labelled next.

    A twelfth of the candidates, those with the smallest ids, trains the first
    model. ``labeller`` turns picked candidates into a table of id and target.
    """
    candidates = tables.stored(candidates, "candidates")
    total = candidates.count()
    first, _ = sampling.split_smallest(candidates.withColumn("_tie", F.col("id")), "id", total // 12, "_tie", total)
    features = tfidf_pipeline(cleaner).fit(first)
    rows = features.transform(candidates).withColumn("_order", sampling.hash_order(seed, salt="strategy"))
    rows = tables.stored(rows.select("id", "target", "features", "_order", F.col("id").alias("_tie")), "featurized-candidates")
    test = tables.stored(features.transform(test).select("target", "features"), "test-features")
    pool_size = total - total // 12
    batch = -(-pool_size // rounds)
    start, rest = sampling.split_smallest(rows, "id", total // 12, "_tie", total)
    results = []
    for strategy in ("uncertain", "random"):
        train, pool, left = start.select("features", model_ops.binary_label().alias("label")), rest.drop("_tie"), pool_size
        round_no = 0
        while True:
            model, size = model_ops.fit_classifier_sized(train, cached=False)
            scores = model_ops.evaluate(model_ops.positive_probability(model, test)).first()
            results.append((strategy, round_no, size, scores["acc"], float(scores["f1_neg"]), float(scores["f1_pos"]), scores["loss"]))
            if not left:
                break
            if strategy == "uncertain":
                scored = model_ops.positive_probability(model, pool).withColumn("uncertainty", model_ops.uncertainty())
                picked, pool = (part.select(*pool.columns) for part in selection.split_batch(scored.drop("p_positive"), batch, total=left))
            else:
                picked, pool = sampling.split_smallest(pool, "_order", batch, total=left)
            labelled = tables.stored(labeller(picked).select("id", model_ops.binary_label().alias("label")), "new-labels")
            new = picked.join(labelled, "id").where(F.col("label").isNotNull()).select("features", "label")
            # Only the new rows are written; the earlier ones are read from where they are.
            train = train.unionByName(tables.stored(new, "new-training-rows"))
            left -= min(batch, left)
            round_no += 1
    schema = "strategy string, round int, n_new_samples bigint, acc double, f1_neg double, f1_pos double, loss double"
    return candidates.sparkSession.createDataFrame(results, schema)


def compare_strategies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does choosing uncertain posts for labelling beat choosing at random, at equal training sizes?"""
    test = ingest_test_stream(spark, data_dir).table(spark).where(corpus_ops.is_labelled("target"))
    return compare_strategies(exclude_test_rows_job(spark, data_dir), test, context.cleaner(spark, data_dir))


def check_delivery(delivered: DataFrame, n_messages: DataFrame, posts: DataFrame) -> DataFrame:
    """``status`` of every delivered post: same as a corpus row, changed, or unknown to the corpus.

    Nulls and NaN both mean a missing value and equal one another.
    """

    def value(table: str, column: str) -> Column:
        cell = F.col(f"{table}.{column}")
        return F.when(~F.isnan(cell), cell) if column == "target" else cell

    equal = F.lit(True)
    for column in corpus_ops.POST_COLUMNS:
        equal &= value("d", column).eqNullSafe(value("p", column))
    known = posts.select(*corpus_ops.POST_COLUMNS).distinct().alias("p")
    status = (
        F.when(F.max(equal), "same").when(F.count("p.id") > 0, "changed").otherwise("unknown")
    )
    compared = delivered.alias("d").join(known, F.col("d.id") == F.col("p.id"), "left").groupBy("d.id").agg(status.alias("status"))
    return compared.join(n_messages, "id")


def check_test_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every test post that came through the topic with the corpus row it was published from."""
    delivered = ingest_test_stream(spark, data_dir).table(spark)
    valid = stream_ops.valid_rows(stream_ops.decode(context.messages(spark, data_dir)))
    return check_delivery(delivered, valid.groupBy("id").agg(F.count("*").alias("n_messages")), context.posts(spark, data_dir))


class DriftMonitor:
    """Per micro-batch and day of a message stream: messages, summed probability and uncertain messages.

    Each batch replaces its own figures under ``root``, so a batch that runs
    again after a failure is not counted twice.
    """

    def __init__(self, root: str, score: Callable[[DataFrame], DataFrame], above: float = UNCERTAIN_ABOVE):
        self.root, self.score, self.above = root.rstrip("/"), score, above

    def figures(self, scored: DataFrame, *keys: Column) -> DataFrame:
        uncertain = F.least("p_positive", 1 - F.col("p_positive")) > self.above
        return scored.groupBy(*keys).agg(
            F.count("*").alias("n_messages"), F.sum("p_positive").alias("sum_p"), F.count_if(uncertain).alias("n_uncertain")
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        scored = self.score(stream_ops.valid_rows(stream_ops.decode(batch)))
        day = F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())).alias("day")
        changelog.write_batch(self.figures(scored, day), f"{self.root}/figures", batch_id)

    def run(self, stream: DataFrame) -> None:
        stream_ops.run_to_end(stream, self.process_batch, f"{self.root}/checkpoint")

    def by_day(self, spark: SparkSession) -> DataFrame:
        log = changelog.read_log(spark, f"{self.root}/figures")
        if log is None:
            return spark.createDataFrame([], "day date, n_messages bigint, mean_p double, uncertain_share double")
        total = F.sum("n_messages")
        return log.groupBy("day").agg(
            total.alias("n_messages"),
            (F.sum("sum_p") / total).alias("mean_p"),
            (F.sum("n_uncertain") / total).alias("uncertain_share"),
        )


def score_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability and uncertain share of the test stream per day, beside those of the seed set."""
    fitted = context.seed_model(spark, data_dir)
    monitor = DriftMonitor(tables.fresh_path(spark, "score-drift"), fitted.score)
    monitor.run(context.message_stream(spark, data_dir))
    seed = monitor.figures(fitted.score(fitted.seed)).first()
    n = max(seed["n_messages"], 1)
    return monitor.by_day(spark).select(
        "*", F.lit((seed["sum_p"] or 0.0) / n).alias("seed_mean_p"), F.lit(seed["n_uncertain"] / n).alias("seed_uncertain_share")
    )
