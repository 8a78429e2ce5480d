"""Training, scoring and evaluation jobs.

"The model" is the classifier trained on the usable rows of ``corpus_train``
(polarity 0 or 4) with hashed TF-IDF features; it is trained once per
application and saved before anything is evaluated with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.functions.bands import sentiment_band
from sentiloom.functions.time import epoch_hour
from sentiloom.operators import counts, features, metrics, sgd
from sentiloom.operators import model as model_ops
from sentiloom.plans.common import (coalesced_content, eligible_distinct, eligible_rows,
                                    trained_model, training_rows, written)
from sentiloom.session import table_dir
from sentiloom.sources.tables import publish_table, read_table, table_version


# -- training --------------------------------------------------------------

_TERMS: dict[tuple, DataFrame] = {}


def termed_rows(spark: SparkSession, data_dir: str, table: str = "corpus_train") -> DataFrame:
    """``rid, label, terms`` of the usable labelled rows; ``rid`` tells repeated rows apart.

    Cleaning the texts costs more than any later step, so the terms are written once per
    application and state of the corpus, and idf, training and scoring read them.
    """
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir, table))
    if key not in _TERMS:
        rows = features.with_terms(training_rows(spark, data_dir, table))
        _TERMS[key] = written(rows.select(F.monotonically_increasing_id().alias("rid"), "label", "terms"), "corpus-terms")
    return _TERMS[key]


def long_examples(spark: SparkSession, data_dir: str):
    """Training rows in long form ``rid, y, bucket, value`` with the row count n."""
    rows = termed_rows(spark, data_dir)
    idf = features.fit_idf(rows)
    tfidf = features.apply_tfidf(features.hashed_tf(rows, ["rid", "label"]), idf)
    return tfidf.select("rid", sgd.signed_label("label").alias("y"), "bucket", "value"), idf.m


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero weights of the classifier (LinearSVC: hinge loss, L2 0.01, no intercept)."""
    _, model = trained_model(spark, data_dir)
    return model_ops.weights(spark, model)


_SGD_WEIGHTS: dict[tuple, DataFrame] = {}


def sgd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subgradient-trained weights, trained once per application and state of the corpus.

    The weights (at most 2^18 rows) are a small local table, so later jobs reuse them.
    """
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir, "corpus_train"))
    if key not in _SGD_WEIGHTS:
        examples, n = long_examples(spark, data_dir)
        _SGD_WEIGHTS[key] = sgd.train_sgd(examples, n).weights
    return _SGD_WEIGHTS[key]


def train_svm_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights after up to 100 full-batch subgradient steps from zero."""
    return sgd_weights(spark, data_dir)


def one_step_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bucket, df, idf, weight`` of the one-step model, from one scan of the training rows."""
    rows = features.with_terms(training_rows(spark, data_dir))
    n = rows.count()
    tf = features.hashed_tf(rows, ["label"]).select(sgd.signed_label("label").alias("y"), "bucket", "tf")
    return sgd.one_step_model(tf, n)


def train_svm_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights after one subgradient step from zero: the signed mean of the features."""
    return one_step_model(spark, data_dir).select("bucket", "weight")


# -- scoring ---------------------------------------------------------------

def score_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = trained_model(spark, data_dir)
    posts = eligible_distinct(spark, data_dir, ("post_id", "content"))
    return model_ops.score(model, posts).select("post_id", "score")


def classify_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = trained_model(spark, data_dir)
    posts = eligible_distinct(spark, data_dir, ("post_id", "created_at", "content"))
    return (model_ops.classify(model, posts)
            .select("post_id", "created_at", coalesced_content().alias("content"), "score", "sentiment"))


def classify_input_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with idf refitted on all eligible delivered rows, as one batch.

    Copies of a post score alike, so each post is scored once; the idf is
    still fitted over every delivered row.
    """
    _, model = trained_model(spark, data_dir)
    posts = eligible_distinct(spark, data_dir, ("post_id", "content"))
    scored = model_ops.score(model, posts, idf_scope="input", idf_rows=eligible_rows(spark, data_dir))
    return scored.select("post_id", "score", sentiment_band("score").alias("sentiment"))


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join long-form scores back to every delivered eligible row; term-less posts get 0.

    The per-bucket model (at most 2^18 rows) is broadcast to score the
    (post, bucket) rows.  The scores are written before the left join back to
    the delivered rows, so that both its sides are plain shuffles and adaptive
    execution can split a post delivered very often across tasks.
    """
    _, model = trained_model(spark, data_dir)
    per_bucket = model_ops.export_long(spark, model).where(F.col("weight") != 0).select("bucket", "idf", "weight")
    posts = features.with_terms(eligible_distinct(spark, data_dir, ("post_id", "content")))
    scores = (features.hashed_tf(posts, ["post_id"])
              .join(features.bounded_broadcast(per_bucket, features.NUM_FEATURES), "bucket")
              .groupBy("post_id")
              .agg(F.sum(F.col("tf") * F.col("idf") * F.col("weight")).alias("score")))
    scores = written(scores, "scores")
    rows = eligible_rows(spark, data_dir).select("post_id", "received_at", "content")
    return (rows.join(scores, "post_id", "left")
            .select("post_id", "received_at", "content", F.coalesce(F.col("score"), F.lit(0.0)).alias("score")))


def score_probe_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot check: score the probe sentences with idf refitted on the probes themselves."""
    _, model = trained_model(spark, data_dir)
    probes = read_table(spark, data_dir, "probe_texts")
    return (model_ops.score(model, probes, idf_scope="input")
            .select("probe_id", "content", "score", sentiment_band("score").alias("sentiment")))


# -- persistence and evaluation -------------------------------------------

def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model to its folder and export it as a long table beside it."""
    path, model = trained_model(spark, data_dir)
    export_path = f"{path}-long"
    model_ops.export_long(spark, model).write.mode("overwrite").parquet(export_path)
    return spark.read.schema(model_ops.EXPORT_SCHEMA).parquet(export_path)


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir, "corpus_test")


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out corpus with the model loaded from its folder in a new session."""
    path, _ = trained_model(spark, data_dir)
    session = spark.newSession()
    loaded = model_ops.load(path, session)
    return model_ops.score(loaded, _test_rows(session, data_dir)).select("corpus_id", "label", "score")


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    path, _ = trained_model(spark, data_dir)
    loaded = model_ops.load(path)
    scored = model_ops.score(loaded, _test_rows(spark, data_dir))
    return metrics.evaluate(scored).select("n_rows", "tp", "fp", "tn", "fn", "accuracy_pct")


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save, then report metrics per split, each split with its own idf."""
    _, model = trained_model(spark, data_dir)
    train_scored = model_ops.score(model, training_rows(spark, data_dir))
    test_scored = model_ops.score(model, _test_rows(spark, data_dir), idf_scope="input")
    return metrics.evaluate_splits({"train": train_scored, "test": test_scored})


# -- hourly sentiment ------------------------------------------------------

def _eligible_with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered eligible row by its posting hour; a re-delivery counts with its own text."""
    return eligible_rows(spark, data_dir).select("created_at", "content").withColumn("hour", epoch_hour("created_at"))


def hourly_sentiment_last_12h(spark: SparkSession, data_dir: str, hours: int = 12) -> DataFrame:
    """Sentiment per hour for the latest 12 hours, scored by the one-step model.

    The newest hours with eligible posts are found first, from a scan without
    text work; the earliest of them then filters the scan whose rows are
    cleaned, hashed and scored.  The one-step weights and the training idf come
    from one aggregate over the training terms and are folded into one
    per-bucket coefficient (at most 2^18 rows, broadcast).
    """
    rows = _eligible_with_hour(spark, data_dir)
    newest = rows.select("hour").distinct().orderBy(F.col("hour").desc()).limit(hours)
    first = newest.agg(F.min("hour")).first()[0] or 0
    coef = one_step_model(spark, data_dir).select("bucket", (F.col("idf") * F.col("weight")).alias("coef"))
    recent = (rows.where(F.col("created_at") >= F.timestamp_seconds(F.lit(first * 3600)))
              .withColumn("rid", F.monotonically_increasing_id()))
    scored = (features.hashed_tf(features.with_terms(recent), ["rid", "hour"], keep_empty=True)
              .join(features.bounded_broadcast(coef, features.NUM_FEATURES), "bucket", "left")
              .groupBy("rid", "hour")
              .agg(F.coalesce(F.sum(F.col("tf") * F.col("coef")), F.lit(0.0)).alias("score"))
              .withColumn("sentiment", sentiment_band("score")))
    return counts.hourly_sentiment_counts(scored).orderBy("hour")


def hourly_sentiment_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole hourly timeline in one batch job and replace the stored one.

    Scoring is per row, so the delivered rows are scored where they are read and
    only the hourly counters are shuffled.
    """
    _, model = trained_model(spark, data_dir)
    scored = model_ops.classify(model, _eligible_with_hour(spark, data_dir))
    hourly = counts.hourly_sentiment_counts(scored)
    return publish_table(hourly, out_dir or table_dir(spark, "timeline"))


# -- subgradient-trained model, evaluated ----------------------------------

def _scored_long(rows: DataFrame, keys: list[str], weights: DataFrame) -> DataFrame:
    """Margin of every row of ``terms`` from long-form TF-IDF (idf fitted on ``rows``) and long-form weights.

    Rows without terms keep one entry (``explode_outer``) and score 0.
    """
    idf = features.fit_idf(rows)
    tfidf = features.apply_tfidf(features.hashed_tf(rows, keys, keep_empty=True), idf)
    return (tfidf.join(features.bounded_broadcast(weights, features.NUM_FEATURES), "bucket", "left")
            .groupBy(*keys)
            .agg(F.coalesce(F.sum(F.col("value") * F.col("weight")), F.lit(0.0)).alias("score")))


def train_and_evaluate_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the subgradient solver, then report the same per-split metrics as train_and_evaluate.

    Each split is scored with idf fitted on its own rows; rows are told apart
    by an id assigned once per split (repeated rows count each time).
    """
    weights = sgd_weights(spark, data_dir)
    return metrics.evaluate_splits({
        split: _scored_long(termed_rows(spark, data_dir, table), ["rid", "label"], weights)
        for split, table in (("train", "corpus_train"), ("test", "corpus_test"))})
