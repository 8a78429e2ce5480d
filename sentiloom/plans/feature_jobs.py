"""TF-IDF feature jobs in long form, plus the vector form used for training."""

from __future__ import annotations

from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.operators import features
from sentiloom.operators.tokenizer import PostTokenizer
from sentiloom.plans.common import distinct_feed, training_rows
from sentiloom.sources.tables import read_table, with_stored_position


def training_idf(spark: SparkSession, data_dir: str) -> features.IdfTable:
    """idf fitted over the usable training rows (every row counts, repeats too)."""
    return features.fit_idf(features.with_terms(training_rows(spark, data_dir)))


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = features.with_terms(distinct_feed(spark, data_dir))
    return features.hashed_tf(posts, ["post_id"])


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_idf(spark, data_dir).table


def apply_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    idf = training_idf(spark, data_dir)
    tf = hashed_tf(spark, data_dir)
    return features.apply_tfidf(tf, idf).select("post_id", "bucket", "value")


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every corpus_test row with idf refitted on that table itself.

    Rows are identified by their position ``n`` in stored order, since the
    table has repeated rows and no unique key.
    """
    rows = with_stored_position(read_table(spark, data_dir, "corpus_test")).select(
        "n", "corpus_id", F.coalesce(F.col("content"), F.lit("")).alias("content"))
    with_terms = features.with_terms(rows)
    idf = features.fit_idf(with_terms)
    tf = features.hashed_tf(with_terms, ["n", "corpus_id"])
    return features.apply_tfidf(tf, idf).select("n", "corpus_id", "bucket", "tf", "value")


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """``corpus_id, label, features``: the vector-form rows the classifier trains on."""
    rows = training_rows(spark, data_dir)
    tf = features.hashing_stage().transform(PostTokenizer().transform(rows))
    idf = IDF(inputCol="tf", outputCol="features").fit(tf)
    return idf.transform(tf).select("corpus_id", "label", "features")
