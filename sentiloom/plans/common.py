"""Inputs shared by the jobs: distinct posts, eligible posts, training rows, the model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.operators import model as model_ops
from sentiloom.session import fresh_dir
from sentiloom.sources import corpus, feed
from sentiloom.sources.tables import read_table, table_version

FEED_COLUMNS = ["post_id", "created_at", "received_at", "author_id", "lang", "is_repost", "content"]


def feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_posts")


def distinct_feed(spark: SparkSession, data_dir: str, columns=("post_id", "content")) -> DataFrame:
    """One row per post_id of the feed."""
    return feed.distinct_posts(feed_posts(spark, data_dir), list(columns))



def eligible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered eligible row, repeats included."""
    return feed.select_eligible(feed_posts(spark, data_dir))


def eligible_distinct(spark: SparkSession, data_dir: str, columns=("post_id", "created_at", "content"),
                      copies_col: str | None = None) -> DataFrame:
    """Eligible posts, one row per post_id, optionally with the number of delivered copies."""
    return feed.distinct_posts(eligible_rows(spark, data_dir), list(columns), copies_col)


def training_rows(spark: SparkSession, data_dir: str, table: str = "corpus_train") -> DataFrame:
    """``corpus_id, label, content`` of the usable labelled rows."""
    return corpus.polarity_to_label(read_table(spark, data_dir, table))


_MODELS: dict[tuple, tuple[str, PipelineModel]] = {}


def trained_model(spark: SparkSession, data_dir: str) -> tuple[str, PipelineModel]:
    """Train the classifier on ``corpus_train`` once per application and save it.

    Returns the saved model's folder and the model.  Later jobs of the same
    application reuse the saved model as long as the corpus files are unchanged.
    """
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir, "corpus_train"))
    if key not in _MODELS:
        model = model_ops.train(training_rows(spark, data_dir))
        path = fresh_dir(spark, "model")
        model_ops.save(model, path)
        _MODELS[key] = (path, model)
    return _MODELS[key]


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new table below the shared checkpoint folder, read back with its schema."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def coalesced_content() -> Column:
    return F.coalesce(F.col("content"), F.lit(""))
