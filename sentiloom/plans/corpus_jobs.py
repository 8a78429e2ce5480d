"""Jobs over the labelled corpora: label filter, labels, counts, quarantine, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.operators import metrics
from sentiloom.plans.common import training_rows
from sentiloom.session import fresh_dir
from sentiloom.sources import corpus
from sentiloom.sources.tables import read_table


def filter_binary_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.filter_binary_polarity(read_table(spark, data_dir, "corpus_train"))


def polarity_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir)


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.corpus_size(training_rows(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.label_counts(training_rows(spark, data_dir))


def quarantine_corpus_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows the trainer sets aside, from both corpora, to a quarantine table."""
    rejected = (corpus.rejected_rows(read_table(spark, data_dir, "corpus_train"), "train")
                .unionByName(corpus.rejected_rows(read_table(spark, data_dir, "corpus_test"), "test")))
    path = out_dir or fresh_dir(spark, "corpus-quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def assign_post_id(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give every row of a keyless text table a unique 64-bit id, materialised on disk.

    The id is ``monotonically_increasing_id()`` (unique, not consecutive).  It
    is written out before anything joins on it: recomputing the expression
    after a task retry or a different split could give other ids, while the
    written table gives the same id for the same row on every read.
    """
    keyless = read_table(spark, data_dir, "corpus_test").select("sentiment", "content")
    path = out_dir or fresh_dir(spark, "row-ids")
    (keyless.select(F.monotonically_increasing_id().alias("row_id"), "sentiment", "content")
     .write.mode("overwrite").parquet(path))
    return spark.read.schema("row_id bigint, sentiment int, content string").parquet(path)
