"""Declared schemas of the inputs and of the result tables.

Every reader of this package passes one of these; nothing is inferred.
"""

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("is_repost", T.BooleanType()),
    T.StructField("content", T.StringType()),
])

CORPUS_SCHEMA = T.StructType([
    T.StructField("corpus_id", T.LongType()),
    T.StructField("sentiment", T.IntegerType()),
    T.StructField("posted_at", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("handle", T.StringType()),
    T.StructField("content", T.StringType()),
])

BATCH_COUNTS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("hour", T.LongType()),
    T.StructField("n_total", T.LongType()),
    T.StructField("n_positive", T.LongType()),
    T.StructField("n_negative", T.LongType()),
    T.StructField("n_neutral", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

PROBE_SCHEMA = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("content", T.StringType()),
])

# Stored non-neutral posts of a stream batch (partitioned by batch_id on disk).
CLASSIFIED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("content", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

# Per-batch, per-hour counters written by the stream (partitioned by batch_id).
COUNTS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("hour", T.LongType()),
    T.StructField("n_total", T.LongType()),
    T.StructField("n_positive", T.LongType()),
    T.StructField("n_negative", T.LongType()),
    T.StructField("n_neutral", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

COUNTER_COLUMNS = ["n_total", "n_positive", "n_negative", "n_neutral"]

TABLE_SCHEMAS = {
    "feed_posts": FEED_SCHEMA,
    "corpus_train": CORPUS_SCHEMA,
    "corpus_test": CORPUS_SCHEMA,
    "batch_counts": BATCH_COUNTS_SCHEMA,
    "probe_texts": PROBE_SCHEMA,
}
