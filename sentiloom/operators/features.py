"""Hashed TF-IDF features in vector form and in long form.

Vector form (one sparse vector per row) feeds ``pyspark.ml`` estimators.
Long form (one row per row and bucket) is what joins and aggregates work on:
document frequencies, TF-IDF values, weights and margins.  Both forms hash
terms with Spark's ``HashingTF`` (MurmurHash3 x86-32, seed 42, over UTF-8
bytes, non-negative modulo the width), so bucket numbers always agree.

Scale notes: the per-bucket tables (document frequency, idf, weights) have at
most ``num_features`` rows whatever the data size, which is the bound that makes
broadcasting them safe.  Document frequencies are computed by ``groupBy(bucket)``
with map-side partial aggregation, so a bucket found in most rows does not
concentrate rows in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiloom.functions import text

NUM_FEATURES = 1 << 18

# Largest per-bucket table this module broadcasts: a bucket row is a few dozen
# bytes, so 2^21 rows stay well under the usual broadcast limits.
BROADCAST_MAX_BUCKETS = 1 << 21


def bounded_broadcast(per_bucket: DataFrame, num_features: int) -> DataFrame:
    """Broadcast a table keyed by bucket when its row bound allows it."""
    return F.broadcast(per_bucket) if num_features <= BROADCAST_MAX_BUCKETS else per_bucket


def with_terms(df: DataFrame, content_col: str = "content", terms_col: str = "terms",
               stop_words: list[str] | None = None) -> DataFrame:
    """Add the cleaned, stop-word-free terms of ``content_col``."""
    return df.withColumn(terms_col, text.terms(content_col, stop_words))


def hashing_stage(terms_col: str = "terms", tf_col: str = "tf",
                  num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol=terms_col, outputCol=tf_col, numFeatures=num_features)


def sparse_entries(vector_col: str, index_name: str, value_name: str) -> Column:
    """Array of (index, value) structs of a sparse ml vector column."""
    raw = F.unwrap_udt(F.col(vector_col))
    return F.zip_with(raw.getField("indices"), raw.getField("values"),
                      lambda i, v: F.struct(i.alias(index_name), v.alias(value_name)))


def hashed_tf(df: DataFrame, keys: list[str], terms_col: str = "terms",
              num_features: int = NUM_FEATURES, keep_empty: bool = False) -> DataFrame:
    """Long-form term counts: ``keys..., bucket int, tf double``.

    One row per input row and bucket holding at least one term; terms that
    collide in a bucket add up.  With ``keep_empty`` a row without terms keeps
    one row with null bucket and tf, so that later aggregates still see it.
    """
    vec = hashing_stage(terms_col, "_tf", num_features).transform(df.select(*keys, terms_col))
    entries = sparse_entries("_tf", "bucket", "tf")
    exploded = F.explode_outer(entries) if keep_empty else F.explode(entries)
    return vec.select(*keys, exploded.alias("_e")).select(
        *keys, F.col("_e.bucket").alias("bucket"), F.col("_e.tf").alias("tf"))


def idf_of(df_col, m: int) -> Column:
    """ln((m + 1) / (df + 1)), the smoothed inverse document frequency."""
    d = F.col(df_col) if isinstance(df_col, str) else df_col
    return F.log(F.lit(float(m + 1)) / (d.cast("double") + F.lit(1.0)))


def unseen_idf(m: int) -> float:
    """The idf of a bucket no row holds: ln(m + 1)."""
    return math.log((m + 1.0) / 1.0)


class IdfTable:
    """Fitted idf in long form: per-bucket ``bucket, df, idf`` plus the row count m."""

    def __init__(self, table: DataFrame, m: int, num_features: int = NUM_FEATURES):
        self.table = table
        self.m = m
        self.num_features = num_features

    def idf_or_unseen(self, idf_col: str = "idf") -> Column:
        return F.coalesce(F.col(idf_col), F.lit(unseen_idf(self.m)))


def fit_idf(rows: DataFrame, terms_col: str = "terms",
            num_features: int = NUM_FEATURES) -> IdfTable:
    """Fit idf over ``rows`` (every row counts in m, term-less and repeated ones too)."""
    m = rows.count()
    tf = hashed_tf(rows, [], terms_col, num_features)
    table = (tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
             .select("bucket", "df", idf_of("df", m).alias("idf")))
    return IdfTable(table, m, num_features)


def apply_tfidf(tf_long: DataFrame, idf: IdfTable, keep_zero_rows: bool = True) -> DataFrame:
    """Long-form TF-IDF: adds ``value = tf * idf``; unseen buckets take ln(m + 1)."""
    per_bucket = bounded_broadcast(idf.table.select("bucket", "idf"), idf.num_features)
    out = (tf_long.join(per_bucket, "bucket", "left")
           .withColumn("value", F.col("tf") * idf.idf_or_unseen()))
    return out if keep_zero_rows else out.where(F.col("value") != 0)


def word_uses(df: DataFrame, keys: list[str], terms_col: str = "terms") -> DataFrame:
    """``keys..., word, first``: one row per use of a term; ``first`` marks one use per row and term."""
    ordered = df.select(*keys, F.array_sort(terms_col).alias("_ordered"))
    uses = F.transform("_ordered", lambda w, i: F.struct(
        w.alias("word"), ((i == 0) | (F.get("_ordered", i - 1) != w)).alias("first")))
    return ordered.select(*keys, F.inline(uses))
