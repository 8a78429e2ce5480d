"""Classified posts as the store keeps them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions.bands import NEGATIVE, POSITIVE


def project_classified(scored: DataFrame) -> DataFrame:
    """``post_id, content, sentiment, score``: the original text, not the cleaned tokens."""
    return scored.select("post_id", F.coalesce(F.col("content"), F.lit("")).alias("content"),
                         "sentiment", "score")


def drop_neutral(classified: DataFrame) -> DataFrame:
    """Keep Positive and Negative posts for the post table; counters see every post."""
    return classified.where(F.col("sentiment").isin(POSITIVE, NEGATIVE))


POST_COLUMNS = ["batch_id", "post_id", "ts", "content", "sentiment", "score"]


def replace_latest_posts(batch: DataFrame, path: str) -> None:
    """Replace the stored post set with the non-neutral posts of ``batch``; an all-neutral one leaves none."""
    drop_neutral(batch).select(*POST_COLUMNS).write.mode("overwrite").parquet(path)


def write_batches_in_order(batches: DataFrame, staging: str, path: str) -> None:
    """Store one batch after the other, each replacing the posts of the one before.

    ``batches`` holds classified rows with ``batch_id``.  They are laid out by batch
    once, so that each write reads only its own folder.
    """
    rows = batches.select(*POST_COLUMNS)
    rows.repartition("batch_id").write.partitionBy("batch_id").parquet(staging)
    reader = batches.sparkSession.read.schema(rows.drop("batch_id").schema)
    ids = [r["batch_id"] for r in batches.sparkSession.read.parquet(staging).select("batch_id").distinct().collect()]
    for batch_id in sorted(ids):
        batch = reader.parquet(f"{staging}/batch_id={batch_id}")
        replace_latest_posts(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), path)
