"""Dashboard reports over the counter store and the stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions.time import hour_label


def polarity_share(totals: DataFrame) -> DataFrame:
    """Positive against negative (Neutral left out): ``sentiment, n, share``."""
    both = F.col("n_positive") + F.col("n_negative")
    return totals.select(
        F.inline(F.array(
            F.struct(F.lit("Positive").alias("sentiment"), F.col("n_positive").alias("n"), both.alias("_d")),
            F.struct(F.lit("Negative").alias("sentiment"), F.col("n_negative").alias("n"), both.alias("_d")),
        ))).select("sentiment", "n", F.try_divide(F.col("n").cast("double"), F.col("_d")).alias("share"))


def sentiment_share(totals: DataFrame) -> DataFrame:
    """Positive, negative and neutral with each slice's share of their sum."""
    all3 = F.col("n_positive") + F.col("n_negative") + F.col("n_neutral")
    return totals.select(
        F.inline(F.array(
            F.struct(F.lit("Positive").alias("sentiment"), F.col("n_positive").alias("n"), all3.alias("_d")),
            F.struct(F.lit("Negative").alias("sentiment"), F.col("n_negative").alias("n"), all3.alias("_d")),
            F.struct(F.lit("Neutral").alias("sentiment"), F.col("n_neutral").alias("n"), all3.alias("_d")),
        ))).select("sentiment", "n", F.try_divide(F.col("n").cast("double"), F.col("_d")).alias("share"))


def recent_timeline(hourly: DataFrame, hours: int = 12, time_zone: str = "UTC") -> DataFrame:
    """The ``hours`` latest stored hours, oldest first, labelled for the chart.

    Gaps between stored hours are not filled.  The top-k runs as one
    ``TakeOrderedAndProject`` over the (small) hourly table.
    """
    latest = hourly.orderBy(F.col("hour").desc()).limit(hours)
    return (latest.select("hour", hour_label("hour", time_zone).alias("label"), "n_positive", "n_negative")
            .orderBy("hour"))


def latest_posts(stored: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stored posts with the latest ``ts``, ties by the larger ``post_id``."""
    return (stored.orderBy(F.col("ts").desc(), F.col("post_id").desc()).limit(k)
            .select("post_id", "ts", "content", "sentiment", "score"))
